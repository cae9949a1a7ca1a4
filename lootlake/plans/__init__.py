"""Batch jobs and reports, organised as one package per domain.

In each package, the domain modules contain DataFrame transformations. `queries` binds them to a
directory of landing tables, and `sql` provides equivalent DuckDB queries as a reference for tests.
"""
