"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from lootlake import plans, streaming

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the batch and streaming game queries by name. Each takes (spark, data_dir) first."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    queries = {}
    for package in [
        *(info.name for info in plan_modules if info.ispkg),
        streaming.__name__,
    ]:
        module = import_module(f"{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of a query with its default arguments, if one exists."""
    module_name = query.__module__.removesuffix("queries") + "sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)
