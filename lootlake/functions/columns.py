"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, lit, struct, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_not_null(*values: ColumnOrName) -> Column:
    """Return whether all values are non-null."""
    return all_of(as_column(value).isNotNull() for value in values)


def matches_filters(**filters: object) -> Column:
    """Return whether each named column equals its filter value. Filters set to None are ignored."""
    return all_of(
        col(name) == value for name, value in filters.items() if value is not None
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of how often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def inline_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns in a `select`, evaluating it once per row.

    Catalyst inlines a projected expression into every filter that references it, but never pushes
    a filter below the generator that produces its columns. This avoids repeating expensive parsing.
    """
    return inline_outer(array(struct_col))


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but avoids re-evaluating expensive expressions in downstream filters."""
    passthrough_cols = [name for name in rows.columns if name not in columns]
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*passthrough_cols, inline_struct_once(struct_col))
