"""Deduplicate to one row per key.

Spark runs a filter on `row_number() = 1` as a partial `WindowGroupLimit`: each task keeps only its
top row per key before the shuffle. A key with many versions or duplicates therefore shuffles one
row per task, as with `max_by`, but this is faster and lets Catalyst prune unused columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lootlake.functions.columns import ColumnOrName


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` with nulls first."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by`."""
    return earliest_per_key(df, keys, [desc(name) for name in order_by])


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one arbitrary row per key."""
    return earliest_per_key(df, keys, keys[:1])
