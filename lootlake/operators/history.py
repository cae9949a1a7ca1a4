"""Skew-resistant row numbering, running aggregates and change detection.

A window partitioned by key would send the most active player's entire history to one task. Instead,
rows are range-partitioned evenly, splitting a hot key wherever needed, even within a burst at one
timestamp. Only one partial aggregate per key and range is combined across ranges, and the result
for the preceding ranges is inserted into each range as a seed row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from lootlake.functions.columns import ColumnOrName
from lootlake.session import materialize

# An aggregate that can merge its own partial results (e.g. F.sum, F.min, F.max) and its input.
Measure = tuple[Callable[[str], Column], Column]


def _range_partition(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    # Range boundaries are sampled, so materialize the rows to keep the partitioning stable.
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    # Collect one row per partition to compute each partition's global row offset.
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("place"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in stats), initial=1)
    offsets = {
        range_id: start - first_id
        for (range_id, first_id, _), start in zip(stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
    )
    return partitioned.withColumn(
        "place", expr(f"place + array({offsets_sql})[_range]")
    )


def with_row_number(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 1-based global row number, `place`, using a distributed sort."""
    return _range_partition(rows, order_by).drop("_range")


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Measure,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key; they are null for its first row.

    Also adds `place`, a consecutive row number that measures may reference.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in measures.items()
        }

    partitioned = _range_partition(rows, [*keys, *order_by]).withColumns(
        {name: value for name, (_, value) in measures.items()}
    )
    seed_rows = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_range")))
        .dropna("all", subset=list(measures))
    )
    seed_first_window = Window.partitionBy(*keys, "_range").orderBy(
        asc_nulls_first("place")
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding(seed_first_window))
        .filter(col("place").isNotNull())
        .drop("_range")
    )


def detect_changes(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    previous_col: str,
) -> DataFrame:
    """Return the rows where a key's `value_col` changes, with the old value in `previous_col`."""
    return (
        with_preceding_aggregates(
            rows, keys, order_by, _last=(F.max, struct("place", value_col))
        )
        .select(*rows.columns, col("_last")[value_col].alias(previous_col))
        .filter(~col(value_col).eqNullSafe(col(previous_col)))
    )
