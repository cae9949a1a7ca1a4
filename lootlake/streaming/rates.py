"""Compute per-second counter rates from the stream of metric samples."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, collect_list, flatten, sort_array

from lootlake.functions.times import utc_date
from lootlake.operators.timeseries import (
    SERIES_KEYS,
    STEPS_PER_CHUNK,
    TimeGrid,
    chunk_increase,
    aggregate_series,
    pack_samples,
    per_second,
)
from lootlake.plans.metrics.panels import RATE_WINDOW
from lootlake.session import cached
from lootlake.storage import Table, Transaction

GRID = TimeGrid()

_CHUNK_OF_DAY = (
    f"int(pmod(chunk, {timedelta(days=1) // (GRID.step * STEPS_PER_CHUNK)}))"
)

# Each batch appends a partial chunk, which avoids rewriting existing samples.
COUNTER_CHUNKS = Table(
    "counter_chunks",
    "instance string, job string, metric string, label_pairs string, chunk bigint, "
    "points array<struct<at: bigint, value: double>>, day date",
    key=["day", "chunk", *SERIES_KEYS],
    partition="day",
    cluster=False,
    locator=_CHUNK_OF_DAY,
)
COUNTER_RATES = Table(
    "counter_rates",
    "step timestamp, metric string, job string, value double, chunk bigint, day date",
    key=["day", "chunk", "step", "metric", "job"],
    partition="day",
    locator=_CHUNK_OF_DAY,
)


def update_counter_rates(transaction: Transaction, batch: DataFrame) -> None:
    """Append a batch's samples to the stored chunks and recompute the affected rates.

    Rates are published as soon as they can be computed and updated when late samples arrive. Only
    the ten-minute chunks that overlap the batch are read.
    """
    transaction.create(COUNTER_CHUNKS)
    counters_df = batch.filter(col("metric").endswith("_total"))
    day = utc_date(GRID.instant(col("chunk") * STEPS_PER_CHUNK))
    group_by = {name: name for name in ("day", "chunk", "metric", "job")}
    with cached(
        pack_samples(counters_df, RATE_WINDOW, GRID).withColumn("day", day)
    ) as incoming_df:
        chunks_df = incoming_df
        if not transaction.is_empty(COUNTER_CHUNKS):
            existing_df = transaction.read_matching(
                COUNTER_CHUNKS, incoming_df.select(*group_by).distinct()
            )
            merged_points = sort_array(array_distinct(flatten(collect_list("points"))))
            grouped_chunks = incoming_df.unionByName(existing_df).groupBy(
                *COUNTER_CHUNKS.key
            )
            chunks_df = grouped_chunks.agg(merged_points.alias("points"))
        increases = chunk_increase(chunks_df, group_by, RATE_WINDOW, GRID)
        with cached(aggregate_series(per_second(increases, RATE_WINDOW))) as rates_df:
            transaction.upsert(COUNTER_RATES, rates_df)
        transaction.append(COUNTER_CHUNKS, incoming_df)
