"""The sample store: sample and scrape ingestion, time-range reads and retention."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from lootlake.functions.times import EPOCH, time_bucket, utc_date
from lootlake.operators.timeseries import BUNDLE_WIDTH, LOOKBACK, SERIES_KEYS, TimeGrid
from lootlake.session import cached, materialize
from lootlake.sources.intake import ingest_new_rows, read_unprocessed_rows
from lootlake.sources.landing import Landing
from lootlake.sources.schemas import LANDING_TABLES
from lootlake.sources.scrapes import parse_scrapes
from lootlake.storage import Snapshot, Store, Table, minute_of

RETENTION = timedelta(days=2)

_HOUR = timedelta(hours=1)
_LANDING_TABLE_NAME = "metric_samples"

# `labels` is populated only for samples parsed from scrapes.
SAMPLES = Table(
    "metric_samples",
    f"{LANDING_TABLES[_LANDING_TABLE_NAME]}, labels string, hour bigint",
    key=["hour", *SERIES_KEYS, "ts"],
    partition="hour",
    cluster=False,
)
STORED_SCRAPES = Table(
    "stored_scrapes",
    "instance string, job string, scraped_at timestamp, day date",
    key=["day", "instance", "job", "scraped_at"],
    partition="day",
    locator=minute_of("scraped_at"),
)


def _with_hour(samples: DataFrame) -> DataFrame:
    return samples.withColumn("hour", time_bucket("ts", _HOUR))


def _to_store_schema(samples: DataFrame) -> DataFrame:
    return SAMPLES.conform(_with_hour(samples).withColumn("labels", lit(None)))


def store_scrapes(store: Store, scrapes: DataFrame) -> None:
    """Append samples from new scrapes and mark those scrapes as ingested in the same commit.

    Deduplicating by scrape is far cheaper than looking up every sample.
    """
    scrapes_with_day = scrapes.withColumn("day", utc_date("scraped_at"))
    with store.transaction() as transaction:
        with cached(
            transaction.absent(STORED_SCRAPES, scrapes_with_day)
        ) as new_scrapes:
            transaction.append(SAMPLES, _with_hour(parse_scrapes(new_scrapes)))
            transaction.append(STORED_SCRAPES, new_scrapes)


def store_landed_samples(store: Store, landing: Landing) -> None:
    """Append new sample files without a shuffle. Samples are deduplicated on read."""
    with store.transaction() as transaction:
        transaction.create(SAMPLES)
        if (
            new_samples := ingest_new_rows(
                transaction, SAMPLES.name, landing, _LANDING_TABLE_NAME
            )
        ) is not None:
            transaction.append(SAMPLES, _to_store_schema(new_samples))


def read_stored_samples(
    snapshot: Snapshot, grid: TimeGrid, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Read the hourly partitions that cover the grid's time range and its `lookback` window."""
    samples = snapshot.read(SAMPLES)
    hour = col("hour")
    if grid.start:
        samples = samples.filter(hour >= (grid.start - lookback - EPOCH) // _HOUR)
    if grid.end:
        samples = samples.filter(hour <= (grid.end - EPOCH) // _HOUR)
    return samples.drop("labels", "hour")


def read_stored_and_pending_samples(
    snapshot: Snapshot, landing: Landing, grid: TimeGrid
) -> DataFrame:
    """Union `read_stored_samples` with the samples in landing files not yet ingested."""
    if SAMPLES not in snapshot:
        return landing.rows(_LANDING_TABLE_NAME)
    pending_samples = read_unprocessed_rows(
        snapshot, SAMPLES.name, landing, _LANDING_TABLE_NAME
    )
    return read_stored_samples(snapshot, grid).unionByName(pending_samples)


def _build_retention_report(bundles: DataFrame) -> DataFrame:
    is_retained = col("kept")
    timestamps = col("readings.ts")
    return bundles.groupBy("job", "instance", "metric").agg(
        count_distinct(when(is_retained, col("label_pairs"))).alias("kept_series"),
        F.sum(when(is_retained, size(timestamps)).otherwise(0)).alias("kept_samples"),
        F.sum(when(is_retained, 0).otherwise(size(timestamps))).alias(
            "expired_samples"
        ),
        F.min(when(is_retained, array_min(timestamps))).alias("first_ts"),
        F.max(when(is_retained, array_max(timestamps))).alias("last_ts"),
    )


def enforce_retention(
    store: Store, landing: Landing, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Ingest new samples, remove duplicate and expired ones, and return a retention report.

    Fully expired hourly partitions are dropped. Others are rewritten only if they contain new,
    duplicate or expired samples, so a rerun writes nothing. Samples are deduplicated in bundles
    grouped by series and time bucket, so the series key is shuffled once per bundle.
    """
    with store.transaction() as transaction:
        transaction.create(SAMPLES)
        samples = transaction.read(SAMPLES).withColumn("is_stored", lit(True))
        if (
            new_samples := ingest_new_rows(
                transaction, SAMPLES.name, landing, _LANDING_TABLE_NAME
            )
        ) is not None:
            samples = samples.union(
                _to_store_schema(new_samples).withColumn("is_stored", lit(False))
            )
        is_retained = (col("ts") > lit(now - retention)).alias("kept")
        bundles = samples.groupBy(
            *SERIES_KEYS, "hour", time_bucket("ts", BUNDLE_WIDTH), is_retained
        ).agg(
            sort_array(collect_set(struct("ts", "value"))).alias("readings"),
            count_if("is_stored").alias("stored"),
            count("*").alias("rows"),
            F.max("labels").alias("labels"),
        )
        is_unchanged = (col("stored") == col("rows")) & (
            col("rows") == size("readings")
        )
        needs_rewrite = when(col("kept"), ~is_unchanged).otherwise(col("stored") > 0)
        with cached(bundles):
            if (
                changed_hours := bundles.filter(needs_rewrite)
                .agg(collect_set("hour"))
                .first()[0]
            ):
                retained_bundles = bundles.filter(
                    col("kept") & col("hour").isin(changed_hours)
                )
                retained_samples = retained_bundles.select("*", inline("readings"))
                transaction.replace_partitions(
                    SAMPLES, set(map(str, changed_hours)), retained_samples
                )
            return materialize(_build_retention_report(bundles))
