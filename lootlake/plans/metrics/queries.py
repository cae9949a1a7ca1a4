"""Metric ingestion, retention and dashboard panels over a directory of landing tables.

The default `grid` covers all samples in ten-second steps. If `store_dir` is set, a panel also
includes the samples in that store, reading only the hourly partitions it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from lootlake.functions.times import from_micros
from lootlake.operators.timeseries import TimeGrid
from lootlake.plans.defaults import TELEMETRY_NOW
from lootlake.plans.metrics import panels
from lootlake.plans.metrics.dashboard import (
    DISPLAY_WINDOW,
    summarize_panels,
    publish_panels,
)
from lootlake.plans.metrics.samples import (
    RETENTION,
    SAMPLES,
    STORED_SCRAPES,
    enforce_retention,
    read_stored_and_pending_samples,
    store_landed_samples,
    store_scrapes,
    read_stored_samples,
)
from lootlake.sources.landing import Landing
from lootlake.storage import Store

ALL_TIME = TimeGrid()


def _read_samples(
    spark: SparkSession, data_dir: str, store_dir: str | None, grid: TimeGrid
) -> DataFrame:
    landing = Landing(spark, data_dir)
    if store_dir is None:
        return landing.rows("metric_samples")
    return read_stored_and_pending_samples(
        Store(spark, store_dir).snapshot(), landing, grid
    )


def ingest_metric_scrapes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse pending scrapes into the sample store and return the scraped samples."""
    store = Store(spark, store_dir)
    store_scrapes(store, Landing(spark, data_dir).rows("metric_scrapes"))
    scraped_samples = store.read(SAMPLES).filter(col("labels").isNotNull())
    return scraped_samples.select("job", "instance", "metric", "labels", "ts", "value")


def monitor_services(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: datetime = TELEMETRY_NOW,
    end: datetime | None = None,
) -> DataFrame:
    """Ingest samples and scrapes, then return each service's status over time from the store.

    `end` defaults to the timestamp of the latest scrape.
    """
    landing = Landing(spark, data_dir)
    store = Store(spark, store_dir)
    store_landed_samples(store, landing)
    store_scrapes(store, landing.rows("metric_scrapes"))
    if end is None:
        latest_scrape_micros = (
            store.read(STORED_SCRAPES).agg(unix_micros(F.max("scraped_at"))).first()[0]
        )
        end = from_micros(latest_scrape_micros) or start - timedelta.resolution
    grid = TimeGrid(start=start, end=end)
    return panels.get_service_status(read_stored_samples(store.snapshot(), grid), grid)


def metric_retention(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = TELEMETRY_NOW,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Store unexpired samples and return retention statistics per target and metric."""
    return enforce_retention(
        Store(spark, store_dir), Landing(spark, data_dir), now, retention
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = TELEMETRY_NOW,
    shown: timedelta = DISPLAY_WINDOW,
) -> DataFrame:
    """Publish every time-series panel as a table and return a summary per panel and step."""
    store = Store(spark, store_dir)
    samples = _read_samples(
        spark, data_dir, store_dir, TimeGrid(start=now - shown, end=now)
    )
    return summarize_panels(store, publish_panels(store, samples, now, shown))


def request_rate_by_replica(
    spark: SparkSession,
    data_dir: str,
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Return requests per second for each service replica."""
    return panels.requests_per_replica(
        _read_samples(spark, data_dir, store_dir, grid), grid
    )


def outcome_rates(
    spark: SparkSession,
    data_dir: str,
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Return deliveries, events and ledger operations per second, by subject and outcome."""
    return panels.outcomes_per_second(
        _read_samples(spark, data_dir, store_dir, grid), grid
    )


def server_error_rate(
    spark: SparkSession,
    data_dir: str,
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Return server errors per second, by job and status code."""
    return panels.server_errors(_read_samples(spark, data_dir, store_dir, grid), grid)


def latency_p95(
    spark: SparkSession,
    data_dir: str,
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the 95th percentile of request and delivery latency."""
    return panels.latency(
        _read_samples(spark, data_dir, store_dir, grid), grid, quantile=0.95
    )


def saga_compensation_increase(
    spark: SparkSession,
    data_dir: str,
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Count saga compensations over the trailing five minutes."""
    return panels.compensations(_read_samples(spark, data_dir, store_dir, grid), grid)


def broker_reroutes(
    spark: SparkSession,
    data_dir: str,
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Count requests rerouted by the broker over the trailing five minutes."""
    return panels.reroutes(_read_samples(spark, data_dir, store_dir, grid), grid)


def broker_throughput(
    spark: SparkSession,
    data_dir: str,
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the broker's combined HTTP and gRPC requests per second."""
    return panels.throughput(_read_samples(spark, data_dir, store_dir, grid), grid)


def broker_gauges_at_steps(
    spark: SparkSession,
    data_dir: str,
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the broker's thread count, in-flight requests and queue depth at each step."""
    return panels.broker_gauges(_read_samples(spark, data_dir, store_dir, grid), grid)


def availability_gauges(
    spark: SparkSession,
    data_dir: str,
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Count available replicas, available databases and open circuit breakers per job."""
    return panels.availability(_read_samples(spark, data_dir, store_dir, grid), grid)


def counter_rate_by_labels(
    spark: SparkSession,
    data_dir: str,
    metric: str = panels.REQUESTS,
    by: Sequence[str] = ("job", "route"),
    matching: Sequence[str] = ("job=.+-service",),
    grid: TimeGrid = ALL_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Sum a counter's rate by the given labels, over the series that match every 'label=regex'."""
    counters = _read_samples(spark, data_dir, store_dir, grid).filter(
        col("metric") == metric
    )
    return panels.sum_rates_by_labels(
        counters, grid, by, dict(matcher.split("=", 1) for matcher in matching)
    )


def status_tiles(
    spark: SparkSession,
    data_dir: str,
    now: datetime = TELEMETRY_NOW,
    shown: timedelta = DISPLAY_WINDOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the latest value and colour of each availability and circuit breaker tile."""
    grid = TimeGrid(start=now - shown, end=now)
    return panels.build_status_tiles(
        _read_samples(spark, data_dir, store_dir, grid), grid
    )


def breaker_table(
    spark: SparkSession,
    data_dir: str,
    now: datetime = TELEMETRY_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """List the broker's circuit breakers and whether each is open."""
    samples = _read_samples(spark, data_dir, store_dir, TimeGrid(start=now, end=now))
    return panels.get_breaker_states(samples, now)
