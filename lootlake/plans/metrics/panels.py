"""Dashboard panels. Each takes the samples and the time grid to evaluate them on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lootlake.functions.columns import all_of
from lootlake.functions.json_text import may_contain
from lootlake.functions.labels import bucket_upper_bound, label, label_pairs
from lootlake.functions.numbers import is_finite
from lootlake.functions.text import full_match, format_pairs
from lootlake.functions.times import is_active_at
from lootlake.operators.timeseries import (
    LOOKBACK,
    SERIES_KEYS,
    TimeGrid,
    aggregate_series,
    counter_increase,
    counter_rate,
    gauge_readings,
    histogram_quantile,
    observed_steps,
    fill_missing_steps,
)
from lootlake.operators.versions import latest_per_key

RATE_WINDOW = timedelta(minutes=1)
INCREASE_WINDOW = timedelta(minutes=5)

REQUESTS = "http_requests_received_total"
REQUEST_LATENCY = "http_request_duration_seconds_bucket"
DISPATCH_LATENCY = "broker_dispatch_duration_seconds_bucket"
BROKER_PROTOCOLS = ("broker_http_requests_total", "broker_grpc_calls_total")
BROKER_GAUGES = (
    "broker_request_threads",
    "broker_inflight_requests",
    "broker_queue_pending",
)
BROKER_BREAKERS = "broker_circuit_breaker_open"
SERVICE_BREAKERS = "app_circuit_breaker_open"
AVAILABILITY = ("up", "app_database_up")
SAGA_JOBS = ("base-service", "crafting-service")

# Maps each outcome counter to the label that identifies its subject.
SUBJECT_LABELS = {
    "broker_dispatch_total": "service",
    "app_events_published_total": "topic",
    "app_events_received_total": "topic",
    "app_resource_transactions_total": "type",
}

# Maps each tile colour to its inclusive lower bound.
REPLICA_THRESHOLDS = {"red": float("-inf"), "orange": 1, "green": 3}
BREAKER_THRESHOLDS = {"green": float("-inf"), "red": 1}


def _filter_metrics(samples: DataFrame, *metrics: str) -> DataFrame:
    return samples.filter(col("metric").isin(*metrics))


def sum_rates_by_labels(
    counters: DataFrame,
    grid: TimeGrid,
    by: Sequence[str],
    matchers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sum counter rates by label, over the series whose labels fully match the regex `matchers`."""
    matchers = matchers or {}
    labels = {
        name: name if name in SERIES_KEYS else label(name) for name in (*by, *matchers)
    }
    rates = counter_rate(counters, labels, RATE_WINDOW, grid)
    matching = rates.filter(
        all_of(full_match(name, pattern) for name, pattern in matchers.items())
    )
    return aggregate_series(matching.select("step", *by, "value"))


def requests_per_replica(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return requests per second for each replica."""
    return sum_rates_by_labels(
        _filter_metrics(samples, REQUESTS), grid, by=["job", "instance"]
    )


def outcomes_per_second(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return deliveries, events and ledger operations per second, by subject and outcome."""
    subject = coalesce(
        *(
            when(col("metric") == metric, label(name))
            for metric, name in SUBJECT_LABELS.items()
        )
    )
    by = {
        "metric": "metric",
        "job": "job",
        "subject": subject,
        "outcome": label("outcome"),
    }
    return aggregate_series(
        counter_rate(_filter_metrics(samples, *SUBJECT_LABELS), by, RATE_WINDOW, grid)
    )


def server_errors(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return 5xx responses per second, by job and status code."""
    candidates = _filter_metrics(samples, REQUESTS).filter(
        may_contain("label_pairs", ['"5'])
    )
    return sum_rates_by_labels(
        candidates, grid, by=["job", "code"], matchers={"code": "5.."}
    )


def latency(samples: DataFrame, grid: TimeGrid, quantile: float = 0.95) -> DataFrame:
    """Return a latency quantile in seconds for requests by job and deliveries by target service."""
    subject = when(col("metric") == REQUEST_LATENCY, col("job")).otherwise(
        label("service")
    )
    by = {"metric": "metric", "subject": subject, "le": bucket_upper_bound()}
    rates = counter_rate(
        _filter_metrics(samples, REQUEST_LATENCY, DISPATCH_LATENCY),
        by,
        RATE_WINDOW,
        grid,
    )
    return histogram_quantile(rates.filter(col("le").isNotNull()), quantile)


def compensations(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Count saga compensations over the trailing five minutes, by job and outcome."""
    counters = _filter_metrics(samples, "app_saga_compensations_total").filter(
        col("job").isin(*SAGA_JOBS)
    )
    by = {"job": "job", "outcome": label("outcome")}
    return aggregate_series(counter_increase(counters, by, INCREASE_WINDOW, grid))


def reroutes(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Count rerouted requests over the trailing five minutes, using 0 if the counter is absent."""
    increases = counter_increase(
        _filter_metrics(samples, "broker_reroutes_total"), {}, INCREASE_WINDOW, grid
    )
    return fill_missing_steps(
        aggregate_series(increases), observed_steps(samples, INCREASE_WINDOW, grid)
    )


def throughput(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return the broker's HTTP plus gRPC requests per second, or 0 if either rate is missing."""
    rates = counter_rate(
        _filter_metrics(samples, *BROKER_PROTOCOLS),
        {"metric": "metric"},
        RATE_WINDOW,
        grid,
    )
    http, grpc = (
        F.sum(when(col("metric") == name, col("value"))) for name in BROKER_PROTOCOLS
    )
    totals = rates.groupBy("step").agg((http + grpc).alias("value"))
    return fill_missing_steps(totals, observed_steps(samples, RATE_WINDOW, grid))


def broker_gauges(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return the broker's thread count, in-flight requests and queue depth for each series."""
    by = {
        "metric": "metric",
        "job": "job",
        "instance": "instance",
        "labels": format_pairs(label_pairs()),
    }
    return gauge_readings(_filter_metrics(samples, *BROKER_GAUGES), by, grid).select(
        "step", *by, "value"
    )


def availability(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Count available replicas, available databases and open circuit breakers per job.

    A service's breaker for a target is reported as open if it is open in any replica.
    """
    is_service_breaker = col("metric") == SERVICE_BREAKERS
    target = when(is_service_breaker, label("target")).otherwise("")
    gauges = _filter_metrics(samples, *AVAILABILITY, BROKER_BREAKERS, SERVICE_BREAKERS)
    return aggregate_series(
        gauge_readings(
            gauges, {"metric": "metric", "job": "job", "target": target}, grid
        ),
        lambda value: when(is_service_breaker, F.max(value)).otherwise(F.sum(value)),
    )


def _threshold_band(
    thresholds: Mapping[str, float], value_col: str = "value"
) -> Column:
    cases = (
        when(col(value_col) >= minimum, colour)
        for colour, minimum in reversed(thresholds.items())
    )
    return coalesce(*cases).alias("band")


def build_status_tiles(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return the latest value and colour for per-job availability and open broker breakers."""
    by = {"metric": "metric", "job": "job"}
    totals = aggregate_series(
        gauge_readings(_filter_metrics(samples, *AVAILABILITY), by, grid)
    )
    replicas = latest_per_key(totals, list(by), ["step"]).select(
        *by, "step", "value", _threshold_band(REPLICA_THRESHOLDS)
    )

    last_step = replace(grid, start=grid.end - grid.step + timedelta.resolution)
    open_breakers = aggregate_series(
        gauge_readings(_filter_metrics(samples, BROKER_BREAKERS), {}, last_step)
    )
    breakers = fill_missing_steps(
        open_breakers, last_step.steps(samples.sparkSession)
    ).select(
        lit(BROKER_BREAKERS),
        lit(""),
        "step",
        "value",
        _threshold_band(BREAKER_THRESHOLDS),
    )
    return replicas.union(breakers)


def get_service_status(samples: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return each job's available replicas and databases, open breakers and request rate.

    Only steps where the job has an `up` reading are included. A scrape may duplicate a stored
    sample, so samples are deduplicated by series and timestamp, keeping the maximum value.
    """
    replica_metric, database_metric = AVAILABILITY
    gauges = {
        "replicas_up": replica_metric,
        "databases_up": database_metric,
        "open_breakers": SERVICE_BREAKERS,
    }

    def deduplicate_samples(window: timedelta, *metrics: str) -> DataFrame:
        grouped = grid.usable(_filter_metrics(samples, *metrics), window).groupBy(
            *SERIES_KEYS, "ts"
        )
        return grouped.agg(F.max("value").alias("value"))

    by = {"metric": "metric", "job": "job"}
    readings = gauge_readings(deduplicate_samples(LOOKBACK, *gauges.values()), by, grid)
    rates = counter_rate(
        deduplicate_samples(RATE_WINDOW, REQUESTS), by, RATE_WINDOW, grid
    )
    sums = (
        F.sum(when(col("metric") == metric, col("value"))).alias(name)
        for name, metric in (gauges | {"request_rate": REQUESTS}).items()
    )
    status = readings.unionByName(rates).groupBy("step", "job").agg(*sums)
    is_scraped = col("replicas_up").isNotNull()
    return status.filter(is_scraped).select(
        "*", _threshold_band(REPLICA_THRESHOLDS, "replicas_up")
    )


def get_breaker_states(samples: DataFrame, now: datetime) -> DataFrame:
    """Return the current state of each broker circuit breaker, with labels as columns."""
    recent_samples = _filter_metrics(samples, BROKER_BREAKERS).filter(
        is_active_at("ts", LOOKBACK, now) & is_finite("value")
    )
    return latest_per_key(recent_samples, SERIES_KEYS, ["ts"]).select(
        "instance",
        *(label(name).alias(name) for name in ("service", "target", "shard")),
        col("value").alias("open"),
    )
