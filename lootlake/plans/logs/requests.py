"""Traces, latencies and failure bursts derived from the `request` and `call` log events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    percentile_approx,
    struct,
    when,
)

from lootlake.functions.json_text import INTEGER, NUMBER, JsonField
from lootlake.functions.numbers import or_zero
from lootlake.functions.times import shift_timestamp
from lootlake.operators.history import with_preceding_aggregates
from lootlake.sources.logs import parse_log_events

GATEWAY = "gateway-service"
STATUS = {"status": JsonField("status", INTEGER)}

# A circuit breaker trips at 3 failures within 28 seconds (3.5 times the 8-second timeout).
BREAKER_FAILURES = 3
BREAKER_WINDOW = timedelta(seconds=28)


def _is_failed_call() -> Column:
    """Match calls with a server error or no response. Client errors (4xx) are not failures."""
    return (col("event") == "call") & (col("status").isNull() | (col("status") >= 500))


def build_request_traces(lines: DataFrame) -> DataFrame:
    """Return one row per correlation id with its time span, call counts and final gateway status."""
    events = parse_log_events(
        lines,
        ["request", "call"],
        {"correlation_id": JsonField("correlationId")},
        STATUS,
    ).distinct()
    is_gateway_response = (col("event") == "request") & (col("service") == GATEWAY)
    return events.groupBy("correlation_id").agg(
        count("*").alias("log_lines"),
        count_distinct("service").alias("services"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_if(col("event") == "call").alias("calls"),
        count_if(_is_failed_call()).alias("failed_calls"),
        F.max(when(is_gateway_response, struct("ts", "seq", "status")))["status"].alias(
            "final_status"
        ),
    )


def estimate_route_latencies(lines: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate latency quantiles per service and route, with rank error at most `1 / accuracy`.

    Tasks shuffle bounded-size sketches, so no single task has to hold all of a route's durations.
    """
    json_fields = {"route": JsonField("route"), "ms": JsonField("durationMs", NUMBER)}
    requests = parse_log_events(
        lines.filter(col("service").isNotNull()), ["request"], json_fields
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx("ms", list(quantiles.values()), accuracy)
    return (
        requests.distinct()
        .groupBy("service", "route")
        .agg(
            count("*").alias("requests"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("ms").alias("max_ms"),
        )
    )


def detect_failure_bursts(
    lines: DataFrame,
    threshold: int = BREAKER_FAILURES,
    window: timedelta = BREAKER_WINDOW,
) -> DataFrame:
    """Return failed calls whose instance has at least `threshold` failures in the trailing window.

    Each failure is exploded into two rows, sorted at its timestamp and at the start of its window.
    The difference between their running counts is the number of failures in the window. This stays
    linear and parallel during large bursts, whereas a sliding window frame would be rescanned for
    every row in a single task.
    """
    target_fields = {
        "target_service": JsonField("targetService"),
        "instance": JsonField("instance"),
    }
    calls = parse_log_events(lines, ["call"], target_fields, STATUS)
    failures = (
        calls.filter(_is_failed_call()).select("seq", *target_fields, "ts").distinct()
    )

    is_start = col("is_start")
    boundary_ts = when(is_start, shift_timestamp("ts", -window)).otherwise(col("ts"))
    running_counts = with_preceding_aggregates(
        failures.withColumn("is_start", explode(lit([False, True]))),
        list(target_fields),
        [boundary_ts.desc(), is_start, desc("seq")],
        passed=(F.sum, (~is_start).cast("int")),
        oldest=(F.min, when(~is_start, col("ts"))),
    )
    return (
        running_counts.groupBy(*failures.columns)
        .agg(
            (F.max("passed") - F.min(or_zero("passed"))).alias("failures"),
            F.min("oldest").alias("first_failure_at"),
        )
        .filter(col("failures") >= threshold)
    )
