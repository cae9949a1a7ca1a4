"""Instance health and load status, and alerts on state transitions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from lootlake.functions.times import shift_timestamp, time_bucket
from lootlake.operators.history import with_preceding_aggregates
from lootlake.operators.ranking import top_per_key
from lootlake.plans.registry.instances import (
    HEARTBEAT_TTL,
    INSTANCE_KEY,
    LOG_ORDER,
    heartbeats,
)

# Load is critical after SLOW_CHECKS consecutive checks with latency above SLOW_MS.
SLOW_CHECKS, SLOW_MS = 3, 1000

# Alert messages sent to the on-call channel.
UNREACHABLE = "instance unreachable"
HEALTHY_AGAIN = "instance healthy again"
LOAD_CRITICAL = "service load critical"
LOAD_NORMAL = "service load back to normal"
EXPIRED_MESSAGE = "Instance expired and removed"


def classify_health_checks(events: DataFrame, slow_ms: int = SLOW_MS) -> DataFrame:
    """Return deduplicated health checks with `is_healthy` and `is_slow` flags."""
    checks = events.filter(col("kind") == "check").select(
        "seq",
        *INSTANCE_KEY,
        "ts",
        col("status").between(200, 299).eqNullSafe(True).alias("is_healthy"),
        (col("latency_ms") > slow_ms).eqNullSafe(True).alias("is_slow"),
    )
    return checks.distinct()


def _with_previous_state(checks: DataFrame) -> DataFrame:
    """Add `was_healthy` and the count of consecutive slow checks before and after each check."""
    row_index = col("place")
    checks = with_preceding_aggregates(
        checks,
        INSTANCE_KEY,
        LOG_ORDER,
        first=(F.min, row_index),
        last_quick=(F.max, when(~col("is_slow"), row_index)),
        last_failed=(F.max, when(~col("is_healthy"), row_index)),
    )
    streak_before = row_index - coalesce(col("last_quick") + 1, "first", row_index)
    return checks.withColumns(
        {
            "was_healthy": ~col("last_failed").eqNullSafe(row_index - 1),
            "streak_before": streak_before,
            "slow_streak": when(col("is_slow"), streak_before + 1).otherwise(0),
        }
    )


def statuses(checks: DataFrame, slow_checks: int = SLOW_CHECKS) -> DataFrame:
    """Return health, slow-check streak and load after each check from `classify_health_checks`."""
    load_status = when(col("slow_streak") >= slow_checks, "critical").otherwise(
        "normal"
    )
    return _with_previous_state(checks).select(
        "seq",
        *INSTANCE_KEY,
        "ts",
        when(col("is_healthy"), "healthy").otherwise("unreachable").alias("health"),
        "slow_streak",
        load_status.alias("load_status"),
    )


def build_service_documents(
    registry: DataFrame, events: DataFrame, now: datetime
) -> DataFrame:
    """Nest live instances by service, with status based on checks in their current lifetime."""
    checks = events.filter((col("kind") == "check") & (col("ts") <= lit(now)))
    checks = checks.select(*INSTANCE_KEY, *LOG_ORDER, "status", "latency_ms").distinct()
    sorted_checks = sort_array(
        collect_list(struct("rank", "ts", "status", "latency_ms"))
    )
    recent_checks = (
        top_per_key(
            checks, INSTANCE_KEY, [desc(name) for name in LOG_ORDER], SLOW_CHECKS
        )
        .groupBy(*INSTANCE_KEY)
        .agg(sorted_checks.alias("checks"))
    )
    lifetime_checks = F.filter(
        "checks", lambda check: check["ts"] >= col("registered_at")
    )
    latest_check = get(lifetime_checks, 0)
    slow_results = F.filter(
        lifetime_checks, lambda check: check["latency_ms"] > SLOW_MS
    )
    health_status = when(latest_check.isNull(), "unknown").when(
        latest_check["status"].between(200, 299), "healthy"
    )
    load_status = when(array_size(slow_results) == SLOW_CHECKS, "critical").otherwise(
        "normal"
    )
    instance = struct(
        *("host", "port", "version", "registered_at", "last_registered_at"),
        health_status.otherwise("unreachable").alias("health_status"),
        load_status.alias("load_status"),
        latest_check["ts"].alias("last_checked_at"),
        latest_check["latency_ms"].alias("last_latency_ms"),
    )
    instances = collect_list(struct("registered_at", instance.alias("instance")))
    return (
        registry.join(recent_checks, list(INSTANCE_KEY), "left")
        .groupBy("service")
        .agg(
            count("*").alias("instance_count"),
            sort_array(instances).instance.alias("instances"),
        )
        .orderBy("service")
    )


def build_change_alerts(checks: DataFrame, slow_checks: int = SLOW_CHECKS) -> DataFrame:
    """Build an alert for each health or load transition. Instances start healthy with normal load.

    The alerts for a check depend on at most `slow_checks` preceding checks.
    """

    def build_transition_alert(
        previous: Column, current: Column, on_enter: str, on_exit: str
    ) -> Column:
        return when(current & ~previous, on_enter).when(previous & ~current, on_exit)

    was_critical = col("streak_before") >= slow_checks
    alerts = array(
        build_transition_alert(
            col("was_healthy"), col("is_healthy"), HEALTHY_AGAIN, UNREACHABLE
        ),
        build_transition_alert(
            was_critical, col("slow_streak") >= slow_checks, LOAD_CRITICAL, LOAD_NORMAL
        ),
    )
    return _with_previous_state(checks).select(
        "seq",
        explode(array_compact(alerts)).alias("alert"),
        *INSTANCE_KEY,
        col("ts").alias("alert_at"),
    )


def build_expiry_alerts(
    events: DataFrame, now: datetime, ttl: timedelta = HEARTBEAT_TTL
) -> DataFrame:
    """Build an alert for each register event whose `ttl` elapsed without another heartbeat.

    In a time bucket of width `ttl`, only the last heartbeat can expire, and only the first
    heartbeat of the next bucket can prevent that.
    """
    buckets = (
        heartbeats(events)
        .groupBy(*INSTANCE_KEY, time_bucket("ts", ttl).alias("slice"))
        .agg(
            F.min("ts").alias("first_at"),
            F.max(struct(*LOG_ORDER, "kind")).alias("last"),
        )
    )
    next_heartbeat_at = lead("first_at").over(
        Window.partitionBy(*INSTANCE_KEY).orderBy("slice")
    )
    expires_at = shift_timestamp("last.ts", ttl)
    return (
        buckets.withColumn("next_at", next_heartbeat_at)
        .filter(
            (col("last.kind") == "register") & (expires_at < least("next_at", lit(now)))
        )
        .select(
            "last.seq",
            lit(EXPIRED_MESSAGE).alias("alert"),
            *INSTANCE_KEY,
            expires_at.alias("alert_at"),
        )
    )
