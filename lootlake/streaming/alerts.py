"""Raise health, load and expiry alerts from the stream of registry events."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros

from lootlake.functions.times import EPOCH, from_micros, time_bucket
from lootlake.operators.ranking import top_per_key
from lootlake.plans.registry.health import (
    SLOW_CHECKS,
    build_change_alerts,
    classify_health_checks,
    build_expiry_alerts,
)
from lootlake.plans.registry.instances import HEARTBEAT_TTL, INSTANCE_KEY, LOG_ORDER
from lootlake.session import cached
from lootlake.sources.schemas import LANDING_TABLES
from lootlake.storage import Table, Transaction

_HOUR = timedelta(hours=1)
_INSTANCE_COLUMNS = "service string, host string, port int"

EVENTS = Table(
    "registry_events",
    f"{LANDING_TABLES['registry_events']}, hour bigint",
    key=["seq", "hour"],
    partition="hour",
    cluster=False,
)
CLOSING_CHECKS = Table(
    "closing_checks",
    f"seq bigint, {_INSTANCE_COLUMNS}, ts timestamp, is_healthy boolean, is_slow boolean, hour bigint",
    key=["seq", "hour"],
    partition="hour",
)
ALERTS = Table(
    "health_alerts",
    f"seq bigint, alert string, {_INSTANCE_COLUMNS}, alert_at timestamp, hour bigint",
    key=["seq", "alert", "hour"],
    partition="hour",
)


def _with_hour(df: DataFrame, timestamp_col: str = "ts") -> DataFrame:
    return df.withColumn("hour", time_bucket(timestamp_col, _HOUR))


def _get_latest_checks(checks_df: DataFrame, *keys: str) -> DataFrame:
    newest_first = [desc(name) for name in LOG_ORDER]
    return top_per_key(checks_df, keys, newest_first, SLOW_CHECKS).drop("rank")


def update_alerts(transaction: Transaction, batch: DataFrame) -> None:
    """Append the alerts triggered by a batch and retract any that it invalidates.

    The latest event time is used as the current time. Alerts are recomputed from the earliest hour
    affected by the batch or by the advance in event time. Only each instance's latest health
    checks are carried over from earlier hours.
    """
    transaction.create(EVENTS, CLOSING_CHECKS, ALERTS)
    hour = col("hour")
    latest_stored_hour = max(map(int, transaction.partitions(EVENTS)), default=math.inf)
    new_events_df = transaction.insert_absent(EVENTS, _with_hour(batch))
    first_new_hour = new_events_df.agg(F.min(hour)).first()[0]
    if first_new_hour is None:
        return
    start_hour = min(first_new_hour, latest_stored_hour)
    start_time = EPOCH + start_hour * _HOUR

    events_df = transaction.read(EVENTS).filter(
        (hour >= start_hour - 1) & (col("ts") >= lit(start_time - HEARTBEAT_TTL))
    )
    max_event_time = from_micros(events_df.agg(F.max(unix_micros("ts"))).first()[0])
    checks_df = _with_hour(classify_health_checks(events_df.filter(hour >= start_hour)))
    prior_checks_df = _get_latest_checks(
        transaction.read(CLOSING_CHECKS).filter(hour < start_hour), *INSTANCE_KEY
    )
    # Late data may displace one of an hour's latest checks; leaving the old row is harmless.
    transaction.insert_absent(
        CLOSING_CHECKS, _get_latest_checks(checks_df, *INSTANCE_KEY, "hour")
    )

    alerts_df = build_change_alerts(prior_checks_df.unionByName(checks_df)).union(
        build_expiry_alerts(events_df, max_event_time)
    )
    with cached(
        _with_hour(alerts_df, "alert_at").filter(hour >= start_hour)
    ) as alerts_df:
        existing_df = transaction.read(ALERTS).filter(hour >= start_hour)
        transaction.delete(
            ALERTS, existing_df.join(alerts_df, list(ALERTS.key), "left_anti")
        )
        transaction.append(
            ALERTS, alerts_df.join(existing_df, list(ALERTS.key), "left_anti")
        )
