"""Point-in-time snapshots of registered instances and their topic subscriptions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    size,
    sort_array,
    struct,
)

from lootlake.functions.game import is_valid_topic
from lootlake.functions.json_text import parse_json_strict
from lootlake.functions.times import shift_timestamp, time_bucket
from lootlake.operators.versions import latest_per_key

INSTANCE_KEY = ("service", "host", "port")
LOG_ORDER = ("ts", "seq")

# An instance re-registers every 30 seconds and expires after three missed heartbeats.
HEARTBEAT_TTL = timedelta(seconds=90)


def is_register() -> Column:
    return col("kind") == "register"


def heartbeats(events: DataFrame) -> DataFrame:
    """Return the register and deregister events."""
    return events.filter(col("kind").isin("register", "deregister"))


def get_live_instances(
    events: DataFrame, now: datetime, ttl: timedelta = HEARTBEAT_TTL
) -> DataFrame:
    """Return each live instance's latest registration. Only a `ttl` lookback window is read."""
    recent_heartbeats = heartbeats(events).filter(
        col("ts").between(lit(now - ttl), lit(now))
    )
    topics = coalesce(parse_json_strict("topics", "array<string>"), array())
    return (
        latest_per_key(recent_heartbeats, INSTANCE_KEY, LOG_ORDER)
        .filter(is_register())
        .select(
            *INSTANCE_KEY,
            col("ts").alias("last_registered_at"),
            "version",
            topics.alias("topics"),
        )
    )


def _get_latest_lifetimes(
    events: DataFrame, now: datetime, ttl: timedelta
) -> DataFrame:
    """Return the start time and heartbeat count of each instance's latest continuous registration.

    A gap longer than `ttl` cannot occur within a time bucket of that width, so register events
    after the last deregister are pre-aggregated by bucket and only the aggregates are sessionized.
    """
    heartbeat_events = (
        heartbeats(events)
        .filter(col("ts") <= lit(now))
        .select(*INSTANCE_KEY, "kind", "ts", struct(*LOG_ORDER).alias("position"))
    )
    last_deregistrations = (
        heartbeat_events.filter(~is_register())
        .groupBy(*INSTANCE_KEY)
        .agg(F.max("position").alias("exit"))
    )
    buckets = (
        heartbeat_events.filter(is_register())
        .distinct()
        .join(last_deregistrations, list(INSTANCE_KEY), "left")
        .filter(col("exit").isNull() | (col("position") > col("exit")))
        .groupBy(*INSTANCE_KEY, time_bucket("ts", ttl).alias("slice"))
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            count("*").alias("heartbeats"),
        )
    )
    window = Window.partitionBy(*INSTANCE_KEY).orderBy("slice")
    lifetimes = (
        buckets.withColumn(
            "starts", col("first") > shift_timestamp(lag("last").over(window), ttl)
        )
        .withColumn("lifetime", count_if("starts").over(window))
        .groupBy(*INSTANCE_KEY, "lifetime")
        .agg(
            F.min("first").alias("registered_at"),
            F.sum("heartbeats").alias("heartbeats"),
        )
    )
    return latest_per_key(lifetimes, INSTANCE_KEY, ["lifetime"]).drop("lifetime")


def get_registry_snapshot(
    events: DataFrame, now: datetime, ttl: timedelta = HEARTBEAT_TTL
) -> DataFrame:
    """Return live instances with current lifetimes, ordered by service and registration time."""
    live_instances = get_live_instances(events, now, ttl)
    instance_counts = live_instances.groupBy("service").agg(
        count("*").alias("instance_count")
    )
    return (
        live_instances.join(instance_counts, "service")
        .join(_get_latest_lifetimes(events, now, ttl), list(INSTANCE_KEY))
        .select(
            *INSTANCE_KEY,
            "registered_at",
            "last_registered_at",
            "heartbeats",
            "version",
            "topics",
            "instance_count",
        )
        .orderBy("service", "registered_at", "host", "port")
    )


def explode_subscriptions(live_instances: DataFrame) -> DataFrame:
    """Explode the output of `get_live_instances` to one row per instance and valid `topic`."""
    subscriptions = live_instances.select(
        *INSTANCE_KEY, explode(array_distinct("topics")).alias("topic")
    )
    return subscriptions.filter(is_valid_topic("topic"))


def get_subscribers_by_topic(live_instances: DataFrame) -> DataFrame:
    """Return the subscribed services and the service and instance counts for each topic."""
    services = sort_array(collect_set("service"))
    return (
        explode_subscriptions(live_instances)
        .groupBy("topic")
        .agg(
            services.alias("services"),
            size(services).cast("bigint").alias("service_count"),
            count("*").alias("instance_count"),
        )
    )
