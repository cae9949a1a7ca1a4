"""Registry and health queries over a directory of landing tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lootlake.plans.defaults import TELEMETRY_NOW
from lootlake.plans.logs.protocols import get_delivery_outcomes
from lootlake.plans.registry import health, instances
from lootlake.plans.registry.topics import summarize_topics
from lootlake.sources.landing import Landing


def _read_registry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).rows("registry_events")


def registry_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = TELEMETRY_NOW
) -> DataFrame:
    """Rebuild the registry of live service instances as of `now` from the heartbeat log."""
    return instances.get_registry_snapshot(_read_registry_events(spark, data_dir), now)


def service_documents(
    spark: SparkSession, data_dir: str, now: datetime = TELEMETRY_NOW
) -> DataFrame:
    """Build one record per service with its live instances and their health and load status."""
    events = _read_registry_events(spark, data_dir)
    return health.build_service_documents(
        instances.get_registry_snapshot(events, now), events, now
    )


def topic_subscribers(
    spark: SparkSession, data_dir: str, now: datetime = TELEMETRY_NOW
) -> DataFrame:
    """List the services with live instances subscribed to each topic."""
    return instances.get_subscribers_by_topic(
        instances.get_live_instances(_read_registry_events(spark, data_dir), now)
    )


def topic_overview(
    spark: SparkSession, data_dir: str, now: datetime = TELEMETRY_NOW
) -> DataFrame:
    """List the topics in use with their messages, subscribers, queue depth and dead letters."""
    landing = Landing(spark, data_dir)
    return summarize_topics(
        landing.rows("topic_messages"),
        topic_subscribers(spark, data_dir, now),
        get_delivery_outcomes(landing.rows("log_lines")),
    )


def instance_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's health and load status after each health check."""
    return health.statuses(
        health.classify_health_checks(_read_registry_events(spark, data_dir))
    )
