"""Log searches and audits over a directory of landing tables.

Given a `store_dir`, a search reads that log store instead, scanning only the date partitions it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from lootlake.functions.columns import matches_filters
from lootlake.functions.times import utc
from lootlake.plans.defaults import FINAL_WEEK, TELEMETRY_NOW
from lootlake.plans.logs import dead_letters, protocols, requests, search
from lootlake.plans.logs.store import LogSearch, to_landing_schema
from lootlake.session import materialize, new_scratch_path, temporary_scratch
from lootlake.sources.landing import Landing
from lootlake.storage import Store

DOWNLOAD_SINCE = utc("2026-03-25")


def _read_log_lines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    **time_range: datetime,
) -> DataFrame:
    if store_dir is None:
        return Landing(spark, data_dir).rows("log_lines")
    return to_landing_schema(LogSearch(**time_range).lines(Store(spark, store_dir)))


def service_log_lines(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "|".join(search.CORE_SERVICES),
    start: datetime = FINAL_WEEK,
    end: datetime = TELEMETRY_NOW,
    store_dir: str | None = None,
) -> DataFrame:
    """List the log lines in a time range from services matching a pattern, newest first."""
    lines = _read_log_lines(
        spark, data_dir, store_dir, start=start, end=end + timedelta.resolution
    )
    return search.filter_lines_by_service(lines, pattern, start, end)


def warning_log_lines(
    spark: SparkSession,
    data_dir: str,
    services: Sequence[str] = search.CORE_SERVICES,
    levels: Sequence[str] = search.WARNING_LEVELS,
    store_dir: str | None = None,
) -> DataFrame:
    """List the warnings and errors of the core services, newest first."""
    return search.filter_lines_by_level(
        _read_log_lines(spark, data_dir, store_dir), services, levels
    )


def log_download(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    since: datetime = DOWNLOAD_SINCE,
    tail: int = 200,
) -> DataFrame:
    """Export each container's last lines as a text file in a new directory, and return them."""
    lines = materialize(
        search.tail_container_logs(_read_log_lines(spark, data_dir), since, tail)
    )
    search.export_text(lines, export_dir or new_scratch_path(spark, "log-download"))
    return lines


def request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request across services by its correlation id."""
    return requests.build_request_traces(_read_log_lines(spark, data_dir))


def route_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile latency of each service and route."""
    return requests.estimate_route_latencies(_read_log_lines(spark, data_dir))


def failure_bursts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = requests.BREAKER_FAILURES,
    window: timedelta = requests.BREAKER_WINDOW,
) -> DataFrame:
    """Find the failed calls at which an instance met its circuit breaker's failure threshold."""
    return requests.detect_failure_bursts(
        _read_log_lines(spark, data_dir), threshold, window
    )


def transaction_audit(
    spark: SparkSession, data_dir: str, timeout: timedelta = protocols.VOTE_TIMEOUT
) -> DataFrame:
    """Derive each two-phase commit's decision, and flag acknowledgements that contradict it."""
    return protocols.audit_transactions(_read_log_lines(spark, data_dir), timeout)


def saga_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each saga's outcome, and check that it compensated in reverse order."""
    return protocols.audit_sagas(_read_log_lines(spark, data_dir)).drop(
        "saga", "started_at"
    )


def saga_documents(
    spark: SparkSession, data_dir: str, saga_id: str | None = None
) -> DataFrame:
    """Build a record of each saga's state, failure and steps, optionally filtered by saga id."""
    return protocols.build_saga_documents(_read_log_lines(spark, data_dir)).filter(
        matches_filters(saga_id=saga_id)
    )


def recent_sagas(
    spark: SparkSession,
    data_dir: str,
    saga: str | None = None,
    outcome: str | None = None,
    count: int = 50,
) -> DataFrame:
    """List the most recent sagas, optionally filtered by saga type or outcome."""
    return (
        protocols.audit_sagas(_read_log_lines(spark, data_dir))
        .filter(matches_filters(saga=saga, outcome=outcome))
        .select("saga_id", "saga", "started_at", "outcome", "failed_position")
        .orderBy(desc("started_at"), "saga_id")
        .limit(count)
    )


def delivery_outcomes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    max_attempts: int = protocols.MAX_DELIVERY_ATTEMPTS,
) -> DataFrame:
    """Classify each delivery of an event to a subscriber, and store the dead letters."""
    outcomes = materialize(
        protocols.get_delivery_outcomes(_read_log_lines(spark, data_dir), max_attempts)
    )
    with Store(spark, store_dir).transaction() as transaction:
        transaction.replace(protocols.DEAD_LETTERS, outcomes.filter("dead_letter"))
    return outcomes.drop("topic", "closing")


def dead_letters_by_topic(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Store all undeliverable events with their envelopes, and list them, optionally for one topic."""
    landing = Landing(spark, data_dir)
    store = Store(spark, store_dir)
    with temporary_scratch(spark):
        outcomes = materialize(
            protocols.get_delivery_outcomes(landing.rows("log_lines"))
        )
        dead_letters.update_dead_letters(
            store, outcomes, landing.rows("topic_messages")
        )
    return dead_letters.list_dead_letters(store, topic)
