"""Streaming jobs over a directory of landing tables.

Each job ingests new files into the store at `store_dir`, or into a new store in scratch space, and
resumes from its checkpoint in that store. By default it processes all available data and returns
the resulting table; with `StreamTrigger(every=...)` it runs until stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from lootlake.functions.times import utc, utc_now
from lootlake.operators.joins import union_all
from lootlake.plans.defaults import TELEMETRY_NOW
from lootlake.plans.economy.settlement import open_entries, open_entries_and_holds
from lootlake.plans.logs.store import LOG_STORE, LogSearch
from lootlake.plans.registry.instances import (
    get_live_instances,
    get_subscribers_by_topic,
)
from lootlake.plans.warehouse.tables import (
    AUDIT_COLUMNS,
    FACT_PLAYER_ACTION,
    FACT_TRADE,
)
from lootlake.session import materialize
from lootlake.sources.landing import Landing
from lootlake.storage import Store, Table, Transaction
from lootlake.streaming import alerts, events, ledger, rates, warehouse
from lootlake.streaming.runner import (
    AVAILABLE_NOW,
    StreamTrigger,
    batch_transaction,
    run_stream,
)

SAVED_SEARCHES = {
    "resource_calls": LogSearch(
        {"service": "message-broker"},
        {"targetService": "resource-service"},
        start=utc("2026-03-27T12:00"),
        end=utc("2026-03-29T12:00"),
    ),
    "loader_warnings": LogSearch({"service": "etl-service", "level": "warning"}),
    "error_text": LogSearch(text="ERROR"),
}


def _open_landing_and_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *output_tables: Table
) -> tuple[Landing, Store]:
    store = Store(spark, store_dir)
    with store.transaction() as transaction:
        transaction.create(*output_tables)
    return Landing(spark, data_dir), store


def stream_warehouse_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert extracts into the action fact table, handling duplicate and out-of-order records."""
    landing, store = _open_landing_and_store(
        spark, data_dir, store_dir, FACT_PLAYER_ACTION.table
    )
    run_stream(
        landing, "player_actions", store, "action_fact", warehouse.upsert_actions, pace
    )
    return store.read(FACT_PLAYER_ACTION.table).drop(*AUDIT_COLUMNS)


def stream_trade_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Update the trade fact table as trades and their items arrive independently."""
    landing, store = _open_landing_and_store(
        spark, data_dir, store_dir, FACT_TRADE.table
    )
    run_stream(
        landing,
        "service_rows",
        store,
        "trade_fact",
        warehouse.update_trade_totals,
        pace,
    )
    return store.read(FACT_TRADE.table).drop(*AUDIT_COLUMNS)


def stream_ingest_logs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest container logs into a table labelled by day, container, level and event."""
    landing, store = _open_landing_and_store(spark, data_dir, store_dir, LOG_STORE)
    run_stream(landing, "log_lines", store, "logs", events.store_log_lines, pace)
    return store.read(LOG_STORE)


def search_log_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    labels: Sequence[str] = (),
    members: Sequence[str] = (),
    text: str = "",
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Ingest new logs, then search the log store and return matches, newest first.

    `labels` and `members` (JSON fields) are 'name=value' filters. With no filters, run the saved searches.
    """
    store = Store(spark, store_dir)
    stream_ingest_logs(spark, data_dir, store.path)
    filters = (
        dict(pair.split("=", 1) for pair in pairs) for pairs in (labels, members)
    )
    requested_search = LogSearch(*filters, text, start, end)
    searches = (
        SAVED_SEARCHES
        if requested_search == LogSearch()
        else {"asked": requested_search}
    )
    output_cols = ("seq", "ts", "service", "container", "line")
    result_dfs = (
        search.lines(store).select(lit(name), *output_cols)
        for name, search in searches.items()
    )
    combined_df = union_all(df.toDF("search", *output_cols) for df in result_dfs)
    return combined_df.orderBy("search", desc("ts"), desc("seq"))


def stream_dedup_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate an at-least-once message stream into a table with one row per message."""
    landing, store = _open_landing_and_store(
        spark, data_dir, store_dir, events.MESSAGES
    )
    run_stream(
        landing, "topic_messages", store, "messages", events.store_messages, pace
    )
    return store.read(events.MESSAGES).drop("day")


def stream_route_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
    now: datetime | None = None,
) -> DataFrame:
    """Route each message to its subscribers' queues and store unroutable messages separately.

    Subscriptions are resolved as of `now`, which defaults to each batch's wall-clock time for a
    processing-time trigger and to `TELEMETRY_NOW` for an available-now trigger.
    """
    landing, store = _open_landing_and_store(
        spark, data_dir, store_dir, events.QUEUES, events.UNROUTED
    )

    def route_batch(transaction: Transaction, batch: DataFrame) -> None:
        as_of = now or (TELEMETRY_NOW if pace.every is None else utc_now())
        live_instances_df = get_live_instances(landing.rows("registry_events"), as_of)
        events.route_messages(
            transaction, batch, materialize(get_subscribers_by_topic(live_instances_df))
        )

    run_stream(landing, "topic_messages", store, "routing", route_batch, pace)
    routed_df = store.read(events.QUEUES).filter(col("outcome") == events.ROUTED)
    outcomes_df = routed_df.drop("queue").union(store.read(events.UNROUTED))
    return outcomes_df.select("message_id", "subscriber", "event_name", "outcome")


def stream_counter_rate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Compute per-second counter rates over a sliding window, grouped by metric and job."""
    landing, store = _open_landing_and_store(
        spark, data_dir, store_dir, rates.COUNTER_RATES
    )
    run_stream(
        landing, "metric_samples", store, "rates", rates.update_counter_rates, pace
    )
    return store.read(rates.COUNTER_RATES).drop("chunk", "day")


def stream_settle_ledger(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Settle ledger requests as they arrive and return the balances they reference.

    New inventories are ingested with each batch, and once more after the backlog is drained.
    """
    landing, store = _open_landing_and_store(spark, data_dir, store_dir, *ledger.TABLES)
    _run_settlement(landing, store, "settlement", open_entries, pace)
    return ledger.balances(store.snapshot())


def stream_settle_ledger_with_holds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Settle ledger requests, including prepares, commits and aborts, and return each outcome.

    A store written by `stream_settle_ledger` can be reused; its holds are treated as late requests.
    """
    landing, store = _open_landing_and_store(spark, data_dir, store_dir, *ledger.TABLES)
    _run_settlement(
        landing, store, "settlement_with_holds", open_entries_and_holds, pace
    )
    journal_df = store.read(ledger.JOURNAL)
    return journal_df.select("seq", "player_id", "outcome", "total_after", "held_after")


def _run_settlement(
    landing: Landing,
    store: Store,
    checkpoint_name: str,
    build_entries: Callable[[DataFrame], DataFrame],
    pace: StreamTrigger,
) -> None:
    def settle_batch(transaction: Transaction, batch: DataFrame) -> None:
        ledger.refresh_opening_balances(transaction, landing)
        ledger.settle_requests(transaction, build_entries(batch))

    run_stream(landing, "ledger_commands", store, checkpoint_name, settle_batch, pace)
    with batch_transaction(store) as transaction:
        ledger.refresh_opening_balances(transaction, landing)


def stream_health_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert whenever an instance's health or load changes or its heartbeats stop."""
    landing, store = _open_landing_and_store(spark, data_dir, store_dir, alerts.ALERTS)
    run_stream(landing, "registry_events", store, "alerts", alerts.update_alerts, pace)
    return store.read(alerts.ALERTS).drop("hour")
