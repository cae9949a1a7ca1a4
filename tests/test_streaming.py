"""Test that streaming results match batch results regardless of batching, order or restarts."""

import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from lootlake.index import all_queries, get_equivalent_sql
from lootlake.plans.warehouse.loader import rejects_table
from lootlake.plans.warehouse.tables import FACT_TRADE
from lootlake.storage import Store
from lootlake.streaming import events, queries
from lootlake.streaming.runner import StreamTrigger
from tests.messy import land_messy_tables
from tests.support import (
    LandingBuilder,
    assert_matches_sql,
    at,
    remove_last_batch_commit,
    collect_sorted_tuples,
)

# Maps each stream to its landing table and the timestamp column that defines in-order arrival.
STREAMS = {
    "stream_warehouse_upsert": ("player_actions", "extracted_at"),
    "stream_trade_totals": ("service_rows", "extracted_at"),
    "stream_ingest_logs": ("log_lines", "ts"),
    "stream_dedup_events": ("topic_messages", "published_at"),
    "stream_route_events": ("topic_messages", "published_at"),
    "stream_counter_rate": ("metric_samples", "ts"),
    "stream_health_alerts": ("registry_events", "ts"),
}


def make_message(message_id: str) -> dict:
    return {
        "message_id": message_id,
        "topic": "T",
        "publisher": "p",
        "published_at": at(0),
        "payload": "{}",
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("in_order", [False, True], ids=["shuffled", "in_order"])
@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_restarts_and_replay(spark, tmp_path, name, in_order):
    base_dir = tmp_path / f"{name}-{in_order}"
    landing = LandingBuilder(spark, base_dir / "landing")
    store = Store(spark, str(base_dir / "store"))
    query, (table, time_column) = all_queries()[name], STREAMS[name]
    rows = land_messy_tables(landing, seed=3, hold_back=table)
    if in_order:
        rows.sort(key=lambda row: row[time_column])

    def run_and_verify() -> int:
        result_df = query(
            spark, landing.folder, store.path, StreamTrigger(files_per_batch=1)
        )
        return assert_matches_sql(result_df, get_equivalent_sql(query), landing.folder)

    chunk_size = len(rows) // 10
    landing.add(table, *rows[:chunk_size])
    run_and_verify()
    landing.add(table, *rows[chunk_size : 2 * chunk_size])
    landing.add(table, *rows[2 * chunk_size : 9 * chunk_size])
    run_and_verify()
    landing.add(table, *rows[9 * chunk_size :], *rows[:5])
    run_and_verify()
    remove_last_batch_commit(store)
    assert run_and_verify() > 0


def test_failure_before_commit_causes_no_data_loss_or_duplicates(
    spark, landing, store, monkeypatch
):
    def fail_commit(*_):
        raise OSError("the disk is gone")

    landing.add("topic_messages", make_message("a"))
    queries.stream_route_events(spark, landing.folder, store.path)
    landing.add("topic_messages", make_message("a"), make_message("b"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", fail_commit)
        queries.stream_route_events(spark, landing.folder, store.path)
    routed_df = queries.stream_route_events(spark, landing.folder, store.path)
    assert collect_sorted_tuples(routed_df, "message_id") == [("a",), ("b",)]


def test_missing_source_path_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.stream_ingest_logs(spark, str(tmp_path))


def test_each_subscriber_has_one_queue_partition(spark, landing, store):
    registration = {
        "ts": at(3600),
        "host": "h",
        "port": 1,
        "kind": "register",
        "topics": '["T", "T"]',
    }
    landing.add(
        "registry_events",
        *({"seq": n, "service": f"s{n}", **registration} for n in (1, 2)),
    )
    landing.add(
        "topic_messages", make_message("a"), make_message("b") | {"payload": "[]"}
    )
    queries.stream_route_events(spark, landing.folder, store.path)
    queue_dirs = Path(store.path.removeprefix("file:"), events.QUEUES.name).glob(
        "queue=*"
    )
    assert sorted(path.name for path in queue_dirs) == ["queue=s1", "queue=s2"]
    assert collect_sorted_tuples(store.read(events.UNROUTED), "payload", "outcome") == [
        ("[]", "invalid_payload")
    ]


def test_item_updates_can_reject_and_restore_a_trade(spark, landing, store):
    def ingest_row(table: str, **row) -> tuple[list, int]:
        landing.add(table, row)
        totals_df = queries.stream_trade_totals(spark, landing.folder, store.path)
        return (
            collect_sorted_tuples(totals_df, "items_offered"),
            store.read(rejects_table(FACT_TRADE.table)).count(),
        )

    def ingest_item(
        key: str, trade_id: str, quantity: int, second: int
    ) -> tuple[list, int]:
        fields = {
            "trade_id": trade_id,
            "side": 0,
            "quantity": quantity,
            "extracted_at": at(second),
        }
        return ingest_row("trade_items", row_key=key, **fields)

    assert ingest_item("i1", "t", 5, second=0) == ([], 0)
    trade_fields = {"from_player_id": "a", "to_player_id": "b", "created_on_utc": at(0)}
    assert ingest_row("trades", row_key="t", extracted_at=at(0), **trade_fields) == (
        [(5,)],
        0,
    )
    assert ingest_item("i2", "t", 2**31 - 1, second=1) == ([], 1)
    assert ingest_item("i2", "another", 2**31 - 1, second=2) == ([(5,)], 0)


def test_alerts_look_back_across_idle_hours_and_are_corrected_by_late_events(
    spark, landing, store
):
    def ingest_events(*new_events: tuple) -> list:
        instance = {
            "service": "s",
            "host": "h",
            "port": 1,
            "status": 200,
            "latency_ms": 2000,
        }
        rows = (
            {"seq": second, "ts": at(second), "kind": kind, **instance}
            for second, kind in new_events
        )
        landing.add("registry_events", *rows)
        return collect_sorted_tuples(
            queries.stream_health_alerts(spark, landing.folder, store.path),
            "seq",
            "alert",
        )

    assert ingest_events((0, "check"), (7300, "check"), (10790, "register")) == []
    critical_alert = (40000, "service load critical")
    assert ingest_events((40000, "check")) == [
        (10790, "Instance expired and removed"),
        critical_alert,
    ]
    assert ingest_events((10880, "deregister")) == [critical_alert]


def test_stream_with_processing_time_trigger_runs_until_stopped(spark, landing, store):
    queries.stream_dedup_events(spark, landing.folder, store.path)
    query_args = (
        spark,
        landing.folder,
        store.path,
        StreamTrigger(every=timedelta(milliseconds=100)),
    )
    query_thread = threading.Thread(target=queries.stream_dedup_events, args=query_args)
    query_thread.start()
    deadline = time.monotonic() + 60
    while not spark.streams.active and time.monotonic() < deadline:
        time.sleep(0.1)
    (stream,) = spark.streams.active
    try:
        for expected_count, message_id in enumerate("ab", start=1):
            landing.add("topic_messages", make_message(message_id))
            while store.read(events.MESSAGES).count() < expected_count:
                assert time.monotonic() < deadline
                stream.processAllAvailable()
    finally:
        stream.stop()
        query_thread.join()
