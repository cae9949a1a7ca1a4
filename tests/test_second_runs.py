"""Tests that incremental runs on an existing store match a full run and skip unaffected data."""

import json
import os
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from lootlake.files import Folder
from lootlake.functions.times import utc_now
from lootlake.index import all_queries
from lootlake.plans.logs import dead_letters
from lootlake.plans.metrics.samples import SAMPLES
from lootlake.plans.warehouse import tables
from lootlake.plans.warehouse.loader import load_table, rejects_table
from lootlake.plans.warehouse.refresh import refresh_warehouse
from lootlake.storage import MissingTableError, Table, hash_of, hashed_table, minute_of
from lootlake.streaming.runner import StreamTrigger
from tests.rows import make_command, make_inventory, make_log_lines, make_message, row
from tests.support import at, player, collect_sorted_tuples

QUERIES = all_queries()


@pytest.fixture
def run(spark, landing, store):
    return lambda name, **options: QUERIES[name](
        spark, landing.folder, store_dir=store.path, **options
    )


def count_scanned_rows(df) -> int:
    """Execute a simple filtered scan and return the number of rows the Parquet reader outputs."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


COLUMNS = "id long, day int, ts timestamp, note string"
LAYOUTS = [
    hashed_table("by_hash", COLUMNS, ["id"]),
    Table("by_day", COLUMNS, ["id"], "day", locator=hash_of("id")),
    Table("by_minute", COLUMNS, ["id", "day", "ts"], "day", locator=minute_of("ts")),
]


@pytest.mark.side_by_side
@pytest.mark.parametrize("table", LAYOUTS, ids=lambda table: table.name)
def test_single_row_upsert_scans_and_rewrites_small_fraction_of_table(
    spark, store, table
):
    def make_df(count, note):
        columns = {
            "day": col("id") % 20,
            "ts": timestamp_seconds("id"),
            "note": lit(note),
        }
        return spark.range(count).withColumns(columns)

    with store.transaction() as transaction:
        transaction.upsert(table, make_df(20_000, "old"))
    original_files = set(store.read(table).inputFiles())
    assert (
        0
        < count_scanned_rows(store.snapshot().read_near(table, make_df(1, "")))
        <= 3000
    )
    with store.transaction() as transaction:
        transaction.upsert(table, make_df(1, "new"))
    assert collect_sorted_tuples(store.read(table).groupBy("note").count()) == [
        ("new", 1),
        ("old", 19_999),
    ]
    assert (
        spark.read.parquet(
            *set(store.read(table).inputFiles()) - original_files
        ).count()
        < 1500
    )


def test_latest_manifest_is_found_without_full_listing(store, monkeypatch):
    root = Path(store.path.removeprefix("file:"), "_manifests", "000")
    for folder in ("000", "001", "002"):
        (root / folder).mkdir(parents=True)
    for version in (999, 1999):
        manifest_json = json.dumps({"number": version, "tables": {}})
        (root / f"{version // 1000:03d}" / "999.json").write_text(manifest_json)
    listed_patterns = []
    original_matches = Folder._matches
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda *args: listed_patterns.append(args[1]) or original_matches(*args),
    )
    with store.transaction() as transaction:
        transaction.create(LAYOUTS[0])
    assert (root / "002" / "000.json").exists() and LAYOUTS[0] in store.snapshot()
    assert not any(
        pattern.startswith("_manifests/000/000") for pattern in listed_patterns
    )


def test_incremental_refresh_loads_late_files_and_skips_ingested_files(store, landing):
    def refresh():
        result = refresh_warehouse(
            store, landing, [tables.DIM_PLAYER], incremental=True
        )
        return (
            result.status,
            result.rows_loaded,
            store.snapshot().folders(tables.DIM_PLAYER.table),
        )

    ingested_file = landing.add("players", player("a", xp=5))
    refresh()
    # Corrupt the ingested file so that rereading it fails, but preserve its size and timestamps.
    file_times = ingested_file.stat().st_atime_ns, ingested_file.stat().st_mtime_ns
    ingested_file.write_bytes(bytes(ingested_file.stat().st_size))
    os.utime(ingested_file, ns=file_times)
    late_file = landing.add(
        "players", player("b"), player("a", xp=None, extracted_at=at(-1))
    )
    late_file = late_file.rename(late_file.with_name("odd [name] {1} 50%.parquet"))
    os.utime(late_file, (late_file.stat().st_mtime - 7 * 86_400,) * 2)
    status, rows_loaded, folders = refresh()
    assert (status, rows_loaded) == ("ok", {"dim_player": 1})
    assert collect_sorted_tuples(
        store.read(tables.DIM_PLAYER.table), "player_id", "xp"
    ) == [("a", 5), ("b", 0)]
    assert refresh() == ("ok", {"dim_player": 0}, folders)


def test_cdc_handles_late_changes_corrections_and_new_players(run, landing):
    def apply_change(key, changed_second, nickname, extracted_second=0):
        fields = {
            "op": "update",
            "player_id": "a",
            "changed_at": at(changed_second),
            "nickname": nickname,
        }
        landing.add("player_changes", row(key, extracted_second, **fields))
        return collect_sorted_tuples(
            run("apply_player_changes"), "player_id", "nickname"
        )

    landing.add("players", player("a"))
    assert apply_change("1", 9, "newer") == [("a", "newer")]
    landing.add("players", player("b"))
    assert apply_change("2", 5, "older") == [("a", "newer"), ("b", "b")]
    landing.add(
        "player_changes", row("3", op="delete", player_id="b", changed_at=at(0))
    )
    assert apply_change("1", 1, "corrected to the oldest", extracted_second=1) == [
        ("a", "older")
    ]


def test_newer_inventory_snapshot_recomputes_player_balance(run, landing):
    landing.add("inventories", make_inventory("p", -9, timber=1))
    spend = make_command(2, 1, "spend", "s", [("timber", 10)])
    landing.add("ledger_commands", make_command(1, 0, "gather", "g"), spend)
    assert collect_sorted_tuples(run("stream_settle_ledger")) == [("p", "timber", 2)]
    landing.add(
        "inventories",
        make_inventory("p", -5, timber=50),
        make_inventory("p", -20, timber=7),
    )
    assert collect_sorted_tuples(run("stream_settle_ledger")) == [("p", "timber", 41)]
    landing.add("ledger_commands", make_command(3, 30 * 86_400, "gather", "g"))
    assert collect_sorted_tuples(run("stream_settle_ledger")) == [("p", "timber", 41)]


def test_distinct_invalid_snapshots_on_same_day_are_each_rejected(store, landing):
    load = tables.FACT_RESOURCE_BALANCE
    landing.add(
        "inventories",
        *(make_inventory("p", second, timber="many") for second in (0, 1, 1)),
    )
    assert load_table(store, load, landing) == (0, 2)
    assert store.read(rejects_table(load.table)).count() == 2


def test_correction_clears_reject_and_invalid_update_keeps_last_valid_version(
    run, store, landing
):
    craft = {"player_id": "p", "recipe_id": "r", "created_at": at(0)}
    for second, valid_key in enumerate(["spoiled", "mended"]):
        versions = (
            row(key, second, status="completed" if key == valid_key else None, **craft)
            for key in ("spoiled", "mended")
        )
        landing.add("craft_attempts", *versions)
        facts_df = run("load_fact_craft")
    assert collect_sorted_tuples(facts_df, "craft_id") == [("mended",), ("spoiled",)]
    rejects_df = store.read(rejects_table(tables.FACT_CRAFT.table))
    assert collect_sorted_tuples(rejects_df, "row_key") == [('{"craft_id":"spoiled"}',)]


def test_report_fails_when_table_was_never_loaded(run, store, landing):
    landing.add("zombie_instances", row("z", doc="{}"))
    loads = [
        tables.FACT_GAME_SESSION,
        tables.FACT_PLAYER_ACTION,
        tables.FACT_ZOMBIE_INSTANCE,
    ]
    refresh_warehouse(store, landing, loads)
    with pytest.raises(
        MissingTableError, match="fact_zombie_instance has never loaded"
    ):
        run("zone_activity_daily")


def test_long_running_router_evaluates_registry_at_wall_clock_time(
    run, landing, monkeypatch
):
    monkeypatch.setattr(StreamTrigger, "trigger", lambda _: {"availableNow": True})
    registration = {
        "seq": 1,
        "service": "s",
        "host": "h",
        "port": 1,
        "kind": "register",
    }
    landing.add("registry_events", {**registration, "ts": utc_now(), "topics": '["T"]'})
    landing.add("topic_messages", make_message("m", 0, "T"))
    routed_df = run(
        "stream_route_events", pace=StreamTrigger(every=timedelta(seconds=1))
    )
    assert collect_sorted_tuples(routed_df, "subscriber", "outcome") == [
        ("s", "routed")
    ]


def test_panels_show_ingested_scrapes_and_retention_rewrites_only_affected_partitions(
    run, landing, store
):
    target = {"instance": "i", "job": "j"}
    series = {**target, "metric": "m", "label_pairs": "[]", "value": 1.0}
    landing.add(
        "metric_samples", *({**series, "ts": at(second)} for second in (-9, -9, 0, 9))
    )
    landing.add("metric_scrapes", {**target, "scraped_at": at(3600), "body": ""})
    assert collect_sorted_tuples(run("monitor_services"), "job", "band") == [
        ("j", "orange")
    ]
    assert ("up", "j", 1.0) in collect_sorted_tuples(
        run("status_tiles"), "metric", "job", "value"
    )

    def apply_retention(second):
        run("metric_retention", now=at(second), retention=timedelta(hours=2))
        return store.snapshot().folders(SAMPLES)

    _, boundary_folder, latest_folder = folders = apply_retention(3600)
    assert apply_retention(3600) == folders
    rewritten_folder, unchanged_folder = apply_retention(7200)
    assert (rewritten_folder != boundary_folder, unchanged_folder) == (
        True,
        latest_folder,
    )
    assert collect_sorted_tuples(store.read(SAMPLES), "ts") == [(at(9),), (at(3600),)]


def test_log_search_prunes_date_partitions(spark, run, landing, store, capsys):
    fields = {"by": "game-service", "level": "ERROR", "user-id": "u"}
    landing.add(
        "log_lines",
        *make_log_lines((0, fields), (9, fields), (-86_400, fields))["log_lines"],
    )
    matches_df = run("search_log_store", members=["user-id=u"], start=at(0), end=at(9))
    assert collect_sorted_tuples(matches_df, "seq") == [(0,)]
    matches_df.explain("formatted")
    assert re.search("PartitionFilters: .* >= 2026-03-30", capsys.readouterr().out)
    warnings_df = QUERIES["warning_log_lines"](spark, "not-read", store_dir=store.path)
    assert collect_sorted_tuples(warnings_df, "seq", "container") == [
        (0, "c"),
        (1, "c"),
        (2, "c"),
    ]


def test_dead_letters_are_listed_requeued_and_removed_after_delivery(
    run, landing, store
):
    def make_delivery(message_id, attempt, status):
        fields = {
            "messageId": message_id,
            "subscriber": "s",
            "attempt": attempt,
            "status": status,
        }
        return attempt, {"event": "delivery", "topic": "Logged", **fields}

    lines = make_log_lines(
        make_delivery("m", 3, 503),
        make_delivery("unknown", 1, 404),
        make_delivery("m", 4, 200),
    )
    *initial_lines, late_line, _ = lines["log_lines"]
    landing.add("log_lines", *initial_lines)
    landing.add("topic_messages", make_message("m", 0, "T"))
    dead_letters_df = run("dead_letters_by_topic", topic="T")
    assert collect_sorted_tuples(dead_letters_df) == [
        ("m", "s", "T", "exhausted", 3, 503, at(3), "x", at(0), "{}", True)
    ]
    dead_letters.requeue_dead_letters(store, subscriber="s")
    assert collect_sorted_tuples(
        store.read(dead_letters.QUEUES), "message_id", "queue"
    ) == [("m", "s")]
    landing.add("log_lines", late_line)
    assert collect_sorted_tuples(
        run("dead_letters_by_topic"), "topic", "redeliverable"
    ) == [("Logged", False)]
