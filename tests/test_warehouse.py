import json
import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from lootlake.functions.times import utc
from lootlake.plans.warehouse import queries, sql, tables
from lootlake.plans.warehouse.dimensions import dim_date
from lootlake.plans.warehouse.loader import (
    RejectedRowsError,
    TableLoad,
    load_table,
    rejects_table,
)
from lootlake.plans.warehouse.refresh import refresh_warehouse
from lootlake.plans.warehouse.runs import ETL_RUNS, get_latest_runs, parse_runs_from_log
from lootlake.sources.landing import Landing
from lootlake.storage import Store
from tests.messy import MessyTableGenerator
from tests.support import (
    assert_matches_sql,
    at,
    player,
    collect_records,
    collect_sorted_tuples,
)


def make_trade(key: str, **overrides) -> dict:
    parties = {"from_player_id": "a", "to_player_id": "b"}
    return {
        "row_key": key,
        **parties,
        "created_on_utc": at(0),
        "extracted_at": at(0),
    } | overrides


def item(key: str, trade_id: str, quantity: int) -> dict:
    return {
        "row_key": key,
        "trade_id": trade_id,
        "side": 0,
        "quantity": quantity,
        "extracted_at": at(0),
    }


def test_dim_date_has_expected_range_and_attributes(spark):
    days = collect_sorted_tuples(dim_date(spark))
    assert len(days) == 2191
    assert days[0] == (20250101, date(2025, 1, 1), 2025, 1, 1, "Wednesday", False)
    assert [day[-1] for day in days[2:6]] == [False, True, True, False]


def test_landing_excludes_sensitive_columns(spark, data_root):
    players_df = Landing(spark, data_root / "sf0.001").rows("players")
    assert not {"email", "password_hash"} & set(players_df.columns)


def test_rejected_rows_are_quarantined_once_with_reasons(store, landing):
    landing.add(
        "trades",
        make_trade("fine"),
        make_trade("nobody", to_player_id=None),
        make_trade("huge"),
    )
    landing.add("trade_items", item("1", "huge", 2**31 - 1), item("2", "huge", 1))
    for _ in range(2):
        assert load_table(store, tables.FACT_TRADE, landing) == (1, 2)
    assert collect_sorted_tuples(store.read(tables.FACT_TRADE.table), "trade_id") == [
        ("fine",)
    ]
    overflow_row, missing_player_row = collect_sorted_tuples(
        store.read(rejects_table(tables.FACT_TRADE.table)), "reason", "record"
    )
    assert (
        overflow_row[0] == "items_offered_out_of_range"
        and missing_player_row[0] == "missing_to_player_id"
    )
    assert json.loads(overflow_row[1])["items_offered"] == 2**31


def test_failed_all_or_nothing_load_leaves_table_unchanged(store, landing):
    landing.add("trades", make_trade("first"))
    load_table(store, tables.FACT_TRADE, landing, all_or_nothing=True)
    landing.add(
        "trades", make_trade("second"), make_trade("timeless", created_on_utc=None)
    )
    with pytest.raises(RejectedRowsError, match="missing_date_key"):
        load_table(store, tables.FACT_TRADE, landing, all_or_nothing=True)
    assert collect_sorted_tuples(store.read(tables.FACT_TRADE.table), "trade_id") == [
        ("first",)
    ]


def test_rerun_updates_loaded_at(store, landing):
    landing.add("players", player("a"))
    load_timestamps = []
    for _ in range(2):
        load_table(store, tables.DIM_PLAYER, landing)
        load_timestamps += collect_sorted_tuples(
            store.read(tables.DIM_PLAYER.table), "loaded_at"
        )
    assert len(load_timestamps) == 2 and load_timestamps[0] < load_timestamps[1]


def test_snapshot_upserts_only_into_its_date_partition(store, landing):
    balance_load = tables.FACT_RESOURCE_BALANCE

    def load_snapshot(extracted_at: str, resources: str) -> set[str]:
        landing.add(
            "inventories",
            {"row_key": "a", "resources": resources, "extracted_at": utc(extracted_at)},
        )
        is_new = col("extracted_at") == lit(utc(extracted_at))
        snapshot_load = replace(
            balance_load, transform=lambda df: balance_load.transform(df.filter(is_new))
        )
        load_table(store, snapshot_load, landing)
        return set(store.read(balance_load.table).inputFiles())

    first_day_files = load_snapshot("2026-03-01T12:00", '{"timber": 1}')
    load_snapshot("2026-03-02T08:00", '{"timber": 2, "chalk": 5.9}')
    assert first_day_files < load_snapshot("2026-03-02T20:00", '{"timber": 0}')
    balances_df = store.read(balance_load.table)
    assert collect_sorted_tuples(
        balances_df, "snapshot_date_key", "resource_type_id", "quantity"
    ) == [
        (20260301, "timber", 1),
        (20260302, "chalk", 5),
        (20260302, "timber", 0),
    ]


def test_single_file_inventories_are_deduplicated_and_exploded_across_partitions(
    many_tasks, landing
):
    inventory = {"resources": '{"timber": 1, "chalk": 2}', "extracted_at": at(0)}
    landing.add(
        "inventories", *[{"row_key": f"p{n}", **inventory} for n in range(200)] * 2
    )
    balances_df = tables.FACT_RESOURCE_BALANCE.rows(Landing(many_tasks, landing.folder))
    partition_sizes = [
        size for _, size in balances_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def test_custom_table_load_keeps_latest_row_per_key(store, landing):
    crew_load = TableLoad(
        tables.warehouse_table(
            "dim_crew", "group_name string, xp int", key=["group_name"]
        ),
        source="player",
        inputs=["players"],
        transform=lambda players_df: players_df,
    )
    landing.add("players", player("a", xp=1), player("b", xp=2, extracted_at=at(5)))
    load_table(store, crew_load, landing)
    assert collect_sorted_tuples(store.read(crew_load.table), "group_name", "xp") == [
        ("crew", 2)
    ]


def test_load_failures_are_isolated_and_recorded(spark, store, landing, capsys):
    class LandingWithoutExams(Landing):
        def path(self, table):
            return super().path(table.replace("exam_attempts", "missing"))

    landing.add("players", player("a"))
    landing.add("trades", make_trade("nobody", from_player_id=None))
    loads = [tables.FACT_EXAM_ATTEMPT, tables.FACT_TRADE, tables.DIM_PLAYER]
    refresh_warehouse(store, LandingWithoutExams(spark, landing.folder), loads)
    refresh_warehouse(store, landing, loads, all_or_nothing=False)

    second_run, first_run = collect_records(get_latest_runs(store.read(ETL_RUNS)))
    assert (first_run["run_id"], first_run["status"], first_run["rows_loaded"]) == (
        1,
        "partial",
        [("dim_player", 1)],
    )
    assert [(e["source"], e["table"]) for e in first_run["errors"]] == [
        ("exam", None),
        ("player", "fact_trade"),
    ]
    assert (second_run["run_id"], second_run["status"], second_run["errors"]) == (
        2,
        "ok",
        [],
    )

    log_lines = enumerate(capsys.readouterr().err.splitlines())
    source = {"service": "etl-service", "container": "/etl"}
    landing.add(
        "log_lines",
        *({"seq": n, "ts": at(n), "line": line, **source} for n, line in log_lines),
    )
    parsed_runs_df = parse_runs_from_log(landing.rows("log_lines"))
    assert collect_sorted_tuples(
        parsed_runs_df, "run_id", "status", "tables_loaded", "rows_loaded", "errors"
    ) == [
        (1, "partial", 1, 1, 2),
        (2, "ok", 3, 1, 0),
    ]


def test_interrupted_run_keeps_running_status_and_next_run_completes(store, landing):
    def interrupt(*_):
        raise KeyboardInterrupt

    landing.add("players", player("a"))
    landing.add("trades", make_trade("t"))
    with pytest.raises(KeyboardInterrupt):
        interrupted_loads = [
            tables.DIM_PLAYER,
            replace(tables.FACT_TRADE, transform=interrupt),
        ]
        refresh_warehouse(store, landing, interrupted_loads, workers=1)
    assert store.read(tables.DIM_PLAYER.table).count() == 1
    assert store.read(tables.FACT_TRADE.table).isEmpty()

    refresh_warehouse(store, landing, [tables.DIM_PLAYER, tables.FACT_TRADE])
    assert collect_sorted_tuples(store.read(ETL_RUNS), "run_id", "status") == [
        (1, "running"),
        (2, "ok"),
    ]
    assert store.read(tables.FACT_TRADE.table).count() == 1


def test_incremental_refresh_matches_full_refresh(spark, store, landing):
    loads = [tables.FACT_TRADE, tables.FACT_CRAFT, tables.FACT_BASE_SNAPSHOT]
    rows = sorted(
        MessyTableGenerator(4).draw()["service_rows"],
        key=lambda row: row["extracted_at"],
    )
    recent_rows = rows[-300:]
    late_rows = rows[-900:-300:7]
    full_refresh_store = Store(spark, f"{store.path}-full")
    loaded_counts = []
    for batch in (
        [row for row in rows[:-300] if row not in late_rows],
        recent_rows,
        late_rows,
        [],
    ):
        os.utime(landing.add("service_rows", *batch), (0, 0))
        run = refresh_warehouse(
            store, landing, loads, all_or_nothing=False, incremental=True
        )
        refresh_warehouse(full_refresh_store, landing, loads, all_or_nothing=False)
        for load in loads:
            actual_df, expected_df = (
                target.read(load.table).drop("loaded_at")
                for target in (store, full_refresh_store)
            )
            assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
                expected_df
            )
        loaded_counts.append(sum(run.rows_loaded.values()))
    assert loaded_counts[0] > loaded_counts[1] > loaded_counts[3] == 0


def test_repeated_refresh_preserves_counts_and_reports_read_from_store(
    spark, store, data_root
):
    landing_dir = str(data_root / "sf0.001")
    first_counts, second_counts = (
        collect_sorted_tuples(
            queries.warehouse_refresh(spark, landing_dir, store.path).drop("run_id")
        )
        for _ in range(2)
    )
    assert first_counts == second_counts
    report_df = queries.gathered_per_player_day(spark, "not-read", store.path)
    assert assert_matches_sql(report_df, sql.GATHERED_PER_PLAYER_DAY, landing_dir) > 0
