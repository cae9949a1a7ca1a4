import json
from datetime import timedelta

from lootlake.cli import build_parser, main
from tests.support import at, player, collect_sorted_tuples


def test_cli_options_are_passed_to_query(spark, landing, tmp_path):
    series = {"instance": "i", "job": "j", "metric": "up", "label_pairs": "[]"}
    landing.add("metric_samples", {**series, "ts": at(0), "value": 1.0})
    options = f"--data-dir {landing.folder} --step 60 --end 2026-03-30T01:02 --out {tmp_path}/out"
    assert main(["query", "availability_gauges", *options.split()]) == 0
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"), "step") == [
        (at(0),),
        (at(60),),
        (at(120),),
    ]


def test_jobs_run_once_unless_every_flag_is_set():
    parse = build_parser().parse_args
    dir_args = ["--data-dir", "a", "--store-dir", "b"]
    for command in (["refresh"], ["query", "stream_warehouse_upsert"]):
        assert parse([*command, *dir_args]).every is None
        assert parse([*command, *dir_args, "--every"]).every == timedelta(seconds=300)


def test_sql_command_queries_refreshed_warehouse(landing, store, capsys):
    landing.add("players", player("someone", xp=1500))
    assert (
        main(["refresh", "--data-dir", landing.folder, "--store-dir", store.path]) == 0
    )
    query = "SELECT player_id || ' is level ' || level FROM dim_player"
    assert main(["sql", "--store-dir", store.path, query]) == 0
    assert "someone is level 7" in capsys.readouterr().out


def test_single_refresh_fails_if_warehouse_is_unwritable(landing, tmp_path, capsys):
    (tmp_path / "file").write_text("")
    unwritable_dir = f"{tmp_path}/file/store"
    assert (
        main(["refresh", "--data-dir", landing.folder, "--store-dir", unwritable_dir])
        == 1
    )
    assert (
        json.loads(capsys.readouterr().err.splitlines()[-1])["event"]
        == "etl_run_failed"
    )
