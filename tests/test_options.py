"""Tests for query sort order, parameters and side outputs."""

from pathlib import Path

import pytest

from lootlake.index import all_queries
from lootlake.sources.landing import Landing
from tests.support import at, collect_records, collect_sorted_tuples

QUERIES = all_queries()


def line(
    seq: int, text: str, container: str = "/a", service: str = "etl-service"
) -> dict:
    return {
        "seq": seq,
        "ts": at(seq // 2),
        "service": service,
        "container": container,
        "line": text,
    }


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("gathered_per_player_day", ["date", "gathered"], True),
        ("exam_pass_rate", ["pass_rate_pct"], True),
        ("actions_by_weekday", ["actions"], True),
        ("warning_log_lines", ["ts", "seq"], True),
        ("registry_snapshot", ["service", "registered_at"], False),
        ("player_ranking_page", ["place"], False),
    ],
)
def test_query_results_are_sorted(spark, data_root, name, columns, descending):
    rows = collect_records(QUERIES[name](spark, str(data_root / "sf0.01")))
    sort_keys = [[row[column] for column in columns] for row in rows]
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_service_and_level_filters_are_configurable(spark, landing):
    landing.add(
        "log_lines", line(1, '{"level": "warning"}'), line(2, '{"level": "ERROR"}')
    )
    assert QUERIES["warning_log_lines"](spark, landing.folder).isEmpty()
    warnings_df = QUERIES["warning_log_lines"](
        spark, landing.folder, ["etl-service"], ["warning"]
    )
    assert collect_sorted_tuples(warnings_df, "seq") == [(1,)]


def test_each_container_is_exported_as_one_file_oldest_first(spark, landing, tmp_path):
    landing.add(
        "log_lines",
        *(line(n, f"line {n}") for n in (5, 3, 9, 9, 4, 1)),
        line(2, "", "a"),
    )
    QUERIES["log_download"](spark, landing.folder, str(tmp_path / "export"), tail=3)
    contents = sorted(
        path.read_text() for path in Path(tmp_path / "export").glob("container=*/*.txt")
    )
    assert contents == ["\n", "line 4\nline 5\nline 9\n"]
    with pytest.raises(ValueError):
        QUERIES["log_download"](spark, landing.folder, tail=10_001)


def test_exam_catalog_filters_by_category_and_id(spark, messy):
    exams = collect_sorted_tuples(
        QUERIES["public_exam_catalog"](spark, messy.folder),
        "exam_id",
        "course_category",
    )
    optics_df = QUERIES["public_exam_catalog"](spark, messy.folder, category="optics")
    expected = [(exam_id,) for exam_id, category in exams if category == "optics"]
    assert collect_sorted_tuples(optics_df, "exam_id") == expected != []
    single_exam_df = QUERIES["public_exam_catalog"](spark, messy.folder, exam_id=0)
    assert collect_sorted_tuples(single_exam_df, "exam_id") == [(0,)]


def test_unavailable_source_locks_only_dependent_recipes(
    spark, data_root, monkeypatch, caplog
):
    landing_dir = str(data_root / "sf0.001")
    original_path = Landing.path
    baseline = collect_sorted_tuples(QUERIES["recipe_unlocks"](spark, landing_dir))
    assert any(kind == "examPassed" and unlocked for _, _, kind, unlocked in baseline)

    monkeypatch.setattr(
        Landing,
        "path",
        lambda self, table: original_path(self, table.replace("exam_", "no_")),
    )
    degraded = collect_sorted_tuples(
        QUERIES["recipe_unlocks"](spark, landing_dir, flag_unavailable=True)
    )
    assert degraded == [
        (player, recipe, kind, unlocked and kind != "examPassed", kind == "examPassed")
        for player, recipe, kind, unlocked in baseline
    ]
    assert "exam attempts are unavailable" in caplog.text


def test_recent_sagas_filters_by_outcome(spark, messy):
    failed_ids = collect_sorted_tuples(
        QUERIES["saga_audit"](spark, messy.folder).filter("outcome = 'failed'"),
        "saga_id",
    )
    actual_df = QUERIES["recent_sagas"](spark, messy.folder, outcome="failed")
    assert collect_sorted_tuples(actual_df, "saga_id") == failed_ids != []
