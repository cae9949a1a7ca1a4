"""Tests for sketch error bounds and model accuracy on a held-out week."""

import math
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from lootlake.plans import sql
from lootlake.plans.defaults import FINAL_WEEK
from lootlake.plans.logs.queries import route_latency_approx
from lootlake.plans.models.churn import predict_churn
from lootlake.plans.models.exam_pass import predict_passes
from lootlake.plans.models.queries import exam_pass_model, player_churn_model
from lootlake.plans.progress.queries import ACTIVITY_TIME_COLUMNS, active_players_approx
from lootlake.sources.landing import Landing
from tests.support import collect_records, run_sql, collect_sorted_tuples

CUTOFF = sql.instant("2026-03-23 00:00:00")


@pytest.fixture(params=["typical", "messy"])
def folder(request, data_root, messy) -> str:
    return str(data_root / "sf0.1") if request.param == "typical" else messy.folder


def fetch_sql_tuples(query: str, data_dir: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(query, data_dir).to_pylist())


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_active_players_are_close_to_exact_counts(spark, folder):
    activity_sql = " UNION ".join(
        f"SELECT {sql.day(column)} AS day, player_id FROM {table}"
        for table, column in ACTIVITY_TIME_COLUMNS.items()
    )
    players_by_day = dict(
        fetch_sql_tuples(
            f"SELECT day, list(player_id) FROM ({activity_sql}) GROUP BY 1", folder
        )
    )
    estimates = collect_sorted_tuples(active_players_approx(spark, folder))
    assert [day for day, _, _ in estimates] == list(players_by_day)
    for day, daily_estimate, weekly_estimate in estimates:
        weekly_players = {
            player
            for days_ago in range(7)
            for player in players_by_day.get(day - timedelta(days_ago), [])
        }
        assert daily_estimate == pytest.approx(len(players_by_day[day]), rel=0.03)
        assert weekly_estimate == pytest.approx(len(weekly_players), rel=0.03)


def test_latency_quantiles_are_within_rank_error_bounds(spark, folder):
    query = f"""
        SELECT service, route, list(ms ORDER BY ms)
        FROM (SELECT DISTINCT seq, service, {sql.string("line", "route")} AS route,
                     {sql.number("line", "durationMs")} AS ms
              FROM log_lines WHERE {sql.string("line", "event")} = 'request')
        WHERE service IS NOT NULL AND route IS NOT NULL AND ms IS NOT NULL GROUP BY 1, 2"""
    estimates = collect_sorted_tuples(route_latency_approx(spark, folder))
    for (*group_key, durations), row in zip(
        fetch_sql_tuples(query, folder), estimates, strict=True
    ):
        count = len(durations)
        assert (*row[:3], row[-1]) == (*group_key, count, durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:6]):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


@pytest.mark.parametrize(
    ("model", "least_area"), [(exam_pass_model, 0.85), (player_churn_model, 0.7)]
)
def test_models_meet_min_auc_and_are_calibrated(spark, data_root, model, least_area):
    scored_pdf = pd.DataFrame(collect_records(model(spark, str(data_root / "sf0.1"))))
    labels = scored_pdf.iloc[:, 1]
    scores = scored_pdf.iloc[:, 2]
    assert compute_roc_auc(labels, scores) >= least_area
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_models_score_exactly_the_eligible_records(spark, folder):
    attempts_sql = f"""SELECT id, status = 'passed' FROM {sql.current("exam_attempts")}
        WHERE status IN ('passed', 'failed') AND started_at >= {CUTOFF}"""
    players_sql = f"""SELECT player_id, max(created_on_utc) < {CUTOFF} FROM {sql.current("player_actions")}
        WHERE created_on_utc >= {CUTOFF} - INTERVAL 14 DAY AND created_on_utc < {CUTOFF} + INTERVAL 7 DAY
        GROUP BY 1 HAVING min(created_on_utc) < {CUTOFF}"""
    for model, query in (
        (exam_pass_model, attempts_sql),
        (player_churn_model, players_sql),
    ):
        predictions = collect_sorted_tuples(model(spark, folder))
        assert [row[:2] for row in predictions] == fetch_sql_tuples(query, folder)
        assert all(0 <= probability <= 1 for _, _, probability in predictions)


def test_pass_probabilities_have_no_label_leakage(spark, data_root):
    landing = Landing(spark, data_root / "sf0.01")
    attempts_df = landing.current("exam_attempts")
    is_scored = col("started_at") >= lit(FINAL_WEEK)
    altered_df = attempts_df.withColumns(
        {
            "status": when(is_scored & (col("status") == "passed"), "failed").otherwise(
                col("status")
            ),
            "grade": when(is_scored, 0).otherwise(col("grade")),
        }
    )
    before, after = (
        collect_sorted_tuples(
            predict_passes(df, landing.rows("exam"), FINAL_WEEK).drop("passed")
        )
        for df in (attempts_df, altered_df)
    )
    assert before == after


def test_churn_probabilities_ignore_actions_after_cutoff(spark, data_root):
    actions_df = Landing(spark, data_root / "sf0.01").current("player_actions")
    pre_cutoff_df = actions_df.where(col("created_on_utc") < lit(FINAL_WEEK))
    before, after = (
        collect_sorted_tuples(predict_churn(df, FINAL_WEEK).drop("churned"))
        for df in (actions_df, pre_cutoff_df)
    )
    assert before == after
