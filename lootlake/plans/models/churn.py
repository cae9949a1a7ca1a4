"""Predict which recently active players will be inactive for the next week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, collect_set, log, log1p, size, unix_micros

from lootlake.functions.numbers import floor_div
from lootlake.functions.times import EPOCH, to_micros
from lootlake.plans.models.logistic import fit_logistic_regression
from lootlake.session import materialize

HISTORY_DAYS, HORIZON_DAYS = 14, 7
FEATURES = ("days_idle", "log_active_days", "log_active_days_last_week")


def _build_cohort(player_activity: DataFrame, cutoff_day: int) -> DataFrame:
    """Build features and churn labels for players active in the window before `cutoff_day`."""

    def get_active_days(start: int, end: int) -> Column:
        return F.filter(
            "days", lambda day: (day >= cutoff_day + start) & (day < cutoff_day + end)
        )

    history = get_active_days(-HISTORY_DAYS, 0)
    return player_activity.filter(size(history) > 0).select(
        "player_id",
        (size(get_active_days(0, HORIZON_DAYS)) == 0).alias("churned"),
        (cutoff_day - 1 - array_max(history)).alias("days_idle"),
        log(size(history)).alias("log_active_days"),
        log1p(size(get_active_days(-7, 0))).alias("log_active_days_last_week"),
    )


def predict_churn(actions: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict churn probability for players active in the two weeks before `cutoff`.

    The model is trained on the cohort from one week earlier, whose labels are all known at the
    cutoff. Actions after the cutoff are used only to populate `churned` for evaluation.
    """
    micros_since_cutoff = unix_micros("created_on_utc") - to_micros(cutoff - EPOCH)
    day_offset = floor_div(micros_since_cutoff, to_micros(timedelta(days=1)))
    player_activity = materialize(
        actions.filter(
            day_offset.between(-HISTORY_DAYS - HORIZON_DAYS, HORIZON_DAYS - 1)
        )
        .groupBy("player_id")
        .agg(collect_set(day_offset).alias("days"))
    )
    probability = fit_logistic_regression(
        _build_cohort(player_activity, -HORIZON_DAYS), FEATURES, "churned"
    )
    return _build_cohort(player_activity, 0).select(
        "player_id", "churned", probability.alias("churn_probability")
    )
