"""Prediction queries over a directory of landing tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lootlake.plans.defaults import FINAL_WEEK
from lootlake.plans.models.churn import predict_churn
from lootlake.plans.models.exam_pass import predict_passes
from lootlake.sources.landing import Landing


def exam_pass_model(
    spark: SparkSession, data_dir: str, cut: datetime = FINAL_WEEK
) -> DataFrame:
    """Predict pass probability for each attempt since the cutoff, training on earlier attempts."""
    landing = Landing(spark, data_dir)
    return predict_passes(landing.current("exam_attempts"), landing.rows("exam"), cut)


def player_churn_model(
    spark: SparkSession, data_dir: str, cut: datetime = FINAL_WEEK
) -> DataFrame:
    """Predict each recently active player's churn probability for the week after the cutoff."""
    return predict_churn(Landing(spark, data_dir).current("player_actions"), cut)
