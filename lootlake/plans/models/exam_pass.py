"""Predict whether exam attempts pass, based on exam difficulty and player skill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, log, when

from lootlake.functions.numbers import or_zero
from lootlake.operators.joins import salted_join
from lootlake.plans.models.logistic import bin_value, fit_logistic_regression
from lootlake.session import materialize

# Pseudo-counts of average attempts, which smooth estimates so a single grade cannot dominate.
EXAM_PRIOR, PLAYER_PRIOR = 4, 1


def _with_exam_features(graded_attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Add exam features to each attempt.

    `ease` is the log-odds of passing, `margin` is the exam's smoothed mean grade minus its passing
    threshold, and `surplus` is the attempt's grade minus that mean.
    """
    training_attempts = graded_attempts.filter("is_past")
    global_mean = or_zero(training_attempts.agg(avg("grade")).scalar())
    exam_stats = training_attempts.groupBy("exam_id").agg(
        count_if("passed").alias("passes"),
        count_if(~col("passed")).alias("fails"),
        F.sum("grade").alias("grade_sum"),
        count("grade").alias("grades"),
    )
    thresholds = exams.select(col("id").alias("exam_id"), "passing_threshold")
    odds = (or_zero("passes") + EXAM_PRIOR / 2) / (or_zero("fails") + EXAM_PRIOR / 2)
    smoothed_mean = (or_zero("grade_sum") + EXAM_PRIOR * global_mean) / (
        or_zero("grades") + EXAM_PRIOR
    )
    exam_features = (
        exam_stats.join(thresholds, "exam_id", "full")
        .withColumns({"ease": log(odds), "usual": smoothed_mean.cast("bigint")})
        .select("exam_id", "ease", "usual", "passing_threshold")
    )
    return graded_attempts.join(materialize(exam_features), "exam_id", "left").select(
        *graded_attempts.columns,
        bin_value(or_zero("ease"), 0.2, 5).alias("ease"),
        bin_value(or_zero(col("usual") - col("passing_threshold")), 4, 48).alias(
            "margin"
        ),
        (col("grade") - col("usual")).alias("surplus"),
    )


def predict_passes(
    attempts: DataFrame, exams: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on graded attempts started before `cutoff` and score those started at or after it.

    Skill is the smoothed average difference between a player's past grades and the exam means.
    Training excludes each attempt's own grade (leave-one-out), as it is unknown at prediction time.
    """
    is_past = col("started_at") < lit(cutoff)
    graded_attempts = attempts.filter(col("status").isin("passed", "failed")).select(
        col("id").alias("attempt_id"),
        "player_id",
        col("exam_record_id").alias("exam_id"),
        is_past.alias("is_past"),
        (col("status") == "passed").alias("passed"),
        when(is_past, col("grade")).alias("grade"),
    )
    enriched_attempts = _with_exam_features(materialize(graded_attempts), exams)
    player_stats = enriched_attempts.groupBy("player_id").agg(
        F.sum("surplus").alias("surplus_sum"), count("surplus").alias("surpluses")
    )
    other_attempt_count = col("surpluses") - col("surplus").isNotNull().cast("int")
    skill = (or_zero("surplus_sum") - or_zero("surplus")) / (
        other_attempt_count + PLAYER_PRIOR
    )
    feature_cols = ["ease", "margin", "skill"]
    examples = materialize(
        salted_join(enriched_attempts, player_stats, ["player_id"])
        .withColumn("skill", bin_value(skill, 1, 60))
        .select("attempt_id", "is_past", "passed", *feature_cols)
    )
    probability = fit_logistic_regression(
        examples.filter("is_past"), feature_cols, "passed"
    )
    holdout = examples.filter(~col("is_past"))
    return holdout.select("attempt_id", "passed", probability.alias("pass_probability"))
