"""Grading and exam progress, computed from the exam catalogue and the current attempts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from lootlake.functions.columns import (
    matches_filters,
    let,
    all_not_null,
    with_columns_once,
)
from lootlake.functions.game import answer_key, parse_exam_questions
from lootlake.functions.json_text import INTEGER, entries
from lootlake.functions.numbers import rounded_ratio
from lootlake.functions.text import decode_enum
from lootlake.functions.times import shift_timestamp
from lootlake.operators.joins import cross_join_catalogue

# Determines the overall status of a player's attempts at one exam, highest precedence first.
STATUS_PRECEDENCE = ("passed", "in_progress", "failed", "abandoned")
COOLDOWN = timedelta(hours=24)


def _rename_to_exam_id(df: DataFrame, column: str) -> DataFrame:
    return df.withColumnRenamed(column, "exam_id")


def get_public_exams(
    exams: DataFrame, category: str | None = None, exam_id: int | None = None
) -> DataFrame:
    """Return exams without their correct answers, optionally filtered by category or id."""
    questions = transform(
        parse_exam_questions(),
        lambda question: question.dropFields("correct_option_id"),
    )
    return exams.filter(matches_filters(course_category=category, id=exam_id)).select(
        col("id").alias("exam_id"),
        col("name").alias("course_name"),
        "course_category",
        "passing_threshold",
        questions.alias("questions"),
    )


def regrade(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Regrade submitted attempts with the current answer keys. Missing answers count as wrong."""
    answer_keys = (
        with_columns_once(exams, questions=parse_exam_questions())
        .select(
            col("id").alias("exam_record_id"),
            "passing_threshold",
            array_size("questions").alias("total_questions"),
            answer_key(col("questions")).alias("answer_key"),
        )
        .filter((col("total_questions") > 0) & all_not_null("passing_threshold"))
    )

    def count_correct(answers: Column) -> Column:
        return size(
            F.filter("answer_key", lambda expected: array_contains(answers, expected))
        )

    grade = rounded_ratio(col("correct_count") * 100, col("total_questions"))
    passed = col("grade") >= col("passing_threshold")
    return (
        attempts.filter(col("status").isin("passed", "failed"))
        .select(col("id").alias("attempt_id"), "exam_record_id", "status", "answers")
        .join(answer_keys, "exam_record_id")
        .withColumn("correct_count", let(entries("answers", INTEGER), count_correct))
        .withColumn("grade", grade.cast("int"))
        .select(
            "attempt_id",
            "correct_count",
            "total_questions",
            "grade",
            passed.alias("passed"),
            (passed != (col("status") == "passed")).alias("verdict_changed"),
        )
    )


def summarize_attempts(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Return the status, best grade and attempt count per player and attempted exam."""
    status_rank = array_position(lit(list(STATUS_PRECEDENCE)), col("status")).cast(
        "int"
    )
    attempt_stats = (
        _rename_to_exam_id(attempts, "exam_record_id")
        .groupBy("player_id", "exam_id")
        .agg(
            decode_enum(
                F.min(when(status_rank > 0, status_rank - 1)), STATUS_PRECEDENCE
            ).alias("status"),
            F.max("grade").alias("best_grade"),
            count("*").alias("attempts"),
        )
    )
    return attempt_stats.join(_rename_to_exam_id(exams, "id"), "exam_id").select(
        "player_id",
        "exam_id",
        col("name").alias("course_name"),
        "course_category",
        "status",
        "best_grade",
        "attempts",
    )


def compute_exam_progress(
    players: DataFrame, exams: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return the status of every exam for every player.

    Each player's statuses are collected into one map, bounded by the catalogue size. The cross
    join runs last, so the expanded rows are never shuffled.
    """
    statuses = (
        summarize_attempts(attempts, exams)
        .groupBy("player_id")
        .agg(
            map_from_entries(collect_list(struct("exam_id", "status"))).alias(
                "statuses"
            )
        )
    )
    all_players = players.select(col("id").alias("player_id")).join(
        statuses, "player_id", "left"
    )
    status = coalesce(try_element_at("statuses", "id"), lit("not_started"))
    return cross_join_catalogue(all_players, exams.select("id", "code")).select(
        "player_id", col("code").alias("exam_code"), status.alias("status")
    )


def compute_course_completion(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Report whether each player has passed all exams in each category they have attempted."""
    totals = exams.groupBy("course_category").agg(count("*").alias("exams_total"))
    return (
        summarize_attempts(attempts, exams)
        .groupBy("player_id", "course_category")
        .agg(count_if(col("status") == "passed").alias("exams_passed"))
        .join(totals, "course_category")
        .select("player_id", "course_category", "exams_total", "exams_passed")
        .withColumn("complete", col("exams_total") == col("exams_passed"))
    )


def get_course_achievements(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Return achievements for passing all exams in a category, dated when first completed."""
    exam_categories = exams.select(col("id").alias("exam_id"), "course_category")
    totals = exam_categories.groupBy("course_category").agg(count("*").alias("exams"))
    return (
        _rename_to_exam_id(attempts.filter(col("status") == "passed"), "exam_record_id")
        .groupBy("player_id", "exam_id")
        .agg(F.min(coalesce("finished_at", "started_at")).alias("passed_at"))
        .join(exam_categories, "exam_id")
        .groupBy("player_id", "course_category")
        .agg(count("*").alias("exams"), F.max("passed_at").alias("earned_at"))
        .join(totals, ["course_category", "exams"])
        .withColumn("achievement_id", concat(lit("laurel_"), "course_category"))
        .select("player_id", "achievement_id", "earned_at")
    )


def compute_retry_eligibility(
    attempts: DataFrame, now: datetime, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Allow a retry unless an attempt is in progress or an unsuccessful one is in cooldown."""
    unsuccessful_at = when(
        col("status").isin("failed", "abandoned"), col("finished_at")
    )
    in_cooldown = coalesce(col("available_at") > lit(now), lit(False))
    return (
        _rename_to_exam_id(attempts, "exam_record_id")
        .groupBy("player_id", "exam_id")
        .agg(
            bool_or(col("status") == "in_progress").alias("in_progress"),
            shift_timestamp(F.max(unsuccessful_at), cooldown).alias("available_at"),
        )
        .withColumn("can_retry", ~col("in_progress") & ~in_cooldown)
    )
