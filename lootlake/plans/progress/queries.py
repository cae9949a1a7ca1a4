"""Exam, experience, crafting and profile queries over a directory of landing tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lootlake.operators.joins import union_all
from lootlake.plans.defaults import SEASON_END
from lootlake.plans.progress import crafting, exams, players, profiles
from lootlake.sources.landing import SOURCE_READ_ERRORS, Landing
from lootlake.storage import Store

# The event timestamp column of each table that records player activity.
ACTIVITY_TIME_COLUMNS = {
    "player_actions": "created_on_utc",
    "exam_attempts": "started_at",
    "resource_transactions": "created_at",
}


def public_exam_catalog(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    exam_id: int | None = None,
) -> DataFrame:
    """List the exams with their questions but without the correct options."""
    return exams.get_public_exams(
        Landing(spark, data_dir).rows("exam"), category, exam_id
    )


def regrade_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrade submitted attempts with the current answer keys and flag pass/fail changes."""
    landing = Landing(spark, data_dir)
    return exams.regrade(landing.current("exam_attempts"), landing.rows("exam"))


def player_exam_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, best grade and attempt count per player and attempted exam."""
    landing = Landing(spark, data_dir)
    return exams.summarize_attempts(
        landing.current("exam_attempts"), landing.rows("exam")
    )


def exam_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every exam for every player, including exams never started."""
    landing = Landing(spark, data_dir)
    attempts = landing.current("exam_attempts")
    return exams.compute_exam_progress(
        landing.current("players"), landing.rows("exam"), attempts
    )


def course_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which players have passed all exams in a category, earning its achievement."""
    landing = Landing(spark, data_dir)
    return exams.compute_course_completion(
        landing.current("exam_attempts"), landing.rows("exam")
    )


def player_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player's achievements, earned by exams or granted by events, with unlock times."""
    landing = Landing(spark, data_dir)
    earned = exams.get_course_achievements(
        landing.current("exam_attempts"), landing.rows("exam")
    )
    return players.combine_achievements(earned, landing.rows("topic_messages"))


def retry_eligibility(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SEASON_END,
    cooldown: timedelta = exams.COOLDOWN,
) -> DataFrame:
    """Report whether and when each player can retry each exam they have attempted."""
    return exams.compute_retry_eligibility(
        Landing(spark, data_dir).current("exam_attempts"), now, cooldown
    )


def xp_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running XP total, level and level-ups from award events."""
    landing = Landing(spark, data_dir)
    return players.compute_xp_progression(
        landing.rows("topic_messages"), landing.rows("players")
    )


def action_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracts in which a timed action's status changed."""
    return players.detect_status_changes(
        Landing(spark, data_dir).rows("player_actions")
    )


def _read_activity(read_table: Callable[[str], DataFrame]) -> DataFrame:
    return union_all(
        read_table(table).select("player_id", column).toDF("player_id", "active_at")
        for table, column in ACTIVITY_TIME_COLUMNS.items()
    )


def active_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active players across the services."""
    return players.active_players(_read_activity(Landing(spark, data_dir).rows))


def player_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report player retention by daily signup cohort and days since signup."""
    landing = Landing(spark, data_dir)
    return players.retention(
        landing.current("players"), _read_activity(landing.current)
    )


def _read_if_reachable(
    source_name: str, read_source: Callable[[], DataFrame]
) -> DataFrame | None:
    try:
        return read_source()
    except SOURCE_READ_ERRORS as error:
        logging.getLogger(__name__).warning(
            "%s are unavailable: %s", source_name, error
        )
        return None


def recipe_unlocks(
    spark: SparkSession, data_dir: str, flag_unavailable: bool = False
) -> DataFrame:
    """Evaluate every recipe's unlock condition for every player.

    If an input cannot be read, the error is logged and only dependent recipes are locked.
    `flag_unavailable` adds an `unavailable` column that marks those recipes.
    """
    landing = Landing(spark, data_dir)
    attempts = _read_if_reachable(
        "exam attempts", lambda: landing.current("exam_attempts")
    )
    inventories = _read_if_reachable(
        "inventories", lambda: landing.current("inventories")
    )
    unlock_states = crafting.compute_unlock_states(
        landing.current("players"),
        landing.rows("recipe"),
        passed=(
            None
            if attempts is None
            else crafting.get_passed_exams(attempts, landing.rows("exam"))
        ),
        zones=_read_if_reachable("zones", lambda: landing.rows("zone")),
        discovered=(
            None
            if inventories is None
            else crafting.get_discovered_resources(inventories)
        ),
    )
    return unlock_states if flag_unavailable else unlock_states.drop("unavailable")


def recipe_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the materials each player is missing for recipes they have tried to craft."""
    landing = Landing(spark, data_dir)
    return crafting.compute_shortfalls(
        landing.current("craft_attempts"),
        landing.rows("recipe"),
        landing.current("inventories"),
    )


def apply_player_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored profiles and return the updated table."""
    landing = Landing(spark, data_dir)
    store = Store(spark, store_dir)
    profiles.merge_changes(
        store, landing.current("players"), landing.current("player_changes")
    )
    return store.read(profiles.PROFILES)
