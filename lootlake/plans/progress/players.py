"""Player XP and achievement history, activity and retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_diff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    when,
    xxhash64,
)

from lootlake.functions.game import ACTION_STATUSES, level_from_xp
from lootlake.functions.json_text import INTEGER, JsonField
from lootlake.functions.numbers import or_zero
from lootlake.functions.text import decode_enum
from lootlake.functions.times import utc_date
from lootlake.operators.history import detect_changes, with_preceding_aggregates
from lootlake.operators.joins import union_all
from lootlake.operators.versions import earliest_per_key
from lootlake.sources.messages import parse_published_events

AWARD_EVENTS = ("ExamPassed", "AchievementUnlocked")

# HyperLogLog (HLL) sketches with 2**15 registers have a standard error below 0.6%.
_SKETCH_BITS = 15


def compute_xp_progression(
    messages: DataFrame, player_versions: DataFrame
) -> DataFrame:
    """Compute running XP and level after each award, starting from the player's first extract."""
    awards = parse_published_events(
        messages,
        AWARD_EVENTS,
        player_id=JsonField("playerId"),
        xp_delta=JsonField("xpAwarded", INTEGER),
    ).distinct()
    # The initial XP row has a null timestamp, so it sorts before the player's awards.
    initial_xp = earliest_per_key(player_versions, ["id"], ["extracted_at"]).select(
        col("id").alias("player_id"), col("xp").alias("xp_delta")
    )
    running_totals = with_preceding_aggregates(
        union_all([awards, initial_xp]),
        ["player_id"],
        ["published_at", "message_id"],
        xp_before=(F.sum, col("xp_delta")),
    )
    xp_before = or_zero("xp_before")
    xp_after = xp_before + col("xp_delta")
    return running_totals.filter(col("message_id").isNotNull()).select(
        "message_id",
        "player_id",
        "published_at",
        "xp_delta",
        xp_after.alias("xp"),
        level_from_xp(xp_after).alias("level"),
        (level_from_xp(xp_after) > level_from_xp(xp_before)).alias("leveled_up"),
    )


def combine_achievements(earned: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge `earned` and granted achievements, using the earlier timestamp as the unlock time."""
    granted = parse_published_events(
        messages,
        ["AchievementUnlocked"],
        player_id=JsonField("playerId"),
        achievement_id=JsonField("achievementId"),
    )
    return (
        union_all([earned, granted])
        .groupBy("player_id", "achievement_id")
        .agg(
            F.min("earned_at").alias("earned_at"),
            F.min("published_at").alias("granted_at"),
        )
        .withColumn("unlocked_at", least("earned_at", "granted_at"))
    )


def detect_status_changes(action_versions: DataFrame) -> DataFrame:
    """Return each action's first extract and every later extract where its status changed."""
    status_history = action_versions.select(
        col("id").alias("action_id"),
        "player_id",
        col("extracted_at").alias("seen_at"),
        decode_enum("status", ACTION_STATUSES).alias("status"),
    )
    return detect_changes(
        status_history.distinct(),
        ["action_id"],
        ["seen_at"],
        "status",
        "previous_status",
    )


def active_players(activity: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active players from (player_id, active_at) rows.

    Only one small HLL sketch per task and day is shuffled. Weekly counts merge the daily sketches.
    """
    # Hash first so that an empty id is counted: the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("player_id"), _SKETCH_BITS)
    daily_sketches = activity.groupBy(utc_date("active_at").alias("day")).agg(
        sketch.alias("sketch")
    )
    daily_estimate = when(col("day") == col("date"), hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn(
            "date", explode(array(*(date_add("day", n) for n in range(7))))
        )
        .groupBy("date")
        .agg(
            F.max(daily_estimate).alias("daily_players"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_players"),
        )
        .filter(col("daily_players").isNotNull())
    )


def retention(players: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute active players and retention by daily signup cohort and days since signup.

    Activity is deduplicated by player and day before the join to avoid skew from heavy users.
    """
    player_cohorts = players.select("id", utc_date("created_on_utc")).toDF(
        "player_id", "cohort_date"
    )
    active_counts = (
        activity.select("player_id", utc_date("active_at").alias("day"))
        .distinct()
        .join(player_cohorts, "player_id")
        .groupBy("cohort_date", date_diff("day", "cohort_date").alias("days_since"))
        .agg(count("*").alias("active"))
        .filter(col("days_since") >= 0)
    )
    cohort_sizes = player_cohorts.groupBy("cohort_date").agg(
        count("*").alias("cohort_players")
    )
    day_zero_defaults = cohort_sizes.select("cohort_date", lit(0), lit(0))
    return (
        active_counts.union(day_zero_defaults)
        .join(cohort_sizes, "cohort_date")
        .groupBy("cohort_date", "days_since", "cohort_players")
        .agg(F.sum("active").alias("active_players"))
        .withColumn("retention", col("active_players") / col("cohort_players"))
    )
