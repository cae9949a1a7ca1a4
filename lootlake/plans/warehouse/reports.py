"""Cross-service analytical reports.

Inputs follow the warehouse schema, so each report can run on either the stored tables or
DataFrames transformed on the fly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
)

from lootlake.functions.columns import all_not_null
from lootlake.functions.numbers import or_zero, rounded_ratio
from lootlake.functions.times import date_from_key
from lootlake.operators.joins import salted_join, union_all
from lootlake.operators.ranking import paginate
from lootlake.operators.versions import earliest_per_key


def sum_gathered_by_day_and_username(
    transactions: DataFrame, date_dim: DataFrame, players: DataFrame
) -> DataFrame:
    """Sum the amount gathered per date and username, sorted by date and amount descending.

    Pre-aggregating to one row per player and day keeps very active accounts from skewing the joins.
    """
    daily_totals = (
        transactions.filter(
            (col("operation") == "gather") & all_not_null("amount_gathered")
        )
        .groupBy("player_id", "date_key")
        .agg(F.sum("amount_gathered").alias("gathered"))
    )
    return (
        daily_totals.join(date_dim, "date_key")
        .join(players, "player_id")
        .groupBy("date", "username")
        .agg(F.sum("gathered").alias("gathered"))
        .orderBy(desc("date"), desc("gathered"), "username")
    )


def compute_pass_rate_by_category(attempts: DataFrame) -> DataFrame:
    """Compute finished attempts, pass percentage and mean grade per course category.

    Results are sorted by pass rate descending.
    """
    return (
        attempts.filter(col("status") != "in_progress")
        .groupBy("course_category")
        .agg(
            count("*").alias("attempts"),
            rounded_ratio(count_if("passed") * 100, count("*"), 1).alias(
                "pass_rate_pct"
            ),
            rounded_ratio(F.sum("grade"), count("grade"), 1).alias("avg_grade"),
        )
        .orderBy(desc("pass_rate_pct"), "course_category")
    )


def summarize_actions_by_weekday(actions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Compute action count and mean duration per weekday and type, most frequent first."""
    daily_totals = actions.groupBy("date_key", "action_type").agg(
        count("*").alias("actions"), F.sum("duration_seconds").alias("seconds")
    )
    return (
        daily_totals.join(date_dim, "date_key")
        .groupBy("weekday", "action_type")
        .agg(
            F.sum("actions").alias("actions"),
            rounded_ratio(F.sum("seconds"), F.sum("actions")).alias("avg_seconds"),
        )
        .orderBy(desc("actions"), "weekday", "action_type")
    )


def compute_player_totals(
    players: DataFrame,
    actions: DataFrame,
    attempts: DataFrame,
    transactions: DataFrame,
    trades: DataFrame,
    crafts: DataFrame,
    action_time: str = "started_at",
) -> DataFrame:
    """Return one row per player with totals across every service's facts.

    The facts are unioned and aggregated once, so only a single one-to-one join is needed.
    """

    def lit_one(measure: str) -> Column:
        return lit(1).alias(measure)

    trader_id = explode(array_distinct(array("from_player_id", "to_player_id")))
    passed_exams = attempts.filter("passed").select("player_id", "exam_id").distinct()
    combined_facts = union_all(
        [
            actions.select(
                "player_id",
                lit_one("actions"),
                col("duration_seconds").alias("action_seconds"),
                col(action_time).alias("last_action_at"),
            ),
            passed_exams.select("player_id", lit_one("exams_passed")),
            transactions.filter(col("operation") == "gather").select(
                "player_id", lit_one("gathers")
            ),
            trades.select(trader_id.alias("player_id"), lit_one("trades")),
            crafts.filter("succeeded").select("player_id", lit_one("crafts_completed")),
        ]
    )
    measure_cols = combined_facts.drop("player_id").columns
    sum_cols = [name for name in measure_cols if name != "last_action_at"]
    totals = combined_facts.groupBy("player_id").agg(
        *(
            (F.sum if name in sum_cols else F.max)(name).alias(name)
            for name in measure_cols
        )
    )
    profiles = players.select("player_id", "username", "level")
    return profiles.join(totals, "player_id", "left").fillna(0, sum_cols)


def summarize_zone_activity(
    sessions: DataFrame, actions: DataFrame, zombies: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count sessions, actions, active players and spawned zombies per zone and day.

    `zones` is a lookup table from `zone_id` to `zone_title`.
    """
    group_keys = ["zone_id", "date_key"]
    action_counts = actions.groupBy("session_id", "date_key", "player_id").count()
    active_players = (
        salted_join(
            action_counts, sessions.select("session_id", "zone_id"), ["session_id"]
        )
        .groupBy(*group_keys, "player_id")
        .agg(F.sum("count").alias("actions"))
    )
    combined_facts = union_all(
        [
            sessions.select(*group_keys, lit(1).alias("sessions")),
            active_players.select(*group_keys, "actions", lit(1).alias("players")),
            zombies.select(*group_keys, lit(1).alias("zombies")),
        ]
    )
    measure_cols = combined_facts.drop(*group_keys).columns
    return (
        combined_facts.filter(all_not_null(*group_keys))
        .groupBy(*group_keys)
        .agg(*(or_zero(F.sum(name)).alias(name) for name in measure_cols))
        .join(zones, "zone_id", "left")
        .select(
            "zone_id",
            date_from_key("date_key").alias("date"),
            "zone_title",
            *measure_cols,
        )
    )


def get_ranking_page(players: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return one page of players sorted by experience descending, then username, then ID."""
    player_xp = players.select("player_id", "username", "xp")
    page = paginate(player_xp, [desc("xp"), "username", "player_id"], offset, limit)
    return page.select("place", *player_xp.columns)


def get_first_sessions(sessions: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the earliest session per name with its first action, from current source rows."""
    valid_sessions = sessions.filter(all_not_null("name", "created_on_utc")).select(
        "name",
        col("row_key").alias("session_id"),
        col("created_on_utc").alias("session_created_at"),
    )
    session_actions = actions.select(
        "session_id",
        col("id").alias("action_id"),
        col("created_on_utc").alias("action_created_at"),
    )
    first_actions = earliest_per_key(
        session_actions, ["session_id"], ["action_created_at", "action_id"]
    )
    return (
        earliest_per_key(valid_sessions, ["name"], ["session_created_at", "session_id"])
        .join(first_actions, "session_id", "left")
        .select(*valid_sessions.columns, "action_id", "action_created_at")
    )
