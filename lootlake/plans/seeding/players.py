"""Seed initial player data: registry entries, bases, passed exams and recipe unlocks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from lootlake.functions.columns import with_columns_once
from lootlake.functions.game import answer_key, parse_exam_questions
from lootlake.functions.json_text import INTEGER, JsonField, entries
from lootlake.operators.joins import salted_join, cross_join_catalogue
from lootlake.plans.progress.crafting import BY_EXAM, BY_LEVEL
from lootlake.plans.seeding import tables
from lootlake.plans.seeding.inserts import InsertBatch, insert_with_children
from lootlake.sources.messages import parse_published_events
from lootlake.storage import Store, Table

VETERAN_XP = 1500

# Starter base contents as item -> (regular level, veteran level). None omits the item.
STARTER_ROOMS = {"home": (1, 3), "library": (None, 1)}
STARTER_FACILITIES = {"storage": (1, 2), "workshop": (None, 1)}


def _is_veteran() -> Column:
    return col("xp") >= VETERAN_XP


def _get_veteran_ids(players: DataFrame) -> DataFrame:
    return players.filter(_is_veteran()).select(col("id").alias("player_id"))


def register_players(store: Store, actions: DataFrame, batch_id: int) -> DataFrame:
    """Insert new players from a batch of actions into `known_players`; return the inserted rows."""
    first_seen = actions.groupBy("player_id").agg(
        F.min("started_at").alias("first_seen_at")
    )
    candidates = first_seen.withColumn("inserted_by", lit(batch_id))
    with store.transaction() as transaction:
        return transaction.insert_absent(tables.KNOWN_PLAYERS, candidates)


def import_bases(
    store: Store, bases: DataFrame, rooms: DataFrame, facilities: DataFrame
) -> None:
    """Insert missing current bases along with the rooms and facilities from the same snapshot."""
    bases = bases.withColumnRenamed("row_key", "player_id")
    snapshot_keys = bases.select("player_id", "extracted_at")
    children = [
        (table, salted_join(df.distinct(), snapshot_keys, snapshot_keys.columns))
        for table, df in ((tables.BASE_ROOMS, rooms), (tables.FACILITIES, facilities))
    ]
    with store.transaction() as transaction:
        insert_with_children(transaction, (tables.BASES, bases), children)


def provision_bases(
    store: Store, players: DataFrame, now: datetime
) -> dict[str, DataFrame]:
    """Create starter bases for players with XP and no base; return the inserted rows by table."""
    eligible = players.filter(col("xp") > 0).select(col("id").alias("player_id"), "xp")

    def build_starter_batch(table: Table, item_levels: dict[str, tuple]) -> InsertBatch:
        item_structs = (
            struct(
                lit(item),
                when(_is_veteran(), veteran).otherwise(regular).alias("level"),
            )
            for item, (regular, veteran) in item_levels.items()
        )
        df = eligible.select("player_id", inline(array(*item_structs))).dropna()
        return table, df.toDF(*table.schema.names)

    mood = when(_is_veteran(), "happy").otherwise("content")
    bases = eligible.withColumns({"pet_mood": mood, "created_at": lit(now)})
    children = [
        build_starter_batch(tables.BASE_ROOMS, STARTER_ROOMS),
        build_starter_batch(tables.FACILITIES, STARTER_FACILITIES),
    ]
    with store.transaction() as transaction:
        return insert_with_children(transaction, (tables.BASES, bases), children)


def import_attempts(store: Store, attempts: DataFrame) -> None:
    """Upsert the current exam attempts into the attempts table."""
    renamed = attempts.withColumnsRenamed(
        {"id": "attempt_id", "exam_record_id": "exam_id"}
    )
    derived_columns = {
        "encounter_id": lit(None),
        "answers": entries("answers", INTEGER),
    }
    with store.transaction() as transaction:
        transaction.upsert(tables.ATTEMPTS, renamed.withColumns(derived_columns))


def backfill_passes(
    store: Store, players: DataFrame, exams: DataFrame, category: str, now: datetime
) -> DataFrame:
    """Backfill a perfect-score attempt for each veteran's unattempted exams in `category`.

    Also grant the category's achievement to veterans who lack it. Return the inserted attempts.
    """
    if exams.isEmpty():
        raise ValueError("the catalogue has no exams")
    category_exams = exams.filter(col("course_category") == category)
    exam_info = with_columns_once(
        category_exams, questions=parse_exam_questions()
    ).select(
        col("id").alias("exam_id"),
        "course_category",
        array_size("questions").alias("total_questions"),
        answer_key(col("questions")).alias("answers"),
    )
    veterans = _get_veteran_ids(players)
    started_at = now - timedelta(days=1)
    attempt_columns = {
        "attempt_id": format_string("seed:%d:%s", "exam_id", "player_id"),
        "encounter_id": format_string("seed_encounter_%d", "exam_id"),
        "status": lit("passed"),
        "grade": lit(100),
        "correct_count": col("total_questions"),
        "started_at": lit(started_at),
        "finished_at": lit(started_at + timedelta(minutes=10)),
    }
    achievement = {
        "achievement": lit(f"allExamsPassed:{category}"),
        "earned_at": lit(now),
    }
    with store.transaction() as transaction:
        exam_ids = exam_info.select("exam_id")
        keys = cross_join_catalogue(veterans, exam_ids)
        existing = (
            transaction.read(tables.ATTEMPTS)
            .join(exam_ids, "exam_id")
            .select(*keys.columns)
        )
        missing = keys.join(existing.distinct(), keys.columns, "left_anti").join(
            exam_info, "exam_id"
        )
        transaction.insert_absent(
            tables.ACHIEVEMENTS, veterans.withColumns(achievement)
        )
        return transaction.insert_absent(
            tables.ATTEMPTS, missing.withColumns(attempt_columns)
        )


def import_unlocks(store: Store, messages: DataFrame) -> None:
    """Insert missing recipe unlocks from the crafting service's `RecipeUnlocked` events."""
    fields = {"player_id": JsonField("playerId"), "recipe_id": JsonField("recipeId")}
    unlocks = (
        parse_published_events(messages, ["RecipeUnlocked"], **fields)
        .groupBy(*fields)
        .agg(F.min("published_at").alias("unlocked_at"), lit(False).alias("granted"))
    )
    with store.transaction() as transaction:
        transaction.insert_absent(tables.RECIPE_UNLOCKS, unlocks)


def grant_unlocks(
    store: Store, players: DataFrame, recipes: DataFrame, now: datetime
) -> DataFrame:
    """Unlock every level-gated and exam-gated recipe for veterans; return the inserted rows."""
    gated = recipes.filter(col("unlock_type").isin(BY_LEVEL, BY_EXAM))
    keys = cross_join_catalogue(
        _get_veteran_ids(players), gated.select(col("code").alias("recipe_id"))
    )
    grants = keys.withColumns({"unlocked_at": lit(now), "granted": lit(True)})
    with store.transaction() as transaction:
        return transaction.insert_absent(tables.RECIPE_UNLOCKS, grants)
