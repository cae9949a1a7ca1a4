"""Seeding jobs that read from a directory of landing tables.

Each job writes to the store at `store_dir`, or to a new temporary store if it is omitted.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from lootlake.functions.text import format_pairs
from lootlake.operators.joins import union_all
from lootlake.plans.defaults import MID_SEASON, SEASON_END
from lootlake.plans.seeding import players, tables
from lootlake.plans.seeding.crafting import CRAFTING_TABLES, seed_crafting
from lootlake.sources.landing import Landing
from lootlake.storage import Store


def _filter_by_extracted_at(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start:
        df = df.filter(col("extracted_at") >= lit(start))
    return df.filter(col("extracted_at") < lit(end)) if end else df


def register_known_players(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoffs: Sequence[datetime] = (MID_SEASON,),
) -> DataFrame:
    """Register players from their actions in batches split at `cutoffs`; return known players."""
    actions = Landing(spark, data_dir).rows("player_actions")
    store = Store(spark, store_dir)
    for batch_id, (start, end) in enumerate(
        zip([None, *cutoffs], [*cutoffs, None]), start=1
    ):
        inserted = players.register_players(
            store, _filter_by_extracted_at(actions, start, end), batch_id
        )
        logging.getLogger(__name__).info(
            "batch %d added %d players", batch_id, inserted.count()
        )
    return store.read(tables.KNOWN_PLAYERS)


def seed_recipes_if_empty(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoffs: Sequence[datetime] = (MID_SEASON,),
) -> DataFrame:
    """Seed the crafting tables up to each cutoff, then with all data; return row counts per call.

    A call inserts only if no recipes exist. If `store_dir` is set, its tables must already exist.
    """
    landing = Landing(spark, data_dir)
    store = Store(spark, store_dir)
    if store_dir is None:
        with store.transaction() as transaction:
            transaction.create(*CRAFTING_TABLES)
    return union_all(
        seed_crafting(
            store,
            landing.rows("recipe"),
            _filter_by_extracted_at(landing.rows("players"), None, end),
            _filter_by_extracted_at(landing.rows("craft_attempts"), None, end),
            call_no,
        )
        for call_no, end in enumerate([*cutoffs, None], start=1)
    )


def provision_starter_bases(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = SEASON_END,
) -> DataFrame:
    """Create starter bases for players with XP and no base; return the inserted rows."""
    landing = Landing(spark, data_dir)
    store = Store(spark, store_dir)
    players.import_bases(
        store,
        landing.current("bases"),
        landing.rows("base_rooms"),
        landing.rows("facilities"),
    )
    inserted = players.provision_bases(store, landing.current("players"), now)
    inserted["bases"] = inserted["bases"].select(
        "player_id", "pet_mood", lit(None).cast("int")
    )
    return union_all(
        df.toDF("player_id", "item", "level").select(
            "player_id", lit(table_name).alias("target_table"), "item", "level"
        )
        for table_name, df in inserted.items()
    )


def backfill_exam_attempts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    category: str = "acoustics",
    now: datetime = SEASON_END,
) -> DataFrame:
    """Backfill passes for veterans' unattempted exams in `category`; return the inserted rows."""
    landing = Landing(spark, data_dir)
    store = Store(spark, store_dir)
    players.import_attempts(store, landing.current("exam_attempts"))
    current_players = landing.current("players")
    exams = landing.rows("exam")
    inserted = players.backfill_passes(store, current_players, exams, category, now)
    answers = when(size("answers") > 0, format_pairs(col("answers")))
    report = inserted.drop("attempt_id", "course_category", "correct_count")
    return report.withColumn("answers", answers)


def grant_recipe_unlocks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = SEASON_END,
) -> DataFrame:
    """Grant veterans all level-gated and exam-gated recipes, and return all stored unlocks."""
    landing = Landing(spark, data_dir)
    store = Store(spark, store_dir)
    players.import_unlocks(store, landing.rows("topic_messages"))
    players.grant_unlocks(
        store, landing.current("players"), landing.rows("recipe"), now
    )
    return store.read(tables.RECIPE_UNLOCKS)
