"""Seed the crafting service's tables if its recipes table is empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from lootlake.operators.joins import union_all
from lootlake.operators.versions import latest_per_key
from lootlake.plans.seeding.inserts import insert_if_empty
from lootlake.plans.seeding.tables import CRAFT_ATTEMPTS, KNOWN_PLAYERS, RECIPES
from lootlake.storage import Store

CRAFTING_TABLES = (RECIPES, KNOWN_PLAYERS, CRAFT_ATTEMPTS)


def _count_rows(**dfs: DataFrame) -> DataFrame:
    """Return a single row with one row count column per named DataFrame."""
    tagged = union_all(df.select(lit(name).alias("part")) for name, df in dfs.items())
    return tagged.agg(*(count_if(col("part") == name).alias(name) for name in dfs))


def seed_crafting(
    store: Store,
    recipes: DataFrame,
    players: DataFrame,
    crafts: DataFrame,
    call_no: int,
) -> DataFrame:
    """Seed recipes, players and craft attempts if no recipes exist; return row counts per table."""
    known_players = players.groupBy(col("id").alias("player_id")).agg(
        F.min("created_on_utc").alias("first_seen_at"),
        lit(call_no).alias("inserted_by"),
    )
    attempts = latest_per_key(
        crafts.withColumnRenamed("row_key", "craft_id"), ["craft_id"], ["extracted_at"]
    )
    batches = [
        (
            RECIPES,
            recipes.withColumnRenamed("code", "recipe_id").dropDuplicates(
                ["recipe_id"]
            ),
        ),
        (KNOWN_PLAYERS, known_players),
        (CRAFT_ATTEMPTS, attempts),
    ]
    with store.transaction() as transaction:
        inserted = insert_if_empty(transaction, RECIPES, batches)
    return union_all(
        _count_rows(
            rows_offered=candidates,
            rows_inserted=(
                candidates.limit(0) if inserted is None else inserted[table.name]
            ),
            rows_stored=transaction.read(table),
        ).select(
            lit(call_no).alias("call_no"),
            lit(table.name).alias("table_name"),
            lit(inserted is None).alias("skipped"),
            "*",
        )
        for table, candidates in batches
    )
