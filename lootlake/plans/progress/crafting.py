"""Recipe unlock states and ingredient shortfalls per player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from lootlake.functions.columns import let, with_columns_once
from lootlake.functions.game import (
    level_from_xp,
    parse_recipe_ingredients,
    sum_per_resource,
)
from lootlake.functions.json_text import parse_json_strict
from lootlake.functions.numbers import array_sum, or_zero
from lootlake.functions.text import default_if_blank, format_pairs
from lootlake.operators.joins import union_all, cross_join_catalogue
from lootlake.plans.economy.inventories import parse_resources

# The conditions under which a recipe unlocks.
ALWAYS = "none"
BY_LEVEL = "playerLevel"
BY_EXAM = "examPassed"
BY_ZONE = "zoneUnlocked"
BY_RESOURCE = "resourceDiscovered"


def get_passed_exams(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Return (player_id, code) for every passed attempt at a known exam."""
    exam_codes = exams.select(col("id").alias("exam_record_id"), "code")
    passed_attempts = attempts.filter(col("status") == "passed")
    return passed_attempts.join(exam_codes, "exam_record_id").select(
        "player_id", "code"
    )


def get_discovered_resources(inventories: DataFrame) -> DataFrame:
    """Return (player_id, code) for every resource in an inventory, including zero balances."""
    entry = explode(parse_json_strict("resources", "map<string, double>")).alias(
        "code", "number"
    )
    resources = inventories.select(col("row_key").alias("player_id"), entry)
    return resources.filter(col("number").isNotNull()).drop("number")


def compute_unlock_states(
    players: DataFrame,
    recipes: DataFrame,
    passed: DataFrame | None,
    zones: DataFrame | None,
    discovered: DataFrame | None,
) -> DataFrame:
    """Compute whether each recipe is `unlocked` for each player.

    An input that is None could not be read: its recipes stay locked and are marked `unavailable`.
    Each player's earned recipes are aggregated into one set, bounded by the catalogue size. The
    cross join with all recipes runs last, so its output is never shuffled.
    """
    unlock_type = col("unlock_type")
    rules = recipes.select(
        col("code").alias("recipe_id"),
        default_if_blank("unlock_type", ALWAYS).alias("unlock_type"),
        "unlock_min_level",
        col("unlock_ref").alias("code"),
    )
    player_progress = players.select(
        col("id").alias("player_id"), level_from_xp("xp").alias("level")
    )
    meets_min_level = (unlock_type == BY_LEVEL) & (
        col("level") >= col("unlock_min_level")
    )
    is_unlocked = (unlock_type == ALWAYS) | meets_min_level

    if zones is not None:
        zone_states = zones.groupBy("code").agg(
            bool_or("unlocked").alias("zone_is_open")
        )
        rules = rules.join(zone_states, "code", "left")
        is_unlocked |= (unlock_type == BY_ZONE) & col("zone_is_open")

    player_inputs = {BY_EXAM: passed, BY_RESOURCE: discovered}
    achievement_dfs = [
        df.withColumn("unlock_type", lit(rule_type))
        for rule_type, df in player_inputs.items()
        if df is not None
    ]
    if achievement_dfs:
        earned_recipes = (
            union_all(achievement_dfs)
            .join(
                rules.select("unlock_type", "code", "recipe_id"),
                ["unlock_type", "code"],
            )
            .groupBy("player_id")
            .agg(collect_set("recipe_id").alias("earned"))
        )
        player_progress = player_progress.join(earned_recipes, "player_id", "left")
        is_unlocked |= array_contains("earned", col("recipe_id"))

    unavailable_types = [
        rule_type
        for rule_type, df in {**player_inputs, BY_ZONE: zones}.items()
        if df is None
    ]
    return cross_join_catalogue(player_progress, rules).select(
        "player_id",
        "recipe_id",
        "unlock_type",
        is_unlocked.eqNullSafe(True).alias("unlocked"),
        unlock_type.isin(unavailable_types).alias("unavailable"),
    )


def compute_shortfalls(
    requests: DataFrame, recipes: DataFrame, inventories: DataFrame
) -> DataFrame:
    """Return ingredient shortfalls per distinct (player_id, recipe_id). Balances default to 0."""
    requirements = recipes.select(
        col("code").alias("recipe_id"),
        sum_per_resource(parse_recipe_ingredients()).alias("needs"),
    )
    player_resources = inventories.select(
        col("row_key").alias("player_id"), "resources"
    )

    def find_missing_ingredients(balances: Column) -> Column:
        def to_shortfall(ingredient: Column) -> Column:
            deficit = ingredient.amount - or_zero(
                try_element_at(balances, ingredient.resource_type)
            )
            return struct(
                ingredient.resource_type.alias("name"), deficit.alias("value")
            )

        return F.filter(
            transform("needs", to_shortfall), lambda shortfall: shortfall.value > 0
        )

    enriched_requests = (
        requests.filter(col("player_id").isNotNull())
        .select("player_id", "recipe_id")
        .distinct()
        .join(requirements, "recipe_id")
        .join(player_resources, "player_id", "left")
    )
    missing_total = or_zero(array_sum(col("gaps.value")))
    return with_columns_once(
        enriched_requests,
        gaps=let(map_from_entries(parse_resources()), find_missing_ingredients),
    ).select(
        "player_id",
        "recipe_id",
        format_pairs(col("gaps")).alias("missing"),
        missing_total.alias("missing_total"),
        (missing_total == 0).alias("craftable"),
    )
