"""Build dimension tables from the current source rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    sort_array,
    struct,
    transform,
    weekday,
    year,
)

from lootlake.functions.game import level_from_xp, parse_recipe_ingredients
from lootlake.functions.json_text import (
    BOOLEAN,
    INTEGER,
    JsonField,
    json_array_size,
    with_json_fields,
)
from lootlake.functions.numbers import or_zero
from lootlake.functions.text import default_if_blank
from lootlake.functions.times import date_key
from lootlake.operators.joins import join_child_aggregates

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2030, 12, 31)


def dim_date(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension with one row per day from `start` to `end`, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("date")
    ).select(
        date_key("date").alias("date_key"),
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        dayofmonth("date").alias("day"),
        date_format("date", "EEEE").alias("weekday"),
        (weekday("date") >= 5).alias("is_weekend"),
    )


def dim_player(players: DataFrame) -> DataFrame:
    """Return public profile fields and level. The column allowlist excludes private fields."""
    return players.select(
        col("id").alias("player_id"),
        "username",
        "nickname",
        "group_name",
        "xp",
        level_from_xp("xp").cast("int").alias("level"),
        col("created_on_utc").alias("registered_at"),
        "extracted_at",
    )


def dim_exam(exams: DataFrame) -> DataFrame:
    """Return exams with a question count in place of the question list."""
    return exams.select(
        col("id").alias("exam_id"),
        col("name").alias("course_name"),
        "course_category",
        "passing_threshold",
        or_zero(json_array_size("questions")).alias("question_count"),
    )


def dim_room(rooms: DataFrame, zones: DataFrame, spawn_points: DataFrame) -> DataFrame:
    """Denormalize zone attributes and spawn point counts onto rooms; drop rooms with no zone."""
    spawn_room_ids = spawn_points.select(col("parent_id").alias("id"))
    zone_lookup = zones.select(
        col("id").alias("parent_id"),
        col("code").alias("zone_name"),
        col("name").alias("zone_title"),
        col("unlocked").alias("zone_unlocked"),
    )
    return (
        join_child_aggregates(rooms, spawn_room_ids, ["id"], spawn_points=count("*"))
        .join(zone_lookup, "parent_id")
        .withColumnsRenamed({"code": "room_name", "name": "full_room_name"})
    )


def dim_resource_type(resource_types: DataFrame) -> DataFrame:
    return resource_types.select(
        col("code").alias("resource_type_id"), "name", "stackable"
    )


def dim_recipe(recipes: DataFrame) -> DataFrame:
    """Return recipes with ingredients formatted in position order, e.g. 'timber x3, chalk x1'."""

    def to_sortable_struct(ingredient: Column) -> Column:
        text = concat(
            ingredient.resource_type, lit(" x"), ingredient.amount.cast("string")
        )
        return struct(
            ingredient.position.isNull(), ingredient.position, text.alias("text")
        )

    sorted_ingredients = sort_array(
        transform(parse_recipe_ingredients(), to_sortable_struct)
    )
    return recipes.select(
        col("code").alias("recipe_id"),
        "name",
        "output_item",
        default_if_blank("unlock_type", "none").alias("unlock_type"),
        concat_ws(", ", sorted_ingredients["text"]).alias("ingredients"),
    )


def dim_zombie_type(zombie_types: DataFrame) -> DataFrame:
    """Parse zombie types from their JSON documents. `curable` defaults to false."""
    return with_json_fields(
        zombie_types.select(col("code").alias("zombie_type_id"), "doc"),
        "doc",
        name=JsonField("name"),
        category=JsonField("category"),
        base_health=JsonField("baseHealth", INTEGER),
        attack_strength=JsonField("attackStrength", INTEGER),
        special_ability=JsonField("specialAbility"),
        curable=JsonField("curable", BOOLEAN),
    ).fillna({"curable": False})
