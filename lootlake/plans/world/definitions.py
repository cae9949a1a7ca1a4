"""Transforms and validation for designer-authored zone and zombie type definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array

from lootlake.functions.json_text import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    JsonType,
    JsonField,
    with_json_fields,
)
from lootlake.functions.numbers import or_zero
from lootlake.functions.text import is_non_empty
from lootlake.operators.validation import violated_rules
from lootlake.sources.messages import parse_published_events
from lootlake.storage import Store, Table

# Allowed categories and required JSON fields for a zombie type definition.
ZOMBIE_CATEGORIES = ("professor", "tourist", "infected")
REQUIRED_FIELDS = {
    "category": STRING,
    "name": STRING,
    "baseHealth": INTEGER,
    "attackStrength": INTEGER,
    "moveSpeed": NUMBER,
    "specialAbility": STRING,
}

VALID_ZOMBIE_TYPES = Table(
    "valid_zombie_types", "zombie_type_id string, doc string", key=["zombie_type_id"]
)
REJECTED_ZOMBIE_TYPES = Table(
    "rejected_zombie_types",
    f"{VALID_ZOMBIE_TYPES.columns}, reasons string, missing_fields string",
    key=["zombie_type_id"],
)


def build_zone_documents(
    zones: DataFrame, rooms: DataFrame, messages: DataFrame
) -> DataFrame:
    """Build one record per zone with its earliest unlock time, if any, and sorted room codes."""
    rooms_by_zone = rooms.groupBy(col("parent_id").alias("id")).agg(
        sort_array(collect_list("code")).alias("rooms")
    )
    first_unlocks = (
        parse_published_events(messages, ["ZoneUnlocked"], code=JsonField("zoneId"))
        .groupBy("code")
        .agg(F.min("published_at").alias("unlocked_at"))
    )
    is_unlocked = col("unlocked").eqNullSafe(True) | col("unlocked_at").isNotNull()
    return (
        zones.join(rooms_by_zone, "id", "left")
        .join(first_unlocks, "code", "left")
        .select(
            col("code").alias("zone_id"),
            "name",
            is_unlocked.alias("unlocked"),
            "unlocked_at",
            coalesce("rooms", array()).alias("rooms"),
        )
    )


def check_zombie_types(zombie_types: DataFrame) -> DataFrame:
    """Validate each zombie type and return it with its `missing_fields` and rejection `reasons`."""
    fields = {
        name: JsonField(name, json_type) for name, json_type in REQUIRED_FIELDS.items()
    }
    parsed = with_json_fields(
        zombie_types.select(col("code").alias("zombie_type_id"), "doc"),
        "doc",
        **fields,
        curable=JsonField("curable", BOOLEAN),
        cure=JsonField(
            "cureRequirement", JsonType("struct<resourceType string, amount double>")
        ),
    )
    missing = violated_rules(
        {name: ~is_non_empty(col(name).cast("string")) for name in fields}
    )
    has_cure = is_non_empty("cure.resourceType") & (or_zero("cure.amount") > 0)
    rules = {
        "missing_fields": missing != "",
        "bad_category": ~col("category").isin("", *ZOMBIE_CATEGORIES),
        "bad_cure_requirement": col("curable") & ~has_cure,
    }
    reasons = violated_rules(rules).alias("reasons")
    return parsed.select(
        "zombie_type_id", "doc", reasons, missing.alias("missing_fields")
    )


def write_zombie_types(store: Store, check_results: DataFrame) -> None:
    """Overwrite the valid and rejected type tables with the output of `check_zombie_types`."""
    with store.transaction() as transaction:
        transaction.replace(
            VALID_ZOMBIE_TYPES, check_results.filter(col("reasons") == "")
        )
        transaction.replace(
            REJECTED_ZOMBIE_TYPES, check_results.filter(col("reasons") != "")
        )
