"""Transforms for nested base records, defense rating changes and live zombies."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, sort_array, struct, when

from lootlake.functions.columns import ColumnOrName
from lootlake.functions.json_text import INTEGER, JsonField
from lootlake.functions.numbers import or_zero
from lootlake.functions.times import is_active_at, shift_timestamp
from lootlake.operators.history import detect_changes
from lootlake.operators.joins import salted_join, union_all
from lootlake.sources.messages import parse_published_events

ZOMBIE_LIFETIME = timedelta(hours=4)


def build_base_documents(bases: DataFrame, children: DataFrame) -> DataFrame:
    """Build one record per current base, with sorted arrays of child rows from the same snapshot.

    `children` is the output of `union_base_children`. It is joined to the bases before
    aggregation, so arrays only collect rows that belong in the output record.
    """
    bases = bases.select(col("row_key").alias("player_id"), "extracted_at", "pet_mood")
    matched_children = salted_join(children, bases, ["player_id", "extracted_at"])

    def collect_children(child_type: str, *fields: ColumnOrName) -> Column:
        return sort_array(
            collect_list(when(col("child") == child_type, struct(*fields)))
        )

    decoration_id = col("row_key").alias("decoration_id")
    return (
        union_all([bases, matched_children])
        .groupBy("player_id", "pet_mood")
        .agg(
            or_zero(F.sum("morale_bonus")).alias("morale_bonus"),
            collect_children("room", "room_id", "barricade_level").alias("rooms"),
            collect_children("facility", "facility_type", "level").alias("facilities"),
            collect_children("decoration", decoration_id, "item_id").alias(
                "decorations"
            ),
        )
    )


def detect_defense_changes(messages: DataFrame) -> DataFrame:
    """Return the events where a base's defense rating differs from its previous value."""
    events = parse_published_events(
        messages,
        ["BaseDefenseChanged"],
        player_id=JsonField("playerId"),
        defense_rating=JsonField("defenseRating", INTEGER),
    ).distinct()
    order_by = ["published_at", "message_id"]
    return detect_changes(
        events, ["player_id"], order_by, "defense_rating", "previous_rating"
    ).select(
        "message_id",
        "player_id",
        col("published_at").alias("changed_at"),
        "previous_rating",
        "defense_rating",
    )


def get_live_zombies(
    zombies: DataFrame,
    zombie_types: DataFrame,
    now: datetime,
    lifetime: timedelta = ZOMBIE_LIFETIME,
) -> DataFrame:
    """Return spawned zombies that have not expired at `now`, with their type's `curable` flag."""
    curable_by_type = zombie_types.groupBy("zombie_type_id").agg(
        bool_or("curable").alias("curable")
    )
    return (
        zombies.filter(is_active_at("spawned_at", lifetime, now))
        .join(curable_by_type, "zombie_type_id", "left")
        .select("instance_id", "zombie_type_id", "zone_id", "curable", "spawned_at")
        .withColumn("expires_at", shift_timestamp("spawned_at", lifetime))
    )
