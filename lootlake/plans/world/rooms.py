"""Room map transforms: connections, claimable rooms, resource distances and loot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from lootlake.functions.columns import all_not_null
from lootlake.functions.game import ACTION_STATUSES, ACTION_TYPES, started_minutes
from lootlake.functions.json_text import STRINGS, JsonField, parse_json_strict
from lootlake.functions.text import slugify
from lootlake.operators.graph import nearest_targets
from lootlake.operators.versions import earliest_per_key
from lootlake.sources.messages import parse_published_events
from lootlake.storage import Store, Table

CLAIMABLE_ROOMS = Table(
    "claimable_rooms",
    "room_id string, zone_id string, origin string, unlocked_at timestamp",
    key=["room_id"],
)


def build_room_map(rooms: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each room with its zone, if any, and the ID of the resource type it yields."""
    zone_lookup = zones.select("id", "code", "unlocked").toDF(
        "parent_id", "zone_id", "zone_unlocked"
    )
    return rooms.join(zone_lookup, "parent_id", "left").select(
        col("code").alias("room_id"),
        "room_type",
        "zone_id",
        "zone_unlocked",
        slugify("resource_type").alias("resource_type_id"),
        "connects_to",
    )


def _explode_links(room_map: DataFrame) -> DataFrame:
    neighbours = array_distinct(parse_json_strict("connects_to", "array<string>"))
    return room_map.select("room_id", explode(neighbours).alias("neighbour_id"))


def get_room_connections(room_map: DataFrame, resource_types: DataFrame) -> DataFrame:
    """Return directed edges between known rooms in `room_map`, with destination attributes."""
    neighbours = room_map.drop("connects_to").withColumnRenamed(
        "room_id", "neighbour_id"
    )
    known_resources = resource_types.select(
        col("code").alias("resource_type_id"), lit(True).alias("known_resource")
    ).distinct()
    return (
        _explode_links(room_map)
        .join(neighbours, "neighbour_id")
        .join(known_resources, "resource_type_id", "left")
        .select("room_id", *neighbours.columns, "known_resource")
        .fillna({"known_resource": False})
    )


def add_claimable_rooms(store: Store, room_map: DataFrame, messages: DataFrame) -> None:
    """Insert rooms from unlocked zones, then from unlock events. Existing rows are unchanged."""
    catalog_rooms = room_map.filter("zone_unlocked").withColumns(
        {"origin": lit("catalog"), "unlocked_at": lit(None)}
    )
    unlocks = parse_published_events(
        messages,
        ["ZoneUnlocked"],
        zone_id=JsonField("zoneId"),
        rooms=JsonField("roomsAdded", STRINGS),
    )
    exploded = unlocks.withColumn("room_id", explode(array_compact("rooms"))).drop(
        "rooms"
    )
    event_rooms = earliest_per_key(
        exploded, ["room_id"], ["published_at", "message_id"]
    ).withColumns({"origin": lit("event"), "unlocked_at": col("published_at")})
    with store.transaction() as transaction:
        transaction.insert_absent(CLAIMABLE_ROOMS, catalog_rooms)
        transaction.insert_absent(CLAIMABLE_ROOMS, event_rooms)


def compute_resource_distances(room_map: DataFrame, base_rooms: DataFrame) -> DataFrame:
    """Find each base's nearest room per resource, from any of its rooms in the latest snapshot.

    The graph search runs once over unlocked rooms; the result is joined to each player's rooms.
    """
    unlocked_rooms = room_map.filter("zone_unlocked")
    targets = unlocked_rooms.filter(all_not_null("resource_type_id")).select(
        "room_id", "resource_type_id"
    )
    distances = nearest_targets(
        _explode_links(unlocked_rooms).toDF("origin", "destination"),
        targets.toDF("node", "kind"),
    )
    latest_ts = base_rooms.agg(F.max("extracted_at")).scalar()
    snapshot = base_rooms.filter(
        (col("extracted_at") == latest_ts) & all_not_null("player_id")
    )
    start_nodes = snapshot.select("player_id", col("room_id").alias("node")).distinct()
    reachable = start_nodes.join(distances, "node")
    return earliest_per_key(
        reachable.drop("node"), ["player_id", "kind"], ["hops", "target"]
    ).toDF("player_id", "resource_type_id", "hops", "room_id")


def compute_room_clear_loot(actions: DataFrame) -> DataFrame:
    """Sum each player's loot from completed room clears, at one item per started minute."""
    is_clear = col("action_type") == ACTION_TYPES.index("clear")
    is_completed = col("status") == ACTION_STATUSES.index("completed")
    return (
        actions.filter(is_clear & is_completed)
        .groupBy("player_id")
        .agg(
            count("*").alias("clears"),
            count_distinct("target_node_id").alias("rooms"),
            F.sum(started_minutes("duration_seconds")).alias("loot"),
        )
    )
