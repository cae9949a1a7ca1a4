"""Zone, room, base and zombie queries over a directory of landing tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lootlake.plans.defaults import SEASON_END
from lootlake.plans.warehouse.facts import union_base_children
from lootlake.plans.warehouse.tables import DIM_ZOMBIE_TYPE, FACT_ZOMBIE_INSTANCE
from lootlake.plans.world import bases, definitions, rooms
from lootlake.sources.landing import Landing
from lootlake.storage import Store


def _read_room_map(landing: Landing) -> DataFrame:
    return rooms.build_room_map(landing.rows("room"), landing.rows("zone"))


def zone_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per zone with its rooms, unlock status and unlock time."""
    inputs = map(Landing(spark, data_dir).rows, ("zone", "room", "topic_messages"))
    return definitions.build_zone_documents(*inputs)


def room_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each room's outgoing connections, with the destination's zone and resource type."""
    landing = Landing(spark, data_dir)
    return rooms.get_room_connections(
        _read_room_map(landing), landing.rows("resource_type")
    )


def claimable_rooms(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert newly claimable rooms and return the updated table."""
    landing = Landing(spark, data_dir)
    store = Store(spark, store_dir)
    rooms.add_claimable_rooms(
        store, _read_room_map(landing), landing.rows("topic_messages")
    )
    return store.read(rooms.CLAIMABLE_ROOMS)


def base_resource_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each base to the nearest room that yields each resource."""
    landing = Landing(spark, data_dir)
    return rooms.compute_resource_distances(
        _read_room_map(landing), landing.rows("base_rooms")
    )


def room_clear_loot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the loot that each player has earned by clearing rooms."""
    return rooms.compute_room_clear_loot(
        Landing(spark, data_dir).current("player_actions")
    )


def base_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested record per base with its rooms, facilities and decorations."""
    landing = Landing(spark, data_dir)
    children = union_base_children(
        *map(landing.rows, ("base_rooms", "facilities", "decorations"))
    )
    return bases.build_base_documents(landing.current("bases"), children)


def defense_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events where a base's defense rating changed."""
    return bases.detect_defense_changes(Landing(spark, data_dir).rows("topic_messages"))


def validate_zombie_types(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected zombie types to separate tables and return validation results."""
    check_results = definitions.check_zombie_types(
        Landing(spark, data_dir).rows("zombie_type")
    )
    definitions.write_zombie_types(Store(spark, store_dir), check_results)
    is_valid = (col("reasons") == "").alias("valid")
    return check_results.select("zombie_type_id", is_valid, "reasons", "missing_fields")


def live_zombies(
    spark: SparkSession, data_dir: str, now: datetime = SEASON_END
) -> DataFrame:
    """List the zombies that are alive as of `now`."""
    landing = Landing(spark, data_dir)
    zombies = FACT_ZOMBIE_INSTANCE.rows(landing)
    zombie_types = DIM_ZOMBIE_TYPE.rows(landing)
    return bases.get_live_zombies(zombies, zombie_types, now)
