"""Build fact tables from source rows.

Invalid rows are kept and sums and durations stay 64-bit integers; the loader validates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    forall,
    inline,
    inline_outer,
    json_object_keys,
    lit,
    size,
    when,
)

from lootlake.functions.columns import with_columns_once
from lootlake.functions.game import (
    ACTION_STATUSES,
    ACTION_TYPES,
    OFFERED,
    REQUESTED,
    SESSION_STATUSES,
)
from lootlake.functions.json_text import (
    INSTANT,
    INTEGER,
    QUANTITY,
    JsonField,
    entries,
    is_object,
    parse_json_strict,
    with_json_fields,
)
from lootlake.functions.text import decode_enum
from lootlake.functions.times import seconds_between, utc_date_key
from lootlake.operators.joins import join_child_aggregates, union_all
from lootlake.operators.versions import latest_per_key
from lootlake.plans.warehouse.loader import REJECT_REASON


def fact_trade(trades: DataFrame, items: DataFrame) -> DataFrame:
    """Return trades with their total offered and requested quantities."""
    return join_child_aggregates(
        trades.withColumnRenamed("row_key", "trade_id"),
        items,
        ["trade_id"],
        items_offered=F.sum(when(col("side") == OFFERED, col("quantity"))),
        items_requested=F.sum(when(col("side") == REQUESTED, col("quantity"))),
    ).withColumn("date_key", utc_date_key("created_on_utc"))


def fact_game_session(sessions: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return sessions with their player count and duration.

    The date key uses the creation time because a lobby may never start.
    """
    sessions = sessions.withColumnRenamed("row_key", "session_id")
    return join_child_aggregates(
        sessions, rosters, ["session_id"], player_count=count("*")
    ).withColumns(
        {
            "date_key": utc_date_key("created_on_utc"),
            "status": decode_enum("status", SESSION_STATUSES),
            "duration_seconds": seconds_between("started_at", "finished_at"),
        }
    )


def fact_player_action(actions: DataFrame) -> DataFrame:
    """Return timed player actions with their type and status enums decoded."""
    return actions.withColumnRenamed("id", "action_id").withColumns(
        {
            "date_key": utc_date_key("started_at"),
            "action_type": decode_enum("action_type", ACTION_TYPES),
            "status": decode_enum("status", ACTION_STATUSES),
        }
    )


def fact_exam_attempt(attempts: DataFrame) -> DataFrame:
    """Return exam attempts with their duration. `passed` is derived from status, not grade."""
    renamed = attempts.withColumnsRenamed(
        {"id": "attempt_id", "exam_record_id": "exam_id"}
    )
    return renamed.drop("answers").withColumns(
        {
            "date_key": utc_date_key("started_at"),
            "passed": col("status").eqNullSafe("passed"),
            "duration_seconds": seconds_between("started_at", "finished_at"),
        }
    )


def fact_exam_answer(attempts: DataFrame) -> DataFrame:
    """Explode exam attempts into one row per answer."""
    return attempts.select(
        col("id").alias("attempt_id"),
        utc_date_key("started_at").alias("date_key"),
        "player_id",
        col("exam_record_id").alias("exam_id"),
        "extracted_at",
        inline(entries("answers", INTEGER)).alias("question_id", "chosen_option"),
    )


def fact_resource_transaction(transactions: DataFrame) -> DataFrame:
    """Return ledger entries with the amount gathered: 0 if missing, null if unparseable."""
    result = col("result")
    is_missing = is_object("result") & ~array_contains(
        json_object_keys(result), "gathered"
    )
    parsed_amount = parse_json_strict(
        "result", "struct<gathered double>"
    ).gathered.try_cast("int")
    has_amount = (col("operation") == "gather") & result.isNotNull()
    amount = when(has_amount, coalesce(parsed_amount, when(is_missing, 0))).otherwise(0)
    return with_columns_once(transactions, amount_gathered=amount).withColumn(
        "date_key", utc_date_key("created_at")
    )


def fact_resource_balance(snapshots: DataFrame) -> DataFrame:
    """Explode inventory snapshots into one row per resource. An invalid entry rejects its snapshot.

    The loader keeps the latest row per resource and day, so a resource missing from a later
    snapshot retains its last balance for that day.
    """
    inventory = col("held")
    is_valid = forall(inventory, lambda entry: entry.value.isNotNull()).eqNullSafe(True)
    non_null_snapshots = snapshots.filter(col("resources").isNotNull()).select(
        utc_date_key("extracted_at").alias("snapshot_date_key"),
        col("row_key").alias("player_id"),
        "extracted_at",
        "resources",
    )
    # Inventories are so small on disk that one scan task may read millions. Repartition and
    # deduplicate first to parallelize parsing, skip duplicates and colocate each key's entries.
    deduplicated = non_null_snapshots.repartition(
        "snapshot_date_key", "player_id"
    ).distinct()
    return (
        with_columns_once(deduplicated, held=entries("resources", QUANTITY))
        .filter(inventory.isNull() | (size(inventory) > 0))
        .select(
            "snapshot_date_key",
            "player_id",
            "extracted_at",
            when(is_valid, inventory).alias("held"),
            when(~is_valid, col("resources")).alias("resources"),
            when(~is_valid, "unreadable_inventory").alias(REJECT_REASON),
        )
        .select("*", inline_outer(inventory).alias("resource_type_id", "quantity"))
        .drop("held")
    )


def fact_base_snapshot(
    bases: DataFrame, rooms: DataFrame, facilities: DataFrame, decorations: DataFrame
) -> DataFrame:
    """Return the latest snapshot per base and day, with aggregates over its child rows."""
    daily_snapshots = latest_per_key(
        bases.select(
            utc_date_key("extracted_at").alias("snapshot_date_key"),
            col("row_key").alias("player_id"),
            "pet_mood",
            "extracted_at",
        ),
        ["snapshot_date_key", "player_id"],
        ["extracted_at"],
    )
    return join_child_aggregates(
        daily_snapshots,
        union_base_children(rooms, facilities, decorations),
        ["player_id", "extracted_at"],
        rooms_claimed=count_if(col("child") == "room"),
        barricade_levels=F.sum("barricade_level"),
        facility_levels=F.sum("level"),
        decorations=count_if(col("child") == "decoration"),
        morale_bonus=F.sum("morale_bonus"),
    )


def union_base_children(
    rooms: DataFrame, facilities: DataFrame, decorations: DataFrame
) -> DataFrame:
    """Union and deduplicate the child tables, tagged by `child` type, so they share shuffles."""
    dfs_by_kind = {"room": rooms, "facility": facilities, "decoration": decorations}
    tagged = (df.withColumn("child", lit(kind)) for kind, df in dfs_by_kind.items())
    return union_all(tagged).distinct()


def fact_craft(attempts: DataFrame) -> DataFrame:
    """Return crafting attempts with a success flag and duration."""
    return attempts.withColumnRenamed("row_key", "craft_id").withColumns(
        {
            "date_key": utc_date_key("created_at"),
            "succeeded": col("status").eqNullSafe("completed"),
            "duration_seconds": seconds_between("created_at", "completed_at"),
        }
    )


def fact_zombie_instance(documents: DataFrame) -> DataFrame:
    """Parse spawned zombie instances from their JSON documents."""
    return with_json_fields(
        documents.withColumnRenamed("row_key", "instance_id"),
        "doc",
        zombie_type_id=JsonField("typeId"),
        category=JsonField("category"),
        zone_id=JsonField("worldZoneId"),
        spawn_point=JsonField("spawnPoint"),
        cycle_id=JsonField("cycleId"),
        health=JsonField("health", INTEGER),
        spawned_at=JsonField("createdAt", INSTANT),
    ).withColumn("date_key", utc_date_key("spawned_at"))
