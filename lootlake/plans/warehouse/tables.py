"""Star schema table definitions, with the source and transform for each table.

There are no foreign keys: sources load independently, so a fact may reference a missing row.
"""

from __future__ import annotations

from collections.abc import Sequence

from lootlake.plans.warehouse import dimensions, facts
from lootlake.plans.warehouse.increments import (
    changed_days,
    parent_child_increment,
    every_new_row,
    newer_rows,
)
from lootlake.plans.warehouse.loader import TableLoad
from lootlake.storage import Table, hash_of

AUDIT_COLUMNS = ("extracted_at", "loaded_at")


def warehouse_table(
    name: str,
    columns: str,
    key: Sequence[str],
    optional: Sequence[str] = (),
    partition: str | None = None,
    versioned: bool = True,
    buckets: int = 1,
) -> Table:
    """Define a table from 'name type' pairs. Columns are NOT NULL unless listed in `optional`.

    Adds `loaded_at` and, for `versioned` tables, the source row's `extracted_at`. Rows are
    located by the hash of their key. Set `buckets` for unpartitioned tables that grow over time.
    """
    fields = [" ".join(field.split()) for field in columns.split(", ")]
    fields += ["extracted_at timestamp"] * versioned + ["loaded_at timestamp"]
    ddl = ", ".join(f if f.split()[0] in optional else f"{f} not null" for f in fields)
    version_col = "extracted_at" if versioned else None
    return Table(
        name, ddl, key, partition, version_col, locator=hash_of(*key), buckets=buckets
    )


DIM_DATE = Table(
    "dim_date",
    "date_key int, date date, year int, month int, day int, weekday string, is_weekend boolean",
    key=["date_key"],
)

DIM_PLAYER = TableLoad(
    warehouse_table(
        "dim_player",
        "player_id string, username string, nickname string, group_name string, xp int, "
        "level int, registered_at timestamp",
        key=["player_id"],
        buckets=16,
    ),
    source="player",
    inputs=["players"],
    transform=dimensions.dim_player,
    unique_keys=True,
    increment=newer_rows,
)

FACT_TRADE = TableLoad(
    warehouse_table(
        "fact_trade",
        "trade_id string, date_key int, from_player_id string, to_player_id string, "
        "items_offered int, items_requested int",
        key=["trade_id"],
        partition="date_key",
    ),
    source="player",
    inputs=["trades", "trade_items"],
    transform=facts.fact_trade,
    unique_keys=True,
    increment=parent_child_increment("trade_id"),
)

FACT_GAME_SESSION = TableLoad(
    warehouse_table(
        "fact_game_session",
        "session_id string, date_key int, zone_id string, status string, player_count int, "
        "max_players int, cycle_number int, started_at timestamp, finished_at timestamp, "
        "duration_seconds int",
        key=["session_id"],
        optional=["started_at", "finished_at", "duration_seconds"],
        partition="date_key",
    ),
    source="game",
    inputs=["game_sessions", "session_players"],
    transform=facts.fact_game_session,
    unique_keys=True,
    increment=parent_child_increment("session_id"),
)

FACT_PLAYER_ACTION = TableLoad(
    warehouse_table(
        "fact_player_action",
        "action_id string, date_key int, session_id string, player_id string, action_type string, "
        "target_node_id string, status string, duration_seconds int, started_at timestamp",
        key=["action_id"],
        partition="date_key",
    ),
    source="game",
    inputs=["player_actions"],
    transform=facts.fact_player_action,
    unique_keys=True,
    increment=newer_rows,
)

DIM_EXAM = TableLoad(
    warehouse_table(
        "dim_exam",
        "exam_id bigint, course_name string, course_category string, passing_threshold int, "
        "question_count int",
        key=["exam_id"],
        versioned=False,
    ),
    source="exam",
    inputs=["exam"],
    transform=dimensions.dim_exam,
    unique_keys=True,
)

FACT_EXAM_ATTEMPT = TableLoad(
    warehouse_table(
        "fact_exam_attempt",
        "attempt_id bigint, date_key int, player_id string, exam_id bigint, "
        "course_category string, status string, passed boolean, grade int, correct_count int, "
        "total_questions int, duration_seconds int",
        key=["attempt_id"],
        optional=["grade", "correct_count", "total_questions", "duration_seconds"],
        partition="date_key",
    ),
    source="exam",
    inputs=["exam_attempts"],
    transform=facts.fact_exam_attempt,
    unique_keys=True,
    increment=newer_rows,
)

DIM_ROOM = TableLoad(
    warehouse_table(
        "dim_room",
        "room_name string, full_room_name string, room_type string, resource_type string, "
        "zone_name string, zone_title string, zone_unlocked boolean, spawn_points int",
        key=["room_name"],
        optional=["resource_type"],
        versioned=False,
    ),
    source="world",
    inputs=["room", "zone", "spawn_point"],
    transform=dimensions.dim_room,
)

DIM_RESOURCE_TYPE = TableLoad(
    warehouse_table(
        "dim_resource_type",
        "resource_type_id string, name string, stackable boolean",
        key=["resource_type_id"],
        versioned=False,
    ),
    source="resource",
    inputs=["resource_type"],
    transform=dimensions.dim_resource_type,
)

FACT_RESOURCE_TRANSACTION = TableLoad(
    warehouse_table(
        "fact_resource_transaction",
        "idempotency_key string, date_key int, player_id string, operation string, "
        "amount_gathered int, created_at timestamp",
        key=["idempotency_key"],
        partition="date_key",
    ),
    source="resource",
    inputs=["resource_transactions"],
    transform=facts.fact_resource_transaction,
    unique_keys=True,
    increment=newer_rows,
)

FACT_RESOURCE_BALANCE = TableLoad(
    warehouse_table(
        "fact_resource_balance",
        "snapshot_date_key int, player_id string, resource_type_id string, quantity int",
        key=["snapshot_date_key", "player_id", "resource_type_id"],
        partition="snapshot_date_key",
    ),
    source="resource",
    inputs=["inventories"],
    transform=facts.fact_resource_balance,
    reads_history=True,
    increment=every_new_row,
)

FACT_BASE_SNAPSHOT = TableLoad(
    warehouse_table(
        "fact_base_snapshot",
        "snapshot_date_key int, player_id string, pet_mood string, rooms_claimed int, "
        "barricade_levels int, facility_levels int, decorations int, morale_bonus int",
        key=["snapshot_date_key", "player_id"],
        partition="snapshot_date_key",
    ),
    source="base",
    inputs=["bases", "base_rooms", "facilities", "decorations"],
    transform=facts.fact_base_snapshot,
    reads_history=True,
    unique_keys=True,
    increment=changed_days,
)

DIM_RECIPE = TableLoad(
    warehouse_table(
        "dim_recipe",
        "recipe_id string, name string, output_item string, unlock_type string, ingredients string",
        key=["recipe_id"],
        versioned=False,
    ),
    source="crafting",
    inputs=["recipe"],
    transform=dimensions.dim_recipe,
)

FACT_CRAFT = TableLoad(
    warehouse_table(
        "fact_craft",
        "craft_id string, date_key int, player_id string, recipe_id string, status string, "
        "succeeded boolean, item_delivered string, duration_seconds int",
        key=["craft_id"],
        optional=["item_delivered", "duration_seconds"],
        partition="date_key",
    ),
    source="crafting",
    inputs=["craft_attempts"],
    transform=facts.fact_craft,
    unique_keys=True,
    increment=newer_rows,
)

DIM_ZOMBIE_TYPE = TableLoad(
    warehouse_table(
        "dim_zombie_type",
        "zombie_type_id string, name string, category string, base_health int, "
        "attack_strength int, special_ability string, curable boolean",
        key=["zombie_type_id"],
        versioned=False,
    ),
    source="zombie",
    inputs=["zombie_type"],
    transform=dimensions.dim_zombie_type,
)

FACT_ZOMBIE_INSTANCE = TableLoad(
    warehouse_table(
        "fact_zombie_instance",
        "instance_id string, date_key int, zombie_type_id string, category string, "
        "zone_id string, spawn_point string, cycle_id string, health int, spawned_at timestamp",
        key=["instance_id"],
        partition="date_key",
    ),
    source="zombie",
    inputs=["zombie_instances"],
    transform=facts.fact_zombie_instance,
    unique_keys=True,
    increment=newer_rows,
)

STAR_SCHEMA = (
    DIM_PLAYER,
    FACT_TRADE,
    FACT_GAME_SESSION,
    FACT_PLAYER_ACTION,
    DIM_EXAM,
    FACT_EXAM_ATTEMPT,
    DIM_ROOM,
    DIM_RESOURCE_TYPE,
    FACT_RESOURCE_TRANSACTION,
    FACT_RESOURCE_BALANCE,
    FACT_BASE_SNAPSHOT,
    DIM_RECIPE,
    FACT_CRAFT,
    DIM_ZOMBIE_TYPE,
    FACT_ZOMBIE_INSTANCE,
)

# Not loaded by default. A complete example of how to define a custom table.
FACT_EXAM_ANSWER = TableLoad(
    warehouse_table(
        "fact_exam_answer",
        "attempt_id bigint, question_id string, date_key int, player_id string, exam_id bigint, "
        "chosen_option int",
        key=["attempt_id", "question_id"],
        optional=["chosen_option"],
        partition="date_key",
    ),
    source="exam",
    inputs=["exam_attempts"],
    transform=facts.fact_exam_answer,
    unique_keys=True,
    increment=newer_rows,
)
