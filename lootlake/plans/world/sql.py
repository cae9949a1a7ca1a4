"""DuckDB SQL queries for rooms, bases and zombies over the landing tables."""

from lootlake.plans import sql as q

_NOW = q.instant("2026-03-30 00:00:00")

_ROOMS = f"""(
    SELECT room.code AS room_id, room.room_type, z.code AS zone_id, z.unlocked AS zone_unlocked,
           replace(lower(room.resource_type), ' ', '_') AS resource_type_id,
           list_transform({q.json_list("room.connects_to")}, lambda x: {q.string("x")}) AS links
    FROM {q.catalog("room")} room LEFT JOIN {q.catalog("zone")} z ON z.id = room.parent_id)"""

ROOM_CONNECTIONS = f"""
SELECT here.room_id, there.room_id AS neighbour_id, there.room_type, there.zone_id,
       there.zone_unlocked, there.resource_type_id,
       coalesce(there.resource_type_id IN (SELECT code FROM {q.catalog("resource_type")}), false)
           AS known_resource
FROM {_ROOMS} here JOIN {_ROOMS} there ON list_contains(here.links, there.room_id)
"""

CLAIMABLE_ROOMS = f"""
SELECT room_id, zone_id, origin, unlocked_at
FROM (SELECT room_id, zone_id, 'catalog' AS origin, NULL AS unlocked_at, NULL AS message_id
      FROM {_ROOMS} WHERE zone_unlocked
      UNION ALL
      SELECT {q.string("room")}, {q.string("payload", "zoneId")}, 'event', published_at, message_id
      FROM (SELECT *, unnest({q.json_list(q.json_field("payload", "roomsAdded"))}) AS room
            FROM {q.events("ZoneUnlocked")}))
WHERE room_id IS NOT NULL AND zone_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY origin, unlocked_at, message_id) = 1
"""

BASE_RESOURCE_DISTANCE = f"""
WITH RECURSIVE rooms AS (SELECT * FROM {_ROOMS} WHERE zone_unlocked), moves AS (
    SELECT here.room_id AS origin, there.room_id AS destination
    FROM rooms here JOIN rooms there ON list_contains(here.links, there.room_id)
), walks(home, room_id, hops) USING KEY (home, room_id) AS (
    SELECT DISTINCT room_id, room_id, 0 FROM rooms
    UNION ALL
    SELECT DISTINCT newest.home, destination, newest.hops + 1
    FROM walks newest JOIN moves ON origin = newest.room_id
    ANTI JOIN recurring.walks seen ON seen.home = newest.home AND seen.room_id = destination
), homes AS (
    SELECT player_id, room_id AS home FROM {q.versions("base_rooms")}
    QUALIFY extracted_at = max(extracted_at) OVER ()
)
SELECT player_id, resource_type_id, hops, room_id
FROM homes JOIN walks USING (home) JOIN rooms USING (room_id)
WHERE player_id IS NOT NULL AND resource_type_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, resource_type_id ORDER BY hops, room_id) = 1
"""

ROOM_CLEAR_LOOT = f"""
SELECT player_id, count(*) AS clears, count(DISTINCT target_node_id) AS rooms,
       sum(greatest(ceil(duration_seconds / 60), 0))::BIGINT AS loot
FROM {q.current("player_actions")} WHERE action_type = 2 AND status = 1 GROUP BY 1
"""


def _base_aggregate_subquery(source_table: str, aggregate_expr: str) -> str:
    return f"""(SELECT {aggregate_expr} FROM {q.versions(source_table)} child
        WHERE child.player_id = base.row_key AND child.extracted_at = base.extracted_at)"""


def _sorted_list(
    source_table: str, first_col: str, second_col: str, rename: str | None = None
) -> str:
    struct_expr = f"struct_pack({rename or first_col} := child.{first_col}, {second_col} := child.{second_col})"
    order_by = f"child.{first_col} NULLS FIRST, child.{second_col} NULLS FIRST"
    return f"coalesce({_base_aggregate_subquery(source_table, f'list({struct_expr} ORDER BY {order_by})')}, [])"


BASE_DOCUMENTS = f"""
SELECT row_key AS player_id, pet_mood,
       coalesce({_base_aggregate_subquery("decorations", "sum(morale_bonus)")}, 0)::BIGINT AS morale_bonus,
       {_sorted_list("base_rooms", "room_id", "barricade_level")} AS rooms,
       {_sorted_list("facilities", "facility_type", "level")} AS facilities,
       {_sorted_list("decorations", "row_key", "item_id", rename="decoration_id")} AS decorations
FROM {q.service("bases")} base
"""

DEFENSE_RATING_CHANGES = f"""
SELECT message_id, player_id, published_at AS changed_at,
       lag(defense_rating) OVER (PARTITION BY player_id ORDER BY published_at, message_id)
           AS previous_rating,
       defense_rating
FROM (SELECT *, {q.string("payload", "playerId")} AS player_id,
             {q.integer("payload", "defenseRating")} AS defense_rating
      FROM {q.events("BaseDefenseChanged")})
WHERE player_id IS NOT NULL AND defense_rating IS NOT NULL
QUALIFY previous_rating IS DISTINCT FROM defense_rating
"""

LIVE_ZOMBIES = f"""
SELECT instance_id, zombie_type_id, zone_id, curable, spawned_at,
       spawned_at + INTERVAL 4 HOUR AS expires_at
FROM (SELECT row_key AS instance_id, {q.string("doc", "typeId")} AS zombie_type_id,
             {q.string("doc", "worldZoneId")} AS zone_id,
             {q.iso_instant("doc", "createdAt")} AS spawned_at
      FROM {q.service("zombie_instances")})
LEFT JOIN (SELECT code AS zombie_type_id, {q.is_true("doc", "curable")} AS curable
           FROM {q.catalog("zombie_type")}) USING (zombie_type_id)
WHERE spawned_at <= {_NOW} AND expires_at > {_NOW}
"""

ZONE_DOCUMENTS = f"""
SELECT code AS zone_id, name, coalesce(unlocked, false) OR first_unlock IS NOT NULL AS unlocked,
       first_unlock AS unlocked_at,
       coalesce((SELECT list(r.code ORDER BY r.code) FROM {q.catalog("room")} r
                 WHERE r.parent_id = z.id), []) AS rooms
FROM {q.catalog("zone")} z
LEFT JOIN (SELECT {q.string("payload", "zoneId")} AS code, min(published_at) AS first_unlock
           FROM {q.events("ZoneUnlocked")} GROUP BY 1) USING (code)
"""

VALIDATE_ZOMBIE_TYPES = f"""
SELECT code AS zombie_type_id, reasons = '' AS valid, reasons, missing_fields FROM (
    SELECT code, coalesce({q.string("doc", "category")}, '') AS category,
           concat_ws(',', if(category = '', 'category', NULL),
               if(coalesce({q.string("doc", "name")}, '') = '', 'name', NULL),
               if({q.integer("doc", "baseHealth")} IS NULL, 'baseHealth', NULL),
               if({q.integer("doc", "attackStrength")} IS NULL, 'attackStrength', NULL),
               if({q.number("doc", "moveSpeed")} IS NULL, 'moveSpeed', NULL),
               if(coalesce({q.string("doc", "specialAbility")}, '') = '', 'specialAbility', NULL)
           ) AS missing_fields,
           coalesce({q.string("doc", "cureRequirement.resourceType")} <> ''
                    AND {q.number("doc", "cureRequirement.amount")} > 0, false) AS has_cure,
           concat_ws(',', if(missing_fields <> '', 'missing_fields', NULL),
               if(category IN ('', 'professor', 'tourist', 'infected'), NULL, 'bad_category'),
               if({q.is_true("doc", "curable")} AND NOT has_cure, 'bad_cure_requirement', NULL)
           ) AS reasons
    FROM {q.catalog("zombie_type")})
"""
