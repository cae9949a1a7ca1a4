"""The warehouse tables and reports in DuckDB SQL over the landing tables."""

from lootlake.plans import sql as q

_ACTION_TYPE = """CASE action_type WHEN 0 THEN 'chop' WHEN 1 THEN 'scavenge' WHEN 2 THEN 'clear'
    WHEN 3 THEN 'barricade' WHEN 4 THEN 'repair' WHEN 5 THEN 'upgrade' ELSE 'unknown' END"""
_IN_CALENDAR = "BETWEEN DATE '2025-01-01' AND DATE '2030-12-31'"

# Each query returns all candidate rows for a table; `valid` flags those that pass validation.
_CANDIDATES = {
    "dim_player": f"""
        SELECT id AS player_id, username, nickname, group_name, xp,
               {q.level("xp")}::INTEGER AS level, created_on_utc AS registered_at, true AS valid
        FROM {q.current("players")}""",
    "fact_trade": f"""
        SELECT trade_id, {q.date_key("created_on_utc")} AS date_key, from_player_id, to_player_id,
               TRY_CAST(offered AS INTEGER) AS items_offered,
               TRY_CAST(requested AS INTEGER) AS items_requested,
               from_player_id IS NOT NULL AND to_player_id IS NOT NULL
               AND created_on_utc IS NOT NULL
               AND {q.fits_int32("offered")} AND {q.fits_int32("requested")} AS valid
        FROM (SELECT t.row_key AS trade_id, from_player_id, to_player_id, created_on_utc,
                     coalesce(sum(CASE side WHEN 0 THEN quantity END), 0) AS offered,
                     coalesce(sum(CASE side WHEN 1 THEN quantity END), 0) AS requested
              FROM {q.service("trades")} t
              LEFT JOIN {q.service("trade_items")} item ON item.trade_id = t.row_key
              GROUP BY 1, 2, 3, 4)""",
    "fact_game_session": f"""
        SELECT row_key AS session_id, {q.date_key("created_on_utc")} AS date_key, zone_id,
               CASE status WHEN 0 THEN 'lobby' WHEN 1 THEN 'active' WHEN 2 THEN 'finished'
                    ELSE 'unknown' END AS status,
               (SELECT count(*) FROM {q.service("session_players")} roster
                WHERE roster.session_id = s.row_key)::INTEGER AS player_count,
               max_players, cycle_number, started_at, finished_at,
               TRY_CAST({q.seconds("started_at", "finished_at")} AS INTEGER) AS duration_seconds,
               zone_id IS NOT NULL AND max_players IS NOT NULL AND cycle_number IS NOT NULL
               AND created_on_utc IS NOT NULL
               AND {q.fits_int32(q.seconds("started_at", "finished_at"))} AS valid
        FROM {q.service("game_sessions")} s""",
    "fact_player_action": f"""
        SELECT id AS action_id, {q.date_key("started_at")} AS date_key, session_id, player_id,
               {_ACTION_TYPE} AS action_type, target_node_id,
               CASE status WHEN 0 THEN 'in_progress' WHEN 1 THEN 'completed' WHEN 2 THEN 'cancelled'
                    WHEN 3 THEN 'completing' ELSE 'unknown' END AS status,
               duration_seconds, started_at, true AS valid
        FROM {q.current("player_actions")}""",
    "dim_exam": f"""
        SELECT id AS exam_id, name AS course_name, course_category, passing_threshold,
               coalesce(len({q.json_list("questions")}), 0)::INTEGER AS question_count,
               course_category IS NOT NULL AND passing_threshold IS NOT NULL AS valid
        FROM {q.catalog("exam")}""",
    "fact_exam_attempt": f"""
        SELECT id AS attempt_id, {q.date_key("started_at")} AS date_key, player_id,
               exam_record_id AS exam_id, course_category, status, status = 'passed' AS passed,
               grade, correct_count, total_questions,
               TRY_CAST({q.seconds("started_at", "finished_at")} AS INTEGER) AS duration_seconds,
               {q.fits_int32(q.seconds("started_at", "finished_at"))} AS valid
        FROM {q.current("exam_attempts")}""",
    "dim_room": f"""
        SELECT room.code AS room_name, room.name AS full_room_name, room.room_type,
               room.resource_type, z.code AS zone_name, z.name AS zone_title,
               z.unlocked AS zone_unlocked,
               (SELECT count(*) FROM {q.catalog("spawn_point")} spawn
                WHERE spawn.parent_id = room.id)::INTEGER AS spawn_points,
               room.room_type IS NOT NULL AND z.unlocked IS NOT NULL AS valid
        FROM {q.catalog("room")} room JOIN {q.catalog("zone")} z ON z.id = room.parent_id""",
    "dim_resource_type": f"""
        SELECT code AS resource_type_id, name, stackable, stackable IS NOT NULL AS valid
        FROM {q.catalog("resource_type")}""",
    "fact_resource_transaction": f"""
        SELECT idempotency_key, {q.date_key("created_at")} AS date_key, player_id, operation,
               CASE WHEN operation <> 'gather' OR result IS NULL THEN 0
                    WHEN {q.json_kind("result")} = 'OBJECT'
                         AND {q.json_field("result", "gathered")} IS NULL THEN 0
                    ELSE {q.quantity("result", "gathered")} END AS amount_gathered,
               created_at, amount_gathered IS NOT NULL AS valid
        FROM {q.current("resource_transactions")}""",
    "fact_resource_balance": f"""
        WITH members AS (
            SELECT row_key, extracted_at, unnest({q.json_entries("resources")}) AS entry
            FROM {q.versions("inventories")}
        ), entries AS (
            SELECT {q.date_key("extracted_at")} AS snapshot_date_key, row_key AS player_id,
                   entry.key AS resource_type_id, {q.quantity("entry.value")} AS quantity,
                   bool_and(quantity IS NOT NULL)
                       OVER (PARTITION BY row_key, extracted_at) AS valid,
                   extracted_at
            FROM members
        )
        SELECT snapshot_date_key, player_id, resource_type_id,
               arg_max(quantity, extracted_at) AS quantity, valid
        FROM entries GROUP BY ALL
        UNION ALL
        SELECT NULL, row_key, NULL, NULL, false FROM {q.versions("inventories")}
        WHERE resources IS NOT NULL AND {q.json_kind("resources")} IS DISTINCT FROM 'OBJECT'""",
    "fact_base_snapshot": f"""
        SELECT snapshot_date_key, player_id, pet_mood, coalesce(rooms, 0)::INTEGER AS rooms_claimed,
               TRY_CAST(coalesce(barricades, 0) AS INTEGER) AS barricade_levels,
               TRY_CAST(coalesce(levels, 0) AS INTEGER) AS facility_levels,
               coalesce(items, 0)::INTEGER AS decorations,
               TRY_CAST(coalesce(morale, 0) AS INTEGER) AS morale_bonus,
               pet_mood IS NOT NULL AND {q.fits_int32("barricades")} AND {q.fits_int32("levels")}
               AND {q.fits_int32("morale")} AS valid
        FROM (SELECT {q.date_key("extracted_at")} AS snapshot_date_key, row_key AS player_id,
                     pet_mood, extracted_at
              FROM {q.versions("bases")}
              QUALIFY extracted_at = max(extracted_at)
                  OVER (PARTITION BY snapshot_date_key, row_key))
        LEFT JOIN (SELECT player_id, extracted_at, count(*) rooms, sum(barricade_level) barricades
                   FROM {q.versions("base_rooms")} GROUP BY ALL) USING (player_id, extracted_at)
        LEFT JOIN (SELECT player_id, extracted_at, sum(level) levels
                   FROM {q.versions("facilities")} GROUP BY ALL) USING (player_id, extracted_at)
        LEFT JOIN (SELECT player_id, extracted_at, count(*) items, sum(morale_bonus) morale
                   FROM {q.versions("decorations")} GROUP BY ALL)
                       USING (player_id, extracted_at)""",
    "dim_recipe": f"""
        WITH lines AS (
            SELECT id, {q.integer("line", "position")} AS place,
                   {q.string("line", "resource_type")} || ' x' || {q.integer("line", "amount")}
                       AS text
            FROM (SELECT id, unnest({q.json_list("ingredients")}) AS line
                  FROM {q.catalog("recipe")})
        )
        SELECT code AS recipe_id, name, output_item,
               coalesce(nullif(unlock_type, ''), 'none') AS unlock_type,
               coalesce((SELECT string_agg(text, ', ' ORDER BY place NULLS LAST, text)
                         FROM lines WHERE lines.id = recipe.id), '') AS ingredients,
               output_item IS NOT NULL AS valid
        FROM {q.catalog("recipe")} recipe""",
    "fact_craft": f"""
        SELECT row_key AS craft_id, {q.date_key("created_at")} AS date_key, player_id, recipe_id,
               status, status = 'completed' AS succeeded, item_delivered,
               TRY_CAST({q.seconds("created_at", "completed_at")} AS INTEGER) AS duration_seconds,
               player_id IS NOT NULL AND recipe_id IS NOT NULL AND status IS NOT NULL
               AND created_at IS NOT NULL
               AND {q.fits_int32(q.seconds("created_at", "completed_at"))} AS valid
        FROM {q.service("craft_attempts")}""",
    "dim_zombie_type": f"""
        SELECT *, name || category || base_health || attack_strength || special_ability
                  IS NOT NULL AS valid
        FROM (SELECT code AS zombie_type_id, {q.string("doc", "name")} AS name,
                     {q.string("doc", "category")} AS category,
                     {q.integer("doc", "baseHealth")} AS base_health,
                     {q.integer("doc", "attackStrength")} AS attack_strength,
                     {q.string("doc", "specialAbility")} AS special_ability,
                     {q.is_true("doc", "curable")} AS curable
              FROM {q.catalog("zombie_type")})""",
    "fact_zombie_instance": f"""
        SELECT instance_id, {q.date_key("spawned_at")} AS date_key, * EXCLUDE (instance_id),
               zombie_type_id || category || zone_id || spawn_point || cycle_id || health
               IS NOT NULL AND spawned_at IS NOT NULL AS valid
        FROM (SELECT row_key AS instance_id, {q.string("doc", "typeId")} AS zombie_type_id,
                     {q.string("doc", "category")} AS category,
                     {q.string("doc", "worldZoneId")} AS zone_id,
                     {q.string("doc", "spawnPoint")} AS spawn_point,
                     {q.string("doc", "cycleId")} AS cycle_id,
                     {q.integer("doc", "health")} AS health,
                     {q.iso_instant("doc", "createdAt")} AS spawned_at
              FROM {q.service("zombie_instances")})""",
}

_SOURCES = {
    "player": ["dim_player", "fact_trade"],
    "game": ["fact_game_session", "fact_player_action"],
    "exam": ["dim_exam", "fact_exam_attempt"],
    "world": ["dim_room"],
    "resource": [
        "dim_resource_type",
        "fact_resource_transaction",
        "fact_resource_balance",
    ],
    "base": ["fact_base_snapshot"],
    "crafting": ["dim_recipe", "fact_craft"],
    "zombie": ["dim_zombie_type", "fact_zombie_instance"],
}


def _valid_rows(table: str) -> str:
    return f"SELECT * EXCLUDE (valid) FROM ({_CANDIDATES[table]}) WHERE valid"


LOAD_DIM_PLAYER = _valid_rows("dim_player")
LOAD_DIM_EXAM = _valid_rows("dim_exam")
LOAD_DIM_ROOM = _valid_rows("dim_room")
LOAD_DIM_RESOURCE_TYPE = _valid_rows("dim_resource_type")
LOAD_DIM_RECIPE = _valid_rows("dim_recipe")
LOAD_DIM_ZOMBIE_TYPE = _valid_rows("dim_zombie_type")
LOAD_FACT_TRADE = _valid_rows("fact_trade")
LOAD_FACT_GAME_SESSION = _valid_rows("fact_game_session")
LOAD_FACT_PLAYER_ACTION = _valid_rows("fact_player_action")
LOAD_FACT_EXAM_ATTEMPT = _valid_rows("fact_exam_attempt")
LOAD_FACT_RESOURCE_TRANSACTION = _valid_rows("fact_resource_transaction")
LOAD_FACT_RESOURCE_BALANCE = _valid_rows("fact_resource_balance")
LOAD_FACT_BASE_SNAPSHOT = _valid_rows("fact_base_snapshot")
LOAD_FACT_CRAFT = _valid_rows("fact_craft")
LOAD_FACT_ZOMBIE_INSTANCE = _valid_rows("fact_zombie_instance")

LOAD_CUSTOM_TABLE = f"""
SELECT id AS attempt_id, answer.key AS question_id, {q.date_key("started_at")} AS date_key,
       player_id, exam_record_id AS exam_id, {q.integer("answer.value")} AS chosen_option
FROM (SELECT *, unnest({q.json_entries("answers")}) AS answer FROM {q.current("exam_attempts")})
"""

_VALIDATION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{source}' AS source, count(*) AS total,
               coalesce(bool_and(valid), true) AS loaded
        FROM ({_CANDIDATES[table]})"""
    for source, table_names in _SOURCES.items()
    for table in table_names
)

WAREHOUSE_REFRESH = f"""
SELECT table_name, source, if(loaded, 'loaded', 'skipped') AS table_status,
       if(loaded, total, NULL) AS rows_loaded, if(loaded, total, 0) AS rows_stored,
       1::BIGINT AS run_id, if(bool_and(loaded) OVER (), 'ok', 'partial') AS run_status
FROM ({_VALIDATION_COUNTS})
"""

_PROFILE_AGGREGATES = """count(*) AS landed_rows, count(DISTINCT ({0}, extracted_at)) AS versions,
    count(DISTINCT {0}) AS distinct_keys, min({0})::VARCHAR AS min_key,
    max(extracted_at) AS last_extracted_at"""

SOURCE_CENSUS = f"""
SELECT 'players' AS table_name, {_PROFILE_AGGREGATES.format("id")} FROM players
UNION ALL SELECT 'player_actions', {_PROFILE_AGGREGATES.format("id")} FROM player_actions
UNION ALL SELECT 'exam_attempts', {_PROFILE_AGGREGATES.format("id")} FROM exam_attempts
UNION ALL SELECT 'resource_transactions', {_PROFILE_AGGREGATES.format("idempotency_key")}
          FROM resource_transactions
UNION ALL SELECT 'service_rows.' || source_table, {_PROFILE_AGGREGATES.format("row_key")}
          FROM service_rows GROUP BY source_table
"""

ORPHAN_FACT_AUDIT = f"""
WITH actions AS {q.current("player_actions")}, attempts AS {q.current("exam_attempts")}
SELECT reference, missing_id, count(*) AS fact_rows, min(extracted_at) AS first_extracted_at
FROM (
    SELECT 'player_actions.player_id' AS reference, player_id AS missing_id, extracted_at
    FROM actions WHERE player_id NOT IN (SELECT id FROM players)
    UNION ALL SELECT 'exam_attempts.player_id', player_id, extracted_at
    FROM attempts WHERE player_id NOT IN (SELECT id FROM players)
    UNION ALL SELECT 'resource_transactions.player_id', player_id, extracted_at
    FROM {q.current("resource_transactions")} WHERE player_id NOT IN (SELECT id FROM players)
    UNION ALL SELECT 'player_actions.session_id', session_id, extracted_at
    FROM actions WHERE session_id NOT IN (SELECT row_key FROM {q.versions("game_sessions")})
    UNION ALL SELECT 'exam_attempts.exam_record_id', exam_record_id::VARCHAR, extracted_at
    FROM attempts WHERE exam_record_id NOT IN (SELECT id FROM {q.catalog("exam")})
) GROUP BY ALL
"""

RECENT_ETL_RUNS = f"""
WITH lines AS (
    SELECT DISTINCT seq, ts, {q.integer("line", "run_id")}::BIGINT AS run_id,
           {q.string("line", "event")} AS event, {q.string("line", "status")} AS status,
           {q.integer("line", "rows")} AS row_count
    FROM log_lines WHERE service = 'etl-service'
), finishes AS (
    SELECT run_id, ts AS finished_at, status FROM lines WHERE event = 'etl_run_finished'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT run_id, min(ts) FILTER (event = 'etl_run_started') AS started_at, finished_at,
       if(finished_at IS NULL, 'running', finishes.status) AS status,
       count(*) FILTER (event = 'table_loaded') AS tables_loaded,
       coalesce(sum(row_count) FILTER (event = 'table_loaded'), 0)::BIGINT AS rows_loaded,
       count(*) FILTER (event IN ('source_unavailable', 'table_skipped')) AS errors
FROM lines LEFT JOIN finishes USING (run_id)
WHERE run_id IS NOT NULL
GROUP BY run_id, finished_at, finishes.status HAVING started_at IS NOT NULL
ORDER BY run_id DESC LIMIT 3
"""

GATHERED_PER_PLAYER_DAY = f"""
SELECT {q.day("created_at")} AS date, username, sum(amount_gathered)::BIGINT AS gathered
FROM ({LOAD_FACT_RESOURCE_TRANSACTION}) JOIN {q.current("players")} ON id = player_id
WHERE operation = 'gather' AND {q.day("created_at")} {_IN_CALENDAR}
GROUP BY ALL
"""

EXAM_PASS_RATE = f"""
SELECT course_category, count(*) AS attempts,
       ((2000 * count(*) FILTER (status = 'passed') + count(*)) // (2 * count(*))) / 10
           AS pass_rate_pct,
       (sign(sum(grade)) * ((20 * abs(sum(grade)) + count(grade)) // nullif(2 * count(grade), 0)))
           / 10 AS avg_grade
FROM {q.current("exam_attempts")} WHERE status <> 'in_progress' GROUP BY ALL
"""

ACTIONS_BY_WEEKDAY = f"""
SELECT dayname({q.day("started_at")}) AS weekday, {_ACTION_TYPE} AS action_type,
       count(*) AS actions,
       (sign(sum(duration_seconds))
        * ((2 * abs(sum(duration_seconds)) + count(*)) // (2 * count(*))))::BIGINT AS avg_seconds
FROM {q.current("player_actions")} WHERE {q.day("started_at")} {_IN_CALENDAR} GROUP BY 1, 2
"""

PLAYER_OVERVIEW = f"""
WITH deals AS {q.service("trades")}
SELECT player_id, username, level, coalesce(actions, 0) AS actions,
       coalesce(total_seconds, 0)::BIGINT AS action_seconds, last_action_at,
       coalesce(exams, 0) AS exams_passed, coalesce(gathers, 0) AS gathers,
       coalesce(trades, 0) AS trades, coalesce(crafts, 0) AS crafts_completed
FROM ({LOAD_DIM_PLAYER})
LEFT JOIN (SELECT player_id, count(*) actions, sum(duration_seconds) total_seconds,
                  max(created_on_utc) last_action_at
           FROM {q.current("player_actions")} GROUP BY 1) USING (player_id)
LEFT JOIN (SELECT player_id, count(DISTINCT exam_record_id) exams
           FROM {q.current("exam_attempts")} WHERE status = 'passed' GROUP BY 1) USING (player_id)
LEFT JOIN (SELECT player_id, count(*) gathers FROM {q.current("resource_transactions")}
           WHERE operation = 'gather' GROUP BY 1) USING (player_id)
LEFT JOIN (SELECT player_id, count(*) trades
           FROM (SELECT row_key, from_player_id AS player_id FROM deals
                 UNION SELECT row_key, to_player_id FROM deals) GROUP BY 1) USING (player_id)
LEFT JOIN (SELECT player_id, count(*) crafts FROM {q.service("craft_attempts")}
           WHERE status = 'completed' GROUP BY 1) USING (player_id)
"""

ZONE_ACTIVITY_DAILY = f"""
WITH games AS {q.service("game_sessions")}, happenings AS (
    SELECT zone_id, {q.day("created_on_utc")} AS date, 'session' AS what, NULL AS player_id
    FROM games
    UNION ALL
    SELECT zone_id, {q.day("a.started_at")}, 'action', player_id
    FROM {q.current("player_actions")} a JOIN games ON games.row_key = a.session_id
    UNION ALL
    SELECT {q.string("doc", "worldZoneId")}, {q.day(q.iso_instant("doc", "createdAt"))},
           'zombie', NULL
    FROM {q.service("zombie_instances")}
)
SELECT zone_id, date, z.name AS zone_title, count(*) FILTER (what = 'session') AS sessions,
       count(*) FILTER (what = 'action') AS actions, count(DISTINCT player_id) AS players,
       count(*) FILTER (what = 'zombie') AS zombies
FROM happenings LEFT JOIN {q.catalog("zone")} z ON z.code = zone_id
WHERE zone_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

FIRST_SESSION_AND_ACTION = f"""
SELECT name, s.row_key AS session_id, s.created_on_utc AS session_created_at,
       a.id AS action_id, a.created_on_utc AS action_created_at
FROM {q.service("game_sessions")} s
LEFT JOIN {q.current("player_actions")} a ON a.session_id = s.row_key
WHERE name IS NOT NULL AND s.created_on_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY s.created_on_utc, s.row_key, a.created_on_utc, a.id) = 1
"""

PLAYER_RANKING_PAGE = f"""
SELECT row_number() OVER (ORDER BY xp DESC, username, id) AS place, id AS player_id, username, xp
FROM {q.current("players")} QUALIFY place BETWEEN 11 AND 110
"""
