"""Expected seeding job results for an empty store, in DuckDB SQL over the landing tables."""

from lootlake.plans import sql as q

_NOW = q.instant("2026-03-30 00:00:00")
_IS_EARLY = f"extracted_at < {q.instant('2026-03-16 00:00:00')}"
_VETERANS = f"(SELECT id AS player_id FROM {q.current('players')} WHERE xp >= 1500)"

REGISTER_KNOWN_PLAYERS = f"""
SELECT player_id, started_at AS first_seen_at, if({_IS_EARLY}, 1, 2) AS inserted_by
FROM player_actions
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY inserted_by, started_at) = 1
"""

SEED_RECIPES_IF_EMPTY = f"""
WITH offers AS (
    SELECT 'recipes' AS table_name, count(DISTINCT code) AS early, count(DISTINCT code) AS total
    FROM {q.catalog("recipe")}
    UNION ALL
    SELECT 'known_players', count(DISTINCT id) FILTER ({_IS_EARLY}), count(DISTINCT id) FROM players
    UNION ALL
    SELECT 'craft_attempts', count(DISTINCT row_key) FILTER ({_IS_EARLY}), count(DISTINCT row_key)
    FROM {q.versions("craft_attempts")}
)
SELECT 1 AS call_no, table_name, false AS skipped, early AS rows_offered, early AS rows_inserted,
       early AS rows_stored
FROM offers
UNION ALL
SELECT 2, table_name, guarded, total, if(guarded, 0, total - early), if(guarded, early, total)
FROM offers, (SELECT count(*) > 0 AS guarded FROM {q.catalog("recipe")})
"""

PROVISION_STARTER_BASES = f"""
SELECT id AS player_id, target_table, item, level
FROM {q.current("players")}
JOIN (VALUES (false, 'bases', 'content', NULL), (true, 'bases', 'happy', NULL),
             (false, 'base_rooms', 'home', 1), (true, 'base_rooms', 'home', 3),
             (false, 'facilities', 'storage', 1), (true, 'facilities', 'storage', 2),
             (true, 'base_rooms', 'library', 1), (true, 'facilities', 'workshop', 1))
     kit(veteran, target_table, item, level) ON veteran = (xp >= 1500)
WHERE xp > 0 AND id NOT IN (SELECT row_key FROM {q.versions("bases")})
"""

BACKFILL_EXAM_ATTEMPTS = f"""
SELECT player_id, exam.id AS exam_id, 'seed_encounter_' || exam.id AS encounter_id,
       'passed' AS status, 100 AS grade, len({q.json_list("questions")})::INTEGER
           AS total_questions,
       list_aggregate(list_transform({q.json_list("questions")}, lambda x:
           {q.string("x", "id")} || '=' || {q.integer("x", "correct_option_id")}), 'string_agg',
           ',')
           AS answers,
       {_NOW} - INTERVAL 24 HOUR AS started_at, {_NOW} - INTERVAL 1430 MINUTE AS finished_at
FROM {_VETERANS} veteran, {q.catalog("exam")} exam
WHERE exam.course_category = 'acoustics' AND NOT EXISTS (
    SELECT 1 FROM {q.current("exam_attempts")} tried
    WHERE tried.player_id = veteran.player_id AND tried.exam_record_id = exam.id)
"""

GRANT_RECIPE_UNLOCKS = f"""
SELECT * FROM (
    SELECT {q.string("payload", "playerId")} AS player_id,
           {q.string("payload", "recipeId")} AS recipe_id,
           published_at AS unlocked_at, false AS granted
    FROM {q.events("RecipeUnlocked")}
    UNION ALL
    SELECT player_id, code, {_NOW}, true FROM {_VETERANS}, {q.catalog("recipe")}
    WHERE unlock_type IN ('playerLevel', 'examPassed'))
WHERE player_id IS NOT NULL AND recipe_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, recipe_id ORDER BY granted, unlocked_at) = 1
"""
