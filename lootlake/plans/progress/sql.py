"""The exam, experience, crafting and profile queries in DuckDB SQL over the landing tables."""

from lootlake.plans import sql as q

_ATTEMPTS = q.current("exam_attempts")
_EXAMS = q.catalog("exam")
_INVENTORY_QUANTITIES = q.inventory_quantities(q.service("inventories"))

PUBLIC_EXAM_CATALOG = f"""
SELECT id AS exam_id, name AS course_name, course_category, passing_threshold,
       list_transform({q.json_list("questions")}, lambda x:
           CASE WHEN json_type(x) = 'OBJECT' THEN {{
           'id': {q.string("x", "id")}, 'text': {q.string("x", "text")},
           'options': list_transform({q.json_list(q.json_field("x", "options"))},
                                     lambda choice: {q.string("choice")})}} END) AS questions
FROM {_EXAMS}
"""

REGRADE_ATTEMPTS = f"""
WITH asked AS (
    SELECT id AS exam_record_id, passing_threshold, {q.string("question", "id")} AS question_id,
           {q.integer("question", "correct_option_id")} AS choice
    FROM (SELECT *, unnest({q.json_list("questions")}) AS question FROM {_EXAMS})
    WHERE passing_threshold IS NOT NULL
), given AS (
    SELECT DISTINCT id, answer.key AS question_id, {q.integer("answer.value")} AS choice, 1 AS hit
    FROM (SELECT id, unnest({q.json_entries("answers")}) AS answer FROM {_ATTEMPTS})
), marks AS (
    SELECT id, status, passing_threshold, count(hit) AS hits, count(*) AS total
    FROM {_ATTEMPTS} JOIN asked USING (exam_record_id) LEFT JOIN given
        USING (id, question_id, choice)
    WHERE status IN ('passed', 'failed') GROUP BY ALL
)
SELECT id AS attempt_id, hits::INTEGER AS correct_count, total::INTEGER AS total_questions,
       ((200 * hits + total) // (2 * total))::INTEGER AS grade,
       grade >= passing_threshold AS passed,
       passed <> (status = 'passed') AS verdict_changed
FROM marks
"""

PLAYER_EXAM_SUMMARY = f"""
SELECT player_id, exam.id AS exam_id, exam.name AS course_name, exam.course_category,
       CASE WHEN bool_or(status = 'passed') THEN 'passed'
            WHEN bool_or(status = 'in_progress') THEN 'in_progress'
            WHEN bool_or(status = 'failed') THEN 'failed'
            WHEN bool_or(status = 'abandoned') THEN 'abandoned' ELSE 'unknown' END AS status,
       max(grade) AS best_grade, count(*) AS attempts
FROM {_ATTEMPTS} JOIN {_EXAMS} exam ON exam.id = exam_record_id GROUP BY 1, 2, 3, 4
"""

EXAM_PROGRESS = f"""
SELECT player_id, code AS exam_code, coalesce(status, 'not_started') AS status
FROM (SELECT DISTINCT p.id AS player_id, exam.id AS exam_id, code FROM players p, {_EXAMS} exam)
LEFT JOIN ({PLAYER_EXAM_SUMMARY}) USING (player_id, exam_id)
"""

COURSE_COMPLETION = f"""
SELECT player_id, exam.course_category, exams_total,
       count(DISTINCT exam.id) FILTER (status = 'passed') AS exams_passed,
       exams_passed = exams_total AS complete
FROM {_ATTEMPTS}
JOIN (SELECT *, count(*) OVER (PARTITION BY course_category) AS exams_total FROM {_EXAMS}) exam
ON exam.id = exam_record_id
WHERE exam.course_category IS NOT NULL GROUP BY 1, 2, 3
"""

RETRY_ELIGIBILITY = f"""
SELECT player_id, exam_record_id AS exam_id, bool_or(status = 'in_progress') AS in_progress,
       max(finished_at) FILTER (status IN ('failed', 'abandoned')) + INTERVAL 24 HOUR
           AS available_at,
       NOT in_progress AND coalesce(available_at <= {q.instant("2026-03-30 00:00:00")}, true)
           AS can_retry
FROM {_ATTEMPTS} GROUP BY 1, 2
"""

XP_PROGRESSION = f"""
SELECT *, {q.level("xp")}::BIGINT AS level, level > {q.level("xp - xp_delta")} AS leveled_up
FROM (SELECT message_id, player_id, published_at, xp_delta,
             (coalesce(opening, 0) + sum(xp_delta) OVER (
                 PARTITION BY player_id ORDER BY published_at, message_id))::BIGINT AS xp
      FROM (SELECT *, {q.string("payload", "playerId")} AS player_id,
                   {q.integer("payload", "xpAwarded")} AS xp_delta
            FROM {q.events("ExamPassed", "AchievementUnlocked")})
      LEFT JOIN (SELECT id AS player_id, arg_min(xp, extracted_at) AS opening
                 FROM players GROUP BY 1)
      USING (player_id)
      WHERE player_id IS NOT NULL AND xp_delta IS NOT NULL)
"""

ACTION_STATUS_CHANGES = """
SELECT *, lag(status) OVER (PARTITION BY action_id ORDER BY seen_at) AS previous_status
FROM (SELECT DISTINCT id AS action_id, player_id, extracted_at AS seen_at,
             CASE status WHEN 0 THEN 'in_progress' WHEN 1 THEN 'completed' WHEN 2 THEN 'cancelled'
                  WHEN 3 THEN 'completing' ELSE 'unknown' END AS status
      FROM player_actions)
QUALIFY status IS DISTINCT FROM previous_status
"""

RECIPE_UNLOCKS = f"""
SELECT p.id AS player_id, r.code AS recipe_id,
       coalesce(nullif(r.unlock_type, ''), 'none') AS unlock_type,
       coalesce(CASE coalesce(nullif(r.unlock_type, ''), 'none')
           WHEN 'none' THEN true
           WHEN 'playerLevel' THEN {q.level("xp")} >= r.unlock_min_level
           WHEN 'examPassed' THEN EXISTS (
               SELECT 1 FROM {_ATTEMPTS} a JOIN {_EXAMS} exam ON exam.id = a.exam_record_id
               WHERE a.player_id = p.id AND a.status = 'passed' AND exam.code = r.unlock_ref)
           WHEN 'zoneUnlocked' THEN r.unlock_ref IN (
               SELECT code FROM {q.catalog("zone")} WHERE unlocked)
           WHEN 'resourceDiscovered' THEN EXISTS (
               SELECT 1 FROM (SELECT row_key, unnest({q.json_entries("resources")}) AS entry
                              FROM {q.service("inventories")})
               WHERE row_key = p.id AND entry.key = r.unlock_ref
                 AND {q.number("entry.value")} IS NOT NULL)
       END, false) AS unlocked
FROM {q.current("players")} p, {q.catalog("recipe")} r
"""

RECIPE_SHORTFALL = f"""
WITH needs AS (
    SELECT code AS recipe_id, {q.string("line", "resource_type")} AS resource_type_id,
           sum({q.integer("line", "amount")}) AS need
    FROM (SELECT code, unnest({q.json_list("ingredients")}) AS line FROM {q.catalog("recipe")})
    GROUP BY 1, 2 HAVING resource_type_id IS NOT NULL
), gaps AS (
    SELECT player_id, recipe_id, resource_type_id, need - coalesce(quantity, 0) AS gap
    FROM (SELECT DISTINCT player_id, recipe_id FROM {q.service("craft_attempts")}
          WHERE player_id IS NOT NULL AND recipe_id IN (SELECT code FROM {q.catalog("recipe")}))
    LEFT JOIN needs USING (recipe_id) LEFT JOIN {_INVENTORY_QUANTITIES} USING (player_id, resource_type_id)
)
SELECT player_id, recipe_id,
       coalesce(string_agg(resource_type_id || '=' || gap, ',' ORDER BY resource_type_id)
                FILTER (gap > 0), '') AS missing,
       coalesce(sum(gap) FILTER (gap > 0), 0)::BIGINT AS missing_total,
       missing_total = 0 AS craftable
FROM gaps GROUP BY 1, 2
"""

APPLY_PLAYER_CHANGES = f"""
WITH RECURSIVE feed AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY changed_at, row_key) AS turn
    FROM {q.service("player_changes")} WHERE player_id IS NOT NULL AND changed_at IS NOT NULL
), states(player_id, turn, profile) AS (
    SELECT coalesce(id, player_id), 0::BIGINT, CASE WHEN id IS NOT NULL THEN
           {{'u': username, 'n': nickname, 'g': group_name, 't': NULL::TIMESTAMPTZ}} END
    FROM {q.current("players")} FULL JOIN (SELECT DISTINCT player_id FROM feed) ON id = player_id
    UNION ALL
    SELECT feed.player_id, feed.turn, CASE
        WHEN op = 'delete' THEN NULL
        WHEN op = 'create' AND profile IS NULL AND username || nickname || group_name IS NOT NULL
             OR op = 'update' AND profile IS NOT NULL
        THEN {{'u': coalesce(username, profile.u), 'n': coalesce(nickname, profile.n),
              'g': coalesce(group_name, profile.g), 't': changed_at}}
        ELSE profile END
    FROM states JOIN feed ON feed.player_id = states.player_id AND feed.turn = states.turn + 1
)
SELECT player_id, profile.u AS username, profile.n AS nickname, profile.g AS group_name,
       profile.t AS last_changed_at
FROM states QUALIFY turn = max(turn) OVER (PARTITION BY player_id) AND profile IS NOT NULL
"""

PLAYER_ACHIEVEMENTS = f"""
WITH passes AS (
    SELECT player_id, e.course_category, e.id, min(coalesce(finished_at, started_at)) AS passed_at
    FROM {_ATTEMPTS} a JOIN {_EXAMS} e ON e.id = exam_record_id WHERE status = 'passed' GROUP BY ALL
), earned AS (
    SELECT player_id, 'laurel_' || course_category AS achievement_id, max(passed_at) AS earned_at
    FROM passes GROUP BY player_id, course_category
    HAVING count(*) = (SELECT count(*) FROM {_EXAMS} e
                       WHERE e.course_category = passes.course_category)
), granted AS (
    SELECT {q.string("payload", "playerId")} AS player_id,
           {q.string("payload", "achievementId")} AS achievement_id, min(published_at) AS granted_at
    FROM {q.events("AchievementUnlocked")} GROUP BY ALL
)
SELECT player_id, achievement_id, earned_at, granted_at, least(earned_at, granted_at) AS unlocked_at
FROM earned FULL JOIN granted USING (player_id, achievement_id)
WHERE player_id IS NOT NULL AND achievement_id IS NOT NULL
"""

PLAYER_RETENTION_COHORTS = f"""
WITH members AS (
    SELECT id AS player_id, {q.day("created_on_utc")} AS cohort_date FROM {q.current("players")}
), visits AS (
    SELECT player_id, cohort_date, ({q.day("seen")} - cohort_date)::INTEGER AS days_since
    FROM (SELECT player_id, created_on_utc AS seen FROM {q.current("player_actions")}
          UNION ALL SELECT player_id, started_at FROM {_ATTEMPTS}
          UNION ALL SELECT player_id, created_at FROM {q.current("resource_transactions")})
    JOIN members USING (player_id)
    UNION ALL SELECT NULL, cohort_date, 0 FROM members
)
SELECT cohort_date, days_since, cohort_players, count(DISTINCT player_id) AS active_players,
       active_players / cohort_players AS retention
FROM visits JOIN (SELECT cohort_date, count(*) AS cohort_players FROM members GROUP BY 1)
USING (cohort_date) WHERE days_since >= 0 GROUP BY 1, 2, 3
"""
