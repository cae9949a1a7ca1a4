"""DuckDB SQL equivalents of the log searches and audits over the landing tables."""

from lootlake.plans import sql as q

_CORE_SERVICES = """service IN ('message-broker', 'player-service', 'game-service',
    'gateway-service', 'discovery-service')"""
_EVENT = q.string("line", "event")
_STATUS = q.integer("line", "status")

LABELLED_LINES = f"""
SELECT DISTINCT seq, ts, {q.day("ts")} AS log_date, service,
       CASE WHEN container LIKE '/%' THEN substr(container, 2) END AS container,
       {q.string("line", "level")} AS level, {_EVENT} AS event, line
FROM log_lines
"""

SERVICE_LOG_LINES = f"""
SELECT seq, ts, service, container, line FROM ({LABELLED_LINES})
WHERE {_CORE_SERVICES}
  AND ts BETWEEN {q.instant("2026-03-23 00:00:00")} AND {q.instant("2026-03-30 02:00:00")}
"""

WARNING_LOG_LINES = f"""
SELECT seq, ts, service, container, level, line FROM ({LABELLED_LINES})
WHERE {_CORE_SERVICES} AND level IN ('WARNING', 'ERROR', 'Warning', 'Error')
"""

LOG_DOWNLOAD = f"""
SELECT container, row_number() OVER (PARTITION BY container ORDER BY ts, seq)::INTEGER AS line_no,
       seq, ts, line
FROM (SELECT * FROM (SELECT DISTINCT * FROM log_lines)
      WHERE ts >= {q.instant("2026-03-25 00:00:00")}
      QUALIFY row_number() OVER (PARTITION BY container ORDER BY ts DESC, seq DESC) <= 200)
"""

REQUEST_TRACES = f"""
SELECT correlation_id, count(*) AS log_lines, count(DISTINCT service) AS services,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (event = 'call') AS calls,
       count(*) FILTER (event = 'call' AND coalesce(status, 500) >= 500) AS failed_calls,
       (list(status ORDER BY ts, seq) FILTER (event = 'request'
           AND service = 'gateway-service'))[-1]
           AS final_status
FROM (SELECT DISTINCT seq, ts, service, {_EVENT} AS event, {_STATUS} AS status,
             {q.string("line", "correlationId")} AS correlation_id
      FROM log_lines)
WHERE event IN ('request', 'call') AND correlation_id IS NOT NULL GROUP BY 1
"""

FAILURE_BURSTS = f"""
WITH failed AS (
    SELECT DISTINCT seq, ts, {q.string("line", "targetService")} AS target_service,
           {q.string("line", "instance")} AS instance
    FROM log_lines WHERE {_EVENT} = 'call' AND coalesce({_STATUS}, 500) >= 500
)
SELECT this.seq, target_service, instance, this.ts, count(*) AS failures,
       min(other.ts) AS first_failure_at
FROM failed this JOIN failed other USING (target_service, instance)
WHERE (other.ts, other.seq) <= (this.ts, this.seq) AND other.ts >= this.ts - INTERVAL 28 SECOND
GROUP BY ALL HAVING count(*) >= 3
"""

TRANSACTION_AUDIT = f"""
WITH parties AS (
    SELECT {q.string("line", "txId")} AS tx_id, {q.string("line", "participant")} AS participant,
           min(ts) FILTER ({_EVENT} = 'tx_prepare') AS prepared_at,
           min(ts) FILTER ({_EVENT} = 'tx_vote') AS voted_at,
           list({q.string("line", "vote")} ORDER BY ts, seq) FILTER ({_EVENT} = 'tx_vote') AS votes,
           coalesce(list({q.string("line", "ack")}) FILTER ({_EVENT} = 'tx_ack'), []) AS acks
    FROM log_lines GROUP BY 1, 2
), decided AS (
    SELECT tx_id, count(*) AS participants, flatten(list(acks)) AS all_acks,
           bool_and(coalesce(votes[1] = 'commit' AND voted_at <= prepared_at + INTERVAL 5 SECOND,
                             false)) AS commits,
           count(*) FILTER (list_has_any(acks, ['committed', 'aborted'])) AS acknowledged
    FROM parties WHERE tx_id IS NOT NULL AND participant IS NOT NULL AND prepared_at IS NOT NULL
    GROUP BY 1
)
SELECT tx_id, participants, if(commits, 'commit', 'abort') AS decision, acknowledged,
       if(acknowledged = participants, if(commits, 'committed', 'aborted'),
          if(commits, 'committing', 'aborting')) AS state,
       list_contains(all_acks, if(commits, 'aborted', 'committed')) AS contradicted
FROM decided
"""

SAGA_AUDIT = f"""
WITH lines AS (
    SELECT {q.string("line", "sagaId")} AS saga_id, {q.string("line", "state")} AS state,
           {q.integer("line", "position")} AS place, {q.integer("line", "attempts")} AS tries,
           rank() OVER (ORDER BY ts, seq) AS turn
    FROM log_lines WHERE {_EVENT} = 'saga_step'
), steps AS (
    SELECT saga_id, place, list(state ORDER BY turn) AS states, coalesce(max(tries), 0) AS tries,
           min(turn) FILTER (state = 'compensated') AS undone
    FROM lines WHERE saga_id IS NOT NULL AND state IS NOT NULL AND place IS NOT NULL GROUP BY 1, 2
), sagas AS (
    SELECT saga_id, min(place) FILTER (list_has_any(states, ['failed', 'unknown']))
           AS failed_position,
           count(*) FILTER (list_has_any(states, ['succeeded', 'unknown'])
                            AND states[-1] <> 'compensated') AS open_steps,
           list(DISTINCT states[-1]) AS ends, sum(tries)::BIGINT AS attempts,
           coalesce(list(place ORDER BY undone) FILTER (undone IS NOT NULL), []) AS undo_order
    FROM steps GROUP BY 1
)
SELECT saga_id,
       CASE WHEN failed_position IS NULL THEN if(ends = ['succeeded'], 'completed', 'running')
            WHEN list_contains(ends, 'compensation_failed') THEN 'failed'
            WHEN open_steps > 0 THEN 'compensating' ELSE 'compensated' END AS outcome,
       failed_position, if(failed_position IS NULL, 0, open_steps) AS uncompensated,
       undo_order = list_reverse_sort(undo_order) AS reverse_order, attempts
FROM sagas
"""

RECENT_SAGAS = f"""
SELECT saga_id, min({q.string("line", "saga")}) AS saga, min(ts) AS started_at, outcome,
       failed_position
FROM ({SAGA_AUDIT}) JOIN log_lines ON {q.string("line", "sagaId")} = saga_id
WHERE {_EVENT} = 'saga_step' AND {q.string("line", "state")} IS NOT NULL
  AND {q.integer("line", "position")} IS NOT NULL
GROUP BY saga_id, outcome, failed_position ORDER BY started_at DESC, saga_id LIMIT 50
"""

DELIVERY_OUTCOMES = f"""
SELECT message_id, subscriber, attempts,
       CASE final_status // 100 WHEN 2 THEN 'delivered' WHEN 4 THEN 'refused'
            ELSE if(attempts >= 3, 'exhausted', 'retrying') END AS outcome,
       final_status, outcome IN ('refused', 'exhausted') AS dead_letter
FROM (SELECT message_id, subscriber, max(attempt) AS attempts,
             first(status ORDER BY attempt, seq) FILTER (status // 100 IN (2, 4)) AS final_status
      FROM (SELECT seq, {q.string("line", "messageId")} AS message_id, {_STATUS} AS status,
                   {q.string("line", "subscriber")} AS subscriber,
                   {q.integer("line", "attempt")} AS attempt
            FROM log_lines WHERE {_EVENT} = 'delivery')
      WHERE message_id IS NOT NULL AND subscriber IS NOT NULL AND attempt IS NOT NULL
      GROUP BY 1, 2)
"""

SAGA_DOCUMENTS = f"""
WITH lines AS (
    SELECT {q.string("line", "sagaId")} AS saga_id, {q.string("line", "state")} AS state,
           {q.integer("line", "position")} AS place, {q.integer("line", "attempts")} AS tries,
           {q.string("line", "saga")} AS saga, {q.string("line", "step")} AS step, ts, seq
    FROM log_lines
    WHERE {_EVENT} = 'saga_step' AND saga_id IS NOT NULL AND state IS NOT NULL AND place IS NOT NULL
), steps AS (
    SELECT saga_id, place, any_value(step ORDER BY ts, seq) AS step,
           last(state ORDER BY ts, seq) AS state, coalesce(max(tries), 0) AS tries
    FROM lines GROUP BY 1, 2
), sagas AS (
    SELECT saga_id, any_value(saga ORDER BY ts, seq) AS saga, min(ts) AS created_at,
           max(ts) AS updated_at
    FROM lines GROUP BY 1
)
SELECT saga_id, saga, outcome AS state, max(step) FILTER (place = failed_position) AS failed_step,
       created_at, updated_at,
       list({{'position': place, 'step': step, 'state': steps.state, 'attempts': tries}}
            ORDER BY place) AS steps
FROM sagas JOIN ({SAGA_AUDIT}) USING (saga_id) JOIN steps USING (saga_id)
GROUP BY saga_id, saga, outcome, created_at, updated_at
"""

DEAD_LETTERS_BY_TOPIC = f"""
SELECT message_id, subscriber, coalesce(m.topic, l.topic) AS topic, outcome AS reason, attempts,
       status AS last_status, ts AS dead_at, publisher, published_at, payload,
       m.topic IS NOT NULL AS redeliverable
FROM ({DELIVERY_OUTCOMES})
JOIN (SELECT seq, ts, {q.string("line", "messageId")} AS message_id, {_STATUS} AS status,
             {q.string("line", "subscriber")} AS subscriber, {q.string("line", "topic")} AS topic,
             {q.integer("line", "attempt")} AS attempt
      FROM log_lines WHERE {_EVENT} = 'delivery') l USING (message_id, subscriber)
LEFT JOIN topic_messages m USING (message_id)
WHERE dead_letter AND attempt IS NOT NULL AND (outcome = 'exhausted' OR status = final_status)
QUALIFY row_number() OVER (PARTITION BY message_id, subscriber ORDER BY
    if(outcome = 'refused', [attempt, seq], [-attempt::BIGINT, -seq])) = 1
"""
