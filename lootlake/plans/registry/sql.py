"""The registry and health queries in DuckDB SQL over the landing tables."""

from lootlake.plans import sql as q
from lootlake.plans.logs.sql import DELIVERY_OUTCOMES

_NOW = q.instant("2026-03-30 02:00:00")
_REGISTRATION_EVENTS = (
    "(SELECT DISTINCT * FROM registry_events WHERE kind IN ('register', 'deregister'))"
)
_TIMELINE_WINDOW = (
    "WINDOW timeline AS (PARTITION BY service, host, port ORDER BY ts, seq)"
)

REGISTRY_SNAPSHOT = f"""
WITH marked AS (
    SELECT *, coalesce(lag(kind) OVER timeline = 'deregister'
                       OR ts > lag(ts) OVER timeline + INTERVAL 90 SECOND, true) AS is_fresh
    FROM {_REGISTRATION_EVENTS} WHERE ts <= {_NOW} {_TIMELINE_WINDOW}
), numbered AS (
    SELECT *, sum(is_fresh::INTEGER) OVER timeline AS life, lead(seq) OVER timeline AS next_seq
    FROM marked {_TIMELINE_WINDOW}
), lives AS (
    SELECT *, min(ts) OVER same_life AS registered_at, count(*) OVER same_life AS heartbeats
    FROM numbered WINDOW same_life AS (PARTITION BY service, host, port, life)
)
SELECT service, host, port, registered_at, ts AS last_registered_at, heartbeats, version,
       coalesce(list_transform({q.json_list("topics")}, lambda x: {q.string("x")}), []) AS topics,
       count(*) OVER (PARTITION BY service) AS instance_count
FROM lives WHERE next_seq IS NULL AND kind = 'register' AND ts >= {_NOW} - INTERVAL 90 SECOND
"""

SERVICE_DOCUMENTS = f"""
WITH checked AS (
    SELECT *, (SELECT list({{'ts': ts, 'status': status, 'ms': latency_ms}} ORDER BY ts, seq)
               FROM (SELECT DISTINCT * FROM registry_events) e
               WHERE kind = 'check' AND e.service = r.service AND e.host = r.host
                 AND e.port = r.port AND ts BETWEEN r.registered_at AND {_NOW}) AS checks
    FROM ({REGISTRY_SNAPSHOT}) r
)
SELECT service, count(*) AS instance_count,
       list({{'host': host, 'port': port, 'version': version, 'registered_at': registered_at,
              'last_registered_at': last_registered_at,
              'health_status': CASE WHEN checks IS NULL THEN 'unknown'
                                    WHEN checks[-1].status BETWEEN 200 AND 299 THEN 'healthy'
                                    ELSE 'unreachable' END,
              'load_status': if(checks[-1].ms > 1000 AND checks[-2].ms > 1000
                                AND checks[-3].ms > 1000, 'critical', 'normal'),
              'last_checked_at': checks[-1].ts, 'last_latency_ms': checks[-1].ms}}
            ORDER BY registered_at, host, port) AS instances
FROM checked GROUP BY service
"""

VALID_TOPIC = (
    "regexp_full_match(topic, '[a-zA-Z][a-zA-Z0-9._-]*') AND length(topic) <= 100"
)

TOPIC_SUBSCRIBERS = f"""
SELECT topic, list_sort(list(DISTINCT service)) AS services,
       count(DISTINCT service) AS service_count,
       count(DISTINCT (service, host, port)) AS instance_count
FROM (SELECT *, unnest(topics) AS topic FROM ({REGISTRY_SNAPSHOT})) WHERE {VALID_TOPIC} GROUP BY 1
"""

TOPIC_OVERVIEW = f"""
WITH copies AS (
    SELECT message_id, subscriber, outcome, dead_letter, min({q.string("line", "topic")}) AS topic
    FROM ({DELIVERY_OUTCOMES}) JOIN log_lines ON {q.string("line", "messageId")} = message_id
         AND {q.string("line", "subscriber")} = subscriber
    WHERE {q.string("line", "event")} = 'delivery' AND {q.integer("line", "attempt")} IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT topic, messages, last_published_at, coalesce(services, []) AS services,
       coalesce(waiting, 0) AS queue_depth, coalesce(dead, 0) AS dead_letters
FROM (SELECT topic, count(DISTINCT message_id) AS messages, max(published_at) AS last_published_at
      FROM topic_messages GROUP BY 1)
LEFT JOIN ({TOPIC_SUBSCRIBERS}) USING (topic)
LEFT JOIN (SELECT topic, count(*) FILTER (outcome = 'retrying') AS waiting,
                  count(*) FILTER (dead_letter) AS dead
           FROM copies GROUP BY 1) USING (topic)
"""

INSTANCE_HEALTH_CHECKS = f"""
SELECT seq, service, host, port, ts, if(status // 100 = 2, 'healthy', 'unreachable') AS health,
       turn - max(if(latency_ms > 1000, 0, turn)) OVER timeline AS slow_streak,
       if(slow_streak >= 3, 'critical', 'normal') AS load_status
FROM (SELECT *, row_number() OVER (PARTITION BY service, host, port ORDER BY ts, seq) AS turn
      FROM (SELECT DISTINCT * FROM registry_events WHERE kind = 'check'))
{_TIMELINE_WINDOW}
"""

HEALTH_ALERTS = f"""
WITH compared AS (
    SELECT *, lag(health, 1, 'healthy') OVER timeline AS old_health,
           lag(load_status, 1, 'normal') OVER timeline AS old_load
    FROM ({INSTANCE_HEALTH_CHECKS}) {_TIMELINE_WINDOW}
)
SELECT seq, if(health = 'healthy', 'instance healthy again', 'instance unreachable') AS alert,
       service, host, port, ts AS alert_at
FROM compared WHERE health <> old_health
UNION ALL
SELECT seq, if(load_status = 'normal', 'service load back to normal', 'service load critical'),
       service, host, port, ts
FROM compared WHERE load_status <> old_load
UNION ALL
SELECT seq, 'Instance expired and removed', service, host, port, due
FROM (SELECT *, ts + INTERVAL 90 SECOND AS due, lead(ts) OVER timeline AS next_ts
      FROM {_REGISTRATION_EVENTS} {_TIMELINE_WINDOW})
WHERE kind = 'register' AND coalesce(next_ts > due, true)
  AND due < (SELECT max(ts) FROM registry_events)
"""
