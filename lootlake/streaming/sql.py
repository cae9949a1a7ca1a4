"""DuckDB reference queries that compute the streaming jobs' final results from landing tables."""

from lootlake.plans import sql as q
from lootlake.plans.logs.sql import LABELLED_LINES
from lootlake.plans.metrics.sql import increases
from lootlake.plans.registry.sql import HEALTH_ALERTS, TOPIC_SUBSCRIBERS, VALID_TOPIC
from lootlake.plans.warehouse.sql import LOAD_FACT_PLAYER_ACTION, LOAD_FACT_TRADE

STREAM_WAREHOUSE_UPSERT = LOAD_FACT_PLAYER_ACTION
STREAM_TRADE_TOTALS = LOAD_FACT_TRADE
STREAM_INGEST_LOGS = LABELLED_LINES
STREAM_HEALTH_ALERTS = HEALTH_ALERTS

SEARCH_LOG_STORE = f"""
SELECT search, seq, ts, service, container, line
FROM ({LABELLED_LINES}), (VALUES ('resource_calls'), ('loader_warnings'), ('error_text')) s(search)
WHERE CASE search
    WHEN 'resource_calls' THEN service = 'message-broker'
        AND {q.string("line", "targetService")} = 'resource-service'
        AND ts >= {q.instant("2026-03-27 12:00:00")} AND ts < {q.instant("2026-03-29 12:00:00")}
    WHEN 'loader_warnings' THEN service = 'etl-service' AND level = 'warning'
    ELSE contains(line, 'ERROR') END
"""

STREAM_DEDUP_EVENTS = """
SELECT DISTINCT message_id, topic, publisher, published_at, payload FROM topic_messages
"""

STREAM_ROUTE_EVENTS = f"""
SELECT message_id, coalesce(service, '') AS subscriber,
       if(ends_with(m.topic, 'Event'), left(m.topic, -5), m.topic) AS event_name,
       coalesce(fault, if(service IS NULL, 'no_subscriber', 'routed')) AS outcome
FROM (SELECT DISTINCT message_id, topic,
             CASE WHEN NOT ({VALID_TOPIC}) THEN 'invalid_topic'
                  WHEN {q.json_kind("payload")} IS DISTINCT FROM 'OBJECT' THEN 'invalid_payload'
             END AS fault
      FROM topic_messages) m
LEFT JOIN (SELECT topic, unnest(services) AS service FROM ({TOPIC_SUBSCRIBERS})) s
ON s.topic = m.topic AND fault IS NULL
"""

STREAM_COUNTER_RATE = f"""
SELECT step, metric, job, sum(value / 60) AS value
FROM {increases("ends_with(metric, '_total')", 60)} GROUP BY ALL
"""
