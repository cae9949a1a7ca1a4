"""DuckDB SQL equivalents of the panel and sample store queries, run over the landing tables."""

from lootlake.plans import sql as q

_NOW = q.instant("2026-03-30 02:00:00")
_IN_DISPLAY_WINDOW = f"step BETWEEN {_NOW} - INTERVAL 15 MINUTE AND {_NOW}"


def _label(name: str) -> str:
    matching_pair = f"""list_filter({q.json_list("label_pairs")},
        lambda pair: {q.string("pair", "name")} = '{name}')[1]"""
    return f"coalesce({q.string(matching_pair, 'value')}, '')"


def _windowed_samples(condition: str, seconds: int) -> str:
    """Build SQL that repeats each finite sample for every step whose window contains it.

    `us` and `t` are in epoch microseconds.
    """
    return f"""(SELECT *, to_timestamp(t // 1000000) AS step FROM (
        SELECT *, unnest(range((us + 9999999) // 10000000 * 10000000,
                               us + {seconds}000000, 10000000)) AS t
        FROM (SELECT DISTINCT instance, job, metric, label_pairs, epoch_us(ts) AS us, value
              FROM metric_samples WHERE isfinite(value) AND {condition})))"""


def increases(condition: str, seconds: int) -> str:
    """Build SQL for the counter increase at each step of every series matching `condition`."""
    return f"""(
        SELECT instance, job, metric, label_pairs, step,
               growth * (span + if(growth > 0, least(head, span * opening / growth), head) + tail)
               / span AS value
        FROM (
            SELECT instance, job, metric, label_pairs, step, max(us) - min(us) AS span,
                   arg_min(value, us) AS opening,
                   arg_max(value, us) - opening + sum(if(value < earlier, earlier, 0)) AS growth,
                   min(us) - (t - {seconds}000000) AS left_gap, t - max(us) AS right_gap,
                   count(*) - 1 AS spacings,
                   if(10 * left_gap * spacings >= 11 * span, span / spacings / 2, left_gap) AS head,
                   if(10 * right_gap * spacings >= 11 * span, span / spacings / 2, right_gap)
                       AS tail
            FROM (SELECT *, lag(value) OVER (
                      PARTITION BY instance, job, metric, label_pairs, t ORDER BY us) AS earlier
                  FROM {_windowed_samples(condition, seconds)})
            GROUP BY instance, job, metric, label_pairs, step, t HAVING count(*) >= 2))"""


def _latest_values(condition: str) -> str:
    return f"""(SELECT instance, job, metric, label_pairs, step, arg_max(value, us) AS value
        FROM {_windowed_samples(condition, 300)} GROUP BY ALL)"""


REQUEST_RATE_BY_REPLICA = f"""
SELECT step, job, instance, sum(value / 60) AS value
FROM {increases("metric = 'http_requests_received_total'", 60)} GROUP BY ALL
"""

COUNTER_RATE_BY_LABELS = f"""
SELECT step, job, {_label("route")} AS route, sum(value / 60) AS value
FROM {increases("metric = 'http_requests_received_total'", 60)}
WHERE job LIKE '_%-service' GROUP BY ALL
"""

_OUTCOME_COUNTERS = """metric IN ('broker_dispatch_total', 'app_events_published_total',
    'app_events_received_total', 'app_resource_transactions_total')"""

OUTCOME_RATES = f"""
SELECT step, metric, job,
       CASE metric WHEN 'broker_dispatch_total' THEN {_label("service")}
                   WHEN 'app_resource_transactions_total' THEN {_label("type")}
                   ELSE {_label("topic")} END AS subject,
       {_label("outcome")} AS outcome, sum(value / 60) AS value
FROM {increases(_OUTCOME_COUNTERS, 60)} GROUP BY ALL
"""

SERVER_ERROR_RATE = f"""
SELECT step, job, code, sum(value / 60) AS value
FROM (SELECT *, {_label("code")} AS code
      FROM {increases("metric = 'http_requests_received_total'", 60)})
WHERE code LIKE '5__' GROUP BY ALL
"""

_HISTOGRAMS = """metric IN ('http_request_duration_seconds_bucket',
    'broker_dispatch_duration_seconds_bucket')"""

LATENCY_P95 = f"""
WITH buckets AS (
    SELECT step, metric, if(metric LIKE 'http%', job, {_label("service")}) AS subject,
           TRY_CAST(bound AS DOUBLE) AS le, sum(value / 60) AS rate
    FROM (SELECT *, {_label("le")} AS bound FROM {increases(_HISTOGRAMS, 60)})
    WHERE bound = '+Inf' OR isfinite(TRY_CAST(bound AS DOUBLE)) GROUP BY ALL
), running AS (
    SELECT *, max(rate) OVER (PARTITION BY step, metric, subject ORDER BY le) AS reached
    FROM buckets
), histograms AS (
    SELECT step, metric, subject, list(le ORDER BY le) AS bounds,
           list(reached ORDER BY le) AS counts
    FROM running GROUP BY ALL
), located AS (
    SELECT *, len(list_filter(counts, lambda c: c < 0.95 * counts[-1])) + 1 AS i FROM histograms
)
SELECT step, metric, subject,
       CASE WHEN isfinite(bounds[-1]) OR counts[-1] <= 0 THEN NULL
            WHEN i = len(bounds) THEN bounds[i - 1]
            ELSE coalesce(bounds[i - 1], 0) + (bounds[i] - coalesce(bounds[i - 1], 0))
                 * (0.95 * counts[-1] - coalesce(counts[i - 1], 0))
                 / (counts[i] - coalesce(counts[i - 1], 0)) END AS value
FROM located
"""

_COMPENSATIONS = """metric = 'app_saga_compensations_total'
    AND job IN ('base-service', 'crafting-service')"""

SAGA_COMPENSATION_INCREASE = f"""
SELECT step, job, {_label("outcome")} AS outcome, sum(value) AS value
FROM {increases(_COMPENSATIONS, 300)} GROUP BY ALL
"""

BROKER_REROUTES = f"""
SELECT step, coalesce(sum(value), 0) AS value
FROM (SELECT DISTINCT step FROM {_windowed_samples("true", 300)})
LEFT JOIN {increases("metric = 'broker_reroutes_total'", 300)} USING (step) GROUP BY ALL
"""

BROKER_THROUGHPUT = f"""
SELECT step, coalesce(http + grpc, 0) AS value
FROM (SELECT DISTINCT step FROM {_windowed_samples("true", 60)})
LEFT JOIN (SELECT step, sum(value / 60) AS http
           FROM {increases("metric = 'broker_http_requests_total'", 60)} GROUP BY ALL) USING (step)
LEFT JOIN (SELECT step, sum(value / 60) AS grpc
           FROM {increases("metric = 'broker_grpc_calls_total'", 60)} GROUP BY ALL) USING (step)
"""

_BROKER_GAUGES = """metric IN ('broker_request_threads', 'broker_inflight_requests',
    'broker_queue_pending')"""

BROKER_GAUGES_AT_STEPS = f"""
SELECT step, metric, job, instance,
       coalesce(array_to_string(list_transform({q.json_list("label_pairs")}, lambda pair:
           concat({q.string("pair", "name")}, '=', {q.string("pair", "value")})), ','), '')
               AS labels,
       value
FROM {_latest_values(_BROKER_GAUGES)}
"""

AVAILABILITY_GAUGES = f"""
SELECT step, metric, job, '' AS target, sum(value) AS value
FROM {_latest_values("metric IN ('up', 'app_database_up', 'broker_circuit_breaker_open')")} GROUP BY ALL
UNION ALL
SELECT step, metric, job, {_label("target")}, max(value)
FROM {_latest_values("metric = 'app_circuit_breaker_open'")} GROUP BY ALL
"""

STATUS_TILES = f"""
WITH shown AS (SELECT * FROM ({AVAILABILITY_GAUGES}) WHERE {_IN_DISPLAY_WINDOW})
SELECT metric, job, step, value,
       CASE WHEN value >= 3 THEN 'green' WHEN value >= 1 THEN 'orange' ELSE 'red' END AS band
FROM shown WHERE metric IN ('up', 'app_database_up')
QUALIFY step = max(step) OVER (PARTITION BY metric, job)
UNION ALL
SELECT 'broker_circuit_breaker_open', '', {_NOW}, coalesce(sum(value), 0),
       if(sum(value) >= 1, 'red', 'green')
FROM shown WHERE metric = 'broker_circuit_breaker_open' AND step = {_NOW}
"""

BREAKER_TABLE = f"""
SELECT instance, {_label("service")} AS service, {_label("target")} AS target,
       {_label("shard")} AS shard, value AS open
FROM {_latest_values("metric = 'broker_circuit_breaker_open'")} WHERE step = {_NOW}
"""

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, step, count(*) AS series_count, sum(value) AS value_sum,
               max(value) AS value_max
        FROM ({statement}) WHERE {_IN_DISPLAY_WINDOW} GROUP BY ALL"""
    for panel, statement in {
        "request_rate_by_replica": REQUEST_RATE_BY_REPLICA,
        "outcome_rates": OUTCOME_RATES,
        "server_error_rate": SERVER_ERROR_RATE,
        "latency_p95": LATENCY_P95,
        "saga_compensation_increase": SAGA_COMPENSATION_INCREASE,
        "broker_reroutes": BROKER_REROUTES,
        "broker_throughput": BROKER_THROUGHPUT,
        "broker_gauges_at_steps": BROKER_GAUGES_AT_STEPS,
        "availability_gauges": AVAILABILITY_GAUGES,
    }.items()
)

METRIC_RETENTION = f"""
SELECT job, instance, metric, count(DISTINCT label_pairs) FILTER (kept) AS kept_series,
       count(*) FILTER (kept) AS kept_samples, count(*) FILTER (NOT kept) AS expired_samples,
       min(ts) FILTER (kept) AS first_ts, max(ts) FILTER (kept) AS last_ts
FROM (SELECT DISTINCT job, instance, metric, label_pairs, ts, ts > {_NOW} - INTERVAL 48 HOUR AS kept
      FROM metric_samples)
GROUP BY ALL
"""

_PAIR = r'([a-zA-Z_:][\w:]*)="((?:[^"\\]|\\["\\n])*)"'
_LINE = (
    r"^([a-zA-Z_:][\w:]*)(?:\{(.*)\})?[ \t]+"
    r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)(?:[ \t]+(-?\d+))?$"
)

_SCRAPED_SAMPLES = rf"""
WITH pages AS (SELECT DISTINCT * FROM metric_scrapes), parts AS (
    SELECT instance, job, scraped_at,
           regexp_extract(line, '{_LINE}', ['metric', 'inside', 'number', 'millis']) AS part
    FROM (SELECT *, trim(unnest(string_split(body, chr(10))), ' ' || chr(9)) AS line FROM pages)
    WHERE line <> '' AND NOT starts_with(line, '#')
), lines AS (
    SELECT *, part.metric <> ''
              AND regexp_full_match(part.inside, '({_PAIR}(,{_PAIR})*,?)?') AS sound
    FROM parts
), verdicts AS (
    SELECT instance, job, scraped_at, body IS NOT NULL AND coalesce(bool_and(sound), true) AS is_up
    FROM pages LEFT JOIN lines USING (instance, job, scraped_at)
    GROUP BY instance, job, scraped_at, body
), samples AS (
    SELECT *, list_transform(regexp_extract_all(part.inside, '{_PAIR}'), lambda pair: {{
        'name': regexp_replace(split_part(pair, '=', 1), '^(job|instance)$', 'exported_\1'),
        'text': array_to_string(list_transform(
            regexp_extract_all(regexp_extract(pair, '{_PAIR}', 2), '\\.|[^\\]+'),
            lambda piece: CASE WHEN piece = '\n' THEN chr(10) WHEN piece[1] = '\' THEN piece[2]
                               ELSE piece END), '')}}) AS pairs
    FROM lines JOIN verdicts USING (instance, job, scraped_at) WHERE is_up
)
SELECT job, instance, part.metric AS metric,
       coalesce(array_to_string(list_transform(
           list_sort(list_filter(pairs, lambda pair: pair.text <> '')),
           lambda pair: pair.name || '=' || pair.text), ','), '') AS labels,
       coalesce(make_timestamptz(TRY_CAST(part.millis AS BIGINT) * 1000), scraped_at) AS ts,
       TRY_CAST(part.number AS DOUBLE) AS value,
       to_json(list_transform(list_sort(list_filter(pairs, lambda pair: pair.text <> '')),
           lambda pair: {{'name': pair.name, 'value': pair.text}}))::VARCHAR AS label_pairs
FROM samples
UNION ALL SELECT job, instance, 'up', '', scraped_at, is_up::DOUBLE, '[]' FROM verdicts
"""

INGEST_METRIC_SCRAPES = f"SELECT * EXCLUDE (label_pairs) FROM ({_SCRAPED_SAMPLES})"


def _job_total(metric: str, alias: str) -> str:
    readings = _latest_values(f"metric = '{metric}'")
    return f"(SELECT step, job, sum(value) AS {alias} FROM {readings} GROUP BY ALL)"


MONITOR_SERVICES = f"""
WITH stored AS MATERIALIZED (
    SELECT instance, job, metric, label_pairs, ts, max(value) AS value
    FROM (FROM metric_samples UNION ALL BY NAME FROM ({_SCRAPED_SAMPLES}))
    WHERE isfinite(value) AND ts > {_NOW} - INTERVAL 5 MINUTE GROUP BY ALL
)
FROM (
    WITH metric_samples AS (FROM stored)
    SELECT step, job, replicas_up, databases_up, open_breakers, request_rate,
           CASE WHEN replicas_up < 1 THEN 'red' WHEN replicas_up < 3 THEN 'orange' ELSE 'green' END
               AS band
    FROM {_job_total("up", "replicas_up")}
    LEFT JOIN {_job_total("app_database_up", "databases_up")} USING (step, job)
    LEFT JOIN {_job_total("app_circuit_breaker_open", "open_breakers")} USING (step, job)
    LEFT JOIN (SELECT step, job, sum(value) AS request_rate
               FROM ({REQUEST_RATE_BY_REPLICA}) GROUP BY ALL) USING (step, job))
WHERE step BETWEEN {_NOW} AND (SELECT max(scraped_at) FROM metric_scrapes)
"""
