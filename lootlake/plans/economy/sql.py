"""The ledger and trade queries in DuckDB SQL over the landing tables."""

from lootlake.plans import sql as q

_NOW = q.instant("2026-03-30 02:00:00")

COMMANDS = f"""(
    SELECT *, coalesce(len(lines), 0) AS line_count,
           len(list_filter(lines, lambda x: NOT coalesce(x.resource <> '' AND x.amount > 0, false)))
               AS bad_lines,
           coalesce(idempotency_key <> '' AND player_id <> '' AND line_count > 0 AND bad_lines = 0,
                    false) AS sound,
           list_sum(list_transform(lines, lambda x: x.amount))::BIGINT AS total
    FROM (SELECT DISTINCT *, list_transform({q.json_list("costs")}, lambda x: {{
              'resource': {q.string("x", "resource_type")},
              'amount': {q.integer("x", "amount")}}}) AS lines
          FROM ledger_commands))"""

_MOVEMENTS = f"""(SELECT * FROM (
    SELECT player_id, created_at, operation,
           {q.string("result", "resourceType")} AS resource_type_id,
           {q.quantity("result", "gathered")}::BIGINT AS amount
    FROM {q.current("resource_transactions")} WHERE operation = 'gather'
    UNION ALL
    SELECT player_id, created_at, operation, line.key, {q.quantity("line.value")}
    FROM (SELECT *, unnest({q.json_entries(q.json_field("result", "costs"))}) AS line
          FROM {q.current("resource_transactions")} WHERE operation IN ('spend', 'refund'))
) WHERE resource_type_id IS NOT NULL AND amount IS NOT NULL)"""

VALIDATE_LEDGER_COMMANDS = f"""
SELECT seq, reasons = '' AS valid, reasons FROM (
    SELECT seq, operation IN ('gather', 'spend', 'refund', 'prepare') AS costly, concat_ws(',',
        if(costly OR operation IN ('commit', 'abort'), NULL, 'bad_operation'),
        if(coalesce(idempotency_key, '') = '', 'missing_key', NULL),
        if(costly AND coalesce(player_id, '') = '', 'missing_player', NULL),
        if(costly AND operation <> 'gather' AND coalesce(reason, '') = '', 'missing_reason', NULL),
        if(costly AND line_count = 0, 'no_costs', NULL),
        if(costly AND bad_lines > 0, 'bad_cost', NULL),
        if(costly AND reason = 'steal' AND line_count > 20, 'too_much_loot', NULL)) AS reasons
    FROM {COMMANDS})
"""

MARK_REPLAYS = f"""
WITH entries AS (SELECT * FROM {COMMANDS} WHERE operation IN ('gather', 'spend', 'refund'))
SELECT seq, if(seq = first(seq) OVER same_key, 'first', 'replay') AS verdict,
       first(seq) OVER same_key AS original_seq, first(total) OVER same_key AS original_amount,
       (player_id, operation, total) <> first((player_id, operation, total))
           OVER same_key AS differs
FROM entries WHERE sound WINDOW same_key AS (PARTITION BY idempotency_key ORDER BY ts, seq)
UNION ALL SELECT seq, 'rejected', NULL, NULL, NULL FROM entries WHERE NOT sound
"""

MATCH_REFUNDS = f"""
WITH entries AS (
    SELECT seq, row_number() OVER (ORDER BY ts, seq) AS turn, idempotency_key, player_id, operation,
           compensates, list((resource, amount) ORDER BY resource) AS costs
    FROM (SELECT seq, ts, idempotency_key, player_id, operation, compensates,
                 line.resource AS resource, sum(line.amount) AS amount
          FROM (SELECT *, unnest(lines) AS line FROM {COMMANDS}
                WHERE sound AND operation IN ('gather', 'spend', 'refund')) GROUP BY ALL)
    GROUP BY seq, ts, idempotency_key, player_id, operation, compensates
), refunds AS (
    SELECT *, min(turn) OVER (PARTITION BY compensates) AS first_turn
    FROM entries WHERE operation = 'refund' AND compensates IS NOT NULL
), matched AS (
    SELECT r.*, t.seq AS target_seq,
           t.operation = 'spend' AND t.player_id = r.player_id AND t.costs = r.costs AS fits
    FROM refunds r
    LEFT JOIN (SELECT * FROM entries QUALIFY turn = min(turn) OVER (PARTITION BY idempotency_key)) t
    ON t.idempotency_key = r.compensates AND t.turn < r.first_turn
)
SELECT seq, compensates, target_seq,
       CASE WHEN target_seq IS NULL THEN 'nothing_to_refund' WHEN NOT fits THEN 'refund_mismatch'
            WHEN turn = min(turn) OVER (PARTITION BY compensates, fits) THEN 'refunded'
            ELSE 'already_refunded' END AS outcome
FROM matched
"""

NODE_REMAINING = f"""
SELECT code AS node_id, coalesce(sum(total), 0)::BIGINT AS gathered,
       if(quantity < gathered, 0, quantity - gathered) AS remaining
FROM {q.catalog("node")}
LEFT JOIN (SELECT node_id AS code, total FROM {COMMANDS} WHERE sound AND operation = 'gather'
           QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY ts, seq) = 1)
               USING (code)
GROUP BY id, code, quantity
"""

FREE_BALANCE = f"""
WITH logged AS (SELECT * FROM {COMMANDS} WHERE ts <= {_NOW}), holds AS (
    SELECT player_id, unnest(lines) AS line
    FROM (SELECT * FROM logged WHERE sound AND operation = 'prepare'
          QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY ts, seq) = 1)
    ANTI JOIN (SELECT * FROM logged WHERE operation IN ('commit', 'abort')) USING (idempotency_key)
    WHERE ts > {_NOW} - INTERVAL 60 SECOND
)
SELECT player_id, resource_type_id, coalesce(quantity, 0)::BIGINT AS balance,
       coalesce(amount, 0)::BIGINT AS held, balance - held AS available
FROM {q.inventory_quantities(q.service("inventories"))}
FULL JOIN (SELECT player_id, line.resource AS resource_type_id, sum(line.amount) AS amount
           FROM holds GROUP BY ALL) USING (player_id, resource_type_id)
"""

LEDGER_BALANCES = f"""
SELECT player_id, resource_type_id, sum(if(operation = 'gather', amount, 0))::BIGINT AS gathered,
       sum(if(operation = 'spend', amount, 0))::BIGINT AS spent,
       sum(if(operation = 'refund', amount, 0))::BIGINT AS refunded,
       gathered + refunded - spent AS balance
FROM {_MOVEMENTS} GROUP BY 1, 2
"""

INVENTORY_RECONCILIATION = f"""
WITH periods AS (
    SELECT row_key AS player_id, extracted_at AS snapshot_at,
           lag(extracted_at) OVER (PARTITION BY row_key ORDER BY extracted_at) AS since
    FROM {q.versions("inventories")} QUALIFY since IS NOT NULL
), parts AS (
    SELECT player_id, snapshot_at, resource_type_id, if(extracted_at = since, quantity, 0) AS due,
           if(extracted_at = snapshot_at, quantity, 0) AS found
    FROM periods JOIN {q.inventory_quantities(q.versions("inventories"))} USING (player_id)
    UNION ALL
    SELECT player_id, snapshot_at, resource_type_id, if(operation = 'spend', -amount, amount), 0
    FROM periods JOIN {_MOVEMENTS} USING (player_id)
    WHERE created_at > since AND created_at <= snapshot_at
)
SELECT player_id, snapshot_at, resource_type_id, sum(due)::BIGINT AS expected,
       sum(found)::BIGINT AS actual, actual - expected AS drift
FROM parts GROUP BY 1, 2, 3 HAVING sum(due) <> sum(found)
"""

_TRADES = f"""(SELECT row_key AS trade_id, from_player_id, to_player_id FROM {q.service("trades")}
    WHERE from_player_id IS NOT NULL AND to_player_id IS NOT NULL)"""

TRADE_NET_POSITIONS = f"""
WITH moves AS (
    SELECT item_id, quantity, if(side = 0, from_player_id, to_player_id) AS giver,
           if(side = 0, to_player_id, from_player_id) AS taker
    FROM {q.service("trade_items")} JOIN {_TRADES} USING (trade_id)
    WHERE side IN (0, 1) AND item_id IS NOT NULL AND quantity IS NOT NULL
)
SELECT player_id, item_id, sum(got)::BIGINT AS received, sum(gave)::BIGINT AS given,
       received - given AS net
FROM (SELECT taker AS player_id, item_id, quantity AS got, 0 AS gave FROM moves
      UNION ALL SELECT giver, item_id, 0, quantity FROM moves)
GROUP BY 1, 2
"""

TRADE_NETWORKS = f"""
WITH RECURSIVE links AS (
    SELECT from_player_id AS one, to_player_id AS other FROM {_TRADES}
    UNION SELECT to_player_id, from_player_id FROM {_TRADES}
), labels(player_id, network_id) USING KEY (player_id) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(changed.network_id)
    FROM labels changed JOIN links ON one = changed.player_id
    JOIN recurring.labels known ON known.player_id = other
    WHERE changed.network_id < known.network_id GROUP BY other
)
SELECT player_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_players,
       (sum(opened) OVER (PARTITION BY network_id))::BIGINT AS network_trades
FROM labels
LEFT JOIN (SELECT from_player_id AS player_id, count(*) AS opened FROM {_TRADES} GROUP BY 1)
USING (player_id)
"""
