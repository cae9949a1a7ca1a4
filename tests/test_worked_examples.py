"""Test queries against hand-computed results, covering both sides of every boundary."""

import json

import pytest

from lootlake.functions.times import utc
from lootlake.index import all_queries
from tests.rows import (
    TICK,
    attempt,
    make_command,
    make_definition,
    entry,
    make_inventory,
    make_log_lines,
    make_message,
    row,
)
from tests.support import LandingBuilder, at, player, collect_sorted_tuples

QUERIES = all_queries()
NOW, SEASON_END, DAY = 3600, -3600, 86_400


def match_refunds():
    split_costs = [("timber", 1), ("timber", 2)]
    commands = [
        make_command(1, 0, "spend", "s", split_costs),
        make_command(2, 0, "refund", "r", [("timber", 3)], "other", compensates="s"),
        make_command(4, 1, "refund", "r", [("timber", 3)], compensates="s"),
        make_command(3, 1, "refund", "r", [("timber", 3)], compensates="s"),
        make_command(5, 2, "refund", "r", compensates="late"),
        make_command(6, 2, "spend", "late"),
        make_command(7, 3, "refund", "r", compensates="late"),
    ]
    return {"ledger_commands": commands}, [
        (2, "s", 1, "refund_mismatch"),
        (3, "s", 1, "refunded"),
        (4, "s", 1, "already_refunded"),
        (5, "late", None, "nothing_to_refund"),
        (7, "late", None, "nothing_to_refund"),
    ]


def mark_replays():
    commands = [
        make_command(1, 0, "spend", "k", [("timber", 0)]),
        make_command(3, 1, "spend", "k", [("rope", 2)]),
        make_command(2, 1, "spend", "k", [("timber", 1), ("chalk", 1)]),
        make_command(4, 2, "gather", "k", [("timber", 2)]),
    ]
    return {"ledger_commands": commands}, [
        (1, "rejected", None, None, None),
        (2, "first", 2, 2, False),
        (3, "replay", 2, 2, False),
        (4, "replay", 2, 2, True),
    ]


def free_balance():
    commands = [
        make_command(1, NOW - 60, "prepare", "expired"),
        make_command(
            2, NOW - 60 + TICK, "prepare", "active", [("timber", 4), ("rope", 2)]
        ),
        make_command(3, NOW + TICK, "commit", "active"),
        make_command(4, 0, "abort", "decided"),
        make_command(5, NOW, "prepare", "decided"),
    ]
    tables = {
        "ledger_commands": commands,
        "inventories": [make_inventory("p", 0, timber=9.9)],
    }
    return tables, [("p", "rope", 0, 2, -2), ("p", "timber", 9, 4, 5)]


def ledger_balances():
    entries = [
        entry("a", 0, "gather", resourceType="timber", gathered=99),
        entry("a", 1, "gather", resourceType="timber", gathered=2.9),
        entry(
            "b", 1, "spend", costs={"timber": 5, "rope": 0, "chalk": "3"}, gathered=7
        ),
        entry("c", 2, "refund", costs={"timber": 1.9}),
    ]
    expected = [("p", "rope", 0, 0, 0, 0), ("p", "timber", 2, 5, 1, -2)]
    return {"resource_transactions": entries}, expected


def node_remaining():
    nodes = [
        make_definition("node", n, quantity=stock)
        for n, stock in enumerate([5, 5, None])
    ]
    commands = [
        make_command(
            1, 0, "gather", "a", [("timber", 4), ("rope", 3)], node_id="node0"
        ),
        make_command(2, 0, "gather", "a", node_id="node1"),
        make_command(3, 0, "gather", "b", node_id="node2"),
    ]
    expected = [("node0", 7, 0), ("node1", 0, 5), ("node2", 1, None)]
    return {"game_catalog": nodes, "ledger_commands": commands}, expected


def inventory_reconciliation():
    entries = [
        entry("at the earlier", 0, "spend", costs={"timber": 100}),
        entry("at the later", 10, "spend", costs={"timber": 2, "rope": 1}),
        entry("after it", 10 + TICK, "spend", costs={"timber": 100}),
    ]
    snapshots = [
        make_inventory("p", 0, timber=5, chalk=1),
        make_inventory("p", 10, timber=3),
    ]
    expected = [("p", at(10), "chalk", 1, 0, -1), ("p", at(10), "rope", -1, 0, 1)]
    return {"resource_transactions": entries, "inventories": snapshots}, expected


def trade_net_positions():
    trades = [row(key, from_player_id="a", to_player_id=key) for key in "ab"]
    items = [
        row(str(index), trade_id=trade_id, side=side, item_id="axe", quantity=quantity)
        for index, (trade_id, side, quantity) in enumerate(
            [("b", 0, 5), ("b", 1, 2), ("b", 2, 100), ("a", 0, 1), ("unknown", 0, 100)]
        )
    ]
    return {"trades": trades, "trade_items": items}, [
        ("a", "axe", 3, 6, -3),
        ("b", "axe", 5, 2, 3),
    ]


def regrade_attempts():
    questions = json.dumps([{"id": f"q{n}", "correct_option_id": 1} for n in range(8)])
    attempts = [
        attempt(1, 1, "failed", answers='{"q0": 1, "q1": "1", "q2": 2, "extra": 1}'),
        attempt(2, 1, "passed"),
        attempt(3, 1, "abandoned"),
    ]
    exams = [make_definition("exam", 1, passing_threshold=13, questions=questions)]
    expected = [(1, 1, 8, 13, True, True), (2, 0, 8, 0, False, True)]
    return {"exam_attempts": attempts, "game_catalog": exams}, expected


def retry_eligibility():
    attempts = [
        attempt(1, 1, "failed", finished_at=at(SEASON_END - DAY)),
        attempt(2, 2, "abandoned", finished_at=at(SEASON_END - DAY + TICK)),
        attempt(3, 2, "passed", finished_at=at(SEASON_END)),
        attempt(4, 3, "in_progress"),
    ]
    return {"exam_attempts": attempts}, [
        ("p", 1, False, at(SEASON_END), True),
        ("p", 2, False, at(SEASON_END + TICK), False),
        ("p", 3, True, None, False),
    ]


def make_optics_exam_tables():
    attempts = [
        attempt(1, 1, "passed", finished_at=at(5)),
        attempt(2, 1, "passed", finished_at=at(50)),
        attempt(3, 2, "passed", started_at=at(7)),
        *(attempt(attempt_id, 1, "passed", "q") for attempt_id in (4, 5)),
    ]
    exams = [
        make_definition("exam", exam_id, course_category="optics") for exam_id in (1, 2)
    ]
    return {"exam_attempts": attempts, "game_catalog": exams}


def course_completion():
    return make_optics_exam_tables(), [
        ("p", "optics", 2, 2, True),
        ("q", "optics", 2, 1, False),
    ]


def player_achievements():
    unlock_events = [
        make_message(
            "a", 9, "AchievementUnlocked", playerId="p", achievementId="laurel_optics"
        ),
        make_message(
            "b", 3, "AchievementUnlockedEvent", playerId="q", achievementId=""
        ),
        make_message("c", 1, "AchievementUnlocked", playerId="q"),
    ]
    expected = [
        ("p", "laurel_optics", at(7), at(9), at(7)),
        ("q", "", None, at(3), at(3)),
    ]
    return make_optics_exam_tables() | {"topic_messages": unlock_events}, expected


def recipe_shortfall():
    required_amounts = [("timber", 2), ("chalk", 1), ("timber", 2), (None, 9)]
    ingredients = json.dumps(
        [{"resource_type": name, "amount": n} for name, n in required_amounts]
    )
    tables = {
        "game_catalog": [make_definition("recipe", 1, "axe", ingredients=ingredients)],
        "craft_attempts": [row(key, player_id=key, recipe_id="axe") for key in "pq"],
        "inventories": [
            make_inventory("p", 0, timber=3.9),
            make_inventory("q", 0, timber=4, chalk=1),
        ],
    }
    return tables, [
        ("p", "axe", "chalk=1,timber=1", 2, False),
        ("q", "axe", "", 0, True),
    ]


def xp_progression():
    xp_events = [
        make_message("b", 0, "ExamPassedEvent", playerId="p", xpAwarded=1),
        make_message("a", 0, "AchievementUnlocked", playerId="p", xpAwarded=9),
        make_message("c", 1, "ExamPassed", playerId="p", xpAwarded=1.5),
    ]
    player_versions = [player("p", xp=390), player("p", xp=9000, extracted_at=at(1))]
    expected = [("a", "p", at(0), 9, 399, 1, False), ("b", "p", at(0), 1, 400, 2, True)]
    return {"topic_messages": xp_events * 2, "players": player_versions}, expected


def player_retention_cohorts():
    signup_time = utc("2026-03-28T23:59:59")
    attempts = [
        attempt(1, 1, "failed", "a", started_at=utc("2026-03-29")),
        attempt(2, 1, "failed", "a", started_at=utc("2026-03-29T23:59:59")),
        attempt(3, 1, "failed", "b", started_at=utc("2026-03-27")),
        attempt(4, 1, "failed", "unknown"),
    ]
    players = [player(key, created_on_utc=signup_time) for key in "ab"]
    expected = [(signup_time.date(), 0, 2, 0, 0.0), (signup_time.date(), 1, 2, 1, 0.5)]
    return {"players": players, "exam_attempts": attempts}, expected


def apply_player_changes():
    def make_change(key, second, op, player_id, **fields):
        return row(key, changed_at=at(second), op=op, player_id=player_id, **fields)

    name_fields = {"username": "new", "nickname": "new", "group_name": "new"}
    changes = [
        make_change("2", 1, "update", "a", nickname=""),
        make_change("1", 1, "update", "a", nickname="loses the tie"),
        make_change("3", 2, "create", "a", **name_fields),
        make_change("4", 1, "delete", "b"),
        make_change("5", 2, "update", "b", username="to nobody"),
        make_change("6", 3, "create", "b", **name_fields),
        make_change("7", 1, "create", "incomplete", username="x"),
    ]
    return {"players": [player(key) for key in "abc"], "player_changes": changes}, [
        ("a", "a", "", "crew", at(1)),
        ("b", "new", "new", "new", at(3)),
        ("c", "c", "c", "crew", None),
    ]


def failure_bursts():
    def make_call(second, status):
        return second, {
            "event": "call",
            "targetService": "t",
            "instance": "i",
            "status": status,
        }

    calls = [
        make_call(0, 500),
        make_call(1, None),
        make_call(2, 499),
        make_call(3, 200),
        make_call(28, 503),
    ]
    return make_log_lines(*calls, make_call(29 + TICK, 500)), [
        (4, "t", "i", at(28), 3, at(0))
    ]


def transaction_audit():
    def make_tx_event(second, event, tx_id, **fields):
        return second, {
            "event": f"tx_{event}",
            "txId": tx_id,
            "participant": "a",
            **fields,
        }

    lines = make_log_lines(
        *(make_tx_event(0, "prepare", tx_id) for tx_id in ("in time", "late", "tie")),
        make_tx_event(5, "vote", "in time", vote="commit"),
        make_tx_event(5 + TICK, "vote", "late", vote="commit"),
        make_tx_event(6, "ack", "late", ack="committed"),
        make_tx_event(1, "vote", "tie", vote="abort"),
        make_tx_event(1, "vote", "tie", vote="commit"),
    )
    return lines, [
        ("in time", 1, "commit", 0, "committing", False),
        ("late", 1, "abort", 1, "aborted", True),
        ("tie", 1, "abort", 0, "aborting", False),
    ]


def request_traces():
    request, call = (
        {"event": event, "correlationId": "c"} for event in ("request", "call")
    )
    lines = make_log_lines(
        (0, call | {"status": 499}),
        (1, call | {"status": "200", "by": "game-service"}),
        (2, request | {"status": 200, "by": "gateway-service"}),
        (2, request | {"status": 502, "by": "gateway-service"}),
        (3, request | {"status": 204, "by": "game-service"}),
    )
    return lines, [("c", 5, 2, at(0), at(3), 2, 1, 502)]


def saga_documents():
    def make_saga_step(second, position, state, **fields):
        fields |= {"sagaId": "s", "position": position, "state": state}
        return second, {"event": "saga_step", **fields}

    lines = make_log_lines(
        make_saga_step(0, 1, "succeeded", step="pay", attempts=2),
        make_saga_step(1, 2, "unknown", saga="craft"),
        make_saga_step(2, 2, "compensated", saga="build", step="deliver"),
    )
    expected_steps = [
        {"position": 1, "step": "pay", "state": "succeeded", "attempts": 2},
        {"position": 2, "step": "deliver", "state": "compensated", "attempts": 0},
    ]
    return lines, [
        ("s", "craft", "compensating", "deliver", at(0), at(2), expected_steps)
    ]


def status_tiles():
    def make_sample(instance, job, second):
        series = {"instance": instance, "job": job, "metric": "up", "label_pairs": "[]"}
        return {**series, "ts": at(second), "value": 1.0}

    samples = [make_sample(instance, "full", NOW - 300 + TICK) for instance in "abc"]
    return {"metric_samples": [*samples, make_sample("a", "gone", NOW - 300)]}, [
        ("broker_circuit_breaker_open", "", at(NOW), 0, "green"),
        ("up", "full", at(NOW), 3, "green"),
        ("up", "gone", at(NOW - 10), 1, "orange"),
    ]


def heartbeats():
    """Build registry events around the 90 s heartbeat timeout.

    Port 1 has two gaps of exactly 90 s, port 2 has one gap a tick longer, and port 3 has expired.
    """
    events = [
        (1, NOW - 180),
        (1, NOW - 90),
        (2, NOW - 90 - TICK),
        (2, NOW),
        (3, NOW - 90 - TICK),
    ]
    events = [(port, second, "register") for port, second in events]
    events += [
        (port, NOW - seconds_ago, "check")
        for port in (1, 2)
        for seconds_ago in (2, 1, 0)
    ]
    instance = {"service": "s", "host": "h", "status": 299, "latency_ms": 1001}
    return {
        "registry_events": [
            {"seq": seq, "ts": at(second), "port": port, "kind": kind, **instance}
            for seq, (port, second, kind) in enumerate(events)
        ]
    }


def registry_snapshot():
    return heartbeats(), [
        ("s", "h", 1, at(NOW - 180), at(NOW - 90), 2, None, [], 2),
        ("s", "h", 2, at(NOW), at(NOW), 1, None, [], 2),
    ]


def service_documents():
    def make_instance(port, first_seen, last_seen, load_status):
        registration = {
            "registered_at": at(first_seen),
            "last_registered_at": at(last_seen),
        }
        health = {
            "health_status": "healthy",
            "last_checked_at": at(NOW),
            "last_latency_ms": 1001,
        }
        return dict(
            host="h",
            port=port,
            version=None,
            load_status=load_status,
            **registration,
            **health,
        )

    instances = [
        make_instance(1, NOW - 180, NOW - 90, "critical"),
        make_instance(2, NOW, NOW, "normal"),
    ]
    return heartbeats(), [("s", 2, instances)]


def warning_log_lines():
    # The second line is crafted to mimic the end of the JSON parser's wrapper object.
    raw_lines = ['{"level":"ERROR"}', '{"level":"ERROR"}],"closed":true,"seal":0}']
    source = {"ts": at(0), "service": "game-service", "container": "/c"}
    lines = [{"seq": seq, "line": text, **source} for seq, text in enumerate(raw_lines)]
    return {"log_lines": lines}, [
        (0, at(0), "game-service", "c", "ERROR", raw_lines[0])
    ]


EXAMPLES = (
    *(match_refunds, mark_replays, free_balance, ledger_balances, node_remaining),
    *(
        inventory_reconciliation,
        trade_net_positions,
        regrade_attempts,
        retry_eligibility,
    ),
    *(course_completion, player_achievements, recipe_shortfall, xp_progression),
    *(
        player_retention_cohorts,
        apply_player_changes,
        failure_bursts,
        transaction_audit,
    ),
    *(
        request_traces,
        saga_documents,
        status_tiles,
        registry_snapshot,
        service_documents,
    ),
    warning_log_lines,
)


@pytest.mark.side_by_side
@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.__name__)
def test_query_matches_hand_computed_rows(spark, tmp_path, example):
    tables, expected = example()
    landing = LandingBuilder(spark, tmp_path / example.__name__)
    for table_name, rows in tables.items():
        landing.add(table_name, *rows)
    assert (
        collect_sorted_tuples(QUERIES[example.__name__](spark, landing.folder))
        == expected
    )
