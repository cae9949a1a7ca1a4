"""Factories for synthetic landing table rows. Times are offsets in seconds, as accepted by `at`."""

import json

from tests.support import at

TICK = 0.000001


def make_command(
    seq, second, operation, key, costs=(("timber", 1),), player_id="p", **extra_fields
):
    costs_json = json.dumps(
        [{"resource_type": name, "amount": amount} for name, amount in costs]
    )
    fields = {"operation": operation, "idempotency_key": key, "player_id": player_id}
    return {"seq": seq, "ts": at(second), "costs": costs_json, **fields, **extra_fields}


def make_inventory(player_id, second, **resources):
    return {
        "row_key": player_id,
        "resources": json.dumps(resources),
        "extracted_at": at(second),
    }


def entry(key, second, operation, **result):
    timestamps = {"created_at": at(second), "extracted_at": at(second)}
    fields = {"player_id": "p", "operation": operation, "result": json.dumps(result)}
    return {"idempotency_key": key, **fields, **timestamps}


def row(key, second=0, **fields):
    return {"row_key": key, "extracted_at": at(second), **fields}


def make_definition(kind, definition_id, code=None, **fields):
    return {
        "id": definition_id,
        "kind": kind,
        "code": code or f"{kind}{definition_id}",
        "name": "n",
        **fields,
    }


def attempt(attempt_id, exam_id, status, player_id="p", **fields):
    timestamps = {"started_at": at(0), "extracted_at": at(0)}
    fields = {"player_id": player_id, "status": status, **timestamps, **fields}
    return {
        "id": attempt_id,
        "exam_record_id": exam_id,
        "course_category": "ignored",
        **fields,
    }


def make_message(key, second, topic, **payload):
    fields = {"topic": topic, "publisher": "x", "payload": json.dumps(payload)}
    return {"message_id": key, "published_at": at(second), **fields}


def make_log_lines(*events):
    """Build sequentially numbered log lines from (second, fields) pairs, duplicating the first."""
    lines = [
        {
            "seq": seq,
            "ts": at(second),
            "service": fields.get("by"),
            "line": json.dumps(fields),
        }
        for seq, (second, fields) in enumerate(events)
    ]
    return {"log_lines": [line | {"container": "/c"} for line in [*lines, lines[0]]]}
