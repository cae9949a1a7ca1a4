"""Random landing zone data, drawn from low-cardinality values to force every kind of collision.

All data here, including the malformed JSON and metric scrapes, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from lootlake.functions.times import utc
from tests.support import LandingBuilder

NOW = utc("2026-03-30T02:00:00")
PLAYERS = [
    "p1",
    "p1",
    "p1",
    "p2",
    "P2",
    "p2 ",
    "é",
    "e\u0301",
    "\uffee",
    "🧟",
    "",
    "ghost",
]
RESOURCES = ["timber", "chalk", "lamp_oil", "Timber", "a.b", ""]
SERVICES = [
    "gateway-service",
    "game-service",
    "message-broker",
    "etl-service",
    "étrange/ service",
    "",
]
TOPICS = [
    "ExamPassed",
    "AchievementUnlocked",
    "BaseDefenseChanged",
    "RecipeUnlocked",
    "ZoneUnlocked",
]
EDGE_CASE_TOPICS = [
    "Event",
    "EventEvent",
    "examPassed",
    "9 lives",
    "a" * 101,
    "Fine\n",
    "",
]
MISTYPED_VALUES = [
    None,
    "7",
    7,
    7.0,
    -2.5,
    2**31,
    -(2**31),
    10**30,
    1e300,
    True,
    [],
    [1],
    {},
    {"a": 1},
]
MAX_INT32 = 2**31 - 1


class MessyTableGenerator:
    """Generates random rows for each landing table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random.random() < null_probability else value

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_size))]

    def nullable(self, **fields) -> dict:
        return {name: self.maybe(value) for name, value in fields.items()}

    def play_time(self) -> datetime:
        day = self.pick(
            "2020-01-01", "2026-03-10", "2026-03-16", "2026-03-28", *["2026-03-29"] * 2
        )
        return utc(day) + timedelta(seconds=self.pick(-0.6, 0, 0.6, 3600, 43200, 82800))

    def recent_time(self, lookback_seconds: int, step_seconds: int) -> datetime:
        return NOW + timedelta(
            seconds=self.random.randrange(
                -lookback_seconds, 3 * step_seconds, step_seconds
            )
        )

    def spoil(self, value):
        """Randomly corrupt a JSON value by dropping keys or substituting mistyped values."""
        if self.random.random() < 0.05:
            return self.pick(*MISTYPED_VALUES)
        if isinstance(value, dict):
            return {
                k: self.spoil(v)
                for k, v in value.items()
                if self.random.random() > 0.03
            }
        return (
            [self.spoil(entry) for entry in value] if isinstance(value, list) else value
        )

    def json_text(self, value) -> str | None:
        text = json.dumps(self.spoil(value), ensure_ascii=self.pick(True, False))
        if self.random.random() > 0.12:
            return text
        single_quoted = text.replace('"', "'")
        escaped = text.replace('"c', '"\\u0063')
        return self.pick(
            None,
            "",
            text[:-1],
            f"{text} x",
            text * 2,
            f" {text}\n",
            single_quoted,
            escaped,
        )

    def versions(
        self, key_column: str, keys, row_factory, max_versions: int = 3
    ) -> list[dict]:
        return [
            {key_column: key, "extracted_at": extracted_at, **row_factory()}
            for key in dict.fromkeys(keys)
            for extracted_at in sorted({self.play_time() for _ in range(max_versions)})
        ]

    def keyed(
        self, prefix: str, count: int, row_factory, max_versions: int = 2
    ) -> list[dict]:
        return self.versions(
            "row_key", [f"{prefix}{n}" for n in range(count)], row_factory, max_versions
        )

    def one_of(self, prefix: str, count: int) -> str:
        return f"{prefix}{self.random.randrange(count)}"

    def players(self):
        player_ids = PLAYERS[:-1] + [f"n{number}" for number in range(20)]
        return self.versions(
            "id",
            player_ids,
            lambda: {
                "username": self.pick("ann", "Ann", "", "\uffee", "🧟"),
                "nickname": self.pick("", "x" * 300),
                "group_name": self.one_of("crew", 3),
                "xp": self.pick(-201, 0, 1, 399, 400, 1499, 1500, 1500, MAX_INT32),
                "created_on_utc": self.play_time(),
            },
        )

    def player_actions(self):
        return self.versions(
            "id",
            [f"a{n}" for n in range(200)],
            lambda: {
                "session_id": self.one_of("s", 24),
                "player_id": self.pick(*PLAYERS),
                "action_type": self.pick(None, -1, 0, 2, 2, 2, 5, 6),
                "target_node_id": self.one_of("node", 3),
                "status": self.pick(None, 0, 1, 1, 1, 3, 4),
                "duration_seconds": self.pick(-MAX_INT32, -61, 0, 1, 60, 61, MAX_INT32),
                "started_at": self.play_time(),
                "created_on_utc": self.play_time(),
            },
        )

    def exam_attempts(self):
        return self.versions(
            "id",
            range(8, 260),
            lambda: {
                "player_id": self.pick(*PLAYERS),
                "exam_record_id": self.random.randrange(13),
                "course_category": self.pick("acoustics", "Acoustics", ""),
                "status": self.pick(
                    "passed", "failed", "abandoned", "in_progress", "Passed"
                ),
                "answers": self.json_text(
                    {f"q{n}": self.pick(0, 1) for n in range(self.pick(0, 3, 8))}
                ),
                "started_at": self.play_time(),
                **self.nullable(
                    grade=self.pick(-5, 0, 55, 100),
                    finished_at=self.pick(*[self.play_time()] * 20, utc("2200-01-01")),
                ),
            },
        )

    def resource_transactions(self):
        def make_result():
            gathered = self.pick(0, 3, 4.9, -4.9, MAX_INT32)
            return {
                "resourceType": self.pick(*RESOURCES),
                "gathered": gathered,
                "costs": self.stock(),
            }

        return self.versions(
            "idempotency_key",
            [f"t{n}" for n in range(300)],
            lambda: {
                "player_id": self.pick(*PLAYERS),
                "operation": self.pick("gather", "gather", "spend", "refund", "Gather"),
                "result": self.json_text(make_result()),
                "created_at": self.play_time(),
            },
        )

    def stock(self) -> dict:
        return dict(
            self.some(lambda: (self.pick(*RESOURCES), self.pick(0, 2, 5, 9.9, -1)), 4)
        )

    def zombie(self) -> dict:
        timestamps = [
            "2026-03-29T20:00:00Z",
            "2026-03-30T03:00:00+03:00",
            "2026-03-29T23:59:59.999Z",
        ]
        created_at = self.pick(
            *timestamps * 3, "2026-03-29T22:00:00", "2026-02-30T00:00:00Z", "unknown"
        )
        foreign_keys = {
            "typeId": self.one_of("zombie_type", 12),
            "worldZoneId": self.one_of("zone", 5),
        }
        constant_fields = {
            "category": "c",
            "spawnPoint": "",
            "cycleId": "c1",
            "health": 5,
        }
        return {
            "doc": self.json_text(
                {**foreign_keys, **constant_fields, "createdAt": created_at}
            )
        }

    def service_tables(self) -> dict[str, list[dict]]:
        fields = self.nullable
        pick = self.pick
        random_time = self.play_time

        def make_player_fields(**extra_fields):
            return fields(player_id=pick(*PLAYERS), **extra_fields)

        def pick_trader_id():
            return pick(pick(*PLAYERS), self.one_of("n", 90), self.one_of("n", 90))

        return {
            "trades": self.keyed(
                "t",
                50,
                lambda: fields(
                    from_player_id=pick_trader_id(),
                    to_player_id=pick_trader_id(),
                    created_on_utc=random_time(),
                ),
            ),
            "trade_items": self.keyed(
                "i",
                160,
                lambda: fields(
                    trade_id=self.one_of("t", 55),
                    side=pick(0, 0, 1, 1, 2),
                    item_id=pick("axe", "rope"),
                    quantity=pick(-1, 0, 1, 2, 3, MAX_INT32),
                ),
            ),
            "game_sessions": self.keyed(
                "s",
                22,
                lambda: fields(
                    name=self.one_of("lobby", 6),
                    zone_id=self.one_of("zone", 5),
                    status=pick(0, 2, 3),
                    max_players=4,
                    cycle_number=1,
                    created_on_utc=random_time(),
                    started_at=random_time(),
                    finished_at=random_time(),
                ),
            ),
            "session_players": self.keyed(
                "r", 40, lambda: make_player_fields(session_id=self.one_of("s", 24))
            ),
            "inventories": self.versions(
                "row_key",
                PLAYERS,
                lambda: {"resources": self.json_text(self.stock())},
                6,
            ),
            "bases": self.versions(
                "row_key", PLAYERS[:-3], lambda: fields(pet_mood="calm"), 6
            ),
            "base_rooms": self.keyed(
                "b",
                90,
                lambda: make_player_fields(
                    room_id=self.one_of("room", 42),
                    barricade_level=pick(0, 1, 2, MAX_INT32),
                ),
                5,
            ),
            "facilities": self.keyed(
                "f", 60, lambda: make_player_fields(facility_type="shed", level=2), 5
            ),
            "decorations": self.keyed(
                "d", 60, lambda: make_player_fields(item_id="rug", morale_bonus=3), 5
            ),
            "craft_attempts": self.keyed(
                "c",
                120,
                lambda: make_player_fields(
                    recipe_id=self.one_of("recipe", 32),
                    status=pick("completed", "Completed", "failed"),
                    item_delivered="rope",
                    created_at=random_time(),
                    completed_at=random_time(),
                ),
            ),
            "zombie_instances": self.keyed("z", 120, self.zombie),
            "player_changes": self.keyed(
                "g",
                160,
                lambda: fields(
                    op=pick("create", "create", "update", "update", "delete", "rename"),
                    player_id=self.one_of("n", 36),
                    changed_at=random_time(),
                    username=self.one_of("u", 99),
                    nickname=pick("", self.one_of("k", 99)),
                    group_name=pick(None, "g1", "g2"),
                ),
            ),
        }

    def game_catalog(self):
        pick, fields = self.pick, self.nullable

        def make_question():
            answer_key = {"id": self.one_of("q", 8), "correct_option_id": pick(0, 1)}
            return {"text": "why?", "options": ["a", "b"], **answer_key}

        def make_ingredient():
            return {
                "resource_type": pick(*RESOURCES),
                "amount": pick(-1, 1, 10),
                "position": pick(0, 1),
            }

        def make_recipe():
            unlock_refs = {
                "examPassed": "exam1",
                "zoneUnlocked": "zone1",
                "resourceDiscovered": "chalk",
            }
            unlock_type = pick(
                *unlock_refs, *unlock_refs, "playerLevel", "", "none", "other"
            )
            return fields(
                output_item="rope",
                unlock_type=unlock_type,
                unlock_min_level=pick(1, 2, 7),
                unlock_ref=pick(
                    unlock_refs.get(unlock_type), pick(*unlock_refs.values())
                ),
                ingredients=self.json_text(self.some(make_ingredient, 4)),
            )

        zombie_type = {
            "name": "n",
            "category": "c",
            "specialAbility": "",
            "baseHealth": 9,
        }
        specs_by_kind = {
            "exam": (
                12,
                lambda: fields(
                    course_category=pick("acoustics", "acoustics", "optics", ""),
                    passing_threshold=pick(0, 13, 50),
                    questions=self.json_text(self.some(make_question, 8)),
                ),
            ),
            "zone": (4, lambda: fields(unlocked=pick(True, True, True, False))),
            "room": (
                40,
                lambda: fields(
                    parent_id=pick(11, *range(12, 16), *range(12, 16)),
                    room_type="hall",
                    resource_type=pick("Lamp Oil", "timber", " Chalk", *[None] * 7),
                    connects_to=self.json_text(
                        self.some(lambda: self.one_of("room", 42), 5)
                    ),
                ),
            ),
            "spawn_point": (
                20,
                lambda: fields(parent_id=self.random.randrange(10, 30)),
            ),
            "resource_type": (4, lambda: fields(stackable=pick(True, False))),
            "node": (5, lambda: fields(quantity=pick(-1, 5, 500))),
            "recipe": (30, make_recipe),
            "zombie_type": (
                10,
                lambda: {
                    "doc": self.json_text(
                        {
                            **zombie_type,
                            "attackStrength": 2,
                            "curable": pick(True, False),
                        }
                    )
                },
            ),
        }
        entries = [
            {
                "kind": kind,
                "code": RESOURCES[n] if kind == "resource_type" else f"{kind}{n}",
                **row_factory(),
            }
            for kind, (count, row_factory) in specs_by_kind.items()
            for n in range(count)
        ]
        return [
            {"id": n, "name": f"Name {n}", **entry} for n, entry in enumerate(entries)
        ]

    def ledger_commands(self):
        def make_cost_line():
            resource = self.pick(*["timber"] * 20, *RESOURCES)
            return {
                "resource_type": resource,
                "amount": self.pick(*[1, 2] * 12, 0, 9, MAX_INT32),
            }

        def make_command(seq):
            operation = self.pick(
                *["spend", "refund"] * 4, "gather", "prepare", "commit", "Spend"
            )
            return {
                "seq": seq,
                "ts": self.recent_time(120, 10),
                **self.nullable(
                    idempotency_key=self.pick(*[self.one_of("k", 90)] * 30, ""),
                    player_id=self.pick(*["p1"] * 12, *PLAYERS),
                    operation=operation,
                    reason=self.pick("steal", "craft", ""),
                    node_id=self.one_of("node", 6),
                    costs=self.json_text(
                        [
                            make_cost_line()
                            for _ in range(self.pick(*[1] * 12, 2, 2, 0, 21))
                        ]
                    ),
                    compensates=self.pick(*[self.one_of("k", 90)] * 30, ""),
                ),
            }

        return [make_command(seq) for seq in range(900)]

    def topic(self) -> str:
        return self.pick(
            *[self.pick(*TOPICS) + self.pick("", "Event")] * 8,
            self.pick(*EDGE_CASE_TOPICS),
        )

    def topic_messages(self):
        def make_payload():
            return {
                "playerId": self.pick(*PLAYERS),
                "xpAwarded": self.pick(-300, 0, 150, MAX_INT32),
                "defenseRating": self.pick(1, 2),
                "recipeId": self.one_of("recipe", 32),
                "zoneId": self.one_of("zone", 9),
                "achievementId": "laurel_optics",
                "roomsAdded": self.some(lambda: self.one_of("room", 60), 3),
            }

        return [
            {
                "message_id": f"m{n}",
                "topic": self.topic(),
                "publisher": "game-service",
                "published_at": self.play_time(),
                "payload": self.json_text(make_payload()),
            }
            for n in range(400)
        ]

    def registry_events(self):
        return [
            {
                "seq": seq,
                "ts": self.recent_time(self.pick(300, 300, 900, 9000), 30),
                "service": self.pick(*SERVICES[2:]),
                "host": "h",
                "port": self.pick(1, 2),
                "kind": self.pick(*["register", "check"] * 8, "deregister", "other"),
                "topics": self.json_text(self.some(self.topic, 8)),
                **self.nullable(
                    version=self.one_of("v", 9),
                    status=self.pick(200, 200, 299, 300),
                    latency_ms=self.pick(1000, 1001, 1001, 5000, 5000),
                ),
            }
            for seq in range(700)
        ]

    def log_event(self) -> dict:
        pick = self.pick
        status = self.pick(None, 200, 302, 404, 500, 503)
        saga_states = [
            "succeeded",
            "failed",
            "unknown",
            "compensation_failed",
            *["compensated"] * 3,
        ]
        etl_events = [
            "etl_run_started",
            "etl_run_finished",
            "table_loaded",
            "table_skipped",
        ]
        trace_fields = {"correlationId": self.one_of("c", 30), "status": status}
        return {"level": pick("ERROR", "Warning", "error", " ERROR", "INFO")} | pick(
            {
                "event": "request",
                **trace_fields,
                "route": pick("/a", "/A"),
                "durationMs": pick(1, 2.5, 90),
            },
            {
                "event": "call",
                **trace_fields,
                "targetService": "t",
                "instance": pick("i1", "i2"),
            },
            {
                "event": "delivery",
                "messageId": self.one_of("m", 40),
                "subscriber": pick("a", "b"),
                "attempt": pick(1, 2, 3),
                "status": status,
            },
            {
                "event": pick("tx_prepare", "tx_vote", "tx_ack"),
                "txId": self.one_of("x", 30),
                "participant": pick("a", "b"),
                "vote": pick(*["commit"] * 5, "abort"),
                "ack": pick("committed", "aborted", "other"),
            },
            {
                "event": "saga_step",
                "sagaId": self.one_of("s", 60),
                "position": pick(-1, 0, 1),
                "state": pick(*saga_states),
                "attempts": pick(0, 1, 3),
                "step": pick("a", "b"),
                "saga": pick("a", "b"),
            },
            {
                "event": pick(*etl_events),
                "run_id": pick(1, 2, 9, 10),
                "rows": MAX_INT32,
                "status": "ok",
            },
        )

    def log_lines(self):
        return [
            {
                "seq": seq,
                "ts": self.recent_time(self.pick(*[600] * 9, 700_000), 4),
                "service": self.maybe(self.pick(*SERVICES)),
                "container": self.pick(
                    "/a", "/a", "/a", "a", "//a", "/", "", "/ü" * 200
                ),
                "line": self.json_text(self.log_event()) or "",
            }
            for seq in range(1500)
        ]

    def series(self, metric: str) -> list[dict]:
        labels = {
            "code": self.pick("500", "503", "5xx", "1500", "500\n", "200"),
            "le": self.pick(
                "0.1", "1", "1.0", "2.5", "10", "+Inf", "+Inf", "many", "NaN"
            ),
            **{
                name: self.pick("a", "b")
                for name in ("outcome", "service", "target", "topic")
            },
        }
        label_pairs = [{"name": name, "value": value} for name, value in labels.items()]
        series_key = {
            "instance": self.one_of("i", 10**6),
            "job": self.pick("base-service", "other"),
            "metric": metric,
            "label_pairs": self.json_text(label_pairs + label_pairs[:1]) or "",
        }
        ts, value, samples = (
            self.recent_time(1000, 10) - timedelta(minutes=3),
            self.pick(0, 50),
            [],
        )
        for _ in range(self.pick(1, 2, 40, 60)):
            ts += timedelta(seconds=self.pick(*[10] * 12, 0.000001, 1, 9, 60, 300))
            value = self.pick(*[value + self.random.random() * 9] * 8, value, 0, 1)
            sample_value = self.pick(
                *[float(value)] * 30, None, float("nan"), float("-inf")
            )
            samples.append({**series_key, "ts": ts, "value": sample_value})
        return (
            samples
            + [{**series_key, "ts": NOW - timedelta(days=2), "value": 1.0}][
                : self.pick(0, 1)
            ]
        )

    def metric_samples(self):
        metrics = """http_requests_received_total app_events_published_total broker_dispatch_total
            app_resource_transactions_total app_saga_compensations_total broker_reroutes_total
            broker_http_requests_total broker_grpc_calls_total broker_queue_pending up
            app_database_up app_circuit_breaker_open broker_circuit_breaker_open""".split()
        bucket_metrics = [
            "http_request_duration_seconds_bucket",
            "broker_dispatch_duration_seconds_bucket",
        ]
        return [
            sample
            for metric in metrics * 6 + bucket_metrics * 24
            for sample in self.series(metric)
        ]

    def metric_scrapes(self):
        valid_lines = [
            "",
            " \t",
            "# m 1",
            "m 1",
            "m:x{} -.5e3",
            "\tm  NaN\t1774835999464 ",
            'm{b="}",a="1 2",} +Inf',
            r'm{job="j",a="",f="\\n\n\"\\"} 3.',
            'up{instance="é=,"} -Inf -5',
        ]
        malformed_lines = [
            "m",
            "9m 1",
            "m many",
            'm{a="1} 1',
            "m 1 2 3",
            "m 1\r",
            "m{a=1} 1",
            r'm{a="\t"} 1',
        ]
        return [
            {
                "instance": self.one_of("i", 3),
                "job": "j",
                "scraped_at": NOW + timedelta(seconds=n),
                "body": self.maybe(
                    "\n".join(
                        self.some(
                            lambda: self.pick(*valid_lines * 9, *malformed_lines), 6
                        )
                    )
                ),
            }
            for n in range(120)
        ]

    def draw(self) -> dict[str, list[dict]]:
        """Generate all tables, duplicating 10% of the rows and shuffling, except in the catalog."""
        table_names = """players player_actions exam_attempts resource_transactions ledger_commands
            topic_messages registry_events log_lines metric_samples metric_scrapes""".split()
        tables = {name: getattr(self, name)() for name in table_names}
        tables["service_rows"] = [
            {**row, "source_table": name, name: self.maybe(row, 0.02)}
            for name, rows in self.service_tables().items()
            for row in rows
        ]
        for rows in tables.values():
            rows += self.random.sample(rows, len(rows) // 10)
            self.random.shuffle(rows)
        return tables | {"game_catalog": self.game_catalog()}


def land_messy_tables(
    landing: LandingBuilder, seed: int, hold_back: str = ""
) -> list[dict]:
    """Add all tables to the landing zone except `hold_back`, whose rows are returned instead."""
    tables = MessyTableGenerator(seed).draw()
    excluded_rows = tables.pop(hold_back, [])
    for name, rows in tables.items():
        landing.add(name, *rows)
    return excluded_rows
