from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from lootlake.functions import game, json_text, numbers, text, times
from lootlake.functions.json_text import JsonField
from lootlake.functions.times import utc
from tests.support import collect_records


@pytest.fixture
def values(spark):
    """Apply a column function to each input, given as a value or as a tuple of arguments."""

    def apply(function, *inputs):
        arguments = [
            value if isinstance(value, tuple) else (value,) for value in inputs
        ]
        cases = [
            {f"c{n}_{i}": lit(x) for i, x in enumerate(args)}
            for n, args in enumerate(arguments)
        ]
        df = spark.range(1).withColumns(
            {name: x for case in cases for name, x in case.items()}
        )
        result_cols = (function(*case).alias(f"r{n}") for n, case in enumerate(cases))
        return list(collect_records(df.select(*result_cols))[0].values())

    return apply


def test_date_keys_use_utc(values):
    timestamps = [
        "2026-11-23T10:00:00",
        "2026-01-05T23:59:59.999999",
        "1969-12-31T23:59:59.5",
    ]
    assert values(times.utc_date_key, *map(utc, timestamps), None) == [
        20261123,
        20260105,
        19691231,
        None,
    ]
    assert values(times.date_from_key, 20280229) == [date(2028, 2, 29)]


def test_durations_are_truncated_toward_zero(values):
    start = utc("2026-03-29T00:59:59.9")
    spans = [
        (start, start + timedelta(seconds=seconds))
        for seconds in (750, 1.2, -1.2, 86400)
    ]
    assert values(times.seconds_between, *spans, (start, None)) == [
        750,
        1,
        -1,
        86400,
        None,
    ]


def test_one_day_shift_is_24_hours_across_dst_transition(values):
    shifted = values(
        lambda start: times.shift_timestamp(start, timedelta(days=1)),
        utc("2026-03-28T12:00"),
    )
    assert shifted == [utc("2026-03-29T12:00")]


def test_iso_timestamps_require_time_zone(values):
    valid = [
        "2026-03-02T00:10:00Z",
        "2026-03-02T02:10+02:00",
        "2026-03-01T23:10:00.000-0100",
    ]
    assert values(times.iso_instant, *valid) == [utc("2026-03-02T00:10")] * 3
    invalid = ["2026-03-02T00:10:00", "2026-03-02", "2026-02-30T00:00:00Z", "now"]
    assert values(times.iso_instant, *invalid) == [None] * 4


def test_level_and_started_minutes_boundaries(values):
    assert values(game.level_from_xp, -1, 0, 399, 400, 1500, None) == [
        1,
        1,
        1,
        2,
        7,
        None,
    ]
    assert values(game.started_minutes, -61, 0, 1, 60, 61) == [0, 0, 1, 1, 2]


def test_unknown_codes_decode_as_unknown(values):
    decoded = values(
        lambda code: text.decode_enum(code, game.SESSION_STATUSES), 0, 2, 3, -1, None
    )
    assert decoded == ["lobby", "finished", "unknown", "unknown", "unknown"]


def test_ratio_rounds_half_away_from_zero(values):
    assert values(numbers.rounded_ratio, (5, 2), (-5, 2), (7, 3), (1, 0)) == [
        3,
        -3,
        2,
        None,
    ]
    rounded = values(
        lambda a, b: numbers.rounded_ratio(a, b, 1), (1, 20), (4999999, 100000000)
    )
    assert rounded == [0.1, 0.0]


def test_full_match_requires_entire_string(values):
    matches = values(
        lambda code: text.full_match(code, "5..|x"), "503", "1500", "503\n", "5031"
    )
    assert matches == [True, False, False, False]


def test_folder_names_are_sanitized_without_collisions(values):
    names = values(
        text.folder_name, "game-1", "/game-1", "//game-1", "", "..", "é" * 500
    )
    assert names[0] == "game-1"
    assert len(set(names)) == 6
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 200 for name in names
    )


@pytest.mark.parametrize(
    ("read", "written", "expected"),
    [
        (json_text.STRING, ['"5"', "5", "null", '{"a":"5"}'], ["5", None, None, None]),
        (
            json_text.INTEGER,
            ["-5", "5.0", "5e0", '"5"', "2147483648"],
            [-5, *[None] * 4],
        ),
        (
            json_text.QUANTITY,
            ["4.9", "-4.9", "1e2", "true", "3e9"],
            [4, -4, 100, None, None],
        ),
        (json_text.BOOLEAN, ["true", '"true"', "1"], [True, None, None]),
        (json_text.STRINGS, ['["a",1,null]', '"a"'], [["a", None, None], None]),
    ],
)
def test_json_field_with_wrong_type_is_null(values, read, written, expected):
    def parse_field(document):
        return json_text.parse_json_object(document, a=JsonField("a", read)).a

    assert (
        values(parse_field, *(f'{{"A":0,"a":{value}}}' for value in written))
        == expected
    )


def test_is_object_accepts_only_a_single_json_object(values):
    # The invalid documents are synthetic test data.
    invalid_docs = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "[{}]",
        "",
    ]
    assert values(json_text.is_object, *invalid_docs, "null", None) == [False] * 12
    assert values(json_text.is_object, " {}\n", '{"a":{"b":1,"b":2},"a":1}') == [
        True,
        True,
    ]


def test_repeated_json_keys_are_deduplicated(values):
    (entries,) = values(
        lambda doc: json_text.entries(doc, json_text.INTEGER), '{"a":1,"b":2,"a":3}'
    )
    assert entries == [{"name": "a", "value": 1}, {"name": "b", "value": 2}]

    def parse_array(document):
        return json_text.parse_json_strict(document, "array<struct<a string>>")

    assert values(parse_array, '[{"a":"x","a":"x"}]', '[5,{"a":1},null]', "{}") == [
        [{"a": "x"}],
        [None, {"a": None}, None],
        None,
    ]
