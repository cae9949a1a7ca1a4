"""Tests for source extraction, using an in-memory database embedded in the Spark process."""

import uuid
from dataclasses import replace

import pytest

from lootlake.plans.metrics.queries import ingest_metric_scrapes
from lootlake.plans.warehouse.queries import load_fact_zombie_instance
from lootlake.sources.scrapes import parse_scrapes
from lootlake.streaming.queries import stream_trade_totals
from tests.support import at, collect_sorted_tuples

KEYS = ["", "o'neil", "O'Neil", "é", *(f"p{n}" for n in range(36))]


def test_ingested_scrapes_match_hand_computed_samples(spark, landing):
    long_value = '\\"' * 50_000
    bodies = [
        '# HELP m{a="b"} 1\n m{z="1",job="j",gone="",a="x\\\\n\\n}",}\t2.5e1 1774832405000\n',
        "m 1\nm one",
        None,
        "",
        f'm{{a="{long_value}"}} -Inf',
    ]
    scrapes = (
        {"instance": "i", "job": "j", "scraped_at": at(n), "body": b}
        for n, b in enumerate(bodies)
    )
    landing.add("metric_scrapes", *scrapes)
    samples_df = ingest_metric_scrapes(spark, landing.folder)
    assert collect_sorted_tuples(samples_df, "metric", "ts", "labels", "value") == [
        ("m", at(4), "a=" + '"' * 50_000, float("-inf")),
        ("m", at(5), "a=x\\n\n},exported_job=j,z=1", 25.0),
        *(
            ("up", at(second), "", is_up)
            for second, is_up in enumerate([1, 0, 0, 1, 1])
        ),
    ]


def test_parse_scrapes_accepts_only_timestamps_within_range(spark, landing):
    timestamps = [
        "0001774832405000",
        "9223372036854775",
        "-1000000000000000",
        "9223372036854776",
    ]
    scrapes = [(time, "j", at(0), f"m 2 {time}") for time in timestamps]
    samples_df = parse_scrapes(
        spark.createDataFrame(scrapes, landing.rows("metric_scrapes").schema)
    )
    actual_df = samples_df.filter("metric = 'm'").selectExpr(
        "instance", "unix_millis(ts)"
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (time, int(time)) for time in timestamps[:3]
    )
