"""Tests for physical plan properties needed at scale, such as skew handling and pushdown."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from lootlake.functions.json_text import JsonField
from lootlake.index import all_queries
from lootlake.operators.history import with_preceding_aggregates
from lootlake.operators.joins import salted_join
from lootlake.sources.landing import Landing
from lootlake.sources.messages import parse_published_events

QUERIES = all_queries()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def plan(spark, data_root, capsys):
    return lambda name: get_query_plan(
        QUERIES[name](spark, str(data_root / "sf0.001")), capsys
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return rows with one timestamp, half sharing a key. Broadcast joins and AQE are disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 1000)
    return session.range(100_000).select(
        "id", key.alias("key"), timestamp_seconds(lit(0)).alias("ts")
    )


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


def test_hot_key_is_distributed_across_partitions(skewed):
    running_totals_df = with_preceding_aggregates(
        skewed, ["key"], ["ts", "id"], total=(F.sum, col("id"))
    )
    counts_df = skewed.groupBy("key").count()
    assert largest_partition_fraction(skewed.join(counts_df, "key")) > 0.5
    assert largest_partition_fraction(salted_join(skewed, counts_df, ["key"])) < 0.2
    assert largest_partition_fraction(running_totals_df) < 0.2


def test_versions_are_partially_deduplicated_before_shuffle(spark, data_root, capsys):
    current_df = Landing(spark, data_root / "sf0.001").current("player_actions")
    assert "row_number(), 1, Partial" in get_query_plan(current_df, capsys)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("request_rate_by_replica", "EqualTo(metric,http_requests_received_total)"),
        ("status_tiles", "GreaterThan(ts,"),
        ("topic_subscribers", "GreaterThanOrEqual(ts,"),
        ("recent_etl_runs", "EqualTo(service,etl-service)"),
        ("trade_net_positions", "EqualTo(source_table,trade_items)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert any(
        pushed in filters for filters in re.findall("PushedFilters: .*", plan(name))
    )


def test_event_topic_filter_is_pushed_down_to_scan(spark, data_root, capsys):
    messages_df = Landing(spark, data_root / "sf0.001").rows("topic_messages")
    events_df = parse_published_events(
        messages_df, ["ExamPassed"], player_id=JsonField("playerId")
    )
    assert "PushedFilters: [In(topic, [ExamPassed,ExamPassedEvent])]" in get_query_plan(
        events_df, capsys
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("exam_pass_rate", "answers"),
        ("player_overview", "result"),
        ("gathered_per_player_day", "nickname"),
        ("live_zombies", "trade_items"),
    ],
)
def test_unused_columns_are_pruned(plan, name, unread):
    assert not any(
        unread in schema for schema in re.findall("ReadSchema: .*", plan(name))
    )


@pytest.mark.parametrize(
    "name", ["request_traces", "live_zombies", "server_error_rate"]
)
def test_filters_do_not_reparse_json(plan, name):
    assert not any(
        "from_json" in condition
        for condition in re.findall("Condition : .*", plan(name))
    )


@pytest.mark.parametrize(
    "name", ["exam_progress", "recipe_unlocks", "inventory_reconciliation"]
)
def test_no_cartesian_products_nested_loop_joins_or_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan(name))
