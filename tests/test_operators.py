"""Tests that skew-resistant operators return the same rows as their reference implementations."""

import random
from collections import deque
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, row_number, struct, when

from lootlake.operators import timeseries
from lootlake.operators.graph import connected_components, nearest_targets
from lootlake.operators.history import (
    detect_changes,
    with_row_number,
    with_preceding_aggregates,
)
from lootlake.operators.joins import salted_join, cross_join_catalogue
from lootlake.operators.ranking import paginate, top_per_key
from lootlake.operators.timeseries import TimeGrid
from lootlake.sources.schemas import LANDING_TABLES
from tests.support import at, collect_sorted_tuples


def in_order():
    return Window.partitionBy("key").orderBy("ts", "seq")


@pytest.fixture(scope="module")
def events(many_tasks):
    rng = random.Random(7)
    keys = ["hot"] * 10 + ["a", "b", "c", None]
    rows = [
        (
            seq,
            rng.choice(keys),
            at(rng.randrange(0, 3000, 5)),
            rng.choice([None, -2, 0, 1, 1, 3]),
        )
        for seq in range(600)
    ]
    schema = "seq bigint, key string, ts timestamp, value int"
    return many_tasks.createDataFrame(rows, schema).cache()


def test_row_numbers_are_consecutive_across_range_partitions(events):
    expected = enumerate(
        (row.seq for row in events.orderBy("value", "seq").collect()), start=1
    )
    assert collect_sorted_tuples(
        with_row_number(events, ["value", "seq"]), "place", "seq"
    ) == list(expected)


def test_preceding_aggregates_span_range_partitions(events):
    preceding_window = in_order().rowsBetween(Window.unboundedPreceding, -1)
    sparse_col = when(F.col("seq") % 150 == 0, struct("ts", "seq"))
    measures = {
        "total": (F.sum, F.col("value")),
        "first": (F.min, sparse_col),
        "last": (F.max, sparse_col),
    }
    expected_df = events.withColumns(
        {name: agg(col).over(preceding_window) for name, (agg, col) in measures.items()}
    )
    actual_df = with_preceding_aggregates(events, ["key"], ["ts", "seq"], **measures)
    assert collect_sorted_tuples(actual_df.drop("place")) == collect_sorted_tuples(
        expected_df
    )


def test_detects_changes_across_range_partitions(events):
    lagged_df = events.withColumn("old", lag("value").over(in_order()))
    actual_df = detect_changes(events, ["key"], ["ts", "seq"], "value", "old")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        lagged_df.filter("value IS DISTINCT FROM old")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(many_tasks, events, how):
    lookup_df = many_tasks.createDataFrame(
        [("hot", 1), ("a", None), ("z", 3), (None, 4)], "key string, n int"
    )
    df = events.union(events)
    expected_df = df.join(lookup_df, "key", how)
    assert collect_sorted_tuples(
        salted_join(df, lookup_df, ["key"], how), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("inline_bytes", [0, 1000])
@pytest.mark.parametrize("entries", [0, 3])
def test_cross_join_catalogue_returns_cartesian_product(
    many_tasks, events, inline_bytes, entries
):
    pairs_df = cross_join_catalogue(
        events.select("seq"), many_tasks.range(entries), inline_bytes
    )
    assert collect_sorted_tuples(pairs_df) == [
        (seq, entry) for seq in range(600) for entry in range(entries)
    ]


def test_top_rows_per_key(events):
    expected_df = events.withColumn("rank", row_number().over(in_order())).filter(
        "rank <= 5"
    )
    assert collect_sorted_tuples(
        top_per_key(events, ["key"], ["ts", "seq"], 5)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("max_top_rows", [0, 10_000])
def test_pagination_has_no_overlaps_or_gaps(events, max_top_rows):
    order_by = [desc("ts"), "seq"]
    pages = [
        paginate(events, order_by, offset, 250, max_top_rows)
        for offset in (0, 250, 500, 750)
    ]
    actual = [
        row for page in pages for row in collect_sorted_tuples(page, "place", "seq")
    ]
    assert actual == list(
        enumerate((row.seq for row in events.orderBy(*order_by).collect()), start=1)
    )


def compute_hop_distances(start, neighbours: dict) -> dict:
    hops, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours.get(node, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def build_adjacency_list(edges) -> dict:
    neighbours = {}
    for origin, destination in edges:
        neighbours.setdefault(origin, []).append(destination)
    return neighbours


@pytest.mark.parametrize("edges_per_block", [5, 100_000])
def test_connected_components_on_chain_star_and_random_graphs(
    many_tasks, edges_per_block
):
    rng = random.Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)]
    edges += [("hub", f"spoke{n}") for n in range(300)] + [
        ("", ""),
        ("é", "🧟"),
        ("🧟", "é"),
    ]
    edges += [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(220)]
    rng.shuffle(edges)
    neighbours = build_adjacency_list(edges + [edge[::-1] for edge in edges])

    components_df = connected_components(
        many_tasks.createDataFrame(edges, "a string, b string"), edges_per_block
    )
    pairs = collect_sorted_tuples(components_df, "component", "node")
    assert len(pairs) == len(neighbours)
    expected = {
        frozenset(compute_hop_distances(node, neighbours)) for node in neighbours
    }
    assert set(map(frozenset, build_adjacency_list(pairs).values())) == expected


def test_nearest_targets_match_bfs_from_every_node(many_tasks):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(30)] + [(30, 0), (4, 4)]
    edges += [(rng.randrange(40, 70), rng.randrange(40, 70)) for _ in range(50)]
    targets = [(30, "far"), (41, "x"), (45, "x"), (52, "x"), (45, "y"), (99, "alone")]
    expected = []
    for node in range(100):
        hops = compute_hop_distances(node, build_adjacency_list(edges))
        reachable = build_adjacency_list(
            (kind, (hops[target], target)) for target, kind in targets if target in hops
        )
        expected += [
            (node, kind, *min(candidates)) for kind, candidates in reachable.items()
        ]

    actual_df = nearest_targets(
        many_tasks.createDataFrame(edges, "origin int, destination int"),
        many_tasks.createDataFrame(targets, "node int, kind string"),
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected)


def series(spark, *points):
    rows = [
        ("i", "j", "m", "[]", at(seconds), float(value)) for seconds, value in points
    ]
    return spark.createDataFrame(rows, LANDING_TABLES["metric_samples"])


@pytest.mark.parametrize(
    ("points", "increase"),
    [
        pytest.param([(s, 100 + s) for s in range(0, 70, 10)], 60, id="steady"),
        pytest.param([(20, 100), (40, 110), (60, 5)], 15 * 60 / 40, id="reset"),
        pytest.param([(50, 100), (60, 110)], 10 * 15 / 10, id="starts_late"),
        pytest.param([(50, 1), (60, 11)], 11, id="never_below_zero"),
        pytest.param(
            [(11, 100), (21, 110)], 10 * 20 / 10, id="gap_of_exactly_1.1_spacings"
        ),
        pytest.param(
            [(0, 1), (60, 2), (60, 2), (30, "nan")], None, id="one_usable_sample"
        ),
    ],
)
def test_counter_increase_matches_hand_computed_values(spark, points, increase):
    grid = TimeGrid(start=at(60), end=at(60))
    actual_df = timeseries.counter_increase(
        series(spark, *points), {}, timedelta(seconds=60), grid
    )
    assert collect_sorted_tuples(actual_df) == (
        [] if increase is None else [(at(60), pytest.approx(increase))]
    )


def test_gauge_is_forward_filled_until_next_sample_or_lookback_expiry(spark):
    readings_df = timeseries.gauge_readings(
        series(spark, (570, 1), (581, 2), (589, 3)),
        {},
        TimeGrid(),
        lookback=timedelta(seconds=31),
    )
    assert collect_sorted_tuples(readings_df) == [
        (at(570), 1),
        (at(580), 1),
        (at(590), 3),
        (at(600), 3),
        (at(610), 3),
    ]


@pytest.mark.parametrize(
    ("buckets", "median"),
    [
        ({1: 2, 3: 6, "inf": 8}, 2.0),
        ({1: 8, "inf": 8}, 0.5),
        ({1: 1, 3: 2, "inf": 8}, 3.0),
        ({1: 8, 3: 2, "inf": 4}, 0.5),
        ({1: 2, 3: 6}, None),
        ({1: 0, "inf": 0}, None),
    ],
)
def test_histogram_quantile_matches_hand_computed_values(spark, buckets, median):
    rows = [(at(0), float(bound), float(rate)) for bound, rate in buckets.items()]
    rates_df = spark.createDataFrame(rows, "step timestamp, le double, value double")
    assert collect_sorted_tuples(
        timeseries.histogram_quantile(rates_df, 0.5), "value"
    ) == [(median,)]
