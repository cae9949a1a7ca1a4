"""Connected components and shortest-path distances."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from lootlake.operators.joins import salted_join
from lootlake.operators.versions import earliest_per_key
from lootlake.session import materialize, make_portable

EDGES_PER_BLOCK = 500_000
_HOPS_PER_CHECK = 6


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (node, component) for every node in the undirected edges (a, b).

    Each iteration contracts bounded, partition-local blocks of edges to one root per local
    component. Roots that share a node form the next, smaller graph. Edges are never grouped by
    node, so a high-degree node costs one row per block. Roots are chosen by a new hash in each
    iteration, which shrinks even a long chain by a constant fraction. The label is an arbitrary
    node of the component.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    contract = partial(make_portable(_contract_blocks), edges_per_block=edges_per_block)
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        hashes = (
            xxhash64(lit(len(levels)), side).alias(f"draw_{side}") for side in "ab"
        )
        node_roots = materialize(
            # Sort so that edges fall into the same blocks if a task is retried.
            edges.sortWithinPartitions("a", "b")
            .select("a", "b", *hashes)
            .mapInArrow(contract, f"node {node_type}, root {node_type}")
            .repartition("node")
            .distinct()
            .withColumn("component", F.min("root").over(Window.partitionBy("node")))
        )
        is_min_root = col("root") == col("component")
        levels.append(node_roots.filter(is_min_root).select("node", "component"))
        root_edges = (
            node_roots.filter(~is_min_root)
            .select("component", "root")
            .toDF("a", "b")
            .distinct()
        )
        edges = root_edges.hint("rebalance", "a")

    labels = levels.pop()
    for level in reversed(levels):
        merged = salted_join(
            level, labels.toDF("component", "merged_into"), ["component"], "left"
        )
        component = coalesce("merged_into", "component").alias("component")
        labels = materialize(merged.select("node", component))
    return labels


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], edges_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Yield (node, root) for the nodes of each block of edges in a partition."""
    block, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_per_block):
            block.append(batch.slice(start, edges_per_block))
            num_edges += block[-1].num_rows
            if num_edges >= edges_per_block:
                yield _contract_block(pa.Table.from_batches(block))
                block, num_edges = [], 0
    if block:
        yield _contract_block(pa.Table.from_batches(block))


def _contract_block(block: pa.Table) -> pa.RecordBatch:
    """Run a vectorised union-find, rooting each component at the node with the smallest hash."""
    endpoints = pa.concat_arrays(
        block["a"].chunks + block["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [block["draw_a"].to_numpy(), block["draw_b"].to_numpy()]
    )
    hash_order = np.argsort(hashes, kind="stable")
    a, b = np.split(np.argsort(hash_order)[codes], 2)

    root = np.arange(len(hashes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each node's nearest reachable target of each kind as (node, kind, hops, target).

    `edges` are directed (origin, destination) and `targets` are (node, kind). Ties are broken by
    the smallest target. A multi-source search runs backwards from all targets, so its state is
    one row per node and kind rather than one per pair of nodes.
    """
    arcs = edges.select(
        "origin", col("destination").alias("node"), lit(1).alias("cost")
    )
    nodes = arcs.select("origin").union(targets.select("node"))
    # Zero-cost self-loops carry known distances forward without a second scan.
    arcs = materialize(arcs.union(nodes.select("origin", "origin", lit(0))).distinct())
    nearest = targets.select(
        "node", "kind", lit(0).alias("hops"), col("node").alias("target")
    )
    depth = 0
    while True:
        for _ in range(_HOPS_PER_CHECK):
            hops = (col("hops") + col("cost")).alias("hops")
            candidates = nearest.join(arcs, "node").select(
                col("origin").alias("node"), "kind", hops, "target"
            )
            nearest = earliest_per_key(candidates, ["node", "kind"], ["hops", "target"])
        nearest = materialize(nearest)
        depth = depth + _HOPS_PER_CHECK
        if nearest.filter(col("hops") == depth).isEmpty():
            return nearest
