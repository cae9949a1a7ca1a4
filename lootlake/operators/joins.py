"""Join helpers. None forces a broadcast, so Spark broadcasts only a side it knows is small."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from lootlake.functions.numbers import or_zero

NUM_SALTS = 1024
MAX_INLINE_BYTES = 4 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_child_aggregates(
    parents: DataFrame, children: DataFrame, on: Sequence[str], **measures: Column
) -> DataFrame:
    """Add counts and sums over each parent's child rows, defaulting to 0 when there are none.

    Children are pre-aggregated, so the join is one-to-one regardless of how many a parent has.
    """
    totals = children.groupBy(*on).agg(
        *(value.alias(name) for name, value in measures.items())
    )
    joined = parents.join(totals, list(on), "left")
    return joined.withColumns({name: or_zero(name) for name in measures})


def salt(df: DataFrame, count: int) -> Column:
    """Return a deterministic, evenly distributed salt in [0, count) by hashing each row.

    Excludes floating-point columns, whose sums are order-dependent, and maps, which are unhashable.
    """
    hash_cols = (
        name
        for name, dtype in df.dtypes
        if not re.search(r"\b(double|float|map)\b", dtype)
    )
    return pmod(xxhash64(*hash_cols), lit(count))


def _add_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("_salt", salt(df, NUM_SALTS))


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join to a large lookup table, salting the join key to handle skew.

    Adaptive query execution cannot split a skewed partition if the lookup table comes directly from
    an aggregation on the join key. Instead, each key's rows are salted and its lookup row is
    replicated only to the salts that occur, so rare keys need little replication.
    Identical rows share a salt, so deduplicate first.
    """
    salted = _add_salt(df)
    replicated = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def cross_join_catalogue(
    df: DataFrame, catalogue: DataFrame, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Cross join `df` with a catalogue, for example every player with every exam.

    A catalogue whose measured size is within `max_inline_bytes` is collected into one array and
    exploded without shuffling `df`. A larger one is replicated per salt and sort-merge joined.
    """
    entry = struct(*catalogue.columns)
    size_bytes = catalogue.agg(or_zero(F.sum(octet_length(to_json(entry))))).first()[0]
    if size_bytes <= max_inline_bytes:
        return df.select("*", inline(catalogue.agg(collect_list(entry)).scalar()))
    replicated = catalogue.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return _add_salt(df).join(replicated.hint("merge"), "_salt").drop("_salt")
