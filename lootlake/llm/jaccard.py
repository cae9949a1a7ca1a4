"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Tokens are ordered by frequency. To keep posting lists short, each set's prefix is indexed by
individual rare tokens and by combinations of frequent ones (Wang et al., "Local Similarity Search
for Unstructured Text", 2016). Sets that share a signature are candidates for verification.

Only connected components are needed, so matching pairs are never fully enumerated: a million
near-duplicates cost about a million comparisons. Only a document just below the threshold for such
a group is compared with every member. Text is scanned three times, but only candidate documents
are shuffled, unless the duplicate or candidate lists are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from lootlake.llm import shingles
from lootlake.llm.batches import set_default_batch_size
from lootlake.llm.corpus import (
    document_key,
    is_broadcastable,
    broadcast_or_salted_join,
    with_findings,
    exclude_documents,
)
from lootlake.llm.shingles import Similarity
from lootlake.operators.graph import connected_components
from lootlake.operators.versions import earliest_per_key, deduplicate_by_key
from lootlake.session import materialize, temporary_scratch

TOKENS_PER_BUCKET = 3_000_000
TOKENS_PER_BLOCK, SETS_PER_BLOCK = 250_000, 100


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Return each doc_id with its set size `n_shingles` and `component_id`, its group's lowest id.

    Text is ASCII-lowercased and split on ASCII whitespace, and shingles are compared by 64-bit
    hash. Text shorter than a shingle is treated as one shingle. Null or blank text has no shingles
    and matches nothing. The similarity threshold is inclusive.

    Rows with a null id are skipped. Rows that share an id are one document, counted in `n_rows`; if
    their texts differ, the one with the lowest hash is used. Other columns are ignored.
    """
    set_default_batch_size(docs)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = texts.filter(col("doc_id").isNotNull())
    with temporary_scratch(docs.sparkSession) as materialize_result:
        profiles = _build_profiles(texts, similarity)
        sets = materialize(_candidate_sets(texts, profiles, similarity))
        verify = partial(
            _verify_candidates,
            sets=sets,
            ratio=similarity.ratio,
            block_size=tokens_per_block,
        )
        raw_components = _find_components(
            _build_signature_index(sets, similarity), verify
        )
        components = _label_with_min_id(raw_components).toDF("original", "component_id")
        labelled = broadcast_or_salted_join(
            profiles.filter("stands"), components, ["original"], "left"
        )
        return materialize_result(
            labelled.select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component_id", "original").alias("component_id"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per group (the lowest id) and all rows with a null id, unchanged."""
    groups = near_duplicate_groups(docs, similarity)
    is_duplicate = col("doc_id") != col("component_id")
    duplicates = groups.filter(is_duplicate | (col("n_rows") > 1)).select(
        "doc_id", is_duplicate.alias("goes")
    )
    keyed_docs = docs.select(struct("*").alias("row"), col("doc_id").cast("long"))
    flagged = keyed_docs.join(
        broadcast(duplicates) if is_broadcastable(duplicates) else duplicates,
        "doc_id",
        "left",
    )
    deduplicated = flagged.filter(col("goes").isNull())
    if not duplicates.filter(~col("goes")).isEmpty():
        order_by = [xxhash64("row.text"), to_json("row")]
        deduplicated = deduplicated.union(
            earliest_per_key(flagged.filter(~col("goes")), ["doc_id"], order_by)
        )
    return deduplicated.select("row.*")


def _build_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per distinct (id, text), with `stands` marking each id's representative text.

    `original` is the canonical id: the lowest among documents with identical shingle sets.
    """
    fingerprints = texts.select(document_key(), "text").mapInArrow(
        partial(shingles.fingerprint_sets, width=similarity.shingle_words),
        "doc struct<doc_id: long, text_hash: long>, size long, fingerprint binary",
    )
    id_window = Window.partitionBy("doc_id")
    versions = materialize(
        fingerprints.groupBy("doc", "size", "fingerprint")
        .count()
        .withColumn("doc_id", col("doc.doc_id"))
        .withColumn("stands", col("doc") == F.min("doc").over(id_window))
        .withColumn("n_rows", F.sum("count").over(id_window))
    )
    canonical_ids = materialize(
        versions.filter(col("stands") & (col("size") > 0))
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), count("*").alias("holders"))
        .filter(col("holders") > 1)
        .drop("holders")
    )
    canonical_id = coalesce("original", "doc_id").alias("original")
    return materialize(
        broadcast_or_salted_join(
            versions, canonical_ids, ["fingerprint"], "left"
        ).select("doc", "doc_id", "size", "stands", "n_rows", canonical_id)
    )


def _candidate_sets(
    texts: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (doc_id, tokens) for canonical documents whose prefix contains a shared token.

    Most prefixes consist entirely of private tokens, which occur in only one set. These are counted
    first, from packed token arrays, so that only the remaining documents are indexed row by row.
    The bucket count scales to keep buckets small, and each task processes its buckets sequentially.
    """
    width = similarity.shingle_words
    ratio = similarity.ratio
    is_canonical = (
        col("stands") & (col("doc_id") == col("original")) & (col("size") > 0)
    )
    n_tokens = profiles.filter(is_canonical).agg(F.sum("size")).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (n_tokens // (n_partitions * TOKENS_PER_BUCKET) + 1)
    counts_schema = "bucket int, doc_ids array<long>, counts array<int>"
    private_counts = (
        exclude_documents(texts, profiles.filter(~is_canonical))
        .mapInArrow(
            partial(shingles.deal_tokens, width=width, buckets=n_buckets),
            f"{counts_schema}, tokens array<int>",
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket_rows: shingles.count_private_tokens(
                bucket_rows, n_partitions
            ),
            counts_schema,
        )
        .repartitionById(n_partitions, "bucket")
        .mapInArrow(shingles.sum_private_tokens, "doc_id long, n_private long")
    )
    n_shared = col("size") - coalesce("n_private", lit(0))
    candidates = materialize(
        profiles.filter(is_canonical)
        .join(private_counts, "doc_id", "left")
        .filter(n_shared * ratio.denominator >= col("size") * ratio.numerator)
        .select("doc")
    )
    candidate_texts = deduplicate_by_key(
        with_findings(texts, candidates, "left_semi").select("row.*"), ["doc_id"]
    )
    return candidate_texts.mapInArrow(
        partial(shingles.list_sets, width=width), "doc_id long, tokens array<long>"
    )


def _build_signature_index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (signature, pivot, doc_id, size) for sets that may match another with that signature.

    A signature's pivot is its set with the fewest private tokens, which is the most likely to match
    the others. Both joins are against materialized tables, so AQE can split skewed join keys.
    """
    postings = sets.select("doc_id", size("tokens").cast("long"), explode("tokens"))
    postings = postings.toDF("doc_id", "size", "token")
    frequencies = materialize(
        postings.groupBy("token").count().filter(col("count") > 1)
    )
    signatures = materialize(
        postings.join(frequencies, "token")
        .groupBy("doc_id", "size")
        .agg(sort_array(collect_list(struct("count", "token"))).alias("shared"))
        .select("doc_id", "size", "shared.token", "shared.count")
        .toDF("doc_id", "size", "tokens", "frequencies")
        .mapInArrow(
            partial(shingles.sign_sets, similarity=similarity),
            "doc_id long, size long, n_private long, signature long, reach long",
        )
    )
    signature_stats = materialize(
        signatures.groupBy("signature")
        .agg(
            F.min(struct("n_private", "doc_id"))["doc_id"].alias("pivot"),
            F.min("size").alias("least_size"),
            count("*").alias("holders"),
        )
        .filter(col("holders") > 1)
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    is_candidate = col("reach") * (numerator + denominator) >= numerator * (
        col("size") + col("least_size")
    )
    candidates = signatures.join(signature_stats, "signature").filter(is_candidate)
    return candidates.select("signature", "pivot", "doc_id", "size")


def _find_components(
    index: DataFrame, verify: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Return (node, component) for every set with at least one match.

    The first pass compares each signature's sets with its pivot, which connects nearly all
    near-duplicates. If a signature's non-pivot sets still span several components, a second pass
    compares those outside the largest component with all of them, so no connection is missed.
    Signatures that share a pivot are grouped to avoid shuffling a set once per signature.
    """
    members = materialize(index.filter(col("doc_id") != col("pivot")))
    targets = members.select(col("pivot").alias("group"), "doc_id", "size").distinct()
    pivots = members.select("pivot", "pivot", lit(1)).toDF(*targets.columns).distinct()
    self_labelled = (
        side.withColumn("label", col("doc_id")) for side in (pivots, targets)
    )
    edges = materialize(verify(*self_labelled))
    components = connected_components(edges)

    labelled = members.join(
        components.toDF("doc_id", "label"), "doc_id", "left"
    ).withColumn("label", coalesce("label", "doc_id"))
    unresolved_signatures = materialize(
        labelled.groupBy("signature", "label")
        .count()
        .groupBy("signature")
        .agg(
            F.max(struct("count", "label"))["label"].alias("major"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    if unresolved_signatures.isEmpty():
        return components
    targets = materialize(
        labelled.join(unresolved_signatures, "signature")
        .groupBy(col("pivot").alias("group"), "doc_id", "size", "label")
        .agg(bool_or(col("label") != col("major")).alias("is_outsider"))
    )
    new_edges = materialize(verify(targets.filter("is_outsider"), targets))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(edges.union(new_edges))
    )


def _verify_candidates(
    probes: DataFrame,
    targets: DataFrame,
    sets: DataFrame,
    ratio: Fraction,
    block_size: int,
) -> DataFrame:
    """Return edges (a, b) between the labels of matching probes and targets within each group.

    Both inputs have columns (group, doc_id, size, label). Each is split into blocks bounded by set
    and token count. Blocks are compared pairwise, so no task has to hold a large group in full.
    """
    is_probe = col("is_probe")
    candidates = probes.withColumn("is_probe", lit(True))
    candidates = materialize(
        candidates.unionByName(targets.withColumn("is_probe", lit(False)))
    )

    def count_blocks(side_filter: Column) -> Column:
        blocks_by_tokens = F.sum(when(side_filter, col("size"))) / block_size
        return ceil(greatest(blocks_by_tokens, count_if(side_filter) / SETS_PER_BLOCK))

    def assign_blocks(side_filter: Column, count_col: str) -> Column:
        n_blocks = coalesce(count_col, lit(1))
        hashed_block = array(pmod(xxhash64("doc_id"), n_blocks))
        return explode(
            when(side_filter, hashed_block).otherwise(sequence(lit(0), n_blocks - 1))
        )

    large_groups = materialize(
        candidates.groupBy("group")
        .agg(
            count_blocks(is_probe).alias("n_rows"),
            count_blocks(~is_probe).alias("n_columns"),
        )
        .filter(col("n_rows") * col("n_columns") > 1)
    )
    return (
        broadcast_or_salted_join(candidates, large_groups, ["group"], "left")
        .join(sets, "doc_id")
        .withColumn("row", assign_blocks(is_probe, "n_rows"))
        .withColumn("column", assign_blocks(~is_probe, "n_columns"))
        .select("group", "row", "column", "label", "is_probe", "tokens")
        .groupBy("group", "row", "column")
        .applyInArrow(lambda tile: shingles.verify_tile(tile, ratio), "a long, b long")
    )


def _label_with_min_id(components: DataFrame) -> DataFrame:
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    labelled = broadcast_or_salted_join(components, min_ids, ["component"], "inner")
    return materialize(labelled.select("node", "least"))
