"""Executor-side steps of the Jaccard similarity join.

A token is the 64-bit hash of a shingle. It is private if it occurs in only one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lootlake.llm.batches import (
    lengths_to_offsets,
    chain_hashes,
    chunks,
    hash_strings,
    concat_ranges,
    run_bounds,
    split_words,
)

Batches = Iterator[pa.RecordBatch]

# Each high-frequency class is hash-partitioned into cells, roughly one per this many tokens in the
# set. Only tokens in the same cell are combined, so combinations grow linearly with set size.
_TOKENS_PER_CELL = 16


@dataclass(frozen=True)
class Similarity:
    """Join settings: texts match if their shingle sets have Jaccard similarity >= `threshold`.

    `class_bounds` only affects performance. Tokens with a document frequency up to the first bound
    are indexed individually, those up to the second bound in pairs, and so on.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_bounds: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"shingles need a word and the threshold must be in (0, 1]: {self}"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so rounding never drops a pair on the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted distinct tokens of each text.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text's words so that no shingle spans two texts.
    offsets = lengths_to_offsets(words.counts + width)
    padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
    positions = np.arange(len(words.codes)) + words.rows * width
    padded_hashes[positions] = hash_strings(words.vocabulary)[words.codes]
    tokens = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        tokens = chain_hashes(tokens, padded_hashes[shift : shift + len(tokens)])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_tokens = (
        np.sort(tokens[start : start + count]) for start, count in zip(offsets, counts)
    )
    return [doc_tokens[run_bounds(doc_tokens)[:-1]] for doc_tokens in sorted_tokens]


def _chunk_sets(
    batches: Batches, width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            yield batch[chunk].drop_columns("text"), shingle_sets(
                batch["text"][chunk], width
            )


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _flat(table: pa.Table, column: str) -> pa.Array:
    return table[column].combine_chunks().flatten()


def fingerprint_sets(batches: Batches, width: int) -> Batches:
    """Replace `text` with the `size` and 128-bit `fingerprint` of its shingle set."""
    for batch, sets in _chunk_sets(batches, width):
        batch = batch.append_column("size", pa.array(map(len, sets), pa.int64()))
        yield batch.append_column(
            "fingerprint", pa.array(map(xxhash.xxh3_128_digest, sets))
        )


def list_sets(batches: Batches, width: int) -> Batches:
    """Replace `text` with a `tokens` array containing its shingle set."""
    for batch, sets in _chunk_sets(batches, width):
        offsets = lengths_to_offsets([len(doc_tokens) for doc_tokens in sets])
        yield batch.append_column(
            "tokens", _to_list_array(offsets, np.concatenate(sets).view(np.int64))
        )


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, and a mask of the values that occur exactly once."""
    order = np.argsort(values)
    offsets = run_bounds(values[order])
    return order[offsets[:-1]], np.diff(offsets) == 1


def deal_tokens(batches: Batches, width: int, buckets: int) -> Batches:
    """Partition each chunk's distinct tokens into one row per bucket.

    Rows are (bucket, doc_ids, counts, tokens), with one run of tokens per document. A token shared
    by several documents in the chunk is emitted once, in a run with a null id, so that frequent
    tokens do not cause skew. Within a bucket 32 bits are enough: a collision only misclassifies a
    private token as shared.
    """
    for batch, sets in _chunk_sets(batches, width):
        tokens = np.concatenate(sets)
        doc_indices = np.repeat(
            np.arange(len(sets)), [len(doc_tokens) for doc_tokens in sets]
        )
        indices, is_private = _distinct(tokens)
        tokens = tokens[indices]
        doc_indices = np.where(is_private, doc_indices[indices], len(sets))
        bucket_ids = (tokens >> np.uint64(32)).astype(np.int64) % buckets
        run_keys = bucket_ids * (len(sets) + 1) + doc_indices
        order = np.argsort(run_keys)
        token_offsets = run_bounds(run_keys[order])
        bucket_ids, doc_indices = np.divmod(
            run_keys[order[token_offsets[:-1]]], len(sets) + 1
        )
        offsets = run_bounds(bucket_ids)
        doc_ids = batch["doc_id"].take(
            pa.array(doc_indices, mask=doc_indices == len(sets))
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
                "doc_ids": _to_list_array(offsets, doc_ids),
                "counts": _to_list_array(
                    offsets, np.diff(token_offsets).astype(np.int32)
                ),
                "tokens": _to_list_array(
                    token_offsets[offsets], tokens[order].astype(np.int32)
                ),
            }
        )


def count_private_tokens(bucket_rows: pa.Table, buckets: int) -> pa.Table:
    """Count each document's private tokens in one bucket, then rebucket the counts by doc id."""
    run_doc_ids = _flat(bucket_rows, "doc_ids")
    counts = _flat(bucket_rows, "counts").to_numpy()
    indices, is_private = _distinct(_flat(bucket_rows, "tokens").to_numpy())
    run_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[
        indices[is_private]
    ]
    counts = np.bincount(run_indices, minlength=len(counts)).astype(np.int32)
    should_emit = (counts > 0) & run_doc_ids.is_valid().to_numpy(zero_copy_only=False)
    doc_ids = run_doc_ids.filter(should_emit).to_numpy()
    counts = counts[should_emit]
    bucket_ids = chain_hashes(doc_ids.view(np.uint64), np.uint64(1)) % np.uint64(
        buckets
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_bounds(bucket_ids[order])
    return pa.table(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
            "doc_ids": _to_list_array(offsets, doc_ids[order]),
            "counts": _to_list_array(offsets, counts[order]),
        }
    )


def sum_private_tokens(batches: Batches) -> Batches:
    """Sum the partial counts from all buckets into (doc_id, n_private)."""
    totals = pa.schema({"doc_id": pa.int64(), "n_private": pa.int64()}).empty_table()
    for batch in batches:
        columns = [
            batch["doc_ids"].flatten(),
            batch["counts"].flatten().cast(pa.int64()),
        ]
        combined = pa.concat_tables([totals, pa.table(columns, schema=totals.schema)])
        sums = combined.group_by("doc_id", use_threads=False).aggregate(
            [("n_private", "sum")]
        )
        totals = sums.rename_columns({"n_private_sum": "n_private"})
    yield from totals.to_batches()


def signatures_of(
    size: int,
    shared_tokens: np.ndarray,
    frequencies: np.ndarray,
    similarity: Similarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix-filter signatures and an overlap upper bound for each.

    Each bound is the maximum overlap with a set that shares no earlier signature. `shared_tokens`
    are the tokens that also occur in other sets, rarest first. Matching sets always share a
    signature. The cell count depends on the set size rounded down to a power of two, so signatures
    are also generated for the cell counts of smaller sets that could match.
    """
    min_overlap = math.ceil(similarity.ratio * size)
    arities = 1 + np.searchsorted(similarity.class_bounds, frequencies)
    combinations = []
    for exponent in range(min_overlap.bit_length() - 1, size.bit_length()):
        cell_count = max(2**exponent // _TOKENS_PER_CELL, 1)
        combinations += _prefix_combinations(
            shared_tokens, arities, cell_count, min_overlap
        )
    signatures, overlap_bounds = map(np.concatenate, zip(*combinations))
    order = np.lexsort((-overlap_bounds, signatures))
    max_bound_indices = order[run_bounds(signatures[order])[:-1]]
    return signatures[max_bound_indices], overlap_bounds[max_bound_indices]


def _prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, cell_count: int, min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and overlap bounds of all combinations in the extended prefix.

    A set that shares no k-token combination from a cell contains at most k - 1 of its tokens. The
    prefix is extended until such a set cannot reach `min_overlap`. If the tokens are exhausted
    first, single tokens are indexed as a fallback; a matching set that shares no combination will
    have exhausted its tokens too.
    """
    cells = arities * cell_count + (tokens % np.uint64(cell_count)).astype(np.int64)
    cell_order = np.argsort(cells, kind="stable")
    cell_sizes = np.diff(run_bounds(cells[cell_order]))
    rank_in_cell = np.empty_like(cells)
    rank_in_cell[cell_order] = concat_ranges(np.zeros_like(cell_sizes), cell_sizes)
    ends_combination = rank_in_cell >= arities - 1
    overlap_bounds = len(tokens) - lengths_to_offsets(ends_combination)

    if overlap_bounds[-1] >= min_overlap:
        suffix_lengths = np.arange(len(tokens), min_overlap - 1, -1)
        yield chain_hashes(tokens[: len(suffix_lengths)], np.uint64(0)), suffix_lengths

    # Build combinations backwards from their last token. `positions` indexes into `cell_order`.
    positions = np.flatnonzero(
        (ends_combination & (overlap_bounds[:-1] >= min_overlap))[cell_order]
    )
    last_indices = cell_order[positions]
    hashes = np.zeros(len(positions), np.uint64)
    for arity in range(1, arities.max(initial=1) + 1):
        hashes = chain_hashes(hashes, tokens[cell_order[positions]])
        is_complete = arities[last_indices] == arity
        yield hashes[is_complete], overlap_bounds[last_indices[is_complete]]
        n_choices = np.where(is_complete, 0, rank_in_cell[cell_order[positions]])
        hashes = np.repeat(hashes, n_choices)
        last_indices = np.repeat(last_indices, n_choices)
        positions = concat_ranges(positions - n_choices, n_choices)


def sign_sets(batches: Batches, similarity: Similarity) -> Batches:
    """Explode (doc_id, size, tokens, frequencies) into one row per signature.

    Output rows are (doc_id, size, n_private, signature, reach), where `reach` is the signature's
    overlap upper bound.
    """
    for batch in batches:
        sizes = batch["size"].to_numpy()
        n_shared = batch["tokens"].value_lengths().to_numpy()
        split_indices = np.cumsum(n_shared)[:-1]
        tokens = np.split(
            batch["tokens"].flatten().to_numpy().view(np.uint64), split_indices
        )
        frequencies = np.split(batch["frequencies"].flatten().to_numpy(), split_indices)
        docs = zip(sizes.tolist(), tokens, frequencies)
        signatures, overlap_bounds = zip(
            *(signatures_of(*doc, similarity) for doc in docs)
        )
        doc_indices = np.repeat(
            np.arange(len(batch)), [len(doc_sigs) for doc_sigs in signatures]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "size": sizes[doc_indices],
                "n_private": (sizes - n_shared)[doc_indices],
                "signature": np.concatenate(signatures).view(np.int64),
                "reach": np.concatenate(overlap_bounds),
            }
        )


def _bitmaps(tokens: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap row per set, with one bit per distinct token across all sets."""
    encoded = tokens.dictionary_encode()
    word_indices, bit_offsets = np.divmod(encoded.indices.to_numpy(), 64)
    bitmaps = np.zeros((len(sizes), len(encoded.dictionary) // 64 + 1), np.uint64)
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * bitmaps.shape[1], sizes) + word_indices
    )
    np.add.at(
        bitmaps.reshape(-1), flat_indices, np.uint64(1) << bit_offsets.astype(np.uint64)
    )
    return bitmaps


def verify_tile(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Compare a tile's probe and non-probe sets, and return the component labels (a, b) to merge.

    Pairs already in the same component are skipped, so a tile of near-duplicates takes linear time.
    """
    labels = tile["label"].to_numpy().copy()
    is_probe = tile["is_probe"].to_numpy()
    sizes = pc.list_value_length(tile["tokens"]).to_numpy().astype(np.int64)
    bitmaps = _bitmaps(_flat(tile, "tokens"), sizes)
    numerator, denominator = ratio.as_integer_ratio()
    merges = []
    for probe in np.flatnonzero(is_probe):
        passes_size_filter = denominator * np.minimum(
            sizes, sizes[probe]
        ) >= numerator * np.maximum(sizes, sizes[probe])
        candidates = np.flatnonzero(
            passes_size_filter & ~is_probe & (labels != labels[probe])
        )
        overlaps = np.bitwise_count(bitmaps[candidates] & bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        unions = sizes[probe] + sizes[candidates] - overlaps
        for label in set(
            labels[candidates[denominator * overlaps >= numerator * unions]].tolist()
        ):
            merges.append((labels[probe], label))
            labels[labels == label] = labels[probe]
    a, b = np.array(merges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
