"""Vectorised helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

CHUNK_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches to `CHUNK_BYTES` unless the session already configures a size.

    Text batches default to 64 MB, and both the JVM and the Python worker buffer several at once.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of roughly `max_bytes` to bound task memory. Rows are never split.

    Releases unused memory afterwards, since workers outlive their tasks and would otherwise retain
    their peak allocation.
    """
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    for start, stop in pairwise(run_bounds((np.cumsum(sizes) - sizes) // max_bytes)):
        yield slice(start, stop)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_strings(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def chain_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's prefix hash with the hash of its next element."""
    mixed = (prefix_hashes + next_hashes) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in order: word i is `vocabulary[codes[i]]`, from text `rows[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    counts = np.bincount(row_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices, counts)
