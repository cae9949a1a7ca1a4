"""Pack documents into training sequences that each contain the target mixture of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In each
round a queue is credited its share of one sequence, sends as many whole tokens as its credit allows
and carries the deficit forward. A queue's credit after any number of rounds has a closed form, so
each task can compute the exact deficits for its documents without waiting for earlier tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from lootlake.llm.batches import (
    lengths_to_offsets,
    chunks,
    set_default_batch_size,
    concat_ranges,
    run_bounds,
)
from lootlake.llm.tokenizing import TextEncoder
from lootlake.operators.history import with_preceding_aggregates
from lootlake.session import materialize, temporary_scratch

PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)

# Credit is fixed-point, in units of 1/65,536 of a token, so that all tasks round it identically.
CREDIT_PER_TOKEN = 2**16


class DeficitRoundRobin:
    """A deficit round-robin schedule that maps each queued token to its output position.

    When a queue is exhausted, a new phase redistributes its share among the remaining queues, so a
    round is always one sequence long. Queues with weight 0 are served after all others, weighted by
    their size.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float], length: int):
        self.totals = np.array(totals, np.int64)
        required_credit = self.totals * CREDIT_PER_TOKEN
        current_round = 0
        credit = np.zeros_like(required_credit)
        phase_starts, credits, quanta = [], [], []
        while (is_active := credit < required_credit).any():
            shares = np.where(is_active, weights, 0.0)
            shares = shares if shares.any() else np.where(is_active, self.totals, 0.0)
            quantum = np.ceil(shares / shares.sum() * length * CREDIT_PER_TOKEN).astype(
                np.int64
            )
            phase_starts.append(current_round)
            credits.append(credit)
            quanta.append(quantum)
            n_rounds = (
                -((credit - required_credit)[quantum > 0] // quantum[quantum > 0])
            ).min()
            current_round = current_round + n_rounds
            credit = np.minimum(credit + n_rounds * quantum, required_credit)
        self._first_turns = np.array(phase_starts)
        self._credits = np.array(credits)
        self._quanta = np.array(quanta)

    def sent_before(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before the given round."""
        phases = np.searchsorted(self._first_turns, rounds, "right") - 1
        phase_credit = (rounds - self._first_turns[phases]) * self._quanta[
            phases, queues
        ]
        credit = self._credits[phases, queues] + phase_credit
        return np.minimum(credit // CREDIT_PER_TOKEN, self.totals[queues])

    def turn_of(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return the round in which each queue sends the token at the given index."""
        required_credit = (token_indices + 1) * CREDIT_PER_TOKEN
        phases = sum(credit[queues] < required_credit for credit in self._credits) - 1
        round_offsets = (
            required_credit - self._credits[phases, queues] - 1
        ) // self._quanta[phases, queues]
        return self._first_turns[phases] + round_offsets

    def place_of(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return each token's zero-based position in the combined output of all queues."""
        rounds = self.turn_of(queues, token_indices)
        positions = token_indices.copy()
        for other_queue in range(len(self.totals)):
            positions += (queues != other_queue) * self.sent_before(
                other_queue, rounds + (other_queue < queues)
            )
        return positions


def pack_by_mixture(
    docs: DataFrame,
    encoder: TextEncoder,
    length: int = 4096,
    shares: Mapping[str, float] | None = None,
    min_quantum: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill `length`-token sequences; only the last may be shorter.

    A piece holds token `ids` as little-endian 32-bit integers, beginning at `start` in its document
    and at `offset` in its sequence. `shares` sets a source's fraction of every sequence until that
    source is exhausted. Unlisted sources split the remainder in proportion to their size. To avoid
    fragmentation, those making up less than `min_quantum / length` of the corpus share one queue
    with the null source. No token is dropped or duplicated.

    Queue order is randomised by `seed`, independently of partitioning. A null or empty text yields
    only the end-of-document id. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    shares = dict(shares or {})
    if min(shares.values(), default=1) <= 0 or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("shares must be positive and add up to at most 1")
    set_default_batch_size(docs)
    encoded = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        encoder.ids(col("text")).alias("ids"),
    )
    n_tokens = (octet_length("ids") / encoder.id_type.itemsize).cast("long")
    encoded = materialize(
        encoded.withColumns(
            {"doc_tokens": n_tokens, "ids_hash": xxhash64("ids")}
        ).withColumn("row", monotonically_increasing_id())
    )
    queue, totals, weights = _assign_queues(encoded, shares, min_quantum / length)
    with temporary_scratch(docs.sparkSession) as materialize_result:
        queued_docs = encoded.withColumn("queue", queue).drop("ids", "source")
        sort_keys = [xxhash64("doc_id", lit(seed)), "doc_id", "ids_hash", "row"]
        running_totals = with_preceding_aggregates(
            queued_docs, ["queue"], sort_keys, ahead=(F.sum, col("doc_tokens"))
        )
        queue_offsets = materialize_result(
            running_totals.select(
                "row", "queue", coalesce("ahead", lit(0)).alias("ahead")
            )
        )
    scheduler = DeficitRoundRobin(totals, weights, length)
    split_batches = partial(
        _split_batches, wheel=scheduler, length=length, id_type=encoder.id_type
    )
    return encoded.join(queue_offsets, "row").mapInArrow(split_batches, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, `n_tokens` and `segments` for masking."""
    piece_struct = struct("offset", "length", "doc_id", "source", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    unpadded_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    pad_length = (length - col("n_tokens")).cast("int")
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    segments = transform("pieces", lambda piece: piece.dropFields("ids")).alias(
        "segments"
    )
    ids = concat(unpadded_ids, padding).alias("ids")
    return sequences.select("sequence_id", ids, "n_tokens", segments)


def _assign_queues(
    encoded: DataFrame, shares: dict[str, float], min_share: float
) -> tuple[Column, list[int], list[float]]:
    """Return a queue index column and each queue's token count and weight. Queue 0 is shared.

    However many sources there are, at most len(shares) + 1 / min_share get a dedicated queue.
    """
    total_tokens = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    source, size = col("source"), col("size")
    source_sizes = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    has_dedicated_queue = source.isNotNull() & (
        source.isin(*shares) | (size >= total_tokens * min_share)
    )
    dedicated_totals = dict(sorted(source_sizes.filter(has_dedicated_queue).collect()))
    totals = {None: total_tokens - sum(dedicated_totals.values()), **dedicated_totals}
    unlisted_tokens = sum(
        n_tokens for name, n_tokens in totals.items() if name not in shares
    )
    weight_per_token = max(round(1 - sum(shares.values()), 9), 0) / max(
        unlisted_tokens, 1
    )
    weights = [
        shares.get(name, weight_per_token * n_tokens)
        for name, n_tokens in totals.items()
    ]
    queue = array_position(lit(list(dedicated_totals)).cast("array<string>"), source)
    return coalesce(queue, lit(0)), list(totals.values()), weights


def _split_batches(
    batches: Iterator[pa.RecordBatch],
    wheel: DeficitRoundRobin,
    length: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["ids"]):
            yield _split_documents(batch[chunk], wheel, length, id_type)


def _split_documents(
    docs: pa.RecordBatch, wheel: DeficitRoundRobin, length: int, id_type: np.dtype
) -> pa.RecordBatch:
    """Split documents wherever the schedule switches queues or a sequence ends.

    Split points are token offsets into the concatenated ids of all documents in the batch.
    """
    queues, queue_offsets, doc_lengths = (
        docs[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
    )
    doc_offsets = lengths_to_offsets(doc_lengths)

    def locate_splits(splits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.searchsorted(doc_offsets, splits, "right") - 1
        starts = splits - doc_offsets[rows]
        return rows, starts, wheel.place_of(queues[rows], queue_offsets[rows] + starts)

    # Generate one candidate split per round a document spans, or one per token if that is fewer.
    first_rounds = wheel.turn_of(queues, queue_offsets)
    n_candidates = np.minimum(
        wheel.turn_of(queues, queue_offsets + doc_lengths - 1) - first_rounds + 1,
        doc_lengths,
    )
    rows, steps = np.repeat(np.arange(len(docs)), n_candidates), concat_ranges(
        np.zeros_like(n_candidates), n_candidates
    )
    tokens_sent = (
        wheel.sent_before(queues[rows], first_rounds[rows] + steps)
        - queue_offsets[rows]
    )
    splits = doc_offsets[rows] + np.where(
        (n_candidates == doc_lengths)[rows], steps, np.maximum(tokens_sent, 0)
    )
    _, starts, positions = locate_splits(splits)
    is_boundary = starts == 0
    is_boundary[run_bounds(positions - splits)[:-1]] = True
    splits, positions = splits[is_boundary], positions[is_boundary]

    n_sequences = (
        (positions + np.diff(splits, append=doc_offsets[-1]) - 1) // length
        - positions // length
        + 1
    )
    boundary_offsets = concat_ranges(
        positions // length, n_sequences
    ) * length - np.repeat(positions, n_sequences)
    splits = np.repeat(splits, n_sequences) + np.maximum(boundary_offsets, 0)

    rows, starts, positions = locate_splits(splits)
    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type).astype("<u4")
    piece_offsets = np.append(splits, len(ids))
    buffers = [
        None,
        pa.py_buffer((4 * piece_offsets).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {name: docs[name].take(rows) for name in ("doc_id", "source", "doc_tokens")}
        | {"start": starts, "length": np.diff(piece_offsets)}
        | {"sequence_id": positions // length, "offset": positions % length}
        | {"ids": pa.Array.from_buffers(pa.binary(), len(splits), buffers)}
    )
