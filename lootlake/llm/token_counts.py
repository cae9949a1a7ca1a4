"""Count tokens for a unigram vocabulary without materializing them.

Aho-Corasick finds the pieces that end at each position of a word. The Viterbi forward pass tracks
only the best score and that path's token count, so it stores no backpointers. Ties are broken as in
SentencePiece: prefer the path whose last piece starts first, and a known piece over an unknown.

BPE does not choose the highest-scoring path, but the unique path in which no two adjacent pieces
would have merged differently. The same pass computes its count using that rule instead of scores.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from lootlake.llm.batches import (
    lengths_to_offsets,
    chunks,
    set_default_batch_size,
    concat_ranges,
)

MAX_CACHED_WORDS, MAX_CACHED_PAIRS = 2**19, 2**18
UNKNOWN_PENALTY = 10.0

# SentencePiece encodes a space as this character, prefixed to the following word.
SPACE_MARKER = "▁"

_COUNT_COLUMNS = ("n_tokens", "n_bpe_tokens")
_UNREACHABLE_SCORE = -math.inf
# The first code points that need one, two, three and four bytes in UTF-8.
_UTF8_STEPS = (0, 0x80, 0x800, 0x10000)
# Reserved piece ids for "no piece" and for an out-of-vocabulary character.
_NO_PIECE, _UNKNOWN = 0, 1


def as_unigram(model: bytes) -> bytes:
    """Convert a serialised SentencePiece model to a unigram model that SentencePiece can load.

    Unigram models are returned unchanged. Other types store ranks instead of log-probabilities, so
    their pieces are scored by Zipf's law, quantised to 1/16 to keep sums exact. The resulting
    segmentation approximates that of the original model but is not identical.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    if proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM:
        return model
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    pieces = [piece for piece in proto.pieces if piece.type == piece.NORMAL]
    harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
    for rank, piece in enumerate(pieces, start=1):
        piece.score = round(-16 * math.log(rank * harmonic_sum)) / 16
    return proto.SerializeToString()


class _MergeRule:
    """Checks whether two pieces can be adjacent in a BPE encoding.

    BPE repeatedly merges the highest-scoring adjacent pair, taking the leftmost on ties. A sequence
    of pieces is a valid encoding if and only if each adjacent pair is the encoding of its own text.
    """

    def __init__(self, scores: Mapping[str, float]):
        if not set("".join(scores)) <= scores.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        self._scores = scores
        id_to_piece = ["", "", *scores]
        self._steps = cache(self._merge_steps)
        self._allows = lru_cache(MAX_CACHED_PAIRS)(
            lambda pair: self._stay_apart(
                id_to_piece[pair >> 32], id_to_piece[pair % 2**32]
            )
        )

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = pa.array(
            left_ids.astype(np.int64) << 32 | right_ids
        ).dictionary_encode()
        is_allowed = np.fromiter(
            map(self._allows, pairs.dictionary.to_numpy().tolist()), bool
        )
        return is_allowed[pairs.indices.to_numpy()]

    def _merge_steps(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step of a piece."""
        symbols, steps = list(piece), []
        while True:
            pairs = itertools.pairwise(symbols)
            scores = [
                self._scores.get(left + right, _UNREACHABLE_SCORE)
                for left, right in pairs
            ]
            steps.append(
                (
                    symbols[0],
                    symbols[-1],
                    best := max(scores, default=_UNREACHABLE_SCORE),
                )
            )
            if best == _UNREACHABLE_SCORE:
                return steps
            index = scores.index(best)
            symbols[index] += symbols.pop(index + 1)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that BPE builds `right` after `left` without merging them. Either may be empty."""
        if not right:
            return True
        right_steps = self._steps(right)
        is_reachable = right_steps[-1][0] == right
        if not left or not is_reachable:
            return is_reachable
        left_steps, i, j = self._steps(left), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            if (
                left_score
                < self._scores.get(tail + head, _UNREACHABLE_SCORE)
                >= right_score
            ):
                return False
            if left_score < right_score:
                j += 1
            elif left_score > _UNREACHABLE_SCORE:
                i += 1
            else:
                return True


@dataclass(frozen=True)
class _LatticeStep:
    """Candidate `pieces` ending at each position in `places`, longest first, with offsets `bounds`.

    `origins` holds the end position of the path that each piece extends, or -1 for the empty path.
    """

    places: np.ndarray
    bounds: np.ndarray
    pieces: np.ndarray
    origins: np.ndarray


class _Paths:
    """Tracks the last piece and the token count of the path ending at each position."""

    def __init__(self, costs: np.ndarray, fuse_unknowns: bool):
        self._costs = costs
        self._joins_unknowns = fuse_unknowns
        self.endings = np.full(len(costs) + 1, _NO_PIECE, np.int32)
        self.counts = np.zeros(len(costs) + 1, np.int32)

    def extend(self, step: _LatticeStep, is_allowed: np.ndarray) -> None:
        """Extend a path to each position in the step, using its first allowed piece."""
        allowed = np.flatnonzero(is_allowed)
        selected = allowed[np.searchsorted(allowed, step.bounds[:-1])]
        pieces = step.pieces[selected]
        origins = step.origins[selected]
        unknown_costs = (
            self.endings[origins] != _UNKNOWN
            if self._joins_unknowns
            else self._costs[step.places]
        )
        self.endings[step.places] = pieces
        increments = np.where(pieces == _UNKNOWN, unknown_costs, 1)
        self.counts[step.places] = self.counts[origins] + increments


class TokenCounter:
    """Counts the tokens in texts using a serialised SentencePiece model.

    An out-of-vocabulary character counts one token per byte with byte fallback; otherwise a run of
    them counts as one unknown token. Scores are summed in double precision. SentencePiece uses
    single precision, so on long texts it may treat paths within its rounding error as tied.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(piece.type == piece.USER_DEFINED for piece in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        scores = _piece_scores(as_unigram(model))
        spec = proto.trainer_spec
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(scores, start=_UNKNOWN + 1):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._lengths = np.array([0, 1, *map(len, scores)], np.int32)
        self._scores = np.array(
            [0, min(scores.values()) - UNKNOWN_PENALTY, *scores.values()]
        )
        self._merges = (
            _MergeRule(_piece_scores(model)) if spec.model_type == spec.BPE else None
        )
        self._joins_unknowns = not spec.byte_fallback
        self._normalize = SentencePieceProcessor(model_proto=model).normalize

        alphabet = set("".join(scores))
        self._gap = next(
            char for char in map(chr, itertools.count(1)) if char not in alphabet
        )
        # If no piece spans a word boundary, words can be segmented independently.
        by_word = SPACE_MARKER in scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self._words = re.compile(
            f"{SPACE_MARKER}*+[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
            if by_word
            else "(?s).+"
        ).findall
        self._forget_words()

    def count(self, texts: Sequence[str]) -> pa.StructArray:
        """Return (n_tokens, n_bpe_tokens) for each text, segmenting only uncached words."""
        if len(self._codes) > MAX_CACHED_WORDS:
            self._forget_words()
        # Prepend an empty word (0 tokens) so that reduceat has a segment even for an empty text.
        by_text = (["", *self._words(self._normalize(text))] for text in texts)
        codes = [
            np.fromiter(map(self._codes.__getitem__, words), np.int32)
            for words in by_text
        ]
        if new_words := list(
            itertools.islice(self._codes, self._counts.shape[1], None)
        ):
            self._counts = np.hstack([self._counts, list(self._count(new_words))])
        offsets = lengths_to_offsets([len(ids) for ids in codes])[:-1]
        word_ids = np.concatenate(codes)
        unigram_counts, bpe_counts = (
            np.add.reduceat(counts[word_ids], offsets) for counts in self._counts
        )
        bpe_counts = bpe_counts if self._merges else pa.nulls(len(texts), pa.int64())
        return pa.StructArray.from_arrays([unigram_counts, bpe_counts], _COUNT_COLUMNS)

    def _forget_words(self) -> None:
        self._codes = defaultdict(itertools.count().__next__)
        self._counts = np.zeros((len(_COUNT_COLUMNS), 0), np.int64)

    def _count(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the unigram and BPE counts per word. Positions index the joined words' characters.

        Segments whose boundaries no piece crosses are independent and processed in lockstep, so the
        number of steps equals the length of the longest segment.
        """
        text = self._gap + self._gap.join(words)
        separators = lengths_to_offsets([len(word) + 1 for word in words])[:-1]
        pieces, offsets = self._matches(text)
        is_segment_end = self._ends_of_stretches(pieces, offsets, separators)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        byte_lengths = np.searchsorted(_UTF8_STEPS, code_points, "right").astype(
            np.int8
        )
        unigram_paths, bpe_paths = (
            _Paths(byte_lengths, self._joins_unknowns) for _ in _COUNT_COLUMNS
        )
        best_scores = np.zeros(len(text) + 1)
        for step in self._steps(pieces, offsets, is_segment_end):
            scores = best_scores[step.origins] + self._scores[step.pieces]
            best_scores[step.places] = max_scores = np.maximum.reduceat(
                scores, step.bounds[:-1]
            )
            unigram_paths.extend(
                step, scores == max_scores.repeat(np.diff(step.bounds))
            )
            if self._merges:
                previous_pieces = bpe_paths.endings[step.origins]
                bpe_paths.extend(
                    step, self._merges.allows(previous_pieces, step.pieces)
                )
        for paths in (unigram_paths, bpe_paths):
            paths.counts[separators] = 0
            yield np.add.reduceat(
                paths.counts[:-1] * is_segment_end, separators, dtype=np.int64
            )

    def _matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces ending at each position (longest first, unknown last) and offsets."""
        matches = np.fromiter(
            itertools.chain.from_iterable(self._automaton.iter(text)), np.int32
        )
        positions, pieces = matches[0::2], matches[1::2]
        is_unknown = np.ones(len(text), bool)
        is_unknown[positions[self._lengths[pieces] == 1]] = False
        match_counts = np.bincount(positions, minlength=len(text))
        pieces = np.insert(pieces, np.cumsum(match_counts)[is_unknown], _UNKNOWN)
        return pieces, lengths_to_offsets(match_counts + is_unknown)

    def _ends_of_stretches(
        self, pieces: np.ndarray, offsets: np.ndarray, separators: np.ndarray
    ) -> np.ndarray:
        """Return a mask of segment ends: positions that no token can extend past."""
        positions = np.arange(len(offsets) - 1, dtype=np.int32)
        origins = positions - self._lengths[pieces[offsets[:-1]]]
        is_segment_end = np.minimum.accumulate(origins[:0:-1])[::-1] == positions[:-1]
        if self._joins_unknowns:
            is_unknown = pieces[offsets[1:] - 1] == _UNKNOWN
            is_unknown[separators] = False
            is_segment_end &= ~(is_unknown[:-1] & is_unknown[1:])
        return np.append(is_segment_end, True)

    def _steps(
        self, pieces: np.ndarray, offsets: np.ndarray, is_segment_end: np.ndarray
    ) -> Iterator[_LatticeStep]:
        """Yield a step for the first position of every segment, then the second, and so on."""
        positions = np.flatnonzero(np.roll(is_segment_end, 1))
        depth = 1
        while len(positions):
            starts = offsets[positions]
            match_counts = offsets[positions + 1] - starts
            candidates = pieces[concat_ranges(starts, match_counts)]
            lengths = self._lengths[candidates]
            origins = np.where(
                lengths < depth, positions.repeat(match_counts) - lengths, -1
            )
            yield _LatticeStep(
                positions, lengths_to_offsets(match_counts), candidates, origins
            )
            positions = positions[~is_segment_end[positions]] + 1
            depth = depth + 1


def _piece_scores(model: bytes) -> dict[str, float]:
    pieces = sentencepiece_model_pb2.ModelProto.FromString(model).pieces
    return {piece.piece: piece.score for piece in pieces if piece.type == piece.NORMAL}


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens` and `n_bpe_tokens` for each row's full `text`, excluding special tokens.

    `n_tokens` uses the model as converted by `as_unigram`. `n_bpe_tokens` matches a BPE model's own
    encoder and is null for other models. There is no shuffle, and executors do not need access to
    the model file. Null or empty text has 0 tokens. Duplicate rows and null ids are preserved, and
    existing columns with these two names are replaced.
    """
    model = Path(model_path).read_bytes()

    @arrow_udf("n_tokens long, n_bpe_tokens long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or TokenCounter(model)
            for chunk in chunks(texts):
                yield counter.count(texts[chunk].fill_null("").to_pylist())

    set_default_batch_size(docs)
    nested = docs.drop(*_COUNT_COLUMNS).select(
        struct("*"), count(col("text").cast("string"))
    )
    return nested.toDF("row", "counts").select("row.*", "counts.*")
