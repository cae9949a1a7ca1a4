"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training sample, using
a suffix automaton that takes one step per byte. The phrase count times the bits needed to encode a
phrase estimates the text's cross-entropy with that language. The lowest-cost language is predicted.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, row_number, struct

from lootlake.llm.batches import (
    lengths_to_offsets,
    chunks,
    set_default_batch_size,
    concat_ranges,
)

UNDETERMINED = "und"
PASSAGE_CHARS = 256
LANE_BYTES = 256

_LETTER = r"\p{L}"
_BITS_FOR_PHRASE_LENGTH = 8
_PADDING, _FOREIGN, _SPACE = 0, 1, ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton of a language's training sample, as rows of (state, byte, next state)."""

    lang: str
    sample_bytes: int
    edges: np.ndarray


def train_language_models(
    labelled_docs: DataFrame, passages_per_language: int = 256, max_languages: int = 256
) -> list[LanguageModel]:
    """Build one automaton for each `lang` from a bounded sample of its `text`.

    Texts are split into 256-character passages. The sample is the `passages_per_language` distinct
    passages with the smallest hashes, so it is independent of duplicates, row order and
    partitioning. Rows with a null label or no letters are ignored. Raises ValueError if there are
    more than `max_languages` labels, because all models are sent to every task.
    """
    set_default_batch_size(labelled_docs)
    sample_window = Window.partitionBy("lang").orderBy("draw", "passage")
    model_rows = (
        labelled_docs.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(
            partial(_sample_passages, count=passages_per_language),
            "lang string, draw long, passage string",
        )
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= passages_per_language)
        .groupBy("lang")
        .applyInArrow(
            _train_language_model, "lang string, sample_bytes long, edges binary"
        )
        .take(max_languages + 1)
    )
    if len(model_rows) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return [
        LanguageModel(lang, sample_bytes, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, sample_bytes, edges in sorted(model_rows)
    ]


def identify_languages(docs: DataFrame, models: Sequence[LanguageModel]) -> DataFrame:
    """Add `lang_pred` and `score` to every row, based only on its full `text`, without a shuffle.

    The score, from 0 to 1, is the predicted language's normalised likelihood times the fraction of
    bytes that continue a phrase, so it is low for both ambiguous texts and unknown languages.
    Null texts and texts with no letters get 'und' with score 0, as do all texts if `models` is
    empty. Ties go to the first model. Duplicate rows are preserved, and existing `lang_pred` and
    `score` columns are replaced.
    """
    set_default_batch_size(docs)
    predictions = docs.drop("lang_pred", "score").select(
        struct("*").alias("row"), _prediction_column(models)
    )
    return predictions.select("row.*", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    models: Sequence[LanguageModel],
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows written in one of `languages` (default: all trained languages), unchanged.

    Likelihoods are summed across the target languages before applying `min_score`, so a text is not
    dropped for being ambiguous between two of them. If `models` is empty, all rows containing a
    letter are kept. Raises ValueError if a requested language has no model.
    """
    trained_langs = {model.lang for model in models}
    target_langs = trained_langs if languages is None else set(languages)
    if not target_langs <= trained_langs:
        raise ValueError(
            f"no model was learned for {sorted(target_langs - trained_langs)}"
        )
    if not models:
        return docs.filter(col("text").rlike(_LETTER))
    set_default_batch_size(docs)
    predictions = docs.select(
        struct("*").alias("row"), _prediction_column(models, target_langs)
    )
    lang = col("verdict.lang_pred")
    score = col("verdict.score")
    is_match = lang.isin(sorted(target_langs - {UNDETERMINED})) & (score >= min_score)
    return predictions.filter(is_match).select("row.*")


def _prediction_column(
    models: Sequence[LanguageModel], pooled_langs: Collection[str] = ()
) -> Column:
    """Build a (lang_pred, score) struct column from `text`.

    The score combines the likelihoods of the predicted language and `pooled_langs`.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict(texts[chunk], models, pooled_langs) for chunk in chunks(texts)]
        )

    # Mark the UDF nondeterministic so a downstream filter on the score does not evaluate it twice.
    return predict.asNondeterministic()(col("text").cast("string")).alias("verdict")


def _sample_passages(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's `count` distinct passages with the smallest hashes for each language."""
    samples: dict[str, set[tuple[int, str]]] = defaultdict(set)
    for batch in batches:
        for chunk in chunks(batch["text"]):
            for lang, text in zip(
                batch["lang"][chunk].to_pylist(), batch["text"][chunk].to_pylist()
            ):
                for start in range(0, len(text), PASSAGE_CHARS):
                    passage = text[start : start + PASSAGE_CHARS]
                    if any(map(str.isalpha, passage)):
                        samples[lang].add(
                            (xxhash.xxh3_64_intdigest(passage.encode()) >> 1, passage)
                        )
            for lang, passages in samples.items():
                samples[lang] = set(heapq.nsmallest(count, passages))
    for lang, passages in samples.items():
        hashes, texts = zip(*passages)
        yield pa.record_batch(
            {"lang": [lang] * len(hashes), "draw": hashes, "passage": texts}
        )


def _train_language_model(passages: pa.Table) -> pa.Table:
    sample, _ = normalise_texts(passages.sort_by("place")["passage"].combine_chunks())
    edges = build_suffix_automaton(sample.tobytes()).tobytes()
    lang = passages["lang"][:1]
    return pa.table({"lang": lang, "sample_bytes": [len(sample)], "edges": [edges]})


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the normalised texts and the byte length of each.

    Texts are lower-cased and padded with a space at both ends. Each run of ASCII non-letters is
    collapsed to a single space.
    """
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
    padded = pc.binary_join_element_wise(" ", lowered, " ", "")
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    byte_map = [
        byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
    ]
    data = np.array(byte_map, np.uint8)[
        np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    ]
    keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the edges of an automaton matching exactly the substrings of `sample` from state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state, last = last, add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32)


def count_phrases(
    data: np.ndarray, lengths: np.ndarray, models: Sequence[LanguageModel]
) -> np.ndarray:
    """Count the phrases in each normalised text (column) under each model (row).

    Texts are split into 256-byte lanes that are parsed in lockstep, so a long text takes no more
    vectorised steps than a short one. Each lane starts a new phrase.
    """
    lane_counts = -(-lengths // LANE_BYTES)
    lane_starts = concat_ranges(np.zeros_like(lengths), lane_counts) * LANE_BYTES
    remaining_bytes = np.repeat(lengths, lane_counts) - lane_starts
    lanes = np.full((len(remaining_bytes), LANE_BYTES), _PADDING, np.uint8)
    lanes[np.arange(LANE_BYTES) < remaining_bytes[:, None]] = data
    bytes_by_step = np.ascontiguousarray(lanes.T)
    first_lanes = lengths_to_offsets(lane_counts)[:-1]
    return np.array(
        [
            np.add.reduceat(_parse_lanes(bytes_by_step, model), first_lanes)
            for model in models
        ]
    )


def _parse_lanes(bytes_by_step: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Count phrases per lane using a transition table in which a missing edge starts a new phrase.

    For each symbol s, row s is the state just after s starts a phrase. These rows are followed by
    one idle row with no edges, then by the automaton's own states.
    """
    sources, labels, targets = model.edges.T
    alphabet = np.unique(labels)
    n_symbols = len(alphabet) + 2
    byte_to_symbol = np.full(256, _FOREIGN, np.int32)
    byte_to_symbol[_PADDING], byte_to_symbol[alphabet] = _PADDING, np.arange(
        2, n_symbols
    )
    idle_state, root_state = n_symbols, n_symbols + 1

    transitions = np.tile(
        np.arange(n_symbols, dtype=np.int32), (root_state + targets.max() + 1, 1)
    )
    transitions[:, _PADDING] = idle_state
    transitions[root_state + sources, byte_to_symbol[labels]] = root_state + targets
    transitions[2:n_symbols] = transitions[transitions[root_state, 2:]]
    transitions *= n_symbols

    row_offsets = np.full(bytes_by_step.shape[1], idle_state * n_symbols, np.int32)
    phrase_counts = np.zeros(bytes_by_step.shape[1], np.int32)
    for step_bytes in bytes_by_step:
        row_offsets = transitions.take(row_offsets + byte_to_symbol.take(step_bytes))
        phrase_counts += row_offsets < idle_state * n_symbols
    return phrase_counts


def _predict(
    texts: pa.Array, models: Sequence[LanguageModel], pooled_langs: Collection[str]
) -> pa.StructArray:
    lang_indices = np.full(len(texts), len(models))
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
    valid_rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
    if len(models) and len(valid_rows):
        data, lengths = normalise_texts(texts.take(valid_rows))
        phrase_counts = count_phrases(data, lengths, models)
        sample_sizes = np.array([[model.sample_bytes] for model in models])
        bits_per_phrase = np.log2(sample_sizes) + _BITS_FOR_PHRASE_LENGTH
        costs = phrase_counts * (bits_per_phrase / bits_per_phrase.max())
        lang_indices[valid_rows] = best_indices = costs.argmin(axis=0)
        continuation_rate = (
            1 - phrase_counts[best_indices, np.arange(len(valid_rows))] / lengths
        )
        likelihoods = np.exp(costs.min(axis=0) - costs)
        score_mask = [
            (best_indices == i) | (model.lang in pooled_langs)
            for i, model in enumerate(models)
        ]
        scores[valid_rows] = (
            continuation_rate
            * (likelihoods * score_mask).sum(axis=0)
            / likelihoods.sum(axis=0)
        )
    labels = pa.array([*(model.lang for model in models), UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(lang_indices), scores], ["lang_pred", "score"]
    )
