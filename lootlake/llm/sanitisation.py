"""Redact personal identifiers (PII) and the correlated terms that could re-identify them.

Each identifier matched by the patterns is a protected entity c with information content
IC(c) = -log p(c) bits. A co-occurring term t discloses PMI(c, t) = log p(c, t) / p(c) p(t) of those
bits, where probabilities are relative document frequencies
(Sánchez and Batet, "C-sanitized", 2016). A term above the disclosure threshold is generalised,
or removed if its generalisation also exceeds the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    format_string,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from lootlake.llm.batches import chunks, set_default_batch_size
from lootlake.llm.bloom import bloom_filter_rows
from lootlake.llm.corpus import document_key, with_findings
from lootlake.llm.identifiers import IDENTIFIERS, Identifier
from lootlake.llm.terms import PUNCTUATION, partial_document_counts, terms_of
from lootlake.session import materialize, temporary_scratch

TERM = "term"

_MENTION = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "kind": pa.string(), "entity": pa.string()}
)
_EDGE = rf"[^ \t-\r{re.escape(PUNCTUATION)}]"
_TERM_PATTERN = rf"{_EDGE}(?:[^ \t-\r]*{_EDGE})?"
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class SanitisationPolicy:
    """The identifiers to protect and the thresholds for redacting correlated terms.

    A term co-occurs with an entity if both appear anywhere in the same document. It is risky if it
    co-occurs in at least `min_texts` distinct texts and discloses more than `max_disclosure` of the
    entity's information content. Any rare word can co-occur in a single text by chance, so in that
    case it must also be within `window_terms` terms of a mention.

    A term generalises to its entry in `broader`, falling back to its first `stem_chars` characters
    followed by '*'. Risky terms are redacted from every document that contains an identifier, or
    from all documents if `everywhere` is set.
    """

    identifiers: Sequence[Identifier] = IDENTIFIERS
    max_disclosure: float = 0.85
    min_texts: int = 1
    window_terms: int = 10
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_chars: int = 3
    everywhere: bool = False

    def generalise(self, words: pa.Array) -> pa.Array:
        """Return each word's generalisation, bracketed so that it cannot collide with a term."""
        terms = terms_of(words)
        stems = pc.utf8_slice_codeunits(terms, 0, self.stem_chars)
        broader_indices = pc.index_in(terms, pa.array(self.broader, pa.string()))
        generalised = pc.coalesce(
            pa.array(self.broader.values(), pa.string()).take(broader_indices),
            pc.binary_join_element_wise(stems, "*", ""),
        )
        return pc.binary_join_element_wise("[", generalised, "]", "")


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact identifiers and risky terms, returning (doc_id, text, spans) for every input row.

    A span is (start, end, kind, replacement), with end-exclusive code point offsets into the
    original text. Spans are sorted by start, then by the order of their kinds in the policy. When
    identifiers overlap, the first one's replacement covers them all. Risky terms have the kind
    'term' and never overlap another span.

    Null text stays null, and null or empty text has no spans. Rows with null or duplicate ids each
    get the result for their own text. Duplicates count as documents but not as distinct texts. A
    term exactly at the disclosure threshold is retained. Other columns are ignored.
    """
    set_default_batch_size(docs)
    with temporary_scratch(docs.sparkSession) as persist_result:
        scanned_docs = docs.select(
            document_key(), "text", _find_mentions(policy).alias("mentions")
        )
        pii_docs = materialize(scanned_docs.filter(size("mentions") > 0))
        risky_terms = materialize(find_risky_terms(docs, pii_docs, policy))
        term_spans = _term_spans(
            scanned_docs if policy.everywhere else pii_docs, risky_terms, policy
        )
        pii_spans = pii_docs.select("doc", inline("mentions")).select(
            "doc", "start", "end", "kind", format_string("[%s]", upper("kind"))
        )
        kinds = lit([*(identifier.kind for identifier in policy.identifiers), TERM])
        rank = array_position(kinds, col("kind")).alias("rank")
        sorted_spans = sort_array(
            collect_set(struct("start", rank, "end", "kind", "replacement"))
        )
        spans = transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
            "spans"
        )
        findings = persist_result(term_spans.union(pii_spans).groupBy("doc").agg(spans))
    return with_findings(docs, findings).select(
        "row.doc_id",
        arrow_udf(_replace_spans, "string")("row.text", "spans").alias("text"),
        coalesce("spans", array()).alias("spans"),
    )


def find_risky_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return (term, disclosure) for terms and generalisations above the disclosure threshold."""
    nearby_counts = materialize(
        pii_docs.mapInArrow(
            partial(_extract_nearby_terms, policy=policy),
            "text_hash long, entity string, term string",
        )
        .groupBy("entity", "term")
        .agg(count("*").alias("n_both"), count_distinct("text_hash").alias("n_texts"))
        .filter(col("n_texts") >= policy.min_texts)
    )
    entity_counts = nearby_counts.filter(col("term").isNull()).select(
        "entity", "n_both"
    )
    # Among equally frequent entities, only a term's highest co-occurrence count matters. This
    # reduces even the most common term to a few rows.
    max_cooccurrences = materialize(
        nearby_counts.filter(col("term").isNotNull())
        .join(entity_counts.toDF("entity", "n_entity"), "entity")
        .select("term", "n_entity", "n_both")
        .union(_count_cooccurrences(pii_docs, policy))
        .groupBy("term", "n_entity")
        .agg(F.max("n_both").alias("n_both"))
    )
    partial_counts = _bloom_prefilter(
        partial_document_counts(docs, (terms_of, policy.generalise)), max_cooccurrences
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("n_docs").alias("n_term"))

    information_content = log(docs.count() / col("n_entity"))
    pmi = information_content + log(col("n_both") / col("n_term"))
    return (
        max_cooccurrences.join(term_counts, "term")
        .groupBy("term")
        .agg(F.max(try_divide(pmi, information_content)).alias("disclosure"))
        .filter(col("disclosure") > policy.max_disclosure)
    )


def _count_cooccurrences(pii_docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return (term, n_entity, n_both) for term-entity pairs in multiple texts, at any distance.

    Entities that occur in exactly the same texts have identical counts, so they are deduplicated
    to one representative. Otherwise a list of addresses would explode into one row per address
    and word.
    """
    has_min_support = col("n_texts") >= max(policy.min_texts, 2)
    n_texts = count("*").alias("n_texts")
    n_docs = F.sum("copies")
    texts = pii_docs.select("doc.text_hash", "text", "mentions")
    entity_texts = (
        texts.select(
            "text_hash", explode(array_distinct("mentions.entity")).alias("entity")
        )
        .groupBy("entity", "text_hash")
        .agg(count("*").alias("copies"))
    )
    representatives = (
        entity_texts.groupBy("entity")
        .agg(
            n_docs.alias("n_entity"), n_texts, bit_xor("text_hash").alias("texts_hash")
        )
        .filter(has_min_support)
        .groupBy("n_entity", "texts_hash")
        .agg(F.min("entity").alias("entity"))
    )
    deduped_entity_texts = materialize(
        entity_texts.join(representatives.drop("texts_hash"), "entity")
    )
    return (
        texts.join(deduped_entity_texts, "text_hash", "left_semi")
        .dropDuplicates(["text_hash"])
        .mapInArrow(
            partial(_extract_vocabularies, policy=policy),
            "text_hash long, terms array<string>",
        )
        .join(deduped_entity_texts, "text_hash")
        .select(
            "entity",
            "n_entity",
            "copies",
            explode(array_distinct("terms")).alias("term"),
        )
        .groupBy("entity", "n_entity", "term")
        .agg(n_docs.alias("n_both"), n_texts)
        .filter(has_min_support)
        .select("term", "n_entity", "n_both")
    )


def _bloom_prefilter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    hashed_dfs = (
        df.withColumn("hash", xxhash64("term")) for df in (probe_df, build_df)
    )
    return bloom_filter_rows(*hashed_dfs, "hash").drop("hash")


def _term_spans(
    scanned_docs: DataFrame, risky_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    occurrences = scanned_docs.mapInArrow(
        partial(_extract_term_occurrences, policy=policy),
        f"doc {scanned_docs.schema['doc'].dataType.simpleString()}, "
        "start long, end long, term string, general string",
    )
    replacement = when(col("still").isNull(), col("general")).otherwise("[REMOVED]")
    return (
        _bloom_prefilter(occurrences, risky_terms)
        .join(risky_terms, "term", "left_semi")
        .join(risky_terms.toDF("general", "still"), "general", "left")
        .select(
            "doc",
            "start",
            "end",
            lit(TERM).alias("kind"),
            replacement.alias("replacement"),
        )
    )


def _find_mentions(policy: SanitisationPolicy) -> Column:
    @arrow_udf("array<struct<start: long, end: long, kind: string, entity: string>>")
    def extract_mentions(texts: pa.Array) -> pa.Array:
        mentions = [[] for _ in range(len(texts))]
        for identifier in policy.identifiers:
            kind = identifier.kind
            candidate_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, identifier.hint)
            )
            for row in candidate_rows.to_pylist():
                matches = identifier.find(texts[row].as_py())
                mentions[row] += [
                    (start, end, kind, f"{kind}:{value}")
                    for start, end, value in matches
                ]
        return pa.array(mentions, pa.list_(_MENTION))

    # Mark the UDF nondeterministic, or filtering on its result would make Spark run it twice.
    return extract_mentions.asNondeterministic()(col("text").cast("string"))


def _words_outside_mentions(
    text: str | None, mentions: list[dict]
) -> tuple[list[str], np.ndarray]:
    """Return the punctuation-trimmed words that overlap no mention, and their start offsets."""
    mention_mask = bytearray(len(text or ""))
    for mention in mentions:
        mention_mask[mention["start"] : mention["end"]] = b"\1" * (
            mention["end"] - mention["start"]
        )
    matches = [
        m
        for m in re.finditer(_TERM_PATTERN, text or "")
        if mention_mask.find(1, *m.span()) < 0
    ]
    return [match[0] for match in matches], np.array(
        [match.start() for match in matches], np.int64
    )


def _extract_vocabularies(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield two rows per text: its terms outside any mention, and their generalisations."""
    for batch in batches:
        for chunk in chunks(batch["text"], _CHUNK_BYTES):
            texts, mentions = (
                batch["text"][chunk].to_pylist(),
                batch["mentions"][chunk].to_pylist(),
            )
            vocabularies = [
                sorted(set(words))
                for words, _ in map(_words_outside_mentions, texts, mentions)
            ]
            words = pa.array(vocabularies, pa.list_(pa.string()))
            for normalise in (terms_of, policy.generalise):
                terms = pa.ListArray.from_arrays(words.offsets, normalise(words.values))
                yield pa.record_batch(
                    {"text_hash": batch["text_hash"][chunk], "terms": terms}
                )


def _extract_nearby_terms(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct (entity, term) pairs within the context window.

    Each entity also gets a row with a null term, used to count its document frequency.
    """
    for batch in batches:
        for chunk in chunks(batch["text"], _CHUNK_BYTES):
            rows = []
            for record in batch[chunk].to_pylist():
                words, starts = _words_outside_mentions(
                    record["text"], record["mentions"]
                )
                pairs = set()
                for mention in record["mentions"]:
                    index = np.searchsorted(starts, mention["start"])
                    radius = policy.window_terms
                    window = pa.array(
                        words[max(index - radius, 0) : index + radius], pa.string()
                    )
                    terms = [
                        None,
                        *terms_of(window).tolist(),
                        *policy.generalise(window).tolist(),
                    ]
                    pairs.update((mention["entity"], term) for term in terms)
                rows += [(record["doc"]["text_hash"], *pair) for pair in pairs]
            dtypes = (pa.int64(), pa.string(), pa.string())
            columns = [
                pa.array(values, dtype) for values, dtype in zip(zip(*rows), dtypes)
            ]
            yield pa.record_batch(columns, ["text_hash", "entity", "term"])


def _extract_term_occurrences(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield every term occurrence outside a mention, with its offsets and generalisation."""
    for batch in batches:
        for chunk in chunks(batch["text"], _CHUNK_BYTES):
            texts = batch["text"][chunk].to_pylist()
            mentions = batch["mentions"][chunk].to_pylist()
            words_by_text, starts = zip(*map(_words_outside_mentions, texts, mentions))
            words = pa.array(words_by_text, pa.list_(pa.string()))
            starts = np.concatenate(starts)
            yield pa.record_batch(
                {
                    "doc": batch["doc"][chunk].take(pc.list_parent_indices(words)),
                    "start": starts,
                    "end": starts + pc.utf8_length(words.values).to_numpy(),
                    "term": terms_of(words.values),
                    "general": policy.generalise(words.values),
                }
            )


def _replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    has_spans = spans.is_valid()
    redacted_texts = []
    for text, text_spans in zip(
        texts.filter(has_spans).to_pylist(), spans.drop_null().to_pylist()
    ):
        segments, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                segments += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        redacted_texts.append("".join(segments) + text[cursor:])
    return pc.replace_with_mask(texts, has_spans, pa.array(redacted_texts, texts.type))
