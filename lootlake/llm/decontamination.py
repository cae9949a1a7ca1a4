"""Detect benchmark contamination with a prefix-filtered set join, using only Spark SQL.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. Any
document span that contains enough of them must contain one of the first few, the window's prefix,
so only prefixes are joined to the corpus. Candidates are pruned by length and position filters,
and the rest are verified word by word against a span of the window's length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from lootlake.llm.bloom import bloom_filter_rows
from lootlake.llm.corpus import document_key, text_or_empty, exclude_documents
from lootlake.session import materialize, temporary_scratch

# A word is a run of ASCII alphanumeric or non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for matching benchmark text and flagging a document as contaminated.

    A window is `window_words` consecutive words of an item, or all words of a shorter item. It
    matches a span of equal length that has at least `min_containment` of its shingles at the same
    offsets; 1 requires an exact match. A document is contaminated if matches cover at least one
    word and at least `min_hit_percent` percent of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    min_containment: float = 1.0
    min_hit_percent: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the containment in (0, 1]: {self}"
            )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, spans, item_ids, contaminated) for each input row.

    `benchmark` has columns (item_id, text). Words are compared after ASCII lowercasing. `spans`
    holds the merged ranges of matched words as zero-based, end-exclusive (start, end) offsets, and
    `item_ids` the sorted ids of items with a matching window.

    Null or empty text has no words in either input. Items with a null id produce matches but are
    not listed, and duplicate items count once. Rows with null or duplicate ids are each scored on
    their own text. Other columns are ignored.
    """
    word_counts = docs.select(
        document_key(),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    return word_counts.join(
        _find_contamination(docs, benchmark, rule), "doc", "left"
    ).select(
        "doc.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags, leaving the rest unchanged."""
    return exclude_documents(
        docs, _find_contamination(docs, benchmark, rule).filter("contaminated")
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return materialized findings, one row per document with a benchmark match."""
    with temporary_scratch(docs.sparkSession) as materialize_result:
        item_windows = materialize(_item_windows(benchmark, rule))
        shingles = materialize(
            _window_shingles(item_windows.select("window").distinct(), rule)
        )
        widths = [row.width for row in shingles.select("width").distinct().collect()]
        corpus = _corpus_shingles(docs, widths or [rule.shingle_words], rule)
        prefixes = materialize(_prefix_shingles(shingles, corpus))
        occurrences = materialize(_find_occurrences(corpus, prefixes, rule))
        matched_items = (
            occurrences.join(item_windows, "window")
            .groupBy("doc")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        is_contaminated = 100 * col("n_hit") >= rule.min_hit_percent * col(
            "n_words"
        ).cast("long")
        findings = _merge_hit_spans(occurrences).join(matched_items, "doc")
        return materialize_result(
            findings.withColumn("contaminated", is_contaminated).drop("n_words")
        )


def _words() -> Column:
    text = text_or_empty()
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")


def _shingle_hash(words_col: str, start_col: str, rule: OverlapRule) -> Column:
    """Hash `width` words from `start_col`. Collisions are safe: hashes only select candidates."""
    offsets = range(rule.shingle_words)
    words = (
        when(col("width") > offset, get(words_col, col(start_col) + offset))
        for offset in offsets
    )
    return xxhash64(*words)


def _item_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    last_start = greatest(size("words") - rule.window_words + 1, lit(1))
    return (
        benchmark.select("item_id", _words())
        .filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select(
            "item_id", F.slice("words", col("start"), rule.window_words).alias("window")
        )
        .distinct()
    )


def _window_shingles(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode windows into shingles. A window shorter than a shingle is treated as one shingle."""
    n_shingles = size("window") - col("width") + 1
    min_matches = ceil(n_shingles * lit(Decimal(str(rule.min_containment))))
    return (
        windows.withColumn("width", least(size("window"), lit(rule.shingle_words)))
        .withColumn("may_miss", (n_shingles - min_matches).cast("int"))
        .withColumn("offset", explode(sequence(lit(0), n_shingles - 1)))
        .withColumn("shingle", _shingle_hash("window", "offset", rule))
    )


def _corpus_shingles(
    docs: DataFrame, widths: list[int], rule: OverlapRule
) -> DataFrame:
    """Return one row per word position and shingle width. These rows are never shuffled."""
    positions = docs.select(document_key(), _words()).select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    width = lit(widths[0]) if len(widths) == 1 else explode(lit(widths))
    return positions.withColumn("width", width).withColumn(
        "shingle", _shingle_hash("words", "place", rule)
    )


def _prefix_shingles(shingles: DataFrame, corpus: DataFrame) -> DataFrame:
    """Select each window's `may_miss` + 1 rarest shingles, then drop any absent from the corpus."""
    frequencies = (
        bloom_filter_rows(corpus, shingles, "shingle").groupBy("shingle").count()
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter((col("rank") <= col("may_miss") + 1) & col("count").isNotNull())
        .select("shingle", "width", "window", "offset", "may_miss")
    )


def _find_occurrences(
    corpus: DataFrame, prefixes: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return verified window matches as (doc, n_words, start, end, window)."""
    context_radius = rule.window_words - 1
    context_start = greatest(col("place") - context_radius, lit(0))
    # Attach the surrounding words to each candidate to avoid shuffling full text for verification.
    candidates = bloom_filter_rows(corpus, prefixes, "shingle").select(
        "doc",
        "shingle",
        "width",
        "place",
        size("words").alias("n_words"),
        context_start.alias("origin"),
        F.slice("words", context_start + 1, 2 * context_radius + 1).alias("context"),
    )
    start = col("place") - col("offset")
    window_size = size("window")
    in_bounds = (window_size <= col("n_words")) & start.between(
        0, col("n_words") - window_size
    )

    def is_mismatch(offset: Column) -> Column:
        doc_shingle = F.slice(
            "context", start - col("origin") + offset + 1, col("width")
        )
        return doc_shingle != F.slice("window", offset + 1, col("width"))

    n_mismatches = size(
        F.filter(sequence(lit(0), window_size - col("width")), is_mismatch)
    )
    return (
        candidates.join(prefixes, ["shingle", "width"])
        .filter(when(in_bounds, n_mismatches <= col("may_miss")))
        .select(
            "doc",
            "n_words",
            start.alias("start"),
            (start + window_size).alias("end"),
            "window",
        )
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping occurrences and return (doc, n_words, n_hit, spans)."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("follows_gap").over(doc_window))
        .groupBy("doc", "n_words", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc", "n_words")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
