"""Corpus-wide deduplication of repeated runs of lines. Spark SQL only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    pmod,
    rank,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lootlake.llm.corpus import document_key, with_findings
from lootlake.operators.joins import NUM_SALTS
from lootlake.session import materialize


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows and return (doc_id, text, removed_lines) for every row.

    A window is `window_lines` consecutive non-blank lines, trimmed and compared by a 128-bit hash.
    Its first occurrence, ordered by doc_id and line number, is kept. All lines covered by a later
    occurrence are removed, even within the same document, including blank lines inside the window.
    Line numbers are zero-based.

    Null texts, empty texts and texts shorter than a window are unchanged. Null ids sort first, and
    texts sharing an id are ordered by their hash. Rows with the same id and text are treated as one
    document and get the same result. Other columns are ignored.
    """
    return _strip_duplicate_lines(docs, window_lines).select(
        "row.doc_id", "row.text", "removed_lines"
    )


def clean_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Deduplicate like `remove_repeated_lines`, keeping all columns and dropping newly blank rows."""
    should_keep = (size("removed_lines") == 0) | col("row.text").rlike(r"\S")
    return (
        _strip_duplicate_lines(docs, window_lines).filter(should_keep).select("row.*")
    )


def _strip_duplicate_lines(docs: DataFrame, window_lines: int) -> DataFrame:
    duplicate_lines = (
        _find_duplicate_windows(_hash_line_windows(docs, window_lines))
        .select("doc", explode(sequence("first", "last")).alias("line"))
        .groupBy("doc")
        .agg(sort_array(collect_set("line")).alias("removed_lines"))
    )
    text = col("row.text")
    removed_lines = col("removed_lines")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_lines
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap the lines in a one-element array so the text is split once rather than once per line.
    deduped_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return with_findings(docs, materialize(duplicate_lines)).select(
        col("row")
        .withField("text", when(removed_lines.isNull(), text).otherwise(deduped_text))
        .alias("row"),
        coalesce(removed_lines, array()).alias("removed_lines"),
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return (doc, first, last, high, low) per window; `high` and `low` form its 128-bit hash."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(" \t\r")).alias("content")
        )

    def hash_window(line: Column, index: Column) -> Column:
        window = [get("lines", index + offset) for offset in range(window_lines)]
        contents = [entry["content"] for entry in window]
        return struct(
            line["number"].alias("first"),
            window[-1]["number"].alias("last"),
            xxhash64(*contents).alias("high"),
            xxhash64(lit(1), *contents).alias("low"),
        )

    lines = F.filter(
        transform(split("text", "\n"), build_line_struct), lambda x: x["content"] != ""
    )
    return (
        docs.select(document_key(), lines.alias("lines"))
        .select("doc", inline(transform("lines", hash_window)))
        .filter(col("last").isNotNull())
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window, salting to avoid skew on common windows.

    Occurrences are first ranked within salt buckets. Only the first from each bucket is then ranked
    across buckets.
    """

    def is_duplicate(*extra_keys: Column) -> Column:
        return (
            rank().over(
                Window.partitionBy("high", "low", *extra_keys).orderBy("doc", "first")
            )
            > 1
        )

    salted_windows = windows.withColumn(
        "heat", pmod(xxhash64("doc", "first"), lit(NUM_SALTS))
    )
    return (
        salted_windows.withColumn("lost_heat", is_duplicate(col("heat")))
        .withColumn("lost_final", is_duplicate(when(col("lost_heat"), col("heat"))))
        .filter(col("lost_heat") | col("lost_final"))
    )
