"""Document-level and host-level quality filtering. Spark SQL only.

Each host's failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts.
This avoids rejecting a host over just two bad pages, while a large spam host is filtered out
entirely, including pages that pass on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from lootlake.llm.corpus import broadcast_or_salted_join, text_or_empty
from lootlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Bounds on the prior's effective sample size, in documents.
PRIOR_WEIGHT_RANGE = (1.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Documents that are too short or too repetitive are rejected and count towards their host's
    failure rate. Those with too many symbols or duplicate lines only count towards that rate.
    """

    min_words: int = 20
    repeat_window_words: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def extract_host(url: str | Column) -> Column:
    """Return a URL's lower-cased host without a leading 'www.' or 'm.', or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def evaluate_quality_by_host(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `measure_documents` columns plus `host_failure_rate` and `kept` for every row.

    A document is kept unless `base_failed` is true or its host's smoothed failure rate is strictly
    above the threshold. Documents with a null host have no rate and are evaluated on their own.
    A null text has zero words. Rows with null or duplicate ids are all counted and returned. Other
    columns are ignored.
    """
    doc_metrics = materialize(measure_documents(docs, host, rules))
    host_rates = materialize(
        host_failure_rates(doc_metrics).select("host", "host_failure_rate")
    )
    host_passes = coalesce(
        col("host_failure_rate") <= rules.max_host_failure_rate, lit(True)
    )
    return broadcast_or_salted_join(doc_metrics, host_rates, ["host"], "left").select(
        *doc_metrics.columns,
        "host_failure_rate",
        (~col("base_failed") & host_passes).alias("kept"),
    )


def measure_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute per-document quality metrics and failure flags without a shuffle.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words in windows that occur more than once in the text.
    """
    text = text_or_empty()
    parsed_docs = docs.select(
        "doc_id",
        (col(host) if isinstance(host, str) else host).alias("host"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(
            col("words"), rules.repeat_window_words
        ),
    }

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    is_short = col("n_words") < rules.min_words
    is_repetitive = exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    has_excess_symbols = exceeds_percent(
        "n_symbols", rules.max_symbols_per_100_words, "n_words"
    )
    has_excess_dup_lines = exceeds_percent(
        "n_dup_lines", rules.max_duplicate_line_percent, "n_lines"
    )
    return (
        parsed_docs.select(
            "doc_id",
            "host",
            *(expr.cast("long").alias(name) for name, expr in metrics.items()),
        )
        .withColumn("base_failed", is_short | is_repetitive)
        .withColumn(
            "any_failed", col("base_failed") | has_excess_symbols | has_excess_dup_lines
        )
    )


def host_failure_rates(doc_metrics: DataFrame) -> DataFrame:
    """Return (host, n_docs, n_failed, host_failure_rate), where the rate is the posterior mean."""
    host_counts = (
        doc_metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("n_docs"), count_if("any_failed").alias("n_failed"))
    )
    prior_mean, prior_weight = _fit_prior(host_counts)
    rate = (col("n_failed") + prior_mean * prior_weight) / (
        col("n_docs") + prior_weight
    )
    return host_counts.withColumn("host_failure_rate", rate)


def _fit_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and weight by the method of moments (Kleinman, 1973).

    The weight is measured in documents and decreases as host failure rates become more overdispersed.
    """
    n = col("n_docs").cast("double")
    k = col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_docs, weighted_sum_sq_rates = host_counts.agg(
        count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)
    ).first()
    min_weight, max_weight = PRIOR_WEIGHT_RANGE
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == n_docs or not 0 < mean < 1:
        return mean, max_weight
    overdispersion = (weighted_sum_sq_rates - n_failed * mean) / (mean * (1 - mean)) - (
        n_hosts - 1
    )
    correlation = overdispersion / (n_docs - sum_sq_docs / n_docs - (n_hosts - 1))
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated windows, using a sort that scales to very long texts.

    Most texts skip the sort because their window hashes are all distinct. Each step is applied to
    a one-element array so that Spark evaluates its input only once.
    """
    starts = sequence(lit(0), size(words) - width)

    def get_window_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(width)]

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window_words(start)).alias("text"), start.alias("start")
        )

    def find_repeated_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(windows, index + offset)["text"] for offset in (-1, 1)
            )
            return (window["text"] == prev_text) | (window["text"] == next_text)

        return sort_array(F.filter(windows, has_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        def count_until_next_window(start: Column, index: Column) -> Column:
            return least(get(repeated_starts, index + 1) - start, lit(width))

        return aggregate(
            transform(repeated_starts, count_until_next_window),
            lit(0),
            lambda total, n: total + n,
        )

    hashes = transform(starts, lambda start: xxhash64(*get_window_words(start)))
    sorted_windows = array(sort_array(transform(starts, build_window)))
    return (
        when(size(words) <= width, 0)
        .when(size(array_distinct(hashes)) > size(words) - width, 0)
        .otherwise(
            transform(
                transform(sorted_windows, find_repeated_starts), count_covered_words
            )[0]
        )
    )
