"""Predefined jobs over a corpus directory containing `documents` and `benchmark` Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from lootlake.llm.corpus import read_table, get_tokenizer_path
from lootlake.llm.decontamination import measure_contamination
from lootlake.llm.identifiers import IDENTIFIERS
from lootlake.llm.jaccard import near_duplicate_groups
from lootlake.llm.language import identify_languages, train_language_models
from lootlake.llm.line_dedup import remove_repeated_lines
from lootlake.llm.packing import pack_by_mixture
from lootlake.llm.quality import evaluate_quality_by_host
from lootlake.llm.sanitisation import TERM, sanitise
from lootlake.llm.shingles import Similarity
from lootlake.llm.token_counts import count_tokens
from lootlake.llm.tokenizing import TextEncoder

END_OF_DOCUMENT_ID = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _digest(texts: Column) -> Column:
    return sha2(array_join(texts, ","), 256)


def load_word_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the word-level BPE encoder (vocabulary size 49,408) used by `mixture_packing`."""
    path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return TextEncoder(path, END_OF_DOCUMENT_ID, by_word=True)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and all spans to sanitise, formatted as 'kind:start:end'."""

    def format_spans(*kinds: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"].isin(*kinds))
        return transform(
            matching_spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    kinds = [identifier.kind for identifier in IDENTIFIERS]
    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(format_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _digest(format_spans(*kinds)).alias("base_sha256"),
        array_join(format_spans(*kinds, TERM), ",").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document by optimal unigram segmentation and BPE (vocabulary size 32,000)."""
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts = count_tokens(_read_documents(spark, data_dir), model_path)
    return counts.select("doc_id", "source", "n_tokens", "n_bpe_tokens")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    contamination = measure_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on 4-word shingles."""
    similarity = Similarity(shingle_words=4, threshold=0.85)
    return near_duplicate_groups(_read_documents(spark, data_dir), similarity).drop(
        "n_rows"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_results = evaluate_quality_by_host(_read_documents(spark, data_dir))
    return quality_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_failure_rate"
    )


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the pieces of 4,096-token sequences packed to match the corpus's source mixture."""
    pieces = pack_by_mixture(
        _read_documents(spark, data_dir), load_word_encoder(tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the three-line windows seen earlier in the corpus."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of them out of training for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", coalesce(is_held_out, lit(False)).alias("held_out")
    )
    models = train_language_models(docs.filter(~col("held_out")))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
