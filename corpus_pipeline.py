"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.

All stages handle nulls in any column, duplicate rows, extra columns and empty tables. Duplicate
rows are retained until near-duplicate removal; see the operator docstrings for details.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lootlake.llm.corpus import read_table
from lootlake.llm.decontamination import drop_contaminated
from lootlake.llm.jaccard import drop_near_duplicates
from lootlake.llm.language import filter_by_language, train_language_models
from lootlake.llm.line_dedup import clean_repeated_lines
from lootlake.llm.packing import assemble_sequences, pack_by_mixture
from lootlake.llm.queries import load_word_encoder
from lootlake.session import build_session, temporary_scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one or more of the languages learned from the labels.

    Drops text that is null or has no letters. Labels may be null; if all are, no other rows are
    dropped.
    """
    return filter_by_language(docs, train_language_models(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, drop blank documents and recompute `n_chars`."""
    return clean_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all documents into segments of 4,096-token sequences, including their ids."""
    return pack_by_mixture(docs, load_word_encoder())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to shared scratch space and deleted once the next stage finishes.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        with temporary_scratch(spark) as materialize:
            return materialize(stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the padded sequences")
    folders = parser.parse_args()
    assemble_sequences(run(build_session(), folders.corpus)).write.parquet(folders.out)
