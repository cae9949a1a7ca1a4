"""Helpers for reading corpus tables and joining operator findings back to documents."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from lootlake.operators.joins import salted_join

MAX_BROADCAST_BYTES = 32 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build the composite key `doc`, which distinguishes documents with null or duplicate ids.

    Rows with the same id and text share a key, so they always get the same findings.
    """
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("doc")


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether `rows` fits the broadcast limit, measured as JSON. Materialize it first."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join skewed rows to a materialized table, broadcasting if it is small and salting if not."""
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def with_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to materialized findings, which must have at most one row per `doc`.

    Document columns are nested in the `row` struct to avoid name collisions with the findings.
    Text is shuffled only if the findings are too large to broadcast.
    """
    keyed_docs = docs.select(struct("*").alias("row"), document_key())
    return keyed_docs.join(
        broadcast(findings) if is_broadcastable(findings) else findings, "doc", how
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents against the materialized `exclusions` table on the `doc` key."""
    return with_findings(docs, exclusions.select("doc"), "left_anti").select("row.*")
