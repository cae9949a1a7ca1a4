"""Exactly-once ingestion of landing files of any age, tracked in the same commit as their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lootlake.session import create_literal_df, materialize
from lootlake.sources.landing import Landing, current_rows
from lootlake.storage import Snapshot, Table, Transaction


def _processed_files_table(consumer: str) -> Table:
    schema_ddl = "source_table string, path string, length bigint, modified bigint"
    return Table(
        f"{consumer}_files",
        schema_ddl,
        key=["source_table", "path", "length", "modified"],
    )


def _list_unprocessed_files(
    snapshot: Snapshot, consumer: str, landing: Landing, name: str
) -> list[dict]:
    """Collect metadata for unprocessed files only. A rewritten file counts as unprocessed."""
    files_df, processed_table = landing.files(name).withColumn(
        "source_table", lit(name)
    ), _processed_files_table(consumer)
    if processed_table in snapshot:
        files_df = files_df.join(
            snapshot.read(processed_table), list(processed_table.key), "left_anti"
        )
    return [file.asDict() for file in files_df.collect()]


def read_unprocessed_rows(
    snapshot: Snapshot, consumer: str, landing: Landing, name: str
) -> DataFrame:
    """Read a source table's rows from the files that the consumer has not yet processed."""
    files = _list_unprocessed_files(snapshot, consumer, landing, name)
    return landing.rows_in(name, [file["path"] for file in files])


def ingest_new_rows(
    transaction: Transaction, consumer: str, landing: Landing, name: str
) -> DataFrame | None:
    """Read new files and mark them as processed on commit. Return None if there are none."""
    files = _list_unprocessed_files(transaction, consumer, landing, name)
    processed_table = _processed_files_table(consumer)
    if not files:
        return None
    transaction.append(
        processed_table,
        create_literal_df(landing.spark, files, processed_table.schema).coalesce(1),
    )
    return landing.rows_in(name, [file["path"] for file in files])


def upsert_newer_rows(
    transaction: Transaction, target: Table, name: str, source_df: DataFrame
) -> DataFrame:
    """Upsert and return each key's latest source row, if it is missing or outdated in `target`.

    The target may store any subset of the columns that includes the key and `extracted_at`.
    """
    transaction.create(target)
    updates_df = current_rows(name, source_df)
    if not transaction.is_empty(target):
        existing_df = transaction.read_near(target, source_df).select(
            *target.key, "extracted_at"
        )
        updates_df = (
            updates_df.join(
                existing_df.withColumnRenamed("extracted_at", "known"),
                list(target.key),
                "left",
            )
            .filter(col("known").isNull() | (col("extracted_at") > col("known")))
            .drop("known")
        )
    updates_df = materialize(updates_df)
    transaction.upsert(target, updates_df)
    return updates_df
