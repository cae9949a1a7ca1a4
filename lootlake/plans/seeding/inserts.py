"""Multi-table inserts that run atomically in a single transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lootlake.session import run_concurrently
from lootlake.storage import Table, Transaction

InsertBatch = tuple[Table, DataFrame]


def insert_all(
    transaction: Transaction, batches: Sequence[InsertBatch]
) -> dict[str, DataFrame]:
    """Insert rows with new keys into each table and return the inserted rows by table name."""
    inserted = run_concurrently(
        transaction.spark, lambda batch: transaction.insert_absent(*batch), batches
    )
    return {table.name: df for (table, _), df in zip(batches, inserted)}


def insert_with_children(
    transaction: Transaction, parents: InsertBatch, children: Sequence[InsertBatch]
) -> dict[str, DataFrame]:
    """Insert missing parent rows, then insert child rows only for those new parents."""
    table, candidates = parents
    inserted = transaction.insert_absent(table, candidates)
    batches = [
        (child, df.join(inserted, list(table.key), "left_semi"))
        for child, df in children
    ]
    return {table.name: inserted, **insert_all(transaction, batches)}


def insert_if_empty(
    transaction: Transaction, guard_table: Table, batches: Sequence[InsertBatch]
) -> dict[str, DataFrame] | None:
    """Run `insert_all` if `guard_table` is empty, else return None. `guard_table` must exist."""
    return (
        insert_all(transaction, batches) if transaction.is_empty(guard_table) else None
    )
