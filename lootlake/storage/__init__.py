"""Keyed Parquet tables with atomic commits."""

from lootlake.storage.store import (
    ConcurrentWriteError,
    MissingTableError,
    Snapshot,
    Store,
    Transaction,
)
from lootlake.storage.table import Table, hash_of, hashed_table, minute_of

__all__ = [
    "ConcurrentWriteError",
    "MissingTableError",
    "Snapshot",
    "Store",
    "Table",
    "Transaction",
    "hash_of",
    "hashed_table",
    "minute_of",
]
