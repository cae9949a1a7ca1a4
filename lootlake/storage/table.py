"""Schema, key and storage layout definitions for tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

LOCATOR_VALUES = 2**16


def hash_of(*columns: str) -> str:
    """Return a locator expression that hashes the given columns to distribute rows evenly."""
    return f"int(pmod(xxhash64({', '.join(columns)}), {LOCATOR_VALUES}))"


def minute_of(column: str) -> str:
    """Return a UTC minute-of-day locator expression, for rows that arrive roughly in time order."""
    return f"int(pmod(unix_seconds({column}), 86400) div 60)"


@dataclass(frozen=True)
class Table:
    """A table definition with a name, a DDL schema and primary key columns.

    `partition` is a non-null, low-cardinality column, such as a date, that partitions the files.
    `version` is a non-null column that prevents an upsert from replacing a row with an older one.
    `cluster` shuffles rows by partition before writing to avoid small files. The shuffle is not
    worth its cost for a table whose writes only ever touch a few partitions.

    `locator` is a SQL expression over key columns (see `hash_of` and `minute_of`). Files are sorted
    by its value, so point lookups skip nearly all row groups. It also assigns each row to one of
    `buckets` folders, so updating a few keys rewrites only the affected buckets.
    """

    name: str
    columns: str
    key: Sequence[str]
    partition: str | None = None
    version: str | None = None
    cluster: bool = True
    locator: str | None = None
    buckets: int = 1

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def sort_key(self) -> list[str]:
        """Key columns with the partition last, as a low-cardinality leading column slows sorting."""
        return sorted(self.key, key=lambda name: name == self.partition)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of `df` to match the table schema."""
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )


def hashed_table(
    name: str,
    columns: str,
    key: Sequence[str],
    version: str | None = None,
    by: Sequence[str] = (),
    buckets: int = 16,
) -> Table:
    """Define a growing table with no time partition, hash-bucketed on `by` (default: `key`)."""
    return Table(
        name,
        columns,
        key,
        version=version,
        locator=hash_of(*by or key),
        buckets=buckets,
    )
