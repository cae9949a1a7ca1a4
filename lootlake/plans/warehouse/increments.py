"""Incremental load strategies that build transform inputs from newly landed rows.

Loading a strategy's output gives the same result as a full load. Strategies keep state about
earlier rows in tables written in the same transaction, so no landed file is read twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from lootlake.functions.times import utc_date
from lootlake.operators.joins import union_all
from lootlake.session import materialize
from lootlake.sources.intake import upsert_newer_rows
from lootlake.sources.schemas import SOURCE_TABLES, get_key_column
from lootlake.storage import Table, Transaction, hashed_table

# Takes the target table name and the new rows of each input. All inputs must be extracted tables.
Increment = Callable[[Transaction, str, Mapping[str, DataFrame]], Sequence[DataFrame]]


def _mirror_table(table: str, source: str, columns: str) -> Table:
    columns = f"{columns}, extracted_at timestamp"
    return hashed_table(
        f"{table}_{source}", columns, [get_key_column(source)], version="extracted_at"
    )


def every_new_row(
    transaction: Transaction, table: str, new: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return all new rows, for tables that process each source row version independently."""
    return list(new.values())


def newer_rows(
    transaction: Transaction, table: str, new: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return rows newer than the stored version, dropping late-arriving older versions.

    Use for tables where each row derives from a single current source row.
    """
    ((source, df),) = new.items()
    version_table = _mirror_table(
        table, source, columns=SOURCE_TABLES[source].partition(",")[0]
    )
    return [upsert_newer_rows(transaction, version_table, source, df)]


def changed_days(
    transaction: Transaction, table: str, new: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return all rows in the day partitions that received new data.

    Use for daily tables built from snapshots whose parts may land at different times.
    """
    dated = {
        source: df.withColumn("day", utc_date("extracted_at"))
        for source, df in new.items()
    }
    affected_days = materialize(
        union_all(df.select("day") for df in dated.values()).distinct()
    )
    inputs = []
    for source, df in dated.items():
        schema = f"{SOURCE_TABLES[source]}, extracted_at timestamp, day date"
        history_table = Table(
            f"{table}_{source}", schema, ["day", "extracted_at", "row_key"], "day"
        )
        transaction.append(history_table, df)
        inputs.append(transaction.read_near(history_table, affected_days).drop("day"))
    return inputs


def parent_child_increment(join_key: str) -> Increment:
    """Build a strategy for tables that aggregate child rows referencing a parent by `join_key`.

    A parent is affected if it changed, or if one of its children was added, updated or reassigned.
    """

    def get_affected_rows(
        transaction: Transaction, table: str, new: Mapping[str, DataFrame]
    ) -> list[DataFrame]:
        (parent_name, new_parents), (child_name, new_children) = new.items()
        parent_table, child_table = (
            _mirror_table(table, name, SOURCE_TABLES[name]) for name in new
        )
        child_index = hashed_table(
            f"{table}_members",
            f"{join_key} string, row_key string",
            [join_key, "row_key"],
            by=[join_key],
        )
        transaction.create(parent_table, child_table)
        is_initial_load = transaction.is_empty(parent_table) and transaction.is_empty(
            child_table
        )
        old_children = transaction.read_matching(
            child_table, new_children.select("row_key")
        )
        new_parents = upsert_newer_rows(
            transaction, parent_table, parent_name, new_parents
        )
        new_children = upsert_newer_rows(
            transaction, child_table, child_name, new_children
        )
        transaction.append(child_index, new_children)
        if is_initial_load:
            return [new_parents, new_children]

        changes = [
            new_parents.withColumnRenamed("row_key", join_key),
            new_children,
            old_children,
        ]
        parent_keys = materialize(
            union_all(df.select(join_key) for df in changes).dropna().distinct()
        )
        child_keys = materialize(
            transaction.read_matching(child_index, parent_keys).select("row_key")
        )
        return [
            transaction.read_matching(parent_table, parent_keys.toDF("row_key")),
            transaction.read_matching(child_table, child_keys),
        ]

    return get_affected_rows
