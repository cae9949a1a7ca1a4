"""Load a warehouse table: transform, validate, quarantine invalid rows and upsert."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from lootlake.functions.columns import all_not_null
from lootlake.functions.times import utc_now
from lootlake.operators.validation import violated_rules, schema_rules
from lootlake.operators.versions import latest_per_key, deduplicate_by_key
from lootlake.plans.warehouse.increments import Increment
from lootlake.session import cached, temporary_scratch
from lootlake.sources.intake import ingest_new_rows
from lootlake.sources.landing import Landing, current_rows
from lootlake.storage import MissingTableError, Store, Table, Transaction, hashed_table

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class TableLoad:
    """Load configuration for a warehouse table.

    `transform` takes one DataFrame per name in `inputs`: its current rows, or its full history if
    `reads_history` is set. It returns any number of rows per input row, with the table's columns
    except `loaded_at`, and may reject rows by setting a `reject_reason` column. Extra columns only
    appear in rejected records. Set `unique_keys` to skip deduplication.
    Without an `increment`, an incremental run does a full load if any input file is new.
    """

    table: Table
    source: str
    inputs: Sequence[str]
    transform: Callable[..., DataFrame]
    reads_history: bool = False
    unique_keys: bool = False
    increment: Increment | None = None

    def rows(self, landing: Landing) -> DataFrame:
        """Return all transformed rows, before validation."""
        input_dfs = [landing.rows(name) for name in self.inputs]
        if not self.reads_history:
            input_dfs = map(current_rows, self.inputs, input_dfs)
        return self.transform(*input_dfs)

    def new_rows(self, transaction: Transaction, landing: Landing) -> DataFrame | None:
        """Ingest new files and return the affected `rows`, or None if there are no new files."""
        table_name = self.table.name
        new_dfs = {
            name: ingest_new_rows(transaction, table_name, landing, name)
            for name in self.inputs
        }
        if all(df is None for df in new_dfs.values()):
            return None
        if self.increment is None:
            return self.rows(landing)
        new_dfs |= {
            name: landing.rows_in(name, []) for name in new_dfs if new_dfs[name] is None
        }
        return self.transform(*self.increment(transaction, table_name, new_dfs))


class LoadCounts(NamedTuple):
    loaded: int
    rejected: int


class RejectedRowsError(ValueError):
    """Raised when rows fail validation in an all-or-nothing load."""


def rejects_table(table: Table) -> Table:
    """Define the quarantine table that stores rejected rows as JSON with their reject reasons."""
    schema_ddl = "row_key string, reason string, record string, loaded_at timestamp"
    return hashed_table(f"{table.name}_rejects", schema_ddl, key=["row_key"], buckets=1)


def reject_key(table: Table) -> Column:
    """Serialize a row's key as JSON, adding the version to disambiguate keys containing nulls."""
    version = (
        when(~all_not_null(*table.key), col(table.version))
        if table.version
        else lit(None)
    )
    return to_json(struct(*table.key, version.alias("version")), {"timeZone": "UTC"})


def read_loaded(store: Store, table: Table) -> DataFrame:
    """Read a warehouse table, raising `MissingTableError` if it has never been loaded."""
    snapshot = store.snapshot()
    # Every committed load creates the rejects table.
    if rejects_table(table) not in snapshot:
        raise MissingTableError(
            f"{table.name} has never loaded in {store.path}; see etl_runs"
        )
    return snapshot.read(table)


def check(df: DataFrame, table: Table) -> DataFrame:
    """Return the table's columns plus `reject_reason` and `reject_record` for invalid rows."""
    expected_fields = [field for field in table.schema if field.name != "loaded_at"]
    reason = nullif(violated_rules(schema_rules(df.schema, expected_fields)), lit(""))
    if REJECT_REASON in df.columns:
        reason = coalesce(REJECT_REASON, reason)
    record_json = to_json(
        struct(*(name for name in df.columns if name != REJECT_REASON))
    )
    return df.withColumn(REJECT_REASON, reason).select(
        *(field.name for field in expected_fields),
        REJECT_REASON,
        when(col(REJECT_REASON).isNotNull(), record_json).alias("reject_record"),
    )


def select_valid_rows(validated_df: DataFrame, loaded_at: datetime) -> DataFrame:
    return validated_df.filter(col(REJECT_REASON).isNull()).withColumn(
        "loaded_at", lit(loaded_at)
    )


def rejected(validated_df: DataFrame, table: Table, loaded_at: datetime) -> DataFrame:
    return validated_df.filter(col(REJECT_REASON).isNotNull()).select(
        reject_key(table).alias("row_key"),
        col(REJECT_REASON).alias("reason"),
        col("reject_record").alias("record"),
        lit(loaded_at).alias("loaded_at"),
    )


def _get_latest_per_key(validated_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate to one valid row per key and one rejected row per `reject_key`."""
    keyed_df = validated_df.withColumn(
        "_apart", when(all_not_null(REJECT_REASON), reject_key(table))
    )
    keys = [*table.sort_key, "_apart"]
    deduped_df = (
        latest_per_key(keyed_df, keys, [table.version])
        if table.version
        else deduplicate_by_key(keyed_df, keys)
    )
    return deduped_df.drop("_apart")


def upsert_valid(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    all_or_nothing: bool = False,
    unique_keys: bool = True,
    withdraw_rejected: bool = False,
) -> LoadCounts:
    """Upsert valid rows and quarantine invalid rows in the rejects table.

    A reject is deleted once a valid row with its key is loaded. If a newer version of a stored row
    is rejected, the last valid version is retained unless `withdraw_rejected` is set. With
    `all_or_nothing`, any invalid row raises `RejectedRowsError` and nothing is written.
    """
    loaded_at = utc_now()
    quarantine_table = rejects_table(table)
    validated_df = check(df, table)
    with cached(
        validated_df if unique_keys else _get_latest_per_key(validated_df, table)
    ) as validated_df:
        total_count, rejected_count, sample_reason = validated_df.agg(
            count("*"), count(REJECT_REASON), F.min(REJECT_REASON)
        ).first()
        if rejected_count and all_or_nothing:
            raise RejectedRowsError(
                f"{rejected_count} of {total_count} rows are invalid, such as: {sample_reason}"
            )
        transaction.create(table, quarantine_table)
        if total_count > rejected_count:
            valid_df = select_valid_rows(validated_df, loaded_at)
            transaction.upsert(table, valid_df)
            transaction.delete(
                quarantine_table, valid_df.select(reject_key(table).alias("row_key"))
            )
        if rejected_count:
            transaction.upsert(
                quarantine_table, rejected(validated_df, table, loaded_at)
            )
        if rejected_count and withdraw_rejected:
            transaction.delete(
                table,
                validated_df.filter(all_not_null(REJECT_REASON)).select(*table.key),
            )
    return LoadCounts(total_count - rejected_count, rejected_count)


def load_table(
    store: Store,
    load: TableLoad,
    landing: Landing,
    all_or_nothing: bool = False,
    incremental: bool = False,
) -> LoadCounts:
    """Run a full or incremental load of a table through `upsert_valid` in a single transaction."""
    with temporary_scratch(store.spark), store.transaction() as transaction:
        df = load.new_rows(transaction, landing) if incremental else load.rows(landing)
        if df is None:
            transaction.create(load.table, rejects_table(load.table))
            return LoadCounts(0, 0)
        return upsert_valid(
            transaction, load.table, df, all_or_nothing, load.unique_keys
        )
