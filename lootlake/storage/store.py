"""Upserts and idempotent inserts on plain Parquet, which has no `MERGE INTO`.

Changes are computed with joins and written to new folders; files are never modified or deleted.
A small versioned manifest then lists each table's active folders. Readers see the previous snapshot
until that manifest is published, so a job interrupted before then leaves all its tables unchanged.

    <root>/_manifests/000/000/007.json
    <root>/fact_trade/date_key=20260302/write_id=<id>/part-....parquet
    <root>/dim_player/key_bucket=5/write_id=<id>/part-....parquet
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, collect_set, expr, lit
from pyspark.sql.types import StructType

from lootlake.files import Folder
from lootlake.operators.versions import latest_per_key, deduplicate_by_key
from lootlake.session import create_literal_df, new_scratch_path
from lootlake.storage.table import LOCATOR_VALUES, Table

FOLDERS_PER_MERGE = 16
# Above this many locator values, a lookup filter prunes too few rows to be worthwhile.
MAX_LOOKUP_LOCATORS = 4096

_WRITE_ID = "write_id"
_BUCKET = "key_bucket"
_LOCATOR = "key_locator"
# Manifests are nested 1,000 per folder, so finding the latest takes three small listings.
_MANIFEST_GLOB_PARTS = ("_manifests", "???", "???", "???.json")
_LOCATOR_BLOOM_FILTER_OPTIONS = {
    f"parquet.bloom.filter.enabled#{_LOCATOR}": "true",
    f"parquet.bloom.filter.expected.ndv#{_LOCATOR}": str(LOCATOR_VALUES // 4),
}
_LAYOUT_FIELDS = ("partition", "locator", "buckets")
_commit_lock = threading.Lock()

Manifest = dict[str, dict]


class MissingTableError(LookupError):
    """A table was read before it was created."""


class ConcurrentWriteError(RuntimeError):
    """Another writer changed a table between the start and the end of a transaction."""


def _get_partition_columns(table: Table) -> dict[str, Column]:
    """Return the partition and bucket columns of a table, excluding the write ID."""
    partition_cols = {table.partition: col(table.partition)} if table.partition else {}
    if table.buckets > 1:
        partition_cols[_BUCKET] = expr(table.locator) % table.buckets
    return partition_cols


def _folder_pattern(table: Table, write_id: str) -> str:
    partition_globs = (f"{name}=*" for name in _get_partition_columns(table))
    return "/".join([table.name, *partition_globs, f"{_WRITE_ID}={write_id}"])


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(map(unquote, segment.split("=")) for segment in folder.split("/")[1:])


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:011,d}.json".replace(",", "/")


def _parse_generation(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition("-")[0])


class Snapshot:
    """A consistent view of all tables in a store as of one manifest."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: Manifest):
        self.spark = spark
        self._root = root
        self._manifest = dict(manifest)

    def __contains__(self, table: Table) -> bool:
        return table.name in self._manifest

    def tables(self) -> list[Table]:
        return [Table(**entry["table"]) for entry in self._manifest.values()]

    def read(self, table: Table) -> DataFrame:
        return self._read(table, self.folders(table))

    def read_near(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows that may match `keys_df`, pruning by partition and locator value.

        Partitions are pruned only if the partition column is part of the table key and present
        in `keys_df`. `keys_df` must contain the columns used by the locator.
        """
        candidates_df, _ = self._scan_near(table, keys_df)
        return candidates_df.drop(_WRITE_ID, _BUCKET, _LOCATOR)

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match `keys_df`, using all of its columns as the join key."""
        return self.read_near(table, keys_df).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def is_empty(self, table: Table) -> bool:
        return not self.folders(table)

    def stale_paths(self) -> list[str]:
        """Return the paths of old manifests and of superseded or uncommitted folders."""
        stale = sorted(self._root.glob("/".join(_MANIFEST_GLOB_PARTS)))[:-1]
        for table in self.tables():
            all_folders = self._root.glob(_folder_pattern(table, "*"))
            stale += sorted(set(all_folders).difference(self.folders(table)))
        return [f"{self._root.path}/{name}" for name in stale]

    def partitions(self, table: Table) -> set[str]:
        """Return a table's distinct partition values as strings."""
        return {
            _parse_partition_values(folder)[table.partition]
            for folder in self.folders(table)
        }

    def folders(self, table: Table) -> list[str]:
        """Return a table's active folders, one per write and partition."""
        if table not in self:
            raise MissingTableError(
                f"table {table.name} does not exist in {self._root.path}"
            )
        return self._manifest[table.name]["folders"]

    def _scan_near(self, table: Table, keys_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the rows that may match `keys_df`, and whether their folders are read in full.

        Collecting is safe: locator values are bounded, and partitions already fit in a manifest.
        """
        folders, pruning_cols = self.folders(table), {}
        if table.partition in table.key and table.partition in keys_df.columns:
            pruning_cols[table.partition] = col(table.partition).cast("string")
        if table.locator:
            pruning_cols[_LOCATOR] = expr(table.locator)
        if not (folders and pruning_cols):
            return self._scan(table, folders), True
        key_fields = (
            field
            for field in table.schema
            if field.name in {*table.key} & {*keys_df.columns}
        )
        typed_keys_df = keys_df.select(
            *(col(field.name).try_cast(field.dataType) for field in key_fields)
        )
        distinct_values = typed_keys_df.agg(
            *map(collect_set, pruning_cols.values())
        ).first()
        if not all(distinct_values):
            return self._scan(table, []), True
        filter_values = dict(zip(pruning_cols, map(set, distinct_values)))
        df = self._scan(table, folders)
        locators = filter_values.get(_LOCATOR)
        if table.partition in filter_values:
            df = df.filter(
                pruning_cols[table.partition].isin(filter_values[table.partition])
            )
        if table.buckets > 1:
            df = df.filter(
                col(_BUCKET).isin({value % table.buckets for value in locators})
            )
        if locators and len(locators) <= MAX_LOOKUP_LOCATORS:
            return (
                df.filter(f"{_LOCATOR} IN ({', '.join(map(str, sorted(locators)))})"),
                False,
            )
        return df, True

    def _read(self, table: Table, folders: Collection[str]) -> DataFrame:
        return self._scan(table, folders).drop(_WRITE_ID, _BUCKET, _LOCATOR)

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        schema = StructType(list(table.schema)).add(_WRITE_ID, "string")
        schema = schema.add(_BUCKET, "integer").add(_LOCATOR, "integer")
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self._root.path}/{table.name}")
            .parquet(*(f"{self._root.path}/{folder}" for folder in folders))
            .select(*schema.names)
        )


class Transaction(Snapshot):
    """A multi-table transaction that reads its own writes and creates tables on first write.

    Input DataFrames may be evaluated more than once, so cache any that are expensive to compute.
    """

    def create(self, *tables: Table) -> None:
        """Create any missing tables. Raise `ValueError` if an existing table's layout differs."""
        for table in tables:
            definition = asdict(table)
            entry = self._manifest.setdefault(
                table.name, {"table": definition, "folders": []}
            )
            if any(
                entry["table"][field] != definition[field] for field in _LAYOUT_FIELDS
            ):
                raise ValueError(f"table {table.name} is stored in another layout")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        self._write(table, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.create(table)
        self._write(table, df, superseding=self.folders(table))

    def replace_partitions(
        self, table: Table, values: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions. Any with no rows in `df` are dropped without a scan."""
        folders = (
            f
            for f in self.folders(table)
            if _parse_partition_values(f)[table.partition] in values
        )
        self._write(table, df, superseding=list(folders))

    def absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose keys are not in the table, deduplicated by key."""
        self.create(table)
        deduplicated_df = deduplicate_by_key(df, table.key)
        if self.is_empty(table):
            return deduplicated_df
        return deduplicated_df.join(
            self.read_near(table, df), list(table.key), "left_anti"
        )

    def insert_absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert one row per new key and return the inserted rows as stored."""
        new_folders = self._write(table, self.absent(table, table.conform(df)))
        return self._read(table, new_folders)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert new keys and update existing ones, without deleting. Expects one row per key.

        Only folders with a matching key are rewritten. A row may move to another partition.
        Folders that are fully overwritten, as in a full reload, are excluded from the merge.
        """
        self.create(table)
        df = table.conform(df)
        affected_folders = self._folders_overwritten(table, df)
        if folders_to_merge := [
            folder
            for folder, fully_overwritten in affected_folders.items()
            if not fully_overwritten
        ]:
            existing_df = self._read(table, folders_to_merge).withColumn(
                "_is_new", lit(False)
            )
            incoming_df = df.withColumn("_is_new", lit(True))
            order_by = [table.version, "_is_new"] if table.version else ["_is_new"]
            df = latest_per_key(existing_df.union(incoming_df), table.key, order_by)
        self._write(table, df, superseding=affected_folders)

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows whose keys appear in `keys_df`."""
        if affected_folders := self._folders_holding(table, keys_df):
            remaining_df = self._scan(table, affected_folders).join(
                keys_df, list(table.key), "left_anti"
            )
            self._write(table, remaining_df, superseding=affected_folders)

    def finish(self, base: Manifest) -> Manifest:
        """Compact the tables changed since `base` and return their manifest entries."""
        changed_tables = [
            t for t in self.tables() if self._manifest[t.name] != base.get(t.name)
        ]
        for table in changed_tables:
            self._merge_small_writes(table)
        return {table.name: self._manifest[table.name] for table in changed_tables}

    def _merge_small_writes(self, table: Table) -> None:
        """Compact each generation of a partition into the next at `FOLDERS_PER_MERGE` folders.

        Tiered compaction keeps write amplification logarithmic in the number of appends.
        """
        for generation in range(
            max(map(_parse_generation, self.folders(table)), default=0) + 1
        ):
            folders = [
                folder
                for folder in self.folders(table)
                if _parse_generation(folder) == generation
            ]
            folder_counts = Counter(map(dirname, folders))
            if folders_to_compact := [
                f for f in folders if folder_counts[dirname(f)] >= FOLDERS_PER_MERGE
            ]:
                self._write(
                    table,
                    self._scan(table, folders_to_compact),
                    folders_to_compact,
                    generation + 1,
                )

    def _folders_holding(self, table: Table, keys_df: DataFrame) -> list[str]:
        if self.is_empty(table):
            return []
        candidates_df, _ = self._scan_near(table, keys_df)
        matched_df = candidates_df.join(keys_df, list(table.key), "left_semi")
        partition_cols = (
            col(name).cast("string")
            for name in (*_get_partition_columns(table), _WRITE_ID)
        )
        matched_partitions = set(
            map(tuple, matched_df.select(*partition_cols).distinct().collect())
        )
        return [
            f
            for f in self.folders(table)
            if tuple(_parse_partition_values(f).values()) in matched_partitions
        ]

    def _folders_overwritten(self, table: Table, df: DataFrame) -> dict[str, bool]:
        """Map each folder with a key in `df` to whether it is known to be fully overwritten."""
        if self.is_empty(table):
            return {}
        candidates_df, has_all_rows = self._scan_near(table, df)
        version = col(table.version) if table.version else lit(0)
        incoming_df = df.select(
            *table.key, lit(True).alias("_found"), version.alias("_version")
        )
        is_superseded = (col("_version") >= version).eqNullSafe(True)
        partition_cols = [*_get_partition_columns(table), _WRITE_ID]
        folders_df = (
            candidates_df.join(incoming_df, table.sort_key, "left")
            .groupBy(*partition_cols)
            .agg(
                bool_or("_found").alias("_found"),
                bool_and(is_superseded).alias("_whole"),
            )
            .filter("_found")
            .select("_whole", *(col(name).cast("string") for name in partition_cols))
        )
        fully_overwritten = {
            tuple(partition): has_all_rows and all_superseded
            for all_superseded, *partition in folders_df.collect()
        }
        partition_by_folder = {
            f: tuple(_parse_partition_values(f).values()) for f in self.folders(table)
        }
        return {
            folder: fully_overwritten[partition]
            for folder, partition in partition_by_folder.items()
            if partition in fully_overwritten
        }

    def _write(
        self,
        table: Table,
        df: DataFrame,
        superseding: Collection[str] = (),
        generation: int = 0,
    ) -> list[str]:
        self.create(table)
        write_id = f"{generation}-{uuid.uuid4().hex}"
        partition_cols = _get_partition_columns(table)
        sort_cols = {_LOCATOR: expr(table.locator)} if table.locator else {}
        df = table.conform(df).withColumns(
            {**partition_cols, **sort_cols, _WRITE_ID: lit(write_id)}
        )
        if partition_cols and table.cluster:
            # Range partitioning writes one file per small partition and splits large ones across tasks.
            df = df.repartitionByRange(*partition_cols, *sort_cols, *table.key)
        if sort_cols:
            df = df.sortWithinPartitions(*partition_cols, _WRITE_ID, *sort_cols)
        writer = df.write.mode("append").options(**_LOCATOR_BLOOM_FILTER_OPTIONS)
        writer.partitionBy(*partition_cols, _WRITE_ID).parquet(
            f"{self._root.path}/{table.name}"
        )
        new_folders = self._root.glob(_folder_pattern(table, write_id))
        active_folders = (
            set(self.folders(table)).difference(superseding).union(new_folders)
        )
        self._manifest[table.name] = {
            "table": asdict(table),
            "folders": sorted(active_folders),
        }
        return new_folders


class Store:
    """A directory of tables that supports concurrent readers and one writer per table at a time."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open the store at `path`, or create one in the cluster's scratch space if omitted."""
        self.spark = spark
        self._root = Folder(spark, path or new_scratch_path(spark, "store"))
        self.path = self._root.path

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self._root, self._newest_manifest()[1])

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def register_views(self) -> None:
        """Register each table in the current snapshot as a temporary view of the same name."""
        snapshot = self.snapshot()
        for table in snapshot.tables():
            snapshot.read(table).createOrReplaceTempView(table.name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or aborts if the block raises."""
        _, base = self._newest_manifest()
        transaction = Transaction(self.spark, self._root, base)
        yield transaction
        if changes := transaction.finish(base):
            self.commit(base, changes)

    def commit(self, base: Manifest, changes: Manifest) -> None:
        """Publish the next manifest, preserving concurrent commits to other tables."""
        with _commit_lock:
            version, latest_manifest = self._newest_manifest()
            while True:
                if conflicts := [
                    name
                    for name in changes
                    if latest_manifest.get(name) != base.get(name)
                ]:
                    raise ConcurrentWriteError(
                        f"another writer changed {', '.join(conflicts)}"
                    )
                next_version = version + 1
                manifest_json = json.dumps(
                    {"number": next_version, "tables": latest_manifest | changes},
                    indent=1,
                )
                if self._root.publish_text(_manifest_name(next_version), manifest_json):
                    return
                version, latest_manifest = self._newest_manifest()
                if version < next_version:
                    raise OSError(f"cannot publish a manifest in {self.path}")

    def _newest_manifest(self) -> tuple[int, Manifest]:
        name = self._root.last_nested(*_MANIFEST_GLOB_PARTS)
        if name is None:
            if self._root.last("_manifests/*.json"):
                raise OSError(
                    f"{self.path} has the layout of version 0.1; load a new store"
                )
            return 0, {}
        content = json.loads(self._root.read_text(name))
        return content["number"], content["tables"]
