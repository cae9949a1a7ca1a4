"""Landing zone for raw extracts and telemetry, with each table at `<folder>/<name>.parquet`.

Extracts are append-only, so a key gets a new version whenever its row changes. Any row may also
be duplicated by redelivery.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, unix_millis
from pyspark.sql.types import StructType

from lootlake.files import Folder
from lootlake.operators.versions import latest_per_key
from lootlake.session import create_literal_df
from lootlake.sources.schemas import (
    CATALOG_KINDS,
    LANDING_TABLES,
    SERVICE_TABLES,
    SOURCE_TABLES,
    get_key_column,
)

# Exceptions raised when opening a source whose path, file system or database is unreachable.
SOURCE_READ_ERRORS = (PySparkException, Py4JJavaError, OSError)


def _get_landing_table_name(name: str) -> str:
    """Return the name of the landing table that stores a source table."""
    if name in SERVICE_TABLES:
        return "service_rows"
    return "game_catalog" if name in CATALOG_KINDS else name


def select_source_rows(name: str, landing_df: DataFrame) -> DataFrame:
    """Select a source table's rows and columns from its landing table."""
    if name in SERVICE_TABLES:
        source_df = landing_df.filter(col("source_table") == name)
        return source_df.select("row_key", f"{name}.*", "extracted_at")
    if name in CATALOG_KINDS:
        source_df = landing_df.filter(col("kind") == name)
        return source_df.select(*StructType.fromDDL(SOURCE_TABLES[name]).names)
    return landing_df


def _to_landing_rows(name: str, rows: DataFrame, extracted_at: datetime) -> DataFrame:
    """Convert source rows to the landing table schema. Inverse of `select_source_rows`."""
    key_col, *value_cols = StructType.fromDDL(SOURCE_TABLES[name]).names
    timestamp_cols = ["extracted_at"] if "extracted_at" in rows.columns else []
    exprs = {
        key_col: col(key_col),
        "extracted_at": coalesce(*timestamp_cols, lit(extracted_at)),
    }
    if name in SERVICE_TABLES:
        exprs |= {"source_table": lit(name), name: struct(*value_cols)}
    else:
        exprs |= {"kind": lit(name), **{column: col(column) for column in value_cols}}
    schema = StructType.fromDDL(LANDING_TABLES[_get_landing_table_name(name)])
    return rows.select(
        *(exprs.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in schema)
    )


def current_rows(name: str, rows: DataFrame) -> DataFrame:
    """Return the latest source row per key. Catalog rows are unversioned and returned as is."""
    return (
        rows
        if name in CATALOG_KINDS
        else latest_per_key(rows, [get_key_column(name)], ["extracted_at"])
    )


class Landing:
    """Reads the landing tables with their declared schemas and appends extracts to them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def rows(self, name: str) -> DataFrame:
        """Read all rows of a landing table, source table or catalog kind."""
        return self._read(name, self._folder_of(name))

    def files(self, name: str) -> DataFrame:
        """Return the (path, length, modified) of each file that `rows` reads."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        modified_millis = unix_millis("modificationTime").alias("modified")
        return reader.load(self._folder_of(name)).select(
            "path", "length", modified_millis
        )

    def rows_in(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a table's rows from the given subset of the paths listed by `files`."""
        if not paths:
            schema = StructType.fromDDL(LANDING_TABLES[_get_landing_table_name(name)])
            return select_source_rows(name, create_literal_df(self.spark, [], schema))
        return self._read(
            name, *(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths)
        )

    def current(self, name: str) -> DataFrame:
        """Return the most recently extracted row for each key of a source table."""
        return current_rows(name, self.rows(name))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a landing table as a streaming file source."""
        # A batch read fails fast on an invalid path, whereas a stream would wait indefinitely.
        reader = self.spark.readStream.schema(self.rows(table).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The stream path must be a glob pattern to match either a directory or a single file.
        return reader.parquet(
            f"{self.folder}/{{{table}.parquet}}", recursiveFileLookup=True
        )

    def land(
        self, extracts: Mapping[str, DataFrame], extracted_at: datetime
    ) -> dict[str, int]:
        """Atomically append extracts of source tables that share a landing table.

        Returns the row count of each extract.
        """
        first_table, row_counts = next(iter(extracts)), {}
        timestamp = f"{extracted_at.astimezone(timezone.utc):%Y%m%dT%H%M%S.%f}"
        batch_name = f"{first_table}-{timestamp}-{uuid.uuid4().hex}"
        staging_dir = Folder(self.spark, f"{self.folder}/drafts/{batch_name}")
        try:
            for name, rows in extracts.items():
                _to_landing_rows(name, rows, extracted_at).write.parquet(
                    f"{staging_dir.path}/{name}"
                )
                row_counts[name] = self._read(
                    name, f"{staging_dir.path}/{name}"
                ).count()
            staging_dir.publish_as(
                f"{self.path(_get_landing_table_name(first_table))}/{batch_name}"
            )
        finally:
            staging_dir.remove()
        return row_counts

    def _folder_of(self, name: str) -> str:
        path = self.path(_get_landing_table_name(name))
        # Catalog extracts are full snapshots, so read only the latest one for each kind.
        if name in CATALOG_KINDS and (
            latest_extract := Folder(self.spark, path).last(f"{name}-*")
        ):
            return f"{path}/{latest_extract}"
        return path

    def _read(self, name: str, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(LANDING_TABLES[_get_landing_table_name(name)])
        return select_source_rows(
            name, reader.parquet(*paths, recursiveFileLookup=True)
        )
