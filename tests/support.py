"""Test helpers for building small landing zones and comparing results."""

from __future__ import annotations

import math
import os
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lootlake.functions.times import utc
from lootlake.sources.landing import Landing
from lootlake.sources.schemas import LANDING_TABLES, SERVICE_TABLES
from lootlake.storage import Store

START = utc("2026-03-30T01:00:00")


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def player(key: str, **fields) -> dict:
    name_fields = {"username": key, "nickname": key, "group_name": "crew"}
    return {
        "id": key,
        **name_fields,
        "xp": 0,
        "created_on_utc": START,
        "extracted_at": START,
    } | fields


class LandingBuilder(Landing):
    """A test landing zone that starts with empty tables. Each `add` call appends a Parquet file."""

    def __init__(self, spark: SparkSession, data_dir: Path):
        super().__init__(spark, str(data_dir))
        self._files, self._created = 0, time.time() - 3600
        for table in LANDING_TABLES:
            Path(self.path(table)).mkdir(parents=True)

    def add(self, table: str, *records: dict) -> Path:
        """Write records to a new Parquet file; omitted fields are null."""
        if table in SERVICE_TABLES:
            nested_records = (
                {**record, "source_table": table, table: record} for record in records
            )
            return self.add("service_rows", *nested_records)
        schema = to_arrow_schema(StructType.fromDDL(LANDING_TABLES[table]))
        self._files += 1
        staging_path = Path(self.folder, "draft")
        pq.write_table(pa.Table.from_pylist(list(records), schema), staging_path)
        # Streaming file sources process files in modification time order.
        os.utime(staging_path, (self._created + self._files,) * 2)
        return staging_path.rename(f"{self.path(table)}/part-{self._files:04d}.parquet")

    def add_empty_files(self) -> None:
        for table in LANDING_TABLES:
            self.add(table)


def remove_last_batch_commit(store: Store) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the batch is committed."""
    commits = Path(store.path.removeprefix("file:")).glob("_streams/*/commits/[0-9]*")
    latest_commit = max(commits, key=lambda path: int(path.name))
    for path in latest_commit.parent.glob(f"*{latest_commit.name}*"):
        path.unlink()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (
        tuple(record.values())
        for record in collect_records(df.select(*(columns or "*")))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table, schema_ddl in LANDING_TABLES.items():
            path = Path(data_dir) / f"{table}.parquet"
            files = (
                [str(path)]
                if path.is_file()
                else list(map(str, path.rglob("*.parquet")))
            )
            if files:
                conn.read_parquet(files).create_view(table)
            else:
                conn.register(
                    table, to_arrow_schema(StructType.fromDDL(schema_ddl)).empty_table()
                )
        return conn.sql(query).to_arrow_table()


def _record_sort_key(record: dict) -> tuple:
    """Build a sort key of exact values followed by doubles, which may differ by rounding error."""
    exact_values, doubles = [], []
    for value in record.values():
        if isinstance(value, float) and math.isfinite(value):
            exact_values.append("double")
            doubles.append(value)
        else:
            is_timestamp = isinstance(value, datetime)
            exact_values.append(
                repr(value.astimezone(timezone.utc) if is_timestamp else value)
            )
    return exact_values, doubles


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    for actual_key, expected_key in zip(
        sorted(map(_record_sort_key, actual)), sorted(map(_record_sort_key, expected))
    ):
        assert actual_key[0] == expected_key[0], f"{actual_key} is not {expected_key}"
        for left, right in zip(actual_key[1], expected_key[1]):
            assert math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-9
            ), f"{actual_key} is not {expected_key}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    expected = run_sql(query, data_dir)
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert df.schema.simpleString() == expected_schema, (
        df.schema.simpleString(),
        expected_schema,
    )
    assert_same_records(collect_records(df), expected.to_pylist())
    return expected.num_rows
