"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lootlake.session import create_literal_df
from tests.support import assert_same_records, collect_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc row words lines spans score count size start end ids queue label features host path "
    "n_words n_tokens kept place index segment removed_lines component_id _salt odd.name"
).split()


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions, filling omitted trailing values with null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return create_literal_df(spark, records, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame that also includes every column in `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def generate_text(syllables: str, count: int, seed: int) -> str:
    """Generate `count` words of a synthetic language from space-separated syllables."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(count)
    )


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(record.values()) for record in collect_records(df.select(*columns))
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path) -> None:
    with duckdb.connect() as conn:
        for path in data_dir.glob("*.parquet"):
            file_glob = str(path if path.is_file() else path / "*.parquet")
            conn.read_parquet(file_glob).create_view(path.stem)
        expected = conn.sql(query).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_records(collect_records(df), expected.to_pylist())
