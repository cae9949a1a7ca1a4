"""Data quality audits for the landing tables, since Parquet does not enforce key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit

from lootlake.functions.numbers import or_zero
from lootlake.operators.joins import union_all
from lootlake.sources.landing import Landing
from lootlake.sources.schemas import LARGE_TABLES, get_key_column

# Maps each fact table foreign key to the parent column it references.
FOREIGN_KEYS = {
    "player_actions.player_id": "players.id",
    "exam_attempts.player_id": "players.id",
    "resource_transactions.player_id": "players.id",
    "player_actions.session_id": "game_sessions.row_key",
    "exam_attempts.exam_record_id": "exam.id",
}


def _profile_table(df: DataFrame, key: str, *group_columns: str) -> DataFrame:
    key_stats = (
        df.groupBy(*group_columns, key)
        .agg(
            count("*").alias("landed_rows"),
            count_distinct("extracted_at").alias("versions"),
            F.max("extracted_at").alias("extracted_at"),
        )
        .groupBy(*group_columns)
    )
    return key_stats.agg(
        or_zero(F.sum("landed_rows")).alias("landed_rows"),
        or_zero(F.sum("versions")).alias("versions"),
        count("*").alias("distinct_keys"),
        F.min(key).cast("string").alias("min_key"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def profile_landing_tables(landing: Landing) -> DataFrame:
    """Return row, version and key counts, the minimum key and freshness for each source table."""
    large_stats = [
        _profile_table(landing.rows(name), get_key_column(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in LARGE_TABLES
    ]
    service_stats = _profile_table(
        landing.rows("service_rows"), "row_key", "source_table"
    )
    name = concat(lit("service_rows."), "source_table")
    return union_all(
        [
            *large_stats,
            service_stats.withColumn("table_name", name).drop("source_table"),
        ]
    )


def find_orphan_keys(
    facts: DataFrame, column: str, parents: DataFrame, parent_column: str
) -> DataFrame:
    """Return foreign key values with no matching parent, and the fact row count for each."""
    fact_keys = facts.groupBy(col(column).alias("missing_id")).agg(
        count("*").alias("fact_rows"), F.min("extracted_at").alias("first_extracted_at")
    )
    parent_keys = parents.select(col(parent_column).alias("missing_id")).distinct()
    orphans = fact_keys.join(parent_keys, "missing_id", "left_anti")
    return orphans.withColumn("missing_id", col("missing_id").cast("string"))


def audit_foreign_keys(landing: Landing) -> DataFrame:
    """Return the orphaned values of every foreign key in the current fact rows."""
    results = []
    for foreign_key, primary_key in FOREIGN_KEYS.items():
        (fact, column), (parent, parent_column) = foreign_key.split(
            "."
        ), primary_key.split(".")
        orphans = find_orphan_keys(
            landing.current(fact), column, landing.rows(parent), parent_column
        )
        results.append(orphans.select(lit(foreign_key).alias("reference"), "*"))
    return union_all(results)
