"""Extract resource quantities from inventory rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from lootlake.functions.json_text import QUANTITY, entries


def parse_resources() -> Column:
    """Parse `resources` into (name, value) entries; non-numeric values become null."""
    return entries("resources", QUANTITY)


def inventory_balances(inventories: DataFrame) -> DataFrame:
    """Explode inventories into one (player_id, resource_type_id, balance) row per numeric entry."""
    resource_columns = inline(parse_resources()).alias("resource_type_id", "balance")
    return (
        inventories.select(col("row_key").alias("player_id"), resource_columns)
        .filter(col("balance").isNotNull())
        .withColumn("balance", col("balance").cast("bigint"))
    )
