"""Compute balances from the stored ledger and reconcile them with inventory snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    inline,
    inline_outer,
    lit,
    stack,
    struct,
    when,
)

from lootlake.functions.columns import all_not_null
from lootlake.functions.json_text import (
    QUANTITY,
    JsonField,
    entries_of,
    parse_json_object,
)
from lootlake.functions.numbers import or_zero
from lootlake.operators.history import with_preceding_aggregates
from lootlake.operators.joins import union_all
from lootlake.plans.economy.inventories import parse_resources

_OPERATION_BY_TOTAL = {"gathered": "gather", "spent": "spend", "refunded": "refund"}


def resource_movements(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and resource, with its `amount` and signed `change`."""
    gathered = parse_json_object(
        "result", name=JsonField("resourceType"), value=JsonField("gathered", QUANTITY)
    )
    costs = parse_json_object(
        "result", costs=JsonField("costs", entries_of(QUANTITY))
    ).costs
    operation = col("operation")
    amount = col("amount").cast("bigint")
    line_items = when(operation == "gather", array(gathered)).when(
        operation.isin("spend", "refund"), costs
    )
    return (
        transactions.select(
            "player_id",
            "operation",
            "created_at",
            inline(line_items).alias("resource_type_id", "amount"),
        )
        .filter(all_not_null("resource_type_id", "amount"))
        .withColumn("change", when(operation == "spend", -amount).otherwise(amount))
    )


def balances(transactions: DataFrame) -> DataFrame:
    """Aggregate gathers, spends, refunds and the resulting balance per player and resource."""

    def sum_amount(operation: str) -> Column:
        return or_zero(F.sum(when(col("operation") == operation, col("amount"))))

    return (
        resource_movements(transactions)
        .groupBy("player_id", "resource_type_id")
        .agg(
            *(
                sum_amount(operation).alias(name)
                for name, operation in _OPERATION_BY_TOTAL.items()
            ),
            F.sum("change").alias("balance"),
        )
    )


def find_balance_discrepancies(
    snapshots: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return balances that differ from the previous snapshot plus the movements since.

    Each player's snapshots and movements are sorted by descending time to find the next snapshot
    for every row. This avoids joining each movement to all of the player's snapshots.
    """
    time_range = snapshots.agg(
        struct(F.min("extracted_at").alias("start"), F.max("extracted_at").alias("end"))
    ).scalar()
    movements = (
        resource_movements(
            transactions.filter(
                col("created_at").between(time_range.start, time_range.end)
            )
        )
        .groupBy("player_id", "created_at", "resource_type_id")
        .agg(F.sum("change").alias("change"))
    )
    distinct_snapshots = snapshots.distinct().withColumnRenamed("row_key", "player_id")
    timeline = with_preceding_aggregates(
        union_all([distinct_snapshots, movements]),
        ["player_id"],
        [
            coalesce("extracted_at", "created_at").desc(),
            desc_nulls_last("extracted_at"),
        ],
        next_snapshot_at=(F.min, col("extracted_at")),
    )

    # A snapshot quantity counts toward `actual` for its own snapshot and, like a movement,
    # toward `expected` for the next one.
    amount = coalesce("change", "value")
    zero = lit(0).cast("bigint")
    contributions = stack(
        lit(2), "next_snapshot_at", amount, zero, "extracted_at", zero, amount
    )
    first_snapshots = snapshots.groupBy(col("row_key").alias("player_id")).agg(
        F.min("extracted_at").alias("snapshot_at")
    )
    return (
        timeline.select("*", inline_outer(parse_resources()))
        .select(
            "player_id",
            coalesce("resource_type_id", "name").alias("resource_type_id"),
            contributions.alias("snapshot_at", "expected", "actual"),
        )
        .filter(all_not_null("snapshot_at", "expected", "actual"))
        .groupBy("player_id", "snapshot_at", "resource_type_id")
        .agg(F.sum("expected").alias("expected"), F.sum("actual").alias("actual"))
        .withColumn("drift", col("actual") - col("expected"))
        .filter(col("drift") != 0)
        .join(first_snapshots, ["player_id", "snapshot_at"], "left_anti")
    )
