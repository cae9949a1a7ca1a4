"""Ledger, inventory and trade queries over a directory of landing tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lootlake.plans.defaults import TELEMETRY_NOW
from lootlake.plans.economy import commands, ledger, trades
from lootlake.plans.economy.inventories import inventory_balances
from lootlake.plans.economy.settlement import (
    open_entries,
    open_entries_and_holds,
    settle,
)
from lootlake.session import materialize
from lootlake.sources.landing import Landing
from lootlake.storage import Store


def validate_ledger_commands(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected commands to separate tables and return each validation result."""
    validated = materialize(
        commands.with_rejection_reasons(
            Landing(spark, data_dir).rows("ledger_commands")
        )
    )
    commands.write_validated_commands(Store(spark, store_dir), validated)
    return validated.select("seq", (col("reasons") == "").alias("valid"), "reasons")


def mark_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the first accepted command for each idempotency key and link its replays to it."""
    return commands.detect_replays(Landing(spark, data_dir).rows("ledger_commands"))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each compensating refund to the spend it references, across players."""
    return commands.match_compensating_refunds(
        Landing(spark, data_dir).rows("ledger_commands")
    )


def node_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock left at each resource node after the logged gathers."""
    landing = Landing(spark, data_dir)
    return commands.node_stock(landing.rows("node"), landing.rows("ledger_commands"))


def free_balance(
    spark: SparkSession, data_dir: str, now: datetime = TELEMETRY_NOW
) -> DataFrame:
    """Compute each player's available balance after subtracting active holds."""
    landing = Landing(spark, data_dir)
    balances = inventory_balances(landing.current("inventories"))
    return commands.spendable_balances(balances, landing.rows("ledger_commands"), now)


def settle_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the command log against the latest inventories, in order for each player."""
    landing = Landing(spark, data_dir)
    balances = inventory_balances(landing.current("inventories"))
    settled = settle(open_entries(landing.rows("ledger_commands")), balances)
    return settled.select("seq", "player_id", "outcome", "total_after")


def settle_ledger_with_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the command log including prepares, commits and aborts, reserving held resources."""
    landing = Landing(spark, data_dir)
    balances = inventory_balances(landing.current("inventories"))
    settled = settle(open_entries_and_holds(landing.rows("ledger_commands")), balances)
    return settled.select("seq", "player_id", "outcome", "total_after", "held_after")


def ledger_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each player's gathers, spends and refunds per resource from the stored ledger."""
    return ledger.balances(Landing(spark, data_dir).current("resource_transactions"))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes between consecutive inventory snapshots that the ledger does not explain."""
    landing = Landing(spark, data_dir)
    transactions = landing.current("resource_transactions")
    return ledger.find_balance_discrepancies(landing.rows("inventories"), transactions)


def trade_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's net gain or loss of each item over all trades."""
    landing = Landing(spark, data_dir)
    return trades.net_positions(
        landing.current("trades"), landing.current("trade_items")
    )


def trade_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into the connected components of the trade graph."""
    return trades.find_networks(Landing(spark, data_dir).current("trades"))
