"""Maintain settled balances from a stream of ledger requests that may arrive out of order.

State is looked up by a hash of the player or key, so each batch reads only the state it references.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct

from lootlake.functions.numbers import or_zero
from lootlake.functions.times import shift_timestamp, time_bucket
from lootlake.operators.joins import union_all
from lootlake.plans.economy.commands import HOLD_TTL, LOG_ORDER
from lootlake.plans.economy.inventories import inventory_balances
from lootlake.plans.economy.settlement import (
    ENTRY_COLUMNS,
    SETTLED_ENTRY_SCHEMA,
    sum_balances,
    balance_changes,
    settle,
    explode_referenced_keys,
)
from lootlake.session import materialize
from lootlake.sources.intake import upsert_newer_rows, ingest_new_rows
from lootlake.sources.landing import Landing
from lootlake.storage import Snapshot, Table, Transaction, hash_of, hashed_table

_HOUR = timedelta(hours=1)

JOURNAL = Table(
    "ledger_journal",
    f"{SETTLED_ENTRY_SCHEMA}, hour bigint",
    key=["player_id", "seq", "hour"],
    partition="hour",
    cluster=False,
    locator=hash_of("player_id"),
)
# Index of the hourly journal partitions in which a player used or compensated a key.
KEY_HOURS = hashed_table(
    "ledger_key_hours",
    "player_id string, key string, hour bigint",
    key=["player_id", "key", "hour"],
    by=["player_id", "key"],
    buckets=1,
)
OPENING_BALANCES = hashed_table(
    "ledger_openings",
    "row_key string, resources string, extracted_at timestamp",
    key=["row_key"],
    version="extracted_at",
)
# Net balance change per player for each resource referenced by their requests.
MOVEMENTS = hashed_table(
    "ledger_movements",
    "player_id string, resource_type_id string, balance bigint",
    key=["player_id", "resource_type_id"],
    by=["player_id"],
)
TABLES = (JOURNAL, KEY_HOURS, OPENING_BALANCES, MOVEMENTS)


def balances(snapshot: Snapshot) -> DataFrame:
    """Return each player's balance for every resource referenced by their requests."""
    opening_df = inventory_balances(snapshot.read(OPENING_BALANCES)).withColumnRenamed(
        "balance", "opening"
    )
    joined_df = snapshot.read(MOVEMENTS).join(opening_df, list(MOVEMENTS.key), "left")
    return joined_df.select(
        *MOVEMENTS.key, (col("balance") + or_zero("opening")).alias("balance")
    )


def refresh_opening_balances(transaction: Transaction, landing: Landing) -> None:
    """Ingest new inventories and replay the full journal for the affected players."""
    transaction.create(*TABLES)
    inventories_df = ingest_new_rows(
        transaction, OPENING_BALANCES.name, landing, "inventories"
    )
    if inventories_df is None:
        return
    players_df = upsert_newer_rows(
        transaction, OPENING_BALANCES, "inventories", inventories_df
    ).select("row_key")
    if not transaction.is_empty(JOURNAL):
        rollback_df = materialize(
            transaction.read_matching(JOURNAL, players_df.toDF("player_id"))
        )
        if not rollback_df.isEmpty():
            _resettle_entries(transaction, rollback_df, rollback_df, earlier=None)


def settle_requests(transaction: Transaction, batch: DataFrame) -> None:
    """Settle a batch's open entries that are not yet in the journal, and record each outcome.

    A late request affects only its own player, whose subsequent entries are rolled back and
    replayed after it. Idempotency keys are retained indefinitely.
    """
    transaction.create(*TABLES)
    new_entries_df = materialize(transaction.absent(JOURNAL, _with_hour(batch)))
    start_hour = new_entries_df.agg(F.min("hour")).first()[0]
    if start_hour is None:
        return
    entries_df, rollback_df, earlier = new_entries_df, transaction.read(JOURNAL), None
    if not transaction.is_empty(JOURNAL):
        log_position = struct(*LOG_ORDER)
        rewind_points_df = materialize(
            new_entries_df.groupBy("player_id").agg(
                F.min(log_position).alias("rewind_to")
            )
        )
        recent_df = transaction.read_near(JOURNAL, rewind_points_df).filter(
            col("hour") >= start_hour
        )
        rollback_df = materialize(
            recent_df.join(rewind_points_df, "player_id").filter(
                log_position > col("rewind_to")
            )
        )
        entries_df = union_all(
            df.select(*ENTRY_COLUMNS) for df in (new_entries_df, rollback_df)
        )
        keys_df = explode_referenced_keys(entries_df).select("player_id", "key")
        key_hours_df = transaction.read_matching(KEY_HOURS, keys_df).select(
            "player_id", "hour"
        )
        lookup_hours_df = key_hours_df.union(_get_active_hold_hours(rewind_points_df))
        history_df = transaction.read_near(JOURNAL, lookup_hours_df).join(
            rewind_points_df, "player_id"
        )
        earlier = history_df.filter(log_position < col("rewind_to"))
    _resettle_entries(transaction, entries_df, rollback_df, earlier)
    transaction.append(
        KEY_HOURS, KEY_HOURS.conform(explode_referenced_keys(new_entries_df)).distinct()
    )


def _with_hour(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn("hour", time_bucket("ts", _HOUR))


def _get_active_hold_hours(rewind_points_df: DataFrame) -> DataFrame:
    """Return the (player_id, hour) pairs that may contain a hold still active at a rewind point."""
    window_bounds = array(shift_timestamp("rewind_to.ts", -HOLD_TTL), "rewind_to.ts")
    return _with_hour(
        rewind_points_df.select("player_id", explode(window_bounds).alias("ts"))
    ).drop("ts")


def _resettle_entries(
    transaction: Transaction,
    entries_df: DataFrame,
    rollback_df: DataFrame,
    earlier: DataFrame | None,
) -> None:
    """Reverse the journal rows in `rollback_df`, then settle `entries_df`, which includes them."""
    players_df = entries_df.select("player_id").distinct()
    reversals_df = balance_changes(rollback_df).withColumn("balance", -col("balance"))
    movements_df = materialize(
        sum_balances(transaction.read_matching(MOVEMENTS, players_df), reversals_df)
    )
    opening_df = inventory_balances(
        transaction.read_matching(OPENING_BALANCES, players_df.toDF("row_key"))
    )
    settled_df = materialize(
        settle(
            entries_df.select(*ENTRY_COLUMNS),
            sum_balances(opening_df, movements_df),
            earlier,
        )
    )
    transaction.upsert(JOURNAL, _with_hour(settled_df))
    transaction.upsert(
        MOVEMENTS, materialize(sum_balances(movements_df, balance_changes(settled_df)))
    )
