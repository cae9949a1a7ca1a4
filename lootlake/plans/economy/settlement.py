"""Settle the command log sequentially for each player."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lootlake.functions.numbers import floor_div, or_zero
from lootlake.functions.text import is_non_empty
from lootlake.functions.times import shift_timestamp
from lootlake.operators.joins import union_all
from lootlake.plans.economy.account import (
    EFFECTIVE_OUTCOMES,
    HOLD_OPERATIONS,
    HOLD_STATES,
    OPENING,
    settle_in_order,
)
from lootlake.plans.economy.commands import (
    ENTRY_OPERATIONS,
    HOLD_DECISIONS,
    HOLD_TTL,
    LOG_ORDER,
    filter_well_formed,
)
from lootlake.plans.economy.credits import (
    resolve_credits,
    is_credit,
    unresolved_turns,
    with_credits,
)
from lootlake.session import materialize, make_portable

ENTRIES_PER_BATCH = 1_000_000

_COSTS_SCHEMA = "array<struct<resource_type: string, amount: bigint>>"
SETTLED_ENTRY_SCHEMA = (
    "seq bigint, ts timestamp, player_id string, operation string, idempotency_key string, "
    f"compensates string, costs {_COSTS_SCHEMA}, outcome string, total_after bigint, held_after bigint"
)
ENTRY_COLUMNS = (
    "seq",
    "ts",
    "player_id",
    "operation",
    "idempotency_key",
    "compensates",
    "costs",
)


def open_entries(commands: DataFrame) -> DataFrame:
    """Return the deduplicated, well-formed gathers, spends and refunds."""
    return (
        filter_well_formed(commands, *ENTRY_OPERATIONS)
        .select(*ENTRY_COLUMNS)
        .distinct()
    )


def open_entries_and_holds(commands: DataFrame) -> DataFrame:
    """Return `open_entries`, well-formed prepares, and commits and aborts with a key and player."""
    is_decision = col("operation").isin(*HOLD_DECISIONS)
    decisions = commands.filter(
        is_decision & is_non_empty("idempotency_key") & is_non_empty("player_id")
    )
    with_costs = filter_well_formed(commands, *ENTRY_OPERATIONS, "prepare")
    return (
        union_all([with_costs, decisions.drop("costs")])
        .select(*ENTRY_COLUMNS)
        .distinct()
    )


def balance_changes(settled: DataFrame) -> DataFrame:
    """Return the signed `balance` delta for each settled cost line, or 0 if it had no effect."""
    sign = when(~col("outcome").isin(*EFFECTIVE_OUTCOMES, "committed"), 0).when(
        col("operation").isin("spend", "commit"), -1
    )
    return settled.select("*", inline("costs")).select(
        "player_id",
        col("resource_type").alias("resource_type_id"),
        (sign.otherwise(1) * col("amount")).alias("balance"),
    )


def sum_balances(*dfs: DataFrame) -> DataFrame:
    """Sum DataFrames of balances or balance deltas by player and resource."""
    grouped = union_all(dfs).groupBy("player_id", "resource_type_id")
    return grouped.agg(F.sum("balance").alias("balance"))


def explode_referenced_keys(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per referenced `key`: its own and any it compensates."""
    keys = array_compact(array("idempotency_key", "compensates"))
    return entries.withColumn("key", explode(keys))


def _unexpired_holds(settled: DataFrame, next_entries: DataFrame) -> DataFrame:
    """Return settled prepares that have not expired by the player's next entry (`resumes_at`)."""
    return (
        settled.filter(col("outcome") == "prepared")
        .join(
            next_entries.groupBy("player_id").agg(F.min("ts").alias("resumes_at")),
            "player_id",
        )
        .filter(shift_timestamp("ts", HOLD_TTL) > col("resumes_at"))
    )


def _get_prior_state(
    settled: DataFrame, keys: DataFrame, next_entries: DataFrame
) -> DataFrame:
    """Return prior state changes for the given (player_id, key) pairs and any unexpired holds.

    An entry may have consumed, refunded or cancelled a key, or prepared or finalized a transaction.
    """
    outcome = col("outcome")
    is_hold = col("operation").isin(*HOLD_OPERATIONS)
    took_effect = outcome.isin(*EFFECTIVE_OUTCOMES) | (
        is_hold & outcome.isin(*HOLD_STATES)
    )
    state_changes = settled.filter(
        took_effect | (outcome == "nothing_to_refund")
    ).select(
        "player_id",
        "operation",
        "compensates",
        "outcome",
        when(outcome == "prepared", col("ts")).alias("ts"),
        *(
            when(took_effect, col(name)).alias(name)
            for name in ("idempotency_key", "costs")
        ),
    )
    hold_keys = _unexpired_holds(settled, next_entries).select(
        "player_id", "idempotency_key"
    )
    keys = keys.select("player_id", "key").union(hold_keys).distinct()
    relevant_changes = explode_referenced_keys(state_changes).join(
        keys, keys.columns, "left_semi"
    )
    return relevant_changes.drop("key").distinct()


def _settle_batch(
    entries: DataFrame, balances: DataFrame, prior_state: DataFrame | None
) -> DataFrame:
    balance_line = struct(
        col("resource_type_id").alias("resource_type"), col("balance").alias("amount")
    )
    players = entries.select("player_id").distinct()
    inputs = [
        entries.select(
            *ENTRY_COLUMNS, "credited", lit(None).cast("string").alias("outcome")
        ),
        balances.join(players, "player_id", "left_semi").select(
            "player_id",
            lit(OPENING).alias("operation"),
            array(balance_line).alias("costs"),
        ),
    ]
    if prior_state is not None:
        inputs.append(
            _get_prior_state(prior_state, explode_referenced_keys(entries), entries)
        )
    is_commit = col("operation") == "commit"
    return (
        union_all(inputs)
        .repartition("player_id")
        .sortWithinPartitions("player_id", *map(asc_nulls_first, LOG_ORDER))
        .mapInArrow(
            make_portable(settle_in_order),
            f"{SETTLED_ENTRY_SCHEMA}, paid {_COSTS_SCHEMA}",
        )
        .withColumn("costs", when(is_commit, col("paid")).otherwise(col("costs")))
        .drop("paid")
    )


def settle(
    entries: DataFrame,
    balances: DataFrame,
    prior_state: DataFrame | None = None,
    entries_per_wave: int = ENTRIES_PER_BATCH,
) -> DataFrame:
    """Settle `open_entries` against opening balances and any earlier results in `prior_state`.

    Spends are atomic and cannot use held resources. Replays are no-ops, and a compensating refund
    logged before its spend cancels it. Players are settled in parallel. If any player has more
    than `entries_per_wave` entries, all credits that cannot fail are first resolved in parallel
    too, and only the remaining entries are settled sequentially.
    """
    entries = materialize(entries)
    if _max_entries_per_player(entries) <= entries_per_wave:
        uncredited = entries.withColumn("credited", array().cast(_COSTS_SCHEMA))
        return _settle_batch(uncredited, balances, prior_state)

    key_sources = entries.filter(~is_credit())
    key_sources = (
        key_sources if prior_state is None else union_all([key_sources, prior_state])
    )
    excluded_keys = explode_referenced_keys(key_sources).select("player_id", "key")
    unexpired_holds = (
        None if prior_state is None else _unexpired_holds(prior_state, entries)
    )
    turns = materialize(resolve_credits(entries, excluded_keys, unexpired_holds))
    settled = _settle_in_batches(
        unresolved_turns(turns), balances, prior_state, entries_per_wave
    )
    return with_credits(settled, turns, balances)


def _max_entries_per_player(entries: DataFrame) -> int:
    return entries.groupBy("player_id").count().agg(or_zero(F.max("count"))).first()[0]


def _settle_in_batches(
    turns: DataFrame,
    balances: DataFrame,
    prior_state: DataFrame | None,
    batch_size: int,
) -> DataFrame:
    """Settle entries in batches of up to `batch_size` turns per player.

    Balances and idempotency state are materialized between batches, which bounds task memory and
    limits recomputation after an executor loss to one batch.
    """
    batches = turns.select(
        *ENTRY_COLUMNS, "credited", floor_div(col("turn"), batch_size).alias("wave")
    )
    batches = materialize(batches, partition_by=["wave"])
    batch_col = col("wave")
    later_key_refs = explode_referenced_keys(batches.filter(batch_col > 0)).groupBy(
        "player_id", "key"
    )
    last_key_refs = materialize(later_key_refs.agg(F.max(batch_col).alias("wave")))
    results = []
    for batch_id in range(
        math.ceil(_max_entries_per_player(batches) / batch_size) or 1
    ):
        settled = materialize(
            _settle_batch(batches.filter(batch_col == batch_id), balances, prior_state)
        )
        results.append(settled)
        history = settled if prior_state is None else union_all([settled, prior_state])
        next_batch = batches.filter(batch_col == batch_id + 1)
        prior_state = materialize(
            _get_prior_state(
                history, last_key_refs.filter(batch_col > batch_id), next_batch
            )
        )
        remaining_players = next_batch.select("player_id").distinct()
        deltas = balance_changes(settled)
        credited = batches.filter(batch_col == batch_id).select(
            "player_id", inline("credited")
        )
        closing_balances = sum_balances(
            balances, deltas, credited.toDF(*deltas.columns)
        )
        balances = materialize(
            closing_balances.join(remaining_players, "player_id", "left_semi")
        )
    return union_all(results)
