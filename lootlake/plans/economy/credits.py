"""Parallel resolution of credits, which reduces sequential settlement for high-volume players.

A credit is a gather or a non-compensating refund. If a key is referenced only by credits, the first
is applied and the rest are replays, regardless of the balance. These credits are resolved in
parallel and passed to the balance-dependent entries as pre-aggregated sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lootlake.functions.numbers import array_sum, or_zero
from lootlake.functions.times import shift_timestamp
from lootlake.operators.history import with_preceding_aggregates
from lootlake.operators.joins import salted_join, union_all
from lootlake.plans.economy.account import EFFECTIVE_OUTCOMES
from lootlake.plans.economy.commands import HOLD_TTL, LOG_ORDER
from lootlake.session import materialize

_IDEMPOTENCY_KEYS = ["player_id", "idempotency_key"]
_TURN_KEYS = ["player_id", "turn"]
_MIN_SEQ = -(2**63)


def is_credit() -> Column:
    operation = col("operation")
    return (operation == "gather") | (
        (operation == "refund") & col("compensates").isNull()
    )


def resolve_credits(
    entries: DataFrame,
    excluded_keys: DataFrame,
    unexpired_holds: DataFrame | None = None,
) -> DataFrame:
    """Assign an `outcome` to each credit whose (player_id, key) is not in `excluded_keys`.

    Other entries stay unresolved. Every row gets `turn`, the number of the player's unresolved
    entries before it, and `gained`, the player's running total of resolved credits including it.
    `unexpired_holds` are prior holds (player_id, ts) that may still be active at `resumes_at`,
    when the player's log resumes.
    """
    position = struct(*LOG_ORDER)
    originals = (
        entries.filter(is_credit())
        .groupBy(*_IDEMPOTENCY_KEYS)
        .agg(F.min(position).alias("first"))
    )
    originals = originals.join(
        excluded_keys.distinct().toDF(*_IDEMPOTENCY_KEYS),
        _IDEMPOTENCY_KEYS,
        "left_anti",
    )
    success_outcome = when(col("operation") == "gather", "applied").otherwise(
        "refunded"
    )
    outcome = when(position == col("first"), success_outcome).when(
        col("first").isNotNull(), concat(lit("already_"), success_outcome)
    )
    with_outcomes = salted_join(entries, originals, _IDEMPOTENCY_KEYS, "left").select(
        *entries.columns, when(is_credit(), outcome).alias("outcome")
    )
    credit_amount = or_zero(
        when(col("outcome").isin(*EFFECTIVE_OUTCOMES), array_sum(col("costs.amount")))
    )
    running_totals = with_preceding_aggregates(
        materialize(union_all([with_outcomes, _hold_probes(entries, unexpired_holds)])),
        ["player_id"],
        LOG_ORDER,
        turn=(F.sum, col("outcome").isNull().cast("long")),
        gained=(F.sum, credit_amount),
    )
    return running_totals.withColumns(
        {"turn": or_zero("turn"), "gained": or_zero("gained") + credit_amount}
    )


def _hold_probes(entries: DataFrame, unexpired_holds: DataFrame | None) -> DataFrame:
    """Build no-op commits without a key, used only to report the held total.

    A probe is added at each possible hold expiry, and before the first entry of each player with
    a carried-over hold.
    """
    expires_at = shift_timestamp("ts", HOLD_TTL).alias("ts")
    probe_times = entries.filter(col("operation") == "prepare").select(
        "player_id", expires_at
    )
    if unexpired_holds is not None:
        boundaries = explode(array("resumes_at", expires_at))
        probe_times = probe_times.union(unexpired_holds.select("player_id", boundaries))
    return probe_times.distinct().withColumns(
        {"seq": lit(_MIN_SEQ), "operation": lit("commit")}
    )


def unresolved_turns(turns: DataFrame) -> DataFrame:
    """Return each unresolved entry with the per-resource sums `credited` since the previous one."""
    credited = (
        turns.filter(col("outcome").isin(*EFFECTIVE_OUTCOMES))
        .select(*_TURN_KEYS, inline("costs"))
        .groupBy(*_TURN_KEYS, "resource_type")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*_TURN_KEYS)
        .agg(collect_list(struct("resource_type", "amount")).alias("credited"))
    )
    return turns.filter(col("outcome").isNull()).join(credited, _TURN_KEYS, "left")


def with_credits(
    settled: DataFrame, turns: DataFrame, balances: DataFrame
) -> DataFrame:
    """Union settled entries with resolved credits, carrying totals over from the previous turn."""
    opening_totals = balances.groupBy("player_id").agg(F.sum("balance").alias("rest"))
    join_keys = ["player_id", *LOG_ORDER]
    sequential_turns = turns.filter(col("outcome").isNull()).select(
        *join_keys, "turn", "gained"
    )
    next_turn_states = settled.join(sequential_turns, join_keys).select(
        "player_id",
        (col("turn") + 1).alias("turn"),
        (col("total_after") - col("gained")).alias("rest"),
        "held_after",
    )
    states = union_all([opening_totals.withColumn("turn", lit(0)), next_turn_states])
    credits = salted_join(
        turns.filter(col("outcome").isNotNull()), states, _TURN_KEYS, "left"
    ).withColumns(
        {
            "total_after": or_zero("rest") + col("gained"),
            "held_after": or_zero("held_after"),
        }
    )
    without_probes = settled.filter(col("idempotency_key").isNotNull())
    return without_probes.union(credits.select(*settled.columns))
