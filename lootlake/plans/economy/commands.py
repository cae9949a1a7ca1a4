"""Balance-independent checks on the ledger command log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, exists, inline, lit, struct, when

from lootlake.functions.columns import with_columns_once
from lootlake.functions.game import sum_per_resource
from lootlake.functions.json_text import parse_json_strict
from lootlake.functions.numbers import array_sum, or_zero
from lootlake.functions.text import is_non_empty
from lootlake.functions.times import is_active_at
from lootlake.operators.joins import join_child_aggregates, salted_join, union_all
from lootlake.operators.validation import violated_rules
from lootlake.operators.versions import earliest_per_key
from lootlake.plans.economy.account import HOLD_TTL_MICROS
from lootlake.session import materialize
from lootlake.sources.schemas import LANDING_TABLES
from lootlake.storage import Store, Table

ENTRY_OPERATIONS = ("gather", "spend", "refund")
HOLD_DECISIONS = ("commit", "abort")
LOG_ORDER = ("ts", "seq")
MAX_LOOT_LINES = 20
HOLD_TTL = timedelta(microseconds=HOLD_TTL_MICROS)

VALID_COMMANDS = Table("valid_commands", LANDING_TABLES["ledger_commands"], key=["seq"])
REJECTED_COMMANDS = Table(
    "rejected_commands", f"{VALID_COMMANDS.columns}, reasons string", ["seq"]
)


def _with_cost_lines(commands: DataFrame) -> DataFrame:
    cost_lines = parse_json_strict(
        "costs", "array<struct<resource_type string, amount int>>"
    )
    return with_columns_once(commands, lines=cost_lines)


def _has_costs() -> Column:
    return or_zero(array_size("lines")) > 0


def _has_invalid_cost() -> Column:
    def is_invalid(line: Column) -> Column:
        return ~is_non_empty(line.resource_type) | (or_zero(line.amount) <= 0)

    return exists("lines", is_invalid)


def _is_well_formed() -> Column:
    return (
        is_non_empty("idempotency_key")
        & is_non_empty("player_id")
        & _has_costs()
        & ~_has_invalid_cost()
    )


def filter_well_formed(commands: DataFrame, *operations: str) -> DataFrame:
    """Filter to commands in `operations` with an idempotency key, a player and positive costs.

    `costs` is aggregated to one line per resource. Rows are not deduplicated.
    """
    parsed = _with_cost_lines(commands.filter(col("operation").isin(*operations)))
    well_formed = parsed.filter(_is_well_formed())
    return well_formed.withColumn("costs", sum_per_resource(col("lines"))).drop("lines")


def with_rejection_reasons(commands: DataFrame) -> DataFrame:
    """Deduplicate commands and add a `reasons` column listing every failed validation rule."""
    operation = col("operation")
    requires_costs = operation.isin(*ENTRY_OPERATIONS, "prepare")
    rules = {
        "bad_operation": operation.isNull()
        | ~(requires_costs | operation.isin(*HOLD_DECISIONS)),
        "missing_key": ~is_non_empty("idempotency_key"),
        "missing_player": requires_costs & ~is_non_empty("player_id"),
        "missing_reason": requires_costs
        & (operation != "gather")
        & ~is_non_empty("reason"),
        "no_costs": requires_costs & ~_has_costs(),
        "bad_cost": requires_costs & _has_invalid_cost(),
        "too_much_loot": requires_costs
        & (col("reason") == "steal")
        & (array_size("lines") > MAX_LOOT_LINES),
    }
    parsed = _with_cost_lines(commands.distinct())
    return parsed.withColumn("reasons", violated_rules(rules)).drop("lines")


def write_validated_commands(store: Store, validated: DataFrame) -> None:
    """Insert the output of `with_rejection_reasons` into the valid and rejected command tables."""
    with store.transaction() as transaction:
        transaction.insert_absent(
            VALID_COMMANDS, validated.filter(col("reasons") == "")
        )
        transaction.insert_absent(
            REJECTED_COMMANDS, validated.filter(col("reasons") != "")
        )


def detect_replays(commands: DataFrame) -> DataFrame:
    """Match each gather, spend and refund to the first well-formed command with the same key.

    A malformed command is rejected and does not consume its idempotency key.
    """
    request = struct(
        "player_id", "operation", array_sum(col("lines.amount")).alias("amount")
    )
    key = when(_is_well_formed(), col("idempotency_key"))
    parsed = _with_cost_lines(commands.filter(col("operation").isin(*ENTRY_OPERATIONS)))
    entries = materialize(
        parsed.select(*LOG_ORDER, key.alias("key"), request.alias("request")).distinct()
    )
    originals = earliest_per_key(entries, ["key"], LOG_ORDER).select(
        "key", col("seq").alias("original_seq"), col("request").alias("original")
    )
    verdict = (
        when(col("key").isNull(), "rejected")
        .when(col("seq") == col("original_seq"), "first")
        .otherwise("replay")
    )
    return salted_join(entries, originals, ["key"], "left").select(
        "seq",
        verdict.alias("verdict"),
        "original_seq",
        col("original.amount").alias("original_amount"),
        (col("request") != col("original")).alias("differs"),
    )


def match_compensating_refunds(commands: DataFrame) -> DataFrame:
    """Match each compensating refund to the first command with the key it references.

    A refund logged before that command cancels it, leaving nothing to refund for that key.
    """
    entries = materialize(
        filter_well_formed(commands, *ENTRY_OPERATIONS).select(
            "idempotency_key",
            "operation",
            "compensates",
            struct(*LOG_ORDER).alias("position"),
            struct("player_id", "costs").alias("claim"),
        )
    )
    is_compensation = (col("operation") == "refund") & col("compensates").isNotNull()
    refunds = (
        entries.filter(is_compensation)
        .select("compensates", "position", "claim")
        .distinct()
    )

    # A key's target is its earliest reference, unless that is a refund compensating it.
    # Such refunds take precedence on ties.
    candidates = entries.select(
        col("idempotency_key").alias("compensates"),
        "position",
        col("position.seq").alias("target_seq"),
        when(col("operation") == "spend", col("claim")).alias("spent"),
    )
    key_refs = union_all([candidates, refunds.drop("claim")])
    targets = earliest_per_key(
        key_refs, ["compensates"], ["position", "target_seq"]
    ).drop("position")

    claims = refunds.groupBy("compensates", "claim").agg(
        F.min("position").alias("first")
    )
    outcome = (
        when(col("target_seq").isNull(), "nothing_to_refund")
        .when(~col("claim").eqNullSafe(col("spent")), "refund_mismatch")
        .when(col("position") == col("first"), "refunded")
        .otherwise("already_refunded")
    )
    matched_claims = salted_join(claims, targets, ["compensates"])
    return salted_join(refunds, matched_claims, ["compensates", "claim"]).select(
        "position.seq", "compensates", "target_seq", outcome.alias("outcome")
    )


def node_stock(nodes: DataFrame, commands: DataFrame) -> DataFrame:
    """Compute the gathered and remaining quantity for each node.

    Remaining stock is clamped at 0; gathers that exceed it are not rejected.
    """
    gathers = filter_well_formed(commands, "gather").withColumn(
        "amount", array_sum(col("costs.amount"))
    )
    stock = join_child_aggregates(
        nodes.select(col("code").alias("node_id"), "quantity"),
        earliest_per_key(gathers, ["idempotency_key"], LOG_ORDER),
        ["node_id"],
        gathered=F.sum("amount"),
    )
    net_quantity = col("quantity") - col("gathered")
    remaining = when(net_quantity < 0, 0).otherwise(net_quantity)
    return stock.select("node_id", "gathered", remaining.alias("remaining"))


def spendable_balances(
    balances: DataFrame,
    commands: DataFrame,
    now: datetime,
    hold_ttl: timedelta = HOLD_TTL,
) -> DataFrame:
    """Subtract from each balance the holds not yet committed, aborted or expired as of `now`."""
    logged = commands.filter(col("ts") <= lit(now))
    finalized_keys = logged.filter(col("operation").isin(*HOLD_DECISIONS)).select(
        "idempotency_key"
    )
    active_holds = (
        earliest_per_key(
            filter_well_formed(logged, "prepare"), ["idempotency_key"], LOG_ORDER
        )
        .filter(is_active_at("ts", hold_ttl, now))
        .join(finalized_keys.distinct(), "idempotency_key", "left_anti")
        .select("player_id", inline("costs").alias("resource_type_id", "held"))
    )
    return (
        union_all([balances, active_holds])
        .groupBy("player_id", "resource_type_id")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in ("balance", "held")))
        .withColumn("available", col("balance") - col("held"))
    )
