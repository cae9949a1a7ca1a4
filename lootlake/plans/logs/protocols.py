"""Audits of two-phase commits, sagas and event deliveries.

Each audit groups log events by participant, step or subscriber using duplicate-insensitive
aggregates, so the input does not need to be deduplicated first.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    max_by,
    some,
    sort_array,
    struct,
    when,
)

from lootlake.functions.columns import all_not_null
from lootlake.functions.json_text import INTEGER, JsonField
from lootlake.functions.numbers import or_zero
from lootlake.functions.times import shift_timestamp
from lootlake.sources.logs import parse_log_events
from lootlake.storage import Table

VOTE_TIMEOUT = timedelta(seconds=5)
MAX_DELIVERY_ATTEMPTS = 3

DEAD_LETTERS = Table(
    "dead_letters",
    "message_id string, subscriber string, topic string, attempts int, outcome string, "
    "final_status int",
    key=["message_id", "subscriber"],
)


def audit_transactions(
    lines: DataFrame, timeout: timedelta = VOTE_TIMEOUT
) -> DataFrame:
    """Derive each transaction's expected decision and acknowledgement status.

    A transaction commits only if every participant's first vote is a commit within the timeout.
    """
    events = parse_log_events(
        lines,
        ["tx_prepare", "tx_vote", "tx_ack"],
        required={"tx_id": JsonField("txId"), "participant": JsonField("participant")},
        optional={"vote": JsonField("vote"), "ack": JsonField("ack")},
    )
    event = col("event")
    ack = when(event == "tx_ack", col("ack"))
    participants = (
        events.groupBy("tx_id", "participant")
        .agg(
            F.min(when(event == "tx_prepare", col("ts"))).alias("asked_at"),
            F.min(when(event == "tx_vote", struct("ts", "seq", "vote"))).alias(
                "ballot"
            ),
            bool_or(ack.eqNullSafe("committed")).alias("committed"),
            bool_or(ack.eqNullSafe("aborted")).alias("aborted"),
        )
        .filter(col("asked_at").isNotNull())
    )
    is_timely_commit = (col("ballot.vote") == "commit") & (
        col("ballot.ts") <= shift_timestamp("asked_at", timeout)
    )
    should_commit = count_if(is_timely_commit) == count("*")
    ack_count = count_if(col("committed") | col("aborted"))
    all_acked = ack_count == count("*")
    state = (
        when(should_commit & all_acked, "committed")
        .when(should_commit, "committing")
        .when(all_acked, "aborted")
        .otherwise("aborting")
    )
    return participants.groupBy("tx_id").agg(
        count("*").alias("participants"),
        when(should_commit, "commit").otherwise("abort").alias("decision"),
        ack_count.alias("acknowledged"),
        state.alias("state"),
        when(should_commit, some("aborted"))
        .otherwise(some("committed"))
        .alias("contradicted"),
    )


def _build_saga_steps(lines: DataFrame) -> DataFrame:
    """Return one row per saga and position. A step with an unknown result may have taken effect."""
    events = parse_log_events(
        lines,
        ["saga_step"],
        required={
            "saga_id": JsonField("sagaId"),
            "state": JsonField("state"),
            "position": JsonField("position", INTEGER),
        },
        optional={
            "attempts": JsonField("attempts", INTEGER),
            "saga": JsonField("saga"),
            "step": JsonField("step"),
        },
    )
    state = col("state")
    sort_key = struct("ts", "seq")

    def first_non_null(column: str) -> Column:
        return F.min(when(all_not_null(column), struct(sort_key, column))).alias(
            f"first_{column}"
        )

    return events.groupBy("saga_id", "position").agg(
        max_by(state, sort_key).alias("last_state"),
        bool_or(state.isin("failed", "unknown")).alias("failed"),
        bool_or(state.isin("succeeded", "unknown")).alias("took_effect"),
        F.min(when(state == "compensated", sort_key)).alias("undone_at"),
        F.max("attempts").alias("attempts"),
        F.min("saga").alias("saga"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("updated_at"),
        first_non_null("saga"),
        first_non_null("step"),
    )


def _saga_outcome_aggregates() -> tuple[Column, Column]:
    """Return aggregate expressions for a saga's outcome and its number of pending compensations."""
    last_state = col("last_state")
    has_failed = bool_or("failed")
    pending_count = count_if(col("took_effect") & (last_state != "compensated"))
    outcome = (
        when(~has_failed & bool_and(last_state == "succeeded"), "completed")
        .when(~has_failed, "running")
        .when(bool_or(last_state == "compensation_failed"), "failed")
        .when(pending_count > 0, "compensating")
        .otherwise("compensated")
    )
    return outcome, when(has_failed, pending_count).otherwise(0)


def build_saga_documents(lines: DataFrame) -> DataFrame:
    """Build one record per saga with its state, first failed step and an array of all steps."""
    step = col("first_step.step")
    step_struct = struct(
        "position",
        step,
        col("last_state").alias("state"),
        or_zero("attempts").alias("attempts"),
    )
    first_failure = F.min(when(col("failed"), struct("position", step)))
    return (
        _build_saga_steps(lines)
        .groupBy("saga_id")
        .agg(
            F.min("first_saga")["saga"].alias("saga"),
            _saga_outcome_aggregates()[0].alias("state"),
            first_failure["step"].alias("failed_step"),
            F.min("started_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
            sort_array(collect_list(step_struct)).alias("steps"),
        )
    )


def audit_sagas(lines: DataFrame) -> DataFrame:
    """Report each saga's outcome, pending compensations and whether it compensated in reverse order.

    A step with an unknown result fails the saga and requires compensation.
    """
    saga_window = Window.partitionBy("saga_id").orderBy("position")
    prior_compensated_at = F.min("undone_at").over(
        saga_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    steps = _build_saga_steps(lines).withColumn(
        "undone_late", prior_compensated_at < col("undone_at")
    )
    outcome, uncompensated = _saga_outcome_aggregates()
    return steps.groupBy("saga_id").agg(
        outcome.alias("outcome"),
        F.min(when(col("failed"), col("position"))).alias("failed_position"),
        uncompensated.alias("uncompensated"),
        (count_if("undone_late") == 0).alias("reverse_order"),
        or_zero(F.sum("attempts")).alias("attempts"),
        F.min("saga").alias("saga"),
        F.min("started_at").alias("started_at"),
    )


def get_delivery_outcomes(
    lines: DataFrame, max_attempts: int = MAX_DELIVERY_ATTEMPTS
) -> DataFrame:
    """Return the delivery outcome for each message and subscriber.

    The first 2xx or 4xx response is final. `closing` holds that attempt, or else the last one.
    """
    events = parse_log_events(
        lines,
        ["delivery"],
        required={
            "message_id": JsonField("messageId"),
            "subscriber": JsonField("subscriber"),
            "attempt": JsonField("attempt", INTEGER),
        },
        optional={"status": JsonField("status", INTEGER), "topic": JsonField("topic")},
    )
    is_final = col("status").between(200, 299) | col("status").between(400, 499)
    attempt_struct = struct("attempt", "seq", "status", "ts", "topic")
    final_attempt = F.min(when(is_final, attempt_struct))
    final_status = final_attempt["status"]
    outcome = (
        when(final_status < 300, "delivered")
        .when(final_status.isNotNull(), "refused")
        .when(F.max("attempt") >= max_attempts, "exhausted")
        .otherwise("retrying")
    )
    return events.groupBy("message_id", "subscriber").agg(
        F.max("attempt").alias("attempts"),
        outcome.alias("outcome"),
        final_status.alias("final_status"),
        outcome.isin("refused", "exhausted").alias("dead_letter"),
        F.min("topic").alias("topic"),
        coalesce(final_attempt, F.max(attempt_struct)).alias("closing"),
    )
