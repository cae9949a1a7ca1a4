"""Tests for ledger settlement with prepare, commit and abort commands."""

import random

from lootlake.plans.economy.inventories import inventory_balances
from lootlake.plans.economy.queries import settle_ledger_with_holds
from lootlake.plans.economy.settlement import open_entries_and_holds, settle
from lootlake.streaming.queries import (
    stream_settle_ledger,
    stream_settle_ledger_with_holds,
)
from tests.rows import TICK, make_command, make_inventory
from tests.support import collect_sorted_tuples

# Each step is (second, operation, key, timber amount), then the expected (outcome, total, held).
HOLD_SCENARIO = [
    (0, "prepare", "a", 6, "prepared", 10, 6),
    (0, "spend", "a", 5, "rejected_insufficient", 10, 6),
    (0, "spend", "a", 1, "applied", 9, 6),
    (0, "prepare", "b", 4, "rejected_insufficient", 9, 6),
    (0, "prepare", "b", 4, "already_aborted", 9, 6),
    (0, "prepare", "b", 1, "tx_mismatch", 9, 6),
    (1, "prepare", "a", 6, "already_prepared", 9, 6),
    (60 - TICK, "commit", "a", 0, "committed", 3, 0),
    (60, "commit", "a", 0, "already_committed", 3, 0),
    (60, "prepare", "a", 6, "already_committed", 3, 0),
    (60, "abort", "a", 0, "tx_committed", 3, 0),
    (60, "commit", "c", 0, "tx_not_found", 3, 0),
    (60, "prepare", "c", 3, "prepared", 3, 3),
    (60, "abort", "c", 0, "aborted", 3, 0),
    (60, "abort", "c", 0, "already_aborted", 3, 0),
    (60, "abort", "d", 0, "aborted_before_prepare", 3, 0),
    (60, "prepare", "d", 1, "already_aborted", 3, 0),
    (60, "prepare", "d", 2, "already_aborted", 3, 0),
    (70, "prepare", "e", 3, "prepared", 3, 3),
    (130 - TICK, "spend", "f", 3, "rejected_insufficient", 3, 3),
    (130, "spend", "f", 3, "applied", 0, 0),
    (130, "commit", "e", 0, "tx_aborted", 0, 0),
]


def test_settlement_matches_hand_computed_outcomes(spark, landing):
    commands = [
        make_command(seq, second, operation, key, [("timber", amount)])
        for seq, (second, operation, key, amount, *_) in enumerate(HOLD_SCENARIO)
    ]
    landing.add(
        "ledger_commands",
        *reversed(commands),
        make_command(99, 1, "commit", "a", player_id=""),
    )
    landing.add("inventories", make_inventory("p", 0, timber=10))
    expected = [(seq, "p", *step[4:]) for seq, step in enumerate(HOLD_SCENARIO)]
    assert (
        collect_sorted_tuples(settle_ledger_with_holds(spark, landing.folder))
        == expected
    )


def test_holds_persist_across_settlement_iterations(spark, landing):
    rng = random.Random(1)
    operations = ["prepare", "prepare", "commit", "abort", "spend", "gather"]
    commands = (
        make_command(
            seq,
            rng.randrange(0, 150, 10),
            rng.choice(operations),
            rng.choice("abcdefghijkl"),
            [("timber", rng.randint(1, 2))],
            f"p{seq % 60}",
        )
        for seq in range(60 * 40)
    )
    landing.add("ledger_commands", *commands)
    landing.add(
        "inventories", *(make_inventory(f"p{i}", 0, timber=4) for i in range(60))
    )
    expected_df = settle_ledger_with_holds(spark, landing.folder)
    entries_df = open_entries_and_holds(landing.rows("ledger_commands"))
    opening_balances_df = inventory_balances(landing.current("inventories"))
    assert collect_sorted_tuples(
        settle(entries_df, opening_balances_df, entries_per_wave=14),
        *expected_df.columns,
    ) == collect_sorted_tuples(expected_df)


def test_stream_applies_previous_hour_holds_and_late_aborts(spark, landing, store):
    def ingest_and_settle(*commands):
        landing.add("ledger_commands", *commands)
        settled_df = stream_settle_ledger_with_holds(spark, landing.folder, store.path)
        return collect_sorted_tuples(
            settled_df, "seq", "outcome", "total_after", "held_after"
        )[1:]

    landing.add("inventories", make_inventory("p", 0, timber=10))
    assert (
        ingest_and_settle(make_command(1, 3590, "prepare", "a", [("timber", 6)])) == []
    )
    spend = make_command(3, 3610, "spend", "b", [("timber", 5)])
    rejected = "rejected_insufficient"
    assert ingest_and_settle(spend) == [(3, rejected, 10, 6)]
    assert ingest_and_settle(make_command(4, 3620, "commit", "a")) == [
        (3, rejected, 10, 6),
        (4, "committed", 4, 0),
    ]
    assert ingest_and_settle(make_command(2, 3600, "abort", "a")) == [
        (2, "aborted", 10, 0),
        (3, "applied", 5, 0),
        (4, "tx_aborted", 5, 0),
    ]


def test_stream_matches_batch_on_store_created_without_holds(spark, data_root, store):
    landing_dir = str(data_root / "sf0.01")
    stream_settle_ledger(spark, landing_dir, store.path)
    streamed_df = stream_settle_ledger_with_holds(spark, landing_dir, store.path)
    assert collect_sorted_tuples(streamed_df) == collect_sorted_tuples(
        settle_ledger_with_holds(spark, landing_dir)
    )
