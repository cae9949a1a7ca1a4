"""Test that resolving a high-volume player's credits in parallel matches sequential settlement."""

from lootlake.plans.economy.credits import resolve_credits, unresolved_turns
from lootlake.plans.economy.inventories import inventory_balances
from lootlake.plans.economy.settlement import open_entries_and_holds, settle
from tests.rows import TICK, make_command, make_inventory
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("seq", "outcome", "total_after", "held_after")


def timber(seq, second, operation, key, amount=1):
    return make_command(seq, second, operation, key, [("timber", amount)])


def build_entries_and_opening_balances(landing, commands):
    landing.add("ledger_commands", *commands)
    landing.add("inventories", make_inventory("p", 0, timber=2))
    entries_df = open_entries_and_holds(landing.rows("ledger_commands"))
    return entries_df, inventory_balances(landing.current("inventories"))


def test_gathers_before_spend_are_aggregated_into_one_credit(spark, landing):
    gathers = [timber(seq, seq, "gather", f"g{seq % 400}") for seq in range(500)]
    entries_df, _ = build_entries_and_opening_balances(
        landing, [*gathers, timber(500, 500, "spend", "s")]
    )
    spend_keys_df = entries_df.filter("operation = 'spend'").select(
        "player_id", "idempotency_key"
    )
    unresolved_df = unresolved_turns(resolve_credits(entries_df, spend_keys_df))
    assert collect_sorted_tuples(
        unresolved_df.selectExpr("seq", "inline_outer(credited)")
    ) == [(500, "timber", 400)]


def test_credit_reports_held_amount_until_hold_expires(spark, landing):
    commands = [
        timber(1, 0, "gather", "a"),
        timber(2, 0, "prepare", "h", 3),
        timber(3, 60 - TICK, "refund", "b"),
        timber(4, 60, "gather", "b"),
        timber(5, 61, "spend", "c", 4),
        timber(6, 62, "refund", "a"),
    ]
    assert collect_sorted_tuples(
        settle(*build_entries_and_opening_balances(landing, commands), None, 5),
        *RESULT_COLUMNS,
    ) == [
        (1, "applied", 3, 0),
        (2, "prepared", 3, 3),
        (3, "refunded", 4, 3),
        (4, "already_applied", 4, 0),
        (5, "applied", 0, 0),
        (6, "already_refunded", 0, 0),
    ]


def test_settles_log_containing_only_credits(spark, landing):
    gathers = [timber(seq, seq, "gather", f"g{seq}") for seq in range(50)]
    settled_df = settle(*build_entries_and_opening_balances(landing, gathers), None, 1)
    assert collect_sorted_tuples(settled_df, *RESULT_COLUMNS) == [
        (seq, "applied", seq + 3, 0) for seq in range(50)
    ]


def test_credit_with_previously_settled_idempotency_key_is_not_reapplied(
    spark, landing
):
    gathers = [timber(seq, seq, "gather", key) for seq, key in enumerate("aab")]
    entries_df, opening_df = build_entries_and_opening_balances(landing, gathers)
    prior_results_df = settle(entries_df.filter("seq = 0"), opening_df)
    settled_df = settle(entries_df.filter("seq > 0"), opening_df, prior_results_df, 1)
    assert collect_sorted_tuples(settled_df, *RESULT_COLUMNS) == [
        (1, "already_applied", 2, 0),
        (2, "applied", 3, 0),
    ]


def test_credits_report_holds_from_prior_results_at_any_batch_size(spark, landing):
    # Each player prepares a hold of 6 at second 0, then runs (second, operation, key, expected held_after).
    scenarios = {
        "gathers": [
            (0, "gather", "a", 6),
            (60 - TICK, "refund", "b", 6),
            (60, "gather", "c", 0),
        ],
        "spends": [(10, "spend", "a", 6), (70, "gather", "b", 0)],
        "aborts": [
            (10, "gather", "a", 6),
            (20, "abort", "h", 0),
            (30, "gather", "b", 0),
        ],
        "adds": [
            (0, "prepare", "i", 7),
            (10, "gather", "a", 7),
            (60, "gather", "b", 0),
        ],
        "waits": [(60, "gather", "a", 0)],
    }
    steps = list(
        enumerate(
            (
                (player_id, *step)
                for player_id in scenarios
                for step in scenarios[player_id]
            ),
            10,
        )
    )
    landing.add(
        "inventories",
        *(make_inventory(player_id, 0, timber=10) for player_id in scenarios),
    )
    entries_df, opening_df = build_entries_and_opening_balances(
        landing,
        [
            make_command(seq, 0, "prepare", "h", [("timber", 6)], player_id)
            for seq, player_id in enumerate(scenarios)
        ]
        + [
            make_command(seq, *step, [("timber", 1)], player_id)
            for seq, (player_id, *step, _) in steps
        ],
    )
    prior_results_df = settle(entries_df.filter("seq < 10"), opening_df)
    new_entries_df = entries_df.filter("seq >= 10")
    batched_rows = collect_sorted_tuples(
        settle(new_entries_df, opening_df, prior_results_df, 2), *RESULT_COLUMNS
    )
    assert [row[-1] for row in batched_rows] == [step[-1] for _, step in steps]
    assert batched_rows == collect_sorted_tuples(
        settle(new_entries_df, opening_df, prior_results_df), *RESULT_COLUMNS
    )
