import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lootlake.plans import sql
from lootlake.plans.economy.account import Account
from lootlake.plans.economy.inventories import inventory_balances
from lootlake.plans.economy.queries import settle_ledger
from lootlake.plans.economy.settlement import open_entries, settle
from lootlake.plans.economy.sql import COMMANDS
from lootlake.sources.landing import Landing
from lootlake.streaming.ledger import JOURNAL
from lootlake.streaming.queries import stream_settle_ledger
from tests.messy import land_messy_tables
from tests.support import at, remove_last_batch_commit, run_sql, collect_sorted_tuples

OUTCOME_COLUMNS = ("seq", "player_id", "outcome", "total_after")


def compute_expected_outcome(
    history: list[dict], command: dict, balance: Counter
) -> str:
    """Compute a command's expected outcome by scanning the player's full command history."""
    applied_by_key = {
        c["idempotency_key"]: c
        for c in history
        if c["outcome"] in ("applied", "refunded")
    }
    key = command["idempotency_key"]
    compensated_key = command["compensates"]
    operation = command["operation"]

    def has_refund_attempt(spend_key: str, outcome: str) -> bool:
        return any(
            (c["compensates"], c["outcome"]) == (spend_key, outcome) for c in history
        )

    if operation != "refund":
        rules = {
            "already_applied": key in applied_by_key,
            "spend_cancelled": operation == "spend"
            and has_refund_attempt(key, "nothing_to_refund"),
            "rejected_insufficient": operation == "spend"
            and any(
                balance[resource] < amount
                for resource, amount in command["costs"].items()
            ),
        }
        return next(
            (outcome for outcome, matches in rules.items() if matches), "applied"
        )
    if key in applied_by_key or compensated_key is None:
        return "already_refunded" if key in applied_by_key else "refunded"
    if compensated_key not in applied_by_key:
        return "nothing_to_refund"
    if (
        applied_by_key[compensated_key]["operation"],
        applied_by_key[compensated_key]["costs"],
    ) != ("spend", command["costs"]):
        return "refund_mismatch"
    return (
        "already_refunded"
        if has_refund_attempt(compensated_key, "refunded")
        else "refunded"
    )


def brute_force_settlement(landing_dir) -> tuple[list[tuple], list[tuple]]:
    """Return all command outcomes and the final balance of each resource a command references."""
    balances = {}
    histories = {}
    outcomes = []
    balance_keys = set()
    inventories_sql = f"FROM {sql.inventory_quantities(sql.service('inventories'))}"
    for row in run_sql(inventories_sql, landing_dir).to_pylist():
        balances.setdefault(row["player_id"], Counter())[row["resource_type_id"]] = row[
            "quantity"
        ]
    commands_sql = f"""FROM {COMMANDS} WHERE sound AND operation IN ('gather', 'spend', 'refund')
        ORDER BY ts, seq"""
    for command in run_sql(commands_sql, landing_dir).to_pylist():
        player_id, command["costs"] = command["player_id"], Counter()
        for line in command["lines"]:
            command["costs"][line["resource"]] += line["amount"]
            balance_keys.add((player_id, line["resource"]))
        balance = balances.setdefault(player_id, Counter())
        history = histories.setdefault(player_id, [])
        command["outcome"] = compute_expected_outcome(history, command, balance)
        history.append(command)
        if command["outcome"] in ("applied", "refunded"):
            (balance.subtract if command["operation"] == "spend" else balance.update)(
                command["costs"]
            )
        outcomes.append(
            (command["seq"], player_id, command["outcome"], balance.total())
        )
    return sorted(outcomes), sorted(
        (player, resource, balances[player][resource])
        for player, resource in balance_keys
    )


def test_settlement_matches_hand_computed_outcomes(spark, landing):
    steps = [
        ("spend", "k1", {"timber": 5, "chalk": 2}, None, "applied", 7),
        ("spend", "k1", {"timber": 5, "chalk": 2}, None, "already_applied", 7),
        ("spend", "k2", {"timber": 1, "chalk": 3}, None, "rejected_insufficient", 7),
        ("gather", "k3", {"chalk": 1}, None, "applied", 8),
        ("spend", "k2", {"timber": 1, "chalk": 3}, None, "applied", 4),
        ("refund", "r1", {"timber": 5}, "k1", "refund_mismatch", 4),
        ("refund", "r1", {"chalk": 1}, "k3", "refund_mismatch", 4),
        ("refund", "r1", {"chalk": 2, "timber": 5}, "k1", "refunded", 11),
        ("refund", "r2", {"chalk": 2, "timber": 5}, "k1", "already_refunded", 11),
        ("refund", "r3", {"timber": 1}, "k4", "nothing_to_refund", 11),
        ("spend", "k4", {"timber": 1}, None, "spend_cancelled", 11),
        ("refund", "r3", {"rope": 2}, None, "refunded", 13),
    ]
    commands = [
        {
            "seq": seq,
            "ts": at(0),
            "player_id": "p",
            "operation": operation,
            "idempotency_key": key,
            "compensates": compensated_key,
            "costs": json.dumps(
                [{"resource_type": r, "amount": n} for r, n in costs.items()]
            ),
        }
        for seq, (operation, key, costs, compensated_key, _, _) in enumerate(steps)
    ]
    landing.add("ledger_commands", *reversed(commands))
    resources = '{"timber": 10.5, "chalk": 4}'
    landing.add(
        "inventories", {"row_key": "p", "resources": resources, "extracted_at": at(0)}
    )
    expected = [(seq, "p", *step[-2:]) for seq, step in enumerate(steps)]
    assert collect_sorted_tuples(settle_ledger(spark, landing.folder)) == expected


KEYS = st.sampled_from("abcdef")
COSTS = st.dictionaries(st.sampled_from("xy"), st.integers(1, 3), min_size=1)
REQUESTS = st.tuples(st.sampled_from(["gather", "spend", "refund"]), KEYS, COSTS, KEYS)


@settings(database=None, deadline=None)
@given(st.lists(REQUESTS, max_size=40))
def test_account_is_never_overdrawn_and_never_exceeds_total_gathered(requests):
    account, total_gathered = Account(), 0
    for operation, key, costs, compensated_key in requests:
        outcome = account.settle(operation, key, sorted(costs.items()), compensated_key)
        if (operation, outcome) == ("gather", "applied"):
            total_gathered += sum(costs.values())
        assert min(account.balances.values(), default=0) >= 0
        assert account.total == sum(account.balances.values()) <= total_gathered


def test_batch_and_stream_match_brute_force_on_typical_tables(spark, data_root):
    landing_dir = str(data_root / "sf0.01")
    outcomes, balances = brute_force_settlement(landing_dir)
    assert len({outcome for _, _, outcome, _ in outcomes}) == 8
    assert collect_sorted_tuples(settle_ledger(spark, landing_dir)) == outcomes
    assert collect_sorted_tuples(stream_settle_ledger(spark, landing_dir)) == balances


@pytest.mark.parametrize("most_entries", [40, 10_000])
def test_chunked_settlement_of_skewed_player_matches_brute_force(
    spark, messy, most_entries
):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    landing = Landing(small_batch_session, messy.folder)
    entries_df = open_entries(landing.rows("ledger_commands"))
    opening_balances_df = inventory_balances(landing.current("inventories"))
    settled_df = settle(entries_df, opening_balances_df, None, most_entries)
    assert (
        collect_sorted_tuples(settled_df, *OUTCOME_COLUMNS)
        == brute_force_settlement(messy.folder)[0]
    )


@pytest.mark.parametrize("in_order", [False, True])
def test_stream_handles_late_commands_restarts_and_replays(
    spark, landing, store, in_order
):
    commands = land_messy_tables(landing, seed=2, hold_back="ledger_commands")
    if in_order:
        commands.sort(key=lambda command: command["ts"])
    for start in range(0, len(commands), 330):
        landing.add("ledger_commands", *commands[start : start + 330])
        outcomes, balances = brute_force_settlement(landing.folder)
        assert (
            collect_sorted_tuples(
                stream_settle_ledger(spark, landing.folder, store.path)
            )
            == balances
        )
    remove_last_batch_commit(store)
    assert (
        collect_sorted_tuples(stream_settle_ledger(spark, landing.folder, store.path))
        == balances
    )
    assert collect_sorted_tuples(store.read(JOURNAL), *OUTCOME_COLUMNS) == outcomes
