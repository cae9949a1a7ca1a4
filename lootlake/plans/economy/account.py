"""The sequential step of settlement, which runs inside Spark tasks.

Whether a spend succeeds depends on which earlier spends did, so a running sum cannot express it.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa

OPENING = "opening"
HOLD_OPERATIONS = ("prepare", "commit", "abort")
HOLD_TTL_MICROS = 60_000_000

# Outcomes that consume an idempotency key, and the transaction state after each hold outcome.
EFFECTIVE_OUTCOMES = ("applied", "refunded")
HOLD_STATES = {
    "prepared": "prepared",
    "committed": "committed",
    "aborted": "aborted",
    "aborted_before_prepare": "aborted",
    "rejected_insufficient": "aborted",
}

# Outcome of a commit or abort, by current transaction state.
_DECISION_OUTCOMES = {
    "commit": {
        None: "tx_not_found",
        "prepared": "committed",
        "committed": "already_committed",
        "aborted": "tx_aborted",
    },
    "abort": {
        None: "aborted_before_prepare",
        "prepared": "aborted",
        "committed": "tx_committed",
        "aborted": "already_aborted",
    },
}

Costs = list[tuple[str, int]]


class Holds:
    """One player's two-phase transactions, keyed separately from their ledger entries."""

    def __init__(self) -> None:
        self.states: dict[str, str] = {}
        self.costs: dict[str, Costs] = {}
        self.held: dict[str, int] = defaultdict(int)
        self.total = 0
        self._oldest_first: deque[tuple[int, str]] = deque()

    def decide(self, operation: str, key: str, costs: Costs, has_funds: bool) -> str:
        state = self.states.get(key)
        if operation != "prepare":
            return _DECISION_OUTCOMES[operation][state]
        if state is None:
            return "prepared" if has_funds else "rejected_insufficient"
        return (
            f"already_{state}" if self.costs.get(key, costs) == costs else "tx_mismatch"
        )

    def remember(
        self, operation: str, key: str, costs: Costs, ts: int, outcome: str
    ) -> None:
        """Record an outcome. A commit or abort is final, even if recorded before its prepare."""
        new_state = HOLD_STATES.get(outcome)
        previous_state = self.states.get(key)
        if new_state is None:
            return
        if operation == "prepare":
            self.costs[key] = costs
        if new_state != "prepared":
            self._end(key, new_state)
        elif previous_state is None:
            self.states[key] = new_state
            self._oldest_first.append((ts, key))
            self._hold(costs, 1)

    def expire(self, now: int) -> None:
        while self._oldest_first and self._oldest_first[0][0] + HOLD_TTL_MICROS <= now:
            _, key = self._oldest_first.popleft()
            if self.states[key] == "prepared":
                self._end(key, "aborted")

    def _end(self, key: str, state: str) -> None:
        if self.states.get(key) == "prepared":
            self._hold(self.costs[key], -1)
        self.states[key] = state

    def _hold(self, costs: Costs, sign: int) -> None:
        for resource, amount in costs:
            self.held[resource] += sign * amount
            self.total += sign * amount


class Account:
    """One player's balances, holds and idempotency state."""

    def __init__(self) -> None:
        self.balances: dict[str, int] = defaultdict(int)
        self.total = 0
        # Consumed idempotency keys. Only spends can be refunded, so only they keep their costs.
        self.stored: dict[str, Costs | None] = {}
        self.refunded: set[str] = set()
        self.cancelled: set[str] = set()
        self.holds = Holds()

    def settle(
        self, operation: str, key: str, costs: Costs, compensates: str | None
    ) -> str:
        """Apply the next entry and return its outcome."""
        outcome = self._decide(operation, key, costs, compensates)
        self.remember(operation, key, costs, compensates, outcome)
        if outcome in EFFECTIVE_OUTCOMES:
            self.move(operation, costs)
        return outcome

    def transact(self, operation: str, key: str, costs: Costs, ts: int) -> str:
        """Apply the next prepare, commit or abort and return its outcome."""
        outcome = self.holds.decide(operation, key, costs, self._covers(costs))
        self.holds.remember(operation, key, costs, ts, outcome)
        if outcome == "committed":
            self.move("spend", self.holds.costs[key])
        return outcome

    def _covers(self, costs: Costs) -> bool:
        held = self.holds.held
        return all(
            amount <= self.balances[resource] - held[resource]
            for resource, amount in costs
        )

    def _decide(
        self, operation: str, key: str, costs: Costs, compensates: str | None
    ) -> str:
        if key in self.stored:
            return "already_refunded" if operation == "refund" else "already_applied"
        if operation == "gather":
            return "applied"
        if operation == "spend":
            if key in self.cancelled:
                return "spend_cancelled"
            return "applied" if self._covers(costs) else "rejected_insufficient"
        if compensates is None:
            return "refunded"
        if compensates not in self.stored:
            return "nothing_to_refund"
        if self.stored[compensates] != costs:
            return "refund_mismatch"
        return "already_refunded" if compensates in self.refunded else "refunded"

    def remember(
        self,
        operation: str,
        key: str,
        costs: Costs,
        compensates: str | None,
        outcome: str,
    ) -> None:
        if outcome in EFFECTIVE_OUTCOMES:
            self.stored[key] = costs if operation == "spend" else None
        if outcome == "refunded" and compensates is not None:
            self.refunded.add(compensates)
        elif outcome == "nothing_to_refund":
            self.cancelled.add(compensates)

    def move(self, operation: str, costs: Costs) -> None:
        sign = -1 if operation == "spend" else 1
        for resource, amount in costs:
            self.balances[resource] += sign * amount
            self.total += sign * amount


def _to_list(array: pa.Array) -> list:
    return array.to_numpy(zero_copy_only=False).tolist()


def _to_cost_lists(costs: pa.ListArray) -> list[Costs]:
    cost_lines = list(zip(*map(_to_list, costs.values.flatten())))
    offsets = _to_list(costs.offsets)
    return [cost_lines[start:end] for start, end in zip(offsets, offsets[1:])]


def settle_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each unsettled entry's `outcome` and totals, keeping one account in memory at a time.

    Rows must be sorted by player. For each player, opening balances and the settled entries needed
    to restore state come first. Unsettled entries follow in log order, each with the amounts
    `credited` since the previous one. A successful commit returns its hold's costs in `paid`.
    """
    current_player, account = None, Account()
    for batch in batches:
        columns = (
            "player_id",
            "operation",
            "idempotency_key",
            "compensates",
            "outcome",
        )
        timestamps = _to_list(batch["ts"].cast(pa.int64()).fill_null(0))
        amounts = (_to_cost_lists(batch[name]) for name in ("costs", "credited"))
        rows = zip(*(_to_list(batch[name]) for name in columns), *amounts, timestamps)
        results = []
        for (
            player,
            operation,
            key,
            compensates,
            prior_outcome,
            costs,
            credited,
            ts,
        ) in rows:
            if player != current_player:
                current_player, account = player, Account()
            if operation == OPENING:
                account.move(operation, costs)
            elif prior_outcome and operation in HOLD_OPERATIONS:
                account.holds.remember(operation, key, costs, ts, prior_outcome)
            elif prior_outcome:
                account.remember(operation, key, costs, compensates, prior_outcome)
            else:
                account.move("gather", credited)
                account.holds.expire(ts)
                if operation in HOLD_OPERATIONS:
                    outcome = account.transact(operation, key, costs, ts)
                else:
                    outcome = account.settle(operation, key, costs, compensates)
                paid = account.holds.costs[key] if outcome == "committed" else None
                results.append((outcome, account.total, account.holds.total, paid))
        if results:
            settled = batch.filter(batch["seq"].is_valid()).drop_columns(
                ["outcome", "credited"]
            )
            result_types = {"outcome": batch["outcome"].type, "total_after": pa.int64()}
            result_types |= {"held_after": pa.int64(), "paid": batch["costs"].type}
            for (name, data_type), values in zip(result_types.items(), zip(*results)):
                settled = settled.append_column(name, pa.array(values, data_type))
            yield settled
