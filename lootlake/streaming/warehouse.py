"""Incrementally update warehouse fact tables from streams of extracted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lootlake.plans.warehouse.loader import upsert_valid
from lootlake.plans.warehouse.tables import FACT_PLAYER_ACTION, FACT_TRADE
from lootlake.session import cached
from lootlake.sources.landing import current_rows, select_source_rows
from lootlake.storage import Transaction


def upsert_actions(transaction: Transaction, batch: DataFrame) -> None:
    """Upsert a batch of `player_actions` into the fact table, keeping each row's latest version."""
    facts_df = FACT_PLAYER_ACTION.transform(current_rows("player_actions", batch))
    upsert_valid(transaction, FACT_PLAYER_ACTION.table, facts_df)


def update_trade_totals(transaction: Transaction, batch: DataFrame) -> None:
    """Apply a batch of `service_rows` to the trade fact table.

    A batch may contain only some of a trade's items, so each affected trade is re-aggregated from
    its current rows. The previous total may be partial, so it is removed even if the new total
    fails validation. A rejected trade can still be loaded after a later correction.
    """
    source_dfs = {name: select_source_rows(name, batch) for name in FACT_TRADE.inputs}
    affected_trade_dfs = FACT_TRADE.increment(
        transaction, FACT_TRADE.table.name, source_dfs
    )
    with cached(FACT_TRADE.transform(*affected_trade_dfs)) as totals_df:
        upsert_valid(transaction, FACT_TRADE.table, totals_df, withdraw_rejected=True)
