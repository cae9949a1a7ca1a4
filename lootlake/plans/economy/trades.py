"""Net item positions and player networks derived from trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct, when

from lootlake.functions.columns import all_not_null
from lootlake.functions.game import OFFERED, REQUESTED
from lootlake.functions.numbers import or_zero
from lootlake.operators.graph import connected_components
from lootlake.operators.joins import join_child_aggregates, salted_join
from lootlake.session import materialize

_PARTY_COLUMNS = ("from_player_id", "to_player_id")


def net_positions(trades: DataFrame, items: DataFrame) -> DataFrame:
    """Sum the quantities received and given per player and item. For every item, `net` sums to 0."""

    def sum_quantity(side: int) -> Column:
        return or_zero(F.sum(when(col("side") == side, col("quantity"))))

    def build_leg(player: str, received: str, given: str) -> Column:
        source_columns = {"player_id": player, "received": received, "given": given}
        return struct(
            *(col(column).alias(name) for name, column in source_columns.items())
        )

    item_quantities = (
        items.filter(
            col("side").isin(OFFERED, REQUESTED) & all_not_null("item_id", "quantity")
        )
        .groupBy("trade_id", "item_id")
        .agg(
            sum_quantity(OFFERED).alias("offered"),
            sum_quantity(REQUESTED).alias("requested"),
        )
    )
    parties = trades.filter(all_not_null(*_PARTY_COLUMNS)).select(
        col("row_key").alias("trade_id"), *_PARTY_COLUMNS
    )
    legs = array(
        build_leg("from_player_id", received="requested", given="offered"),
        build_leg("to_player_id", received="offered", given="requested"),
    )
    return (
        salted_join(item_quantities, parties, ["trade_id"])
        .select("item_id", inline(legs))
        .groupBy("player_id", "item_id")
        .agg(F.sum("received").alias("received"), F.sum("given").alias("given"))
        .withColumn("net", col("received") - col("given"))
    )


def find_networks(trades: DataFrame) -> DataFrame:
    """Assign each trader to a connected component, identified by its smallest player id."""
    edges = materialize(
        trades.filter(all_not_null(*_PARTY_COLUMNS)).groupBy(*_PARTY_COLUMNS).count()
    )
    components = connected_components(edges.select(*_PARTY_COLUMNS).toDF("a", "b"))
    outgoing_edges = edges.withColumnRenamed("from_player_id", "node")
    network_totals = (
        join_child_aggregates(
            components, outgoing_edges, ["node"], trades=F.sum("count")
        )
        .groupBy("component")
        .agg(
            F.min("node").alias("network_id"),
            count("*").alias("network_players"),
            F.sum("trades").alias("network_trades"),
        )
    )
    player_networks = salted_join(components, network_totals, ["component"])
    return player_networks.drop("component").withColumnRenamed("node", "player_id")
