"""Evaluate all time-series panels and publish them atomically."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lootlake.operators.joins import union_all
from lootlake.operators.timeseries import LOOKBACK, TimeGrid
from lootlake.plans.metrics import panels
from lootlake.session import cached, run_concurrently
from lootlake.storage import Store, Table

DISPLAY_WINDOW = timedelta(minutes=15)

PANELS = {
    "request_rate_by_replica": panels.requests_per_replica,
    "outcome_rates": panels.outcomes_per_second,
    "server_error_rate": panels.server_errors,
    "latency_p95": panels.latency,
    "saga_compensation_increase": panels.compensations,
    "broker_reroutes": panels.reroutes,
    "broker_throughput": panels.throughput,
    "broker_gauges_at_steps": panels.broker_gauges,
    "availability_gauges": panels.availability,
}


def publish_panels(
    store: Store,
    samples: DataFrame,
    now: datetime,
    display_window: timedelta = DISPLAY_WINDOW,
) -> list[Table]:
    """Overwrite each panel's table with its steps from `now - display_window` to `now`, in one commit.

    Samples within the display window and its lookback are read once and cached for all panels.
    """
    grid = TimeGrid(start=now - display_window, end=now)
    window_samples = grid.usable(samples, max(LOOKBACK, panels.INCREASE_WINDOW))
    with cached(window_samples), store.transaction() as transaction:

        def publish_panel(name: str) -> Table:
            panel_df = PANELS[name](window_samples, grid)
            schema = ", ".join(f"{column} {dtype}" for column, dtype in panel_df.dtypes)
            table = Table(name, schema, key=panel_df.drop("value").columns)
            transaction.replace(table, panel_df)
            return table

        return run_concurrently(
            store.spark, publish_panel, list(PANELS), workers=len(PANELS)
        )


def summarize_panels(store: Store, tables: list[Table]) -> DataFrame:
    """Return the series count, value sum and maximum value for each published panel and step."""
    snapshot = store.snapshot()
    values = union_all(
        snapshot.read(table).select(lit(table.name).alias("panel"), "step", "value")
        for table in tables
    )
    return values.groupBy("panel", "step").agg(
        count("*").alias("series_count"),
        F.sum("value").alias("value_sum"),
        F.max("value").alias("value_max"),
    )
