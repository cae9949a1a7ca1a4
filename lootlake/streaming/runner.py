"""Run streaming queries that write to a store in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from lootlake.session import temporary_scratch
from lootlake.sources.landing import Landing
from lootlake.storage import Store, Transaction


@dataclass(frozen=True)
class StreamTrigger:
    """A processing-time trigger with interval `every`, or an available-now trigger if unset."""

    every: timedelta | None = None
    files_per_batch: int | None = None

    def trigger(self) -> dict:
        if self.every is None:
            return {"availableNow": True}
        return {
            "processingTime": f"{self.every // timedelta(milliseconds=1)} milliseconds"
        }


AVAILABLE_NOW = StreamTrigger()


@contextmanager
def batch_transaction(store: Store) -> Iterator[Transaction]:
    """Open a transaction and clean up its intermediate results on exit."""
    with temporary_scratch(store.spark), store.transaction() as transaction:
        yield transaction


def run_stream(
    landing: Landing,
    source_table: str,
    store: Store,
    checkpoint_name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    pace: StreamTrigger = AVAILABLE_NOW,
) -> None:
    """Stream a landing table, applying each micro-batch in its own transaction.

    Progress is checkpointed in the store under `checkpoint_name`, so later calls resume from there.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with batch_transaction(store) as transaction:
            apply_batch(transaction, batch)

    query = (
        landing.stream(source_table, pace.files_per_batch)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.path}/_streams/{checkpoint_name}")
        .trigger(**pace.trigger())
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
