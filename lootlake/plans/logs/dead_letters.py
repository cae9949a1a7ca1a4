"""Maintain the dead letter channel and requeue its messages to subscriber queues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lootlake.functions.columns import matches_filters
from lootlake.functions.game import event_name
from lootlake.functions.text import folder_name
from lootlake.operators.versions import deduplicate_by_key
from lootlake.session import cached
from lootlake.sources.schemas import LANDING_TABLES
from lootlake.storage import Store, Table, hashed_table

MESSAGE_COPY_SCHEMA = f"{LANDING_TABLES['topic_messages']}, subscriber string, event_name string, outcome string"
QUEUES = Table(
    "queues",
    f"{MESSAGE_COPY_SCHEMA}, queue string",
    ["message_id", "subscriber"],
    partition="queue",
)
REDELIVERED = "redelivered"

DEAD_LETTER_CHANNEL = hashed_table(
    "dead_letter_channel",
    "message_id string, subscriber string, topic string, reason string, attempts int, "
    "last_status int, dead_at timestamp, publisher string, published_at timestamp, "
    "payload string, redeliverable boolean",
    key=["message_id", "subscriber"],
    buckets=1,
)


def build_dead_letters(deliveries: DataFrame, messages: DataFrame) -> DataFrame:
    """Join dead-lettered deliveries to their messages. Unmatched rows are not redeliverable."""
    failed_deliveries = deliveries.filter("dead_letter").drop("topic")
    envelopes = deduplicate_by_key(
        messages.join(failed_deliveries, "message_id", "left_semi"), ["message_id"]
    )
    return failed_deliveries.join(
        envelopes.withColumn("is_known", lit(True)), "message_id", "left"
    ).select(
        "message_id",
        "subscriber",
        coalesce("topic", "closing.topic").alias("topic"),
        col("outcome").alias("reason"),
        "attempts",
        col("closing.status").alias("last_status"),
        col("closing.ts").alias("dead_at"),
        "publisher",
        "published_at",
        "payload",
        col("is_known").isNotNull().alias("redeliverable"),
    )


def update_dead_letters(
    store: Store, deliveries: DataFrame, messages: DataFrame
) -> None:
    """Upsert new and changed dead letters, and delete those that late logs show as delivered."""
    with store.transaction() as transaction:
        transaction.create(DEAD_LETTER_CHANNEL)
        dead_letters = build_dead_letters(deliveries, messages)
        with cached(
            dead_letters.subtract(transaction.read(DEAD_LETTER_CHANNEL))
        ) as upserts:
            transaction.delete(
                DEAD_LETTER_CHANNEL, deliveries.filter(~col("dead_letter"))
            )
            transaction.upsert(DEAD_LETTER_CHANNEL, upserts)


def list_dead_letters(store: Store, topic: str | None = None) -> DataFrame:
    """Return the stored dead letters, optionally filtered by exact topic name."""
    return store.read(DEAD_LETTER_CHANNEL).filter(matches_filters(topic=topic))


def requeue_dead_letters(
    store: Store,
    topic: str | None = None,
    subscriber: str | None = None,
    message_id: str | None = None,
) -> DataFrame:
    """Requeue the matching redeliverable dead letters under their original ids and return them."""
    should_requeue = col("redeliverable") & matches_filters(
        subscriber=subscriber, message_id=message_id
    )
    to_requeue = list_dead_letters(store, topic).filter(should_requeue)
    routing_columns = {
        "event_name": event_name("topic"),
        "queue": folder_name("subscriber"),
    }
    with store.transaction() as transaction:
        transaction.append(
            QUEUES,
            to_requeue.withColumns(routing_columns | {"outcome": lit(REDELIVERED)}),
        )
    return to_requeue
