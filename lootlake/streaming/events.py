"""Store and route broker messages and ingest container logs, with exactly-once semantics.

Duplicates share a timestamp, so deduplication only scans stored rows for the minutes in the batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, when

from lootlake.functions.columns import with_columns_once
from lootlake.functions.game import event_name, is_valid_topic
from lootlake.functions.json_text import is_object
from lootlake.functions.text import folder_name
from lootlake.functions.times import utc_date
from lootlake.plans.logs.dead_letters import MESSAGE_COPY_SCHEMA, QUEUES
from lootlake.plans.logs.store import LOG_STORE
from lootlake.session import cached
from lootlake.sources.logs import label_log_lines
from lootlake.sources.schemas import LANDING_TABLES
from lootlake.storage import Table, Transaction, minute_of

ROUTED = "routed"

MESSAGES = Table(
    "messages",
    f"{LANDING_TABLES['topic_messages']}, day date",
    key=["message_id", "day", "published_at"],
    partition="day",
    locator=minute_of("published_at"),
)
SEEN_MESSAGES = replace(
    MESSAGES,
    name="seen_messages",
    columns="message_id string, published_at timestamp, day date",
)
UNROUTED = Table("unrouted_messages", MESSAGE_COPY_SCHEMA, ["message_id"])


def store_log_lines(transaction: Transaction, batch: DataFrame) -> None:
    transaction.insert_absent(LOG_STORE, label_log_lines(batch))


def store_messages(transaction: Transaction, batch: DataFrame) -> None:
    transaction.insert_absent(
        MESSAGES, batch.withColumn("day", utc_date("published_at"))
    )


def route(messages_df: DataFrame, subscribers_df: DataFrame) -> DataFrame:
    """Fan out messages by subscriber. Unroutable messages get one row with the reason in `outcome`.

    `subscribers_df` lists the `services` for each `topic`. The join uses the exact topic name:
    services subscribe to both spellings, so joining on event name would deliver duplicates.
    """
    outcome = (
        when(~is_valid_topic("topic"), "invalid_topic")
        .when(~is_object("payload"), "invalid_payload")
        .when(col("services").isNull(), "no_subscriber")
        .otherwise(ROUTED)
    )
    joined_df = messages_df.join(
        subscribers_df.select("topic", "services"), "topic", "left"
    )
    recipients = when(col("outcome") == ROUTED, col("services")).otherwise(lit([""]))
    return with_columns_once(
        joined_df, outcome=outcome, event_name=event_name("topic")
    ).select(
        *messages_df.columns,
        posexplode(recipients).alias("copy_no", "subscriber"),
        "event_name",
        "outcome",
    )


def route_messages(
    transaction: Transaction, batch: DataFrame, subscribers_df: DataFrame
) -> None:
    """Append each new message to its subscribers' queues, or to the unrouted messages table."""
    messages_df = batch.withColumn("day", utc_date("published_at"))
    with cached(
        route(transaction.absent(SEEN_MESSAGES, messages_df), subscribers_df)
    ) as fanout_df:
        routed_df = fanout_df.filter(col("outcome") == ROUTED)
        transaction.append(
            QUEUES, routed_df.withColumn("queue", folder_name("subscriber"))
        )
        transaction.append(UNROUTED, fanout_df.filter(col("outcome") != ROUTED))
        transaction.append(SEEN_MESSAGES, fanout_df.filter(col("copy_no") == 0))
