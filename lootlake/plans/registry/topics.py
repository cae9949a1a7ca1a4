"""Summary metrics for message broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_distinct, count_if

from lootlake.operators.joins import join_child_aggregates


def summarize_topics(
    messages: DataFrame, subscribers: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return message stats, subscribers, queue depth and dead-letter count per published topic."""
    topic_stats = messages.groupBy("topic").agg(
        count_distinct("message_id").alias("messages"),
        F.max("published_at").alias("last_published_at"),
    )
    with_subscribers = topic_stats.join(
        subscribers.select("topic", "services"), "topic", "left"
    )
    return join_child_aggregates(
        with_subscribers.withColumn("services", coalesce("services", array())),
        deliveries,
        ["topic"],
        queue_depth=count_if(col("outcome") == "retrying"),
        dead_letters=count_if("dead_letter"),
    )
