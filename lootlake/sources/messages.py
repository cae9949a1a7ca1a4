"""Parse typed events from messages published to the broker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lootlake.functions.columns import all_not_null
from lootlake.functions.game import TOPIC_SUFFIX
from lootlake.functions.json_text import JsonField, with_json_fields


def parse_published_events(
    messages_df: DataFrame, event_names: Sequence[str], **members: JsonField
) -> DataFrame:
    """Parse the named events, keeping messages whose payload has every field in `members`.

    Topics match with or without `TOPIC_SUFFIX`. Redelivered messages are preserved: deduplicate
    with `distinct` wherever they would affect the result.
    """
    topics = [name + suffix for name in event_names for suffix in ("", TOPIC_SUFFIX)]
    events_df = with_json_fields(
        messages_df.filter(col("topic").isin(topics)), "payload", **members
    )
    return events_df.filter(all_not_null(*members)).select(
        "message_id", "published_at", *members
    )
