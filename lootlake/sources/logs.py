"""Extract labels and structured events from container logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substr, when

from lootlake.functions.columns import all_not_null
from lootlake.functions.json_text import JsonField, may_contain, with_json_fields
from lootlake.functions.times import utc_date


def container_label() -> Column:
    """Strip the runtime's leading slash from the container name; null if there is no such slash."""
    container_name = col("container")
    return when(container_name.startswith("/"), substr(container_name, lit(2)))


def label_log_lines(logs_df: DataFrame) -> DataFrame:
    """Label each line with its date, container, level and event. Supports batch and streaming."""
    return with_json_fields(
        logs_df, "line", level=JsonField("level"), event=JsonField("event")
    ).select(
        "seq",
        "ts",
        utc_date("ts").alias("log_date"),
        "service",
        container_label().alias("container"),
        "level",
        "event",
        "line",
    )


def parse_log_events(
    logs_df: DataFrame,
    event_names: Sequence[str],
    required: Mapping[str, JsonField],
    optional: Mapping[str, JsonField] | None = None,
) -> DataFrame:
    """Parse the named JSON log events into (seq, ts, service, event) plus one column per field.

    Lines are prefiltered by event name before parsing, and the raw text is dropped to reduce the
    size of later shuffles. Duplicates are preserved: deduplicate with `distinct` before counting.
    """
    fields = {"event": JsonField("event"), **required, **(optional or {})}
    candidates_df = logs_df.filter(
        may_contain("line", [f'"{name}"' for name in event_names])
    )
    return (
        with_json_fields(candidates_df, "line", **fields)
        .filter(col("event").isin(*event_names) & all_not_null(*required))
        .select("seq", "ts", "service", *fields)
    )
