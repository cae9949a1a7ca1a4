"""Search and export log lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from lootlake.functions.json_text import JsonField, may_contain, with_json_fields
from lootlake.functions.text import folder_name, full_match
from lootlake.functions.times import time_bucket
from lootlake.operators.ranking import top_per_key
from lootlake.session import materialize
from lootlake.sources.logs import container_label

MAX_TAIL = 10_000

# The services that every request passes through, and their spellings of the warning and error levels.
CORE_SERVICES = (
    "message-broker",
    "player-service",
    "game-service",
    "gateway-service",
    "discovery-service",
)
WARNING_LEVELS = ("WARNING", "ERROR", "Warning", "Error")


def _sort_newest_first(lines: DataFrame, *extra_columns: str) -> DataFrame:
    projected = lines.select(
        "seq", "ts", "service", container_label().alias("container"), *extra_columns
    )
    return projected.distinct().orderBy(desc("ts"), desc("seq"))


def filter_lines_by_service(
    lines: DataFrame, pattern: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the lines in a time range whose service name fully matches `pattern`, newest first."""
    in_range = col("ts").between(lit(start), lit(end))
    return _sort_newest_first(
        lines.filter(in_range & full_match("service", pattern)), "line"
    )


def filter_lines_by_level(
    lines: DataFrame, services: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Return the JSON lines from `services` whose top-level `level` is in `levels`, newest first."""
    candidates = lines.filter(
        col("service").isin(list(services))
        & may_contain("line", [f'"{level}"' for level in levels])
    )
    parsed = with_json_fields(candidates, "line", level=JsonField("level"))
    return _sort_newest_first(
        parsed.filter(col("level").isin(list(levels))), "level", "line"
    )


def tail_container_logs(lines: DataFrame, since: datetime, tail: int) -> DataFrame:
    """Return each container's last `tail` lines at or after `since`, numbered from the oldest.

    A container's last `tail` non-empty one-second buckets must contain its last `tail` lines.
    Finding those buckets does not read the `line` column, and only their lines are then shuffled.
    """
    if not 0 < tail <= MAX_TAIL:
        raise ValueError(f"tail must be between 1 and {MAX_TAIL}")
    recent_lines = lines.filter(col("ts") >= lit(since)).select(
        "container",
        "seq",
        "ts",
        "line",
        time_bucket("ts", timedelta(seconds=1)).alias("second"),
    )
    buckets = recent_lines.select("container", "second").distinct()
    latest_buckets = top_per_key(buckets, ["container"], [desc("second")], tail)
    cutoffs = materialize(
        latest_buckets.groupBy("container").agg(F.min("second").alias("cutoff"))
    )
    candidates = (
        recent_lines.join(cutoffs, "container").filter("second >= cutoff").distinct()
    )
    tail_lines = top_per_key(candidates, ["container"], [desc("ts"), desc("seq")], tail)
    line_no = row_number().over(Window.partitionBy("container").orderBy("ts", "seq"))
    return tail_lines.select("container", line_no.alias("line_no"), "seq", "ts", "line")


def export_text(numbered_lines: DataFrame, export_dir: str) -> None:
    """Write the result of `tail_container_logs` to a new directory, one text file per container."""
    export_lines = numbered_lines.withColumn("container", folder_name("container"))
    sorted_lines = export_lines.repartition("container").sortWithinPartitions(
        "container", "line_no"
    )
    sorted_lines.select("container", "line").write.partitionBy("container").text(
        export_dir
    )
