"""The date-partitioned log store, and searches over it that use partition pruning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from lootlake.functions.columns import all_of, matches_filters
from lootlake.functions.json_text import JsonField, may_contain, with_json_fields
from lootlake.storage import Store, Table, minute_of

# Duplicate lines share a timestamp, so a batch is deduplicated only against the minutes it covers.
LOG_STORE = Table(
    "logs",
    "seq bigint, ts timestamp, log_date date, service string, container string, level string, "
    "event string, line string",
    key=["seq", "log_date", "ts"],
    partition="log_date",
    locator=minute_of("ts"),
)


@dataclass(frozen=True)
class LogSearch:
    """Log search filters, combined with AND. String matching is literal and case-sensitive.

    `labels` match stored columns such as service or level, `members` match top-level JSON string
    fields, and `text` matches a substring of the raw line. The time range is `[start, end)`.
    """

    labels: Mapping[str, str] = field(default_factory=dict)
    members: Mapping[str, str] = field(default_factory=dict)
    text: str = ""
    start: datetime | None = None
    end: datetime | None = None

    def lines(self, store: Store) -> DataFrame:
        """Return the matching stored lines, parsing JSON only for those that pass all other filters."""
        filtered = store.read(LOG_STORE).filter(matches_filters(**self.labels))
        log_date, ts = col("log_date"), col("ts")
        if self.start:
            start_date = self.start.astimezone(timezone.utc).date()
            filtered = filtered.filter(
                (log_date >= start_date) & (ts >= lit(self.start))
            )
        if self.end:
            end_date = self.end.astimezone(timezone.utc).date()
            filtered = filtered.filter((log_date <= end_date) & (ts < lit(self.end)))
        if self.text:
            filtered = filtered.filter(col("line").contains(self.text))
        if not self.members:
            return filtered
        json_fields = {
            f"member_{index}": JsonField(name)
            for index, name in enumerate(self.members)
        }
        json_filters = dict(zip(json_fields, self.members.values()))
        candidates = filtered.filter(
            all_of(
                may_contain("line", [f'"{value}"']) for value in json_filters.values()
            )
        )
        return (
            with_json_fields(candidates, "line", **json_fields)
            .filter(matches_filters(**json_filters))
            .drop(*json_fields)
        )


def to_landing_schema(stored_lines: DataFrame) -> DataFrame:
    """Convert stored lines to the `log_lines` schema so that any log query can run on them."""
    container = concat(lit("/"), "container").alias("container")
    return stored_lines.select("seq", "ts", "service", container, "line")
