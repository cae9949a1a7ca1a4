"""Date and duration helpers. Day boundaries use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    lit,
    make_date,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

from lootlake.functions.columns import ColumnOrName, as_column
from lootlake.functions.numbers import floor_div, truncated_div
from lootlake.functions.text import full_match

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"


def utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert `unix_micros` output to a UTC datetime. Collecting a timestamp loses its time zone."""
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def time_bucket(instant: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return floor_div(unix_micros(instant), to_micros(width))


def utc_date(instant: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: ColumnOrName) -> Column:
    key = as_column(key)
    month = pmod(floor_div(key, 100), lit(100))
    day = pmod(key, lit(100))
    return make_date(floor_div(key, 10_000).cast("int"), month.cast("int"), day)


def utc_date_key(instant: ColumnOrName) -> Column:
    return date_key(utc_date(instant))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero; null if either is null."""
    return truncated_div(unix_micros(end) - unix_micros(start), 1_000_000)


def shift_timestamp(instant: ColumnOrName, offset: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike a day interval, it is unaffected by DST."""
    return timestamp_micros(unix_micros(instant) + to_micros(offset))


def is_active_at(created_at: ColumnOrName, ttl: timedelta, now: datetime) -> Column:
    """Return whether a record was created at or before `now` and has not yet expired."""
    created_at = as_column(created_at)
    return (created_at <= lit(now)) & (created_at > lit(now - ttl))


def iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or an offset; null otherwise, including local times."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(full_match(text, _ISO_INSTANT), with_seconds.try_cast("timestamp"))
