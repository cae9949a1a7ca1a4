"""Default reference timestamps for the queries.

Queries take time as an argument instead of reading the system clock, so runs are reproducible.
"""

from lootlake.functions.times import utc

MID_SEASON = utc("2026-03-16")
FINAL_WEEK = utc("2026-03-23")
SEASON_END = utc("2026-03-30")
TELEMETRY_NOW = utc("2026-03-30T02:00:00")
