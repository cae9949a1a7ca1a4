"""Rates, gauge readings and quantiles of metric series, evaluated on a regular time grid.

Each series' samples are packed into one sorted array per short time chunk, including the earlier
samples that the chunk's first windows need. Packing is the only shuffle of samples: it deduplicates
map-side, shuffles the long series key once per chunk instead of once per sample, and keeps groups
small regardless of series length. The remaining work is done row by row, so labels are also parsed
only once per chunk.

Each operator returns one row per series and step: `step`, `value` and the `by` columns, which are
expressions over the series' instance, job, metric and label_pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
)

from lootlake.functions.columns import ColumnOrName, let, with_columns_once
from lootlake.functions.numbers import ceil_div, floor_div, is_finite, or_zero
from lootlake.functions.times import EPOCH, to_micros

SERIES_KEYS = ("instance", "job", "metric", "label_pairs")
LOOKBACK = timedelta(minutes=5)
STEPS_PER_CHUNK = 60

# Time span of a series that is packed into one row by jobs that do not use a grid.
BUNDLE_WIDTH = timedelta(minutes=15)

Grouping = Mapping[str, ColumnOrName]


@dataclass(frozen=True)
class TimeGrid:
    """Epoch-aligned timestamps at intervals of `step`, optionally from `start` to `end` inclusive.

    The window for a step at time t is the half-open interval (t - window, t].
    """

    step: timedelta = timedelta(seconds=10)
    start: datetime | None = None
    end: datetime | None = None

    def usable(self, samples: DataFrame, window: timedelta) -> DataFrame:
        """Filter to finite samples within the time range covered by the grid's windows."""
        if self.start:
            samples = samples.filter(col("ts") > lit(self.start - window))
        if self.end:
            samples = samples.filter(col("ts") <= lit(self.end))
        return samples.filter(is_finite("value"))

    def first_from(self, ts_micros: Column) -> Column:
        """Return the index of the first step at or after a timestamp in microseconds."""
        if self.start:
            ts_micros = greatest(ts_micros, lit(to_micros(self.start - EPOCH)))
        return ceil_div(ts_micros, to_micros(self.step))

    def last_before(self, ts_micros: Column) -> Column:
        """Return the index of the last step before a timestamp in microseconds."""
        if self.end:
            ts_micros = least(ts_micros, lit(to_micros(self.end - EPOCH) + 1))
        return floor_div(ts_micros - 1, to_micros(self.step))

    def instant(self, step_index: Column) -> Column:
        return timestamp_micros(step_index * to_micros(self.step)).alias("step")

    def steps(self, spark: SparkSession) -> DataFrame:
        """Return all steps of the grid. Requires both `start` and `end`."""
        first = -((EPOCH - self.start) // self.step)
        last = (self.end - EPOCH) // self.step
        return spark.range(first, last + 1, numPartitions=1).select(
            self.instant(col("id"))
        )


def _ascending_sequence(first: Column, last: Column) -> Column:
    return when(first <= last, sequence(first, last))


def _chunk_steps(grid: TimeGrid, start: Column, end: Column) -> Column:
    """Return the indices of the current chunk's steps in the time range [start, end)."""
    first_step = col("chunk") * STEPS_PER_CHUNK
    return _ascending_sequence(
        greatest(grid.first_from(start), first_step),
        least(grid.last_before(end), first_step + (STEPS_PER_CHUNK - 1)),
    )


def pack_samples(samples: DataFrame, window: timedelta, grid: TimeGrid) -> DataFrame:
    """Return one row per series and `chunk`, with the sorted `points` (at, value) in its windows."""
    ts_micros = unix_micros("ts")
    chunk_ids = _ascending_sequence(
        floor_div(grid.first_from(ts_micros), STEPS_PER_CHUNK),
        floor_div(grid.last_before(ts_micros + to_micros(window)), STEPS_PER_CHUNK),
    )
    point = struct(ts_micros.alias("at"), "value")
    return (
        grid.usable(samples, window)
        .select(*SERIES_KEYS, point.alias("point"), explode(chunk_ids).alias("chunk"))
        .groupBy(*SERIES_KEYS, "chunk")
        .agg(sort_array(collect_set("point")).alias("points"))
    )


def _with_group_columns(chunks: DataFrame, by: Grouping) -> DataFrame:
    """Add the `by` columns. Filters push down to the scan for plain columns, but not for labels."""
    computed = {name: value for name, value in by.items() if isinstance(value, Column)}
    chunks = chunks.withColumns(
        {name: col(by[name]) for name in by if name not in computed}
    )
    return with_columns_once(chunks, **computed) if computed else chunks


def _consecutive_pairs(points: Column) -> Column:
    """Pair each `point` with the `next` one, which is null for the last point."""
    return arrays_zip(
        points.alias("point"), F.slice(points, 2, size(points)).alias("next")
    )


def _reset_correction(step_indices: Column, width: int, grid: TimeGrid) -> Column:
    """For each step, sum the counter values immediately before the resets in its window."""

    def compute_corrections(resets: Column) -> Column:
        def sum_pre_reset_values(step_index: Column) -> Column:
            end = step_index * to_micros(grid.step)
            in_window = F.filter(
                resets, lambda x: (x.point.at > end - width) & (x.next.at <= end)
            )
            return aggregate(
                in_window.point.value, lit(0.0), lambda acc, value: acc + value
            )

        return transform(step_indices, sum_pre_reset_values)

    values = col("points.value")
    resets = F.filter(
        _consecutive_pairs(col("points")),
        lambda pair: pair.next.value < pair.point.value,
    )
    return when(values != sort_array(values), let(resets, compute_corrections))


def _window_bounds(
    chunks: DataFrame, by: Grouping, width: int, grid: TimeGrid
) -> DataFrame:
    """Return one row per chunk and step, with its window's `first` and `last` point indices.

    Window boundaries are sorted together with the timestamps, so a boundary's position gives the
    number of preceding points. This supports codegen, whereas a `filter` per step is interpreted.
    """
    timestamps = col("points.at")
    step_micros = to_micros(grid.step)
    step_indices = _chunk_steps(grid, timestamps[0], element_at(timestamps, -1) + width)

    def boundary_at(step_index: Column, offset: int) -> Column:
        return step_index * step_micros - offset + 1

    def merge_boundaries(offset: int) -> Column:
        first = boundary_at(step_indices[0], offset)
        last = boundary_at(element_at(step_indices, -1), offset)
        return sort_array(concat(timestamps, sequence(first, last, lit(step_micros))))

    def count_points_before(merged_col: str, offset: int) -> Column:
        position = array_position(merged_col, boundary_at(col("number"), offset)).cast(
            "int"
        )
        return position - 1 - col("steps_before")

    steps = chunks.select(
        *by,
        "points",
        _reset_correction(step_indices, width, grid).alias("lost"),
        merge_boundaries(width).alias("starts"),
        merge_boundaries(0).alias("ends"),
        step_indices.alias("numbers"),
    ).select("*", posexplode_outer("numbers").alias("steps_before", "number"))
    return with_columns_once(
        steps,
        first=count_points_before("starts", width),
        last=count_points_before("ends", 0) - 1,
    )


def chunk_increase(
    chunks: DataFrame, by: Grouping, window: timedelta, grid: TimeGrid
) -> DataFrame:
    """Compute `counter_increase` from samples already packed with the same window and grid."""
    first = get("points", "first")
    last = get("points", "last")
    num_intervals = col("last") - col("first")
    span = last.at - first.at
    end = col("number") * to_micros(grid.step)

    def extrapolate(gap: Column) -> Column:
        # A gap of at least 1.1 mean sample intervals means the series starts or ends in the window.
        return when(
            gap * num_intervals * 10 >= span * 11, span / num_intervals / 2
        ).otherwise(gap)

    raw_increase = last.value - first.value + or_zero(get("lost", "steps_before"))
    time_since_zero = when(raw_increase > 0, span * first.value / raw_increase)
    time_to_start = least(
        extrapolate(first.at - (end - to_micros(window))), time_since_zero
    )
    increase = raw_increase * (
        (span + time_to_start + extrapolate(end - last.at)) / span
    )
    return (
        _window_bounds(_with_group_columns(chunks, by), by, to_micros(window), grid)
        .filter((num_intervals > 0) & (span > 0))
        .select(*by, grid.instant(col("number")), increase.alias("value"))
    )


def counter_increase(
    samples: DataFrame, by: Grouping, window: timedelta, grid: TimeGrid
) -> DataFrame:
    """Compute each counter's increase over each step's window, adjusting for counter resets.

    Windows with fewer than two samples produce no row. The increase is extrapolated to the window
    boundaries, but never back past the time at which the counter would have been zero.
    """
    return chunk_increase(pack_samples(samples, window, grid), by, window, grid)


def per_second(increases: DataFrame, window: timedelta) -> DataFrame:
    return increases.withColumn("value", col("value") / window.total_seconds())


def counter_rate(
    samples: DataFrame, by: Grouping, window: timedelta, grid: TimeGrid
) -> DataFrame:
    """Compute each counter's `counter_increase` as a per-second rate."""
    return per_second(counter_increase(samples, by, window, grid), window)


def gauge_readings(
    samples: DataFrame, by: Grouping, grid: TimeGrid, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each series' latest sample at each step, provided its age is less than `lookback`."""
    valid_until = least(col("next.at"), col("point.at") + to_micros(lookback))
    return (
        _with_group_columns(pack_samples(samples, lookback, grid), by)
        .select(*by, "chunk", inline(_consecutive_pairs(col("points"))))
        .withColumn("number", explode(_chunk_steps(grid, col("point.at"), valid_until)))
        .select(*by, grid.instant(col("number")), "point.value")
    )


def aggregate_series(
    series: DataFrame, agg_func: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Aggregate series values, grouping by step and all `by` columns."""
    group_cols = series.drop("step", "value").columns
    return series.groupBy("step", *group_cols).agg(agg_func("value").alias("value"))


def histogram_quantile(bucket_rates: DataFrame, quantile: float) -> DataFrame:
    """Interpolate a quantile from the rates of cumulative buckets with numeric upper bound `le`.

    If the quantile falls in the +Inf bucket, the result is the highest finite bound. It is null if
    there is no +Inf bucket or there are no observations.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    group_cols = ["step", *bucket_rates.drop("step", "le", "value").columns]
    bucket_window = Window.partitionBy(*group_cols).orderBy("le")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_inf_bucket = col("le") == float("inf")
    buckets = (
        aggregate_series(bucket_rates)
        .withColumn("reached", F.max("value").over(running_window))
        .withColumns(
            {
                "rank": quantile
                * F.max(when(is_inf_bucket, col("reached"))).over(full_window),
                "lower": lag("le").over(bucket_window),
                "below": lag("reached", default=0.0).over(bucket_window),
            }
        )
    )
    rank = col("rank")
    lower_rank = col("below")
    upper_rank = col("reached")
    lower = coalesce("lower", lit(0.0))
    interpolated = lower + (col("le") - lower) * try_divide(
        rank - lower_rank, upper_rank - lower_rank
    )
    estimate = when(is_inf_bucket, col("lower")).otherwise(interpolated)
    contains_rank = (lower_rank < rank) & (rank <= upper_rank)
    return buckets.groupBy(*group_cols).agg(
        F.max(when(contains_rank, estimate)).alias("value")
    )


def observed_steps(samples: DataFrame, window: timedelta, grid: TimeGrid) -> DataFrame:
    """Return the steps whose window contains at least one finite sample."""
    ts_micros = unix_micros("ts")
    step_ranges = grid.usable(samples, window).select(
        grid.first_from(ts_micros).alias("first"),
        grid.last_before(ts_micros + to_micros(window)).alias("last"),
    )
    step_indices = step_ranges.distinct().select(
        explode(_ascending_sequence(col("first"), col("last")))
    )
    return step_indices.distinct().select(grid.instant(col("col")))


def fill_missing_steps(
    totals: DataFrame, steps: DataFrame, default: float = 0.0
) -> DataFrame:
    """Return one row per step for a single series of totals, filling gaps with `default`."""
    return steps.join(totals, "step", "left").select(
        "step", coalesce("value", lit(default)).alias("value")
    )
