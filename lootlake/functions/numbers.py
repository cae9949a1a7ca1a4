"""Exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, call_function, coalesce, lit, pmod, when

from lootlake.functions.columns import ColumnOrName, as_column


def truncated_div(value: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", value, lit(divisor))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Return the integer quotient, rounded toward negative infinity."""
    value = as_column(value).cast("bigint")
    return truncated_div(value - pmod(value, lit(divisor)), divisor)


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    """Return the integer quotient, rounded toward positive infinity."""
    return floor_div(as_column(value).cast("bigint") + (divisor - 1), divisor)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 0
) -> Column:
    """Round the exact ratio of two integers to `digits` decimal places, half away from zero.

    Float or decimal division would cause double rounding. Returns a bigint if `digits` is 0 and a
    double otherwise, or null if the denominator is not positive.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale = 10**digits
    doubled = F.abs(numerator).cast("decimal(30, 0)") * (2 * scale)
    magnitude = when(
        denominator > 0, truncated_div(doubled + denominator, denominator * 2)
    )
    scaled = when(numerator < 0, -magnitude).otherwise(magnitude)
    return scaled / scale if digits else scaled


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a double is finite. NaN is excluded because Spark orders it above infinity."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array as a bigint, or 0 if the array is empty."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
