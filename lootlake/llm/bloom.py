"""A Bloom filter of fixed size in plain SQL, which spares a shuffle most rows that cannot join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftrightunsigned

SLOT_BITS = 20


def _slot(column: str, slot_bits: int) -> Column:
    return shiftrightunsigned(column, 64 - slot_bits)


def _bloom_mask(column: str) -> Column:
    bits = (
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return expr(" | ".join(bits))


def bloom_filter_rows(
    rows: DataFrame, wanted: DataFrame, column: str, slot_bits: int = SLOT_BITS
) -> DataFrame:
    """All rows whose 64-bit hash in `column` occurs in `wanted`, and a few others.

    The filter has at most 2 ** slot_bits rows of 64 bits however much is wanted, so it can always
    be broadcast. The default lets under 1% of the other rows pass for four million wanted hashes.
    """
    slots = wanted.groupBy(_slot(column, slot_bits).alias("_slot")).agg(
        bit_or(_bloom_mask(column)).alias("_bits")
    )
    has_all_bits = col("_bits").bitwiseAND(_bloom_mask(column)) == _bloom_mask(column)
    matches = (col("_slot") == _slot(column, slot_bits)) & has_all_bits
    return rows.join(broadcast(slots), matches).drop("_slot", "_bits")
