"""Aggregates that support map-side partial aggregation, so a skewed key's rows are never collected in one task."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> Column:
    """Compute an order-independent 128-bit hash of a group's rows.

    Rows must be distinct and contain no nulls. Include a position column to make the hash order-sensitive.
    """
    return F.struct(
        F.bit_xor(F.xxhash64(F.lit(1), *columns)).alias("high"),
        F.bit_xor(F.xxhash64(F.lit(2), *reversed(columns))).alias("low"),
    )


def lower_median(column: str) -> Column:
    """Compute the exact median of an integer column, taking the lower middle value for even counts.

    The aggregation buffer holds one counter per distinct value, so its size is bounded for times and durations.
    """
    return F.expr(f"int(percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`))")
