"""Numeric helpers for binary flags, safe division and exact ratio comparisons."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# Added to price and mean denominators so that dividing by zero gives a large finite value.
EPSILON = 1e-9

# Holds the product of two row counts, which can overflow 64 bits.
_WIDE_INTEGER = "decimal(38,0)"


def flag(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("tinyint")


def ratio_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(part, whole), lit(0.0))


def nudged_ratio(part: Column, whole: Column) -> Column:
    """Return ``part / (whole + EPSILON)``; null if the adjusted denominator is zero."""
    return try_divide(part, whole + EPSILON)


def round_down(value: Column) -> Column:
    """Return the floor as a double. Spark's ``floor`` returns a bigint and saturates on overflow."""
    nearest = rint(value)
    return when(nearest > value, nearest - 1).otherwise(nearest)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def ratio_meets_target(part: Column, whole: Column, target: float) -> Column:
    """Check ``part / whole >= target`` for counts using exact arithmetic, so 7 of 10 meets 0.7."""
    threshold = Fraction(str(target))
    if threshold.denominator > 10_000:
        part = part.cast(_WIDE_INTEGER)
        whole = whole.cast(_WIDE_INTEGER)
    return part * threshold.denominator >= whole * threshold.numerator


def rate_change(before: tuple[Column, Column], after: tuple[Column, Column]) -> Column:
    """Return the relative change between two (count, total) rates; null if the baseline or a total is zero."""
    return try_divide(try_divide(*after), try_divide(*before)) - 1


def rate_is_stable(
    before: tuple[Column, Column], after: tuple[Column, Column], tolerance: float
) -> Column:
    """Check ``abs(rate_change) < tolerance`` using exact arithmetic; null if the change is null."""
    scaled_before = before[0].cast(_WIDE_INTEGER) * after[1]
    scaled_after = after[0].cast(_WIDE_INTEGER) * before[1]
    return when(
        scaled_before > 0,
        ~ratio_meets_target(
            F.abs(scaled_after - scaled_before), scaled_before, tolerance
        ),
    )


def hash_fraction(*values: Column | str) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)
