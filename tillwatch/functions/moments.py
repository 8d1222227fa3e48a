"""Mergeable summary statistics: count ``n``, ``mean`` and sum of squared deviations ``m2``.

Merging follows Chan, Golub and LeVeque (1979). Unlike the naive sum-of-squares formula, it is
numerically stable for large, nearly equal prices.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    first,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def _moments_struct(n: Column, mean: Column, m2: Column) -> Column:
    return when(n > 0, struct(n.alias("n"), mean.alias("mean"), m2.alias("m2")))


def moments(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Compute the moments of the non-null values in a group or window frame; null if there are none."""
    aggregates = [count(value), avg(value), var_pop(value)]
    n, mean, variance = (
        [aggregate.over(window) for aggregate in aggregates] if window else aggregates
    )
    return _moments_struct(n, mean, n * variance)


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two disjoint sets of values. Either input may be null."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    mean_shift = delta * right["n"] / n
    merged = _moments_struct(
        n,
        left["mean"] + mean_shift,
        left["m2"] + right["m2"] + delta * mean_shift * left["n"],
    )
    return coalesce(merged, left, right)


def pool_moments(summary: Column, window: WindowSpec) -> Column:
    """Merge all summaries in a window frame, which must start at the beginning of its partition."""
    reference_mean = first(summary["mean"], ignorenulls=True).over(window)
    delta = summary["mean"] - coalesce(reference_mean, summary["mean"])
    n = F.sum(summary["n"]).over(window)
    mean_shift = F.sum(summary["n"] * delta).over(window) / n
    shifted_m2 = F.sum(summary["m2"] + summary["n"] * delta * delta).over(window)
    return _moments_struct(
        n,
        reference_mean + mean_shift,
        greatest(shifted_m2 - n * mean_shift * mean_shift, lit(0.0)),
    )


def sample_std(summary: Column) -> Column:
    """Return the sample standard deviation; null for fewer than two values."""
    return sqrt(try_divide(summary["m2"], summary["n"] - 1))
