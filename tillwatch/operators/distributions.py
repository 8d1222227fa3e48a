"""Distributions of numeric features: exact medians, box plot statistics and approximate quantiles."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tillwatch.operators.measures import GroupSum, RunningSum
from tillwatch.operators.melting import PLACE, VALUE, column_name, melt
from tillwatch.operators.windows import with_measures
from tillwatch.schema import LABEL
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import materialize, temporarily

_GROUP_KEY = (PLACE, LABEL)
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_stats(
    rows: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float = 1.5,
    log_scale_above: float = 1000,
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per column and class.

    Whiskers end at the last value within ``iqr_multiplier`` interquartile ranges of the box. Quartiles
    come from running counts over the distinct values, so no task holds a whole column.
    """
    value_counts = (
        _melt_non_null(rows, columns)
        .groupBy(*_GROUP_KEY, VALUE)
        .agg(F.count("*").alias("repeats"))
    )
    value_counts = materialize(value_counts)
    value, frequency = col(VALUE), col("repeats")
    measures = {
        "up_to": RunningSum(_GROUP_KEY, frequency),
        "size": GroupSum(_GROUP_KEY, frequency),
    }
    quartiles = (
        with_measures(value_counts, measures, order=[VALUE])
        .groupBy(*_GROUP_KEY)
        .agg(
            *[
                _quantile(probability).alias(name)
                for name, probability in _QUARTILES.items()
            ]
        )
    )

    margin = iqr_multiplier * (col("q3") - col("q1"))
    is_inlier = value.between(col("q1") - margin, col("q3") + margin)
    # Small enough to broadcast: at most two rows of quartiles per column.
    summary = (
        value_counts.join(broadcast(quartiles), list(_GROUP_KEY))
        .groupBy(*_GROUP_KEY, *_QUARTILES)
        .agg(
            F.sum(frequency).alias("n"),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(frequency)).alias("outliers"),
            F.max(value).alias("highest"),
        )
    )
    use_log_scale = F.max("highest").over(Window.partitionBy(PLACE)) > log_scale_above
    return summary.select(
        column_name(columns),
        LABEL,
        "n",
        *_QUARTILES,
        "whisker_low",
        "whisker_high",
        "outliers",
        use_log_scale.alias("log_scale"),
    )


def approx_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per column and class, with a relative rank error of at most 1 / accuracy."""
    estimates = percentile_approx(
        VALUE, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        _melt_non_null(rows, columns)
        .groupBy(*_GROUP_KEY)
        .agg(
            F.count("*").alias("n"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("at"),
        )
        .select("*", explode("at").alias("percent", "estimate"))
        .select(column_name(columns), LABEL, "percent", "n", "estimate")
    )


def exact_medians(
    rows: DataFrame, columns: Sequence[str], size: int, sample_rows: int = 20_000
) -> dict[str, tuple[float, int]]:
    """Return the exact median and count of non-null, non-NaN values for each column that has any.

    A bounded sample of the ``size`` input rows gives lower and upper bounds for each median. Values outside
    them are counted only as below or above, so about 3% of all values are shuffled. For flags and small counts
    the bounds are usually equal, and three counts verify that candidate. A column whose median falls outside
    its bounds is recomputed without them.
    """
    numeric_df = rows.selectExpr(
        *(f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in columns)
    )
    sample = numeric_df.sample(min(1.0, sample_rows / max(size, 1)), seed=0).toArrow()
    sampled = {name: sample[name].drop_null().to_numpy() for name in columns}
    bounds = {name: _bracket_median(values) for name, values in sampled.items()}
    candidates = {name: low for name, (low, high) in bounds.items() if low == high}
    bracketed_exprs = [
        _bracketed(name, values)
        for name, values in sampled.items()
        if name not in candidates
    ]
    verified, computed = run_concurrently(
        rows.sparkSession,
        lambda: _verify_medians(numeric_df, candidates) if candidates else {},
        lambda: (
            _medians(numeric_df.selectExpr(*bracketed_exprs)) if bracketed_exprs else {}
        ),
    )
    medians = verified | computed
    retry_cols = [
        name for name, (median, _) in medians.items() if not math.isfinite(median)
    ]
    return medians | _medians(numeric_df.select(*retry_cols)) if retry_cols else medians


def _bracket_median(sampled: np.ndarray) -> list[float]:
    """Return the values four standard errors below and above the sample median."""
    margin = 2 / math.sqrt(len(sampled) + 1)
    if margin >= 0.5:
        return [-math.inf, math.inf]
    return np.quantile(sampled, [0.5 - margin, 0.5 + margin], method="nearest").tolist()


def _verify_medians(
    numbers: DataFrame, candidates: dict[str, float]
) -> dict[str, tuple[float, int]]:
    """Accept each candidate median with fewer than half of the values on each side; return NaN for the rest."""
    count_exprs = (
        f"array(count(`{name}`), count_if(`{name}` < double('{candidate!r}')), count_if(`{name}` > double('{candidate!r}')))"
        for name, candidate in candidates.items()
    )
    return {
        name: (candidate + 0.0 if 2 * max(below, above) < count else math.nan, count)
        for (name, candidate), (count, below, above) in zip(
            candidates.items(), numbers.selectExpr(*count_exprs).first()
        )
    }


def _bracketed(name: str, sampled: np.ndarray) -> str:
    """Build a SQL expression that replaces values outside the sample's median bounds with -inf or inf."""
    low, high = _bracket_median(sampled)
    when_below, when_above = (
        f"WHEN `{name}` {op} double('{bound!r}')"
        for op, bound in (("<", low), (">", high))
    )
    return f"CASE {when_below} THEN double('-inf') {when_above} THEN double('inf') ELSE `{name}` END AS `{name}`"


def _medians(numbers: DataFrame) -> dict[str, tuple[float, int]]:
    columns = numbers.columns
    frequency = col("count")
    measures = {
        "up_to": RunningSum((PLACE,), frequency),
        "size": GroupSum((PLACE,), frequency),
    }
    with temporarily(
        melt(numbers, columns, "double").dropna().groupBy(PLACE, VALUE).count()
    ) as value_counts:
        median_rows = (
            with_measures(value_counts, measures, [VALUE])
            .groupBy(PLACE)
            .agg(_quantile(0.5), F.max("size"))
            .collect()
        )
    return {columns[index]: (median, count) for index, median, count in median_rows}


def _melt_non_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return melt(rows, columns, "double", LABEL).filter(col(VALUE).isNotNull())


def _quantile(share: float) -> Column:
    """Compute a quantile by linear interpolation between the two values around its zero-based position."""
    position = (col("size") - 1) * share
    lower, upper = (
        F.min(when(col("up_to") > rank, col(VALUE)))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))
