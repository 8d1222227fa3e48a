"""Measure a column's daily drift from a baseline using the population stability index (PSI).

PSI needs no labels, so it can reveal a broken input or a new attack weeks before chargebacks arrive.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count_if,
    get,
    isnan,
    lit,
    log,
    struct,
    try_divide,
    when,
    window,
    zip_with,
)

from tillwatch.functions.times import DAY, utc_date
from tillwatch.operators.measures import GroupSum, RunningSum
from tillwatch.operators.windows import with_measures
from tillwatch.schema import SCORE, TIME
from tillwatch.sources.reports import observe_aggregates
from tillwatch.sources.scratch import temporarily

# Bin boundaries in thousandths of the baseline, counted from the top: deciles, plus finer bins
# in the upper tail, where scores drive decisions.
QUANTILE_CUTS = (5, 10, 20, 50, *range(100, 1000, 100))

# Pseudocount added to every bin so that the logarithm is defined for empty bins.
_PRIOR = 0.5


@dataclass(frozen=True)
class Baseline:
    """Baseline histogram of a ``column``: ascending lower bin ``edges`` and the row count of each bin.

    The first two ``counts`` are for missing values and for values below the first edge.
    """

    column: str
    edges: Sequence[float]
    counts: Sequence[int]

    def bin_number(self) -> Column:
        """Return a row's bin as an index into ``counts``."""
        value = _nan_to_null(self.column)
        bin_index = sum(((value >= edge).cast("int") for edge in self.edges), lit(1))
        return when(value.isNull(), 0).otherwise(bin_index)


@dataclass(frozen=True)
class DriftLimits:
    """A day has drifted if its PSI is at least ``index`` and is significant at the ``false_alarms`` level."""

    index: float = 0.1
    false_alarms: float = 0.001

    def __post_init__(self):
        if not 0 < self.false_alarms < 1:
            raise ValueError("false_alarms must lie between 0 and 1")


def fit_baseline(
    df: DataFrame, column: str = SCORE, cuts: Sequence[int] = QUANTILE_CUTS
) -> Baseline:
    """Compute exact quantile bins over all rows. Tied values share a bin, so there may be fewer bins than cuts.

    Null and NaN are treated as missing. Only one row per cut is collected to the driver.
    """
    value, frequency = col("value"), col("size")
    value_counts = df.groupBy(_nan_to_null(column).alias("value")).agg(
        F.count("*").alias("size")
    )
    value_counts, get_metrics = observe_aggregates(
        value_counts,
        F.sum(frequency).alias("rows"),
        F.sum(when(value.isNull(), frequency)).alias("missing"),
    )
    with temporarily(value_counts) as materialized_counts:
        total, missing = (get_metrics()[name] or 0 for name in ("rows", "missing"))
        sums = {
            "below": RunningSum((), frequency, inclusive=False),
            "known": GroupSum((), frequency),
        }
        ranked = with_measures(
            materialized_counts.filter(value.isNotNull()), sums, order=["value"]
        )
        cut_conditions = (
            1000 * (col("known") - col("below")) >= cut * col("known") for cut in cuts
        )
        quantiles = ranked.agg(
            *(
                F.max(when(condition, struct("value", "below")))
                for condition in cut_conditions
            )
        ).first()
    bin_starts = sorted({start for start in quantiles if start})
    cumulative_counts = [0, *(start["below"] for start in bin_starts), total - missing]
    return Baseline(
        column,
        [start["value"] for start in bin_starts],
        [missing, *(b - a for a, b in pairwise(cumulative_counts))],
    )


def daily_stability(
    df: DataFrame,
    baseline: Baseline,
    thresholds: DriftLimits = DriftLimits(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the PSI (``stability_index``) and a ``drifted`` flag per UTC day and group, in batch or streaming.

    Without drift, the PSI scaled by the two sample sizes is approximately chi-square distributed.
    ``noise_limit`` is its Laurent and Massart (2000) tail bound, which prevents false alerts on low-volume days.

    ``moved_bin`` is the bin that contributes most to the PSI, with ties going to the lowest bin.
    ``baseline_share`` and ``day_share`` are its proportions of the rows. Bin 0 holds missing values; any
    other bin covers ``moved_from`` <= value < ``moved_to``, where null means unbounded.

    Rows without a timestamp are excluded. No drift is reported against an empty baseline.
    """
    num_bins = len(baseline.counts)
    baseline_rows = sum(baseline.counts)
    payments = col("payments")
    binned = df.select(*by, TIME, baseline.bin_number().alias("_bin"))
    counts = array(
        *(count_if(col("_bin") == bin_index) for bin_index in range(num_bins))
    )
    day_window = window(TIME, f"{DAY.total_seconds():.0f} seconds")
    daily_counts = binned.groupBy(*by, day_window).agg(
        F.count("*").alias("payments"), counts.alias("_counts")
    )

    def psi_term(baseline_count: Column, day_count: Column) -> Column:
        expected = (baseline_count + _PRIOR) / (baseline_rows + _PRIOR * num_bins)
        actual = (day_count + _PRIOR) / (payments + _PRIOR * num_bins)
        return (actual - expected) * log(actual / expected)

    baseline_counts = array(*(lit(count).cast("long") for count in baseline.counts))
    edges = lit(list(baseline.edges)).cast("array<double>")
    psi = aggregate("_terms", lit(0.0), lambda acc, term: acc + term)
    moved_bin = array_position("_terms", array_max("_terms")) - 1
    dof = num_bins - 1
    neg_log_alpha = -math.log(thresholds.false_alarms)
    scale = 1 / payments + try_divide(lit(1), lit(baseline_rows))
    noise_limit = (dof + 2 * math.sqrt(dof * neg_log_alpha) + 2 * neg_log_alpha) * scale
    return daily_counts.withColumn(
        "_terms", zip_with(baseline_counts, "_counts", psi_term)
    ).select(
        *by,
        utc_date("window.start").alias("payment_day"),
        payments,
        col("_counts")[0].alias("missing"),
        psi.alias("stability_index"),
        noise_limit.alias("noise_limit"),
        ((psi >= thresholds.index) & (psi > noise_limit))
        .eqNullSafe(True)
        .alias("drifted"),
        moved_bin.alias("moved_bin"),
        get(edges, (moved_bin - 2).cast("int")).alias("moved_from"),
        get(edges, (moved_bin - 1).cast("int")).alias("moved_to"),
        try_divide(baseline_counts[moved_bin], lit(baseline_rows)).alias(
            "baseline_share"
        ),
        (col("_counts")[moved_bin] / payments).alias("day_share"),
    )


def _nan_to_null(column: str) -> Column:
    value = col(column).cast("double")
    return when(~isnan(value), value)
