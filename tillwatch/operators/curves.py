"""Exact precision-recall curves and threshold selection.

Every distinct score is a candidate threshold that flags rows scoring at or above it.
Rows with a null score are excluded. Ties between candidates resolve to the lowest threshold.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tillwatch.functions.metrics import (
    PRECISION_TARGET,
    Costs,
    binary_metrics,
    financial_impact,
)
from tillwatch.functions.numbers import (
    nudged_ratio,
    ratio_or_zero,
    ratio_meets_target,
    sum_or_zero,
)
from tillwatch.operators.measures import GroupSum, RunningSum
from tillwatch.operators.windows import with_measures
from tillwatch.schema import LABEL, SCORE

# Used when no score meets the precision target.
DEFAULT_THRESHOLD = 0.5

REPEATS = "repeats"

_POINT_COLUMNS = ("threshold", "tp", "fp")


def count_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per group, label and score as ``REPEATS``. Curves rescan their input and need only these counts."""
    return scores.groupBy(*by, LABEL, SCORE).agg(count("*").alias(REPEATS))


def curve_points(
    scores: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Compute confusion counts and metrics per group, using each distinct score as the threshold.

    For pre-aggregated input, ``weight_col`` names the column holding each row's payment count.
    """
    by = tuple(by)
    weight = col(weight_col) if weight_col else lit(1)
    scored = scores.filter(col(SCORE).isNotNull()).select(
        *by,
        (-col(SCORE)).alias("descent"),
        (weight * col(LABEL).cast("bigint")).alias("new_frauds"),
        (weight * (1 - col(LABEL)).cast("bigint")).alias("new_legit"),
    )
    score_counts = scored.groupBy(*by, "descent").agg(
        F.sum("new_frauds").alias("new_frauds"), F.sum("new_legit").alias("new_legit")
    )
    frauds = col("new_frauds")
    legit = col("new_legit")
    measures = {
        "tp": RunningSum(by, frauds),
        "fp": RunningSum(by, legit),
        "frauds": GroupSum(by, frauds),
        "payments": GroupSum(by, frauds + legit),
    }
    points = with_measures(score_counts, measures, order=["descent"], unmerged=scored)
    return _with_metrics(points.withColumn("threshold", 0.0 - col("descent")))


def pr_curve(scores: DataFrame) -> DataFrame:
    """Return the full curve, including the end point (precision 1, recall 0) with a null threshold."""
    end_point = scores.sparkSession.sql("SELECT CAST(NULL AS DOUBLE), 0L, 0L, 1D, 0D")
    return (
        curve_points(scores)
        .select(*_POINT_COLUMNS, "precision", "recall")
        .union(end_point)
    )


def average_precision(
    scores: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Return each group's size and the non-interpolated area under its precision-recall curve."""
    return curve_points(scores, by, weight_col).groupBy(*by).agg(*_curve_summary())


def best_f1_threshold(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest-F1 point and the average precision for each group that has scores."""
    precision = col("precision")
    recall = col("recall")
    f1 = nudged_ratio(2 * precision * recall, precision + recall)
    best = _choose_point(scores, by, _best_point_by(f1))
    return best.filter(col("threshold").isNotNull()).withColumn("f1", f1)


def best_benefit_threshold(scores: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Return the point with the highest net benefit, even if negative, or no row if there are no scores."""
    impact = financial_impact(costs)
    best = _choose_point(scores, (), _best_point_by(impact["net_benefit"]))
    return best.filter(col("threshold").isNotNull()).withColumns(impact)


def threshold_for_precision(
    scores: DataFrame, target: float = PRECISION_TARGET, by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-recall point that meets the precision target for each group.

    If there is none, fall back to the point at ``DEFAULT_THRESHOLD`` with ``target_met`` set to false.
    """
    default = _lowest_threshold_point(col("threshold") >= DEFAULT_THRESHOLD)
    default = default.withField("threshold", lit(DEFAULT_THRESHOLD))
    return _choose_point(scores, by, _point_meeting_target(target, otherwise=default))


def thresholds_for_precisions(
    scores: DataFrame, target_percents: Sequence[int]
) -> DataFrame:
    """Return the best point per precision target, or the highest-precision point if a target cannot be met."""
    max_precision_point = _best_point_by(col("precision"))
    point_aggs = [
        _point_meeting_target(percent / 100, max_precision_point).withField(
            "target_percent", lit(percent)
        )
        for percent in target_percents
    ]
    summary = curve_points(scores).agg(
        *_curve_summary(), array(*point_aggs).alias("choices")
    )
    selected = summary.filter(col("payments") > 0).select("*", inline("choices"))
    return _with_metrics(selected.drop("choices"))


def approx_pr_curve(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return 100 points at roughly 1% to 100% recall, using two scans with minimal shuffling.

    Only the thresholds are approximate, with a recall error of at most ``1 / accuracy``; the
    counts at each threshold are exact.
    """
    scored = scores.filter(col(SCORE).isNotNull())
    quantiles = [1 - percent / 100 for percent in range(1, 101)]
    approx_thresholds = percentile_approx(SCORE, quantiles, accuracy)
    fraud_count, thresholds = (
        scored.filter(col(LABEL) == 1).agg(count("*"), approx_thresholds).first()
    )

    edges = [-math.inf, *sorted(set(thresholds or [DEFAULT_THRESHOLD])), math.inf]
    # Add zero to normalize -0.0 to 0.0, since the bucket search treats them as different values.
    bucketizer = Bucketizer(
        splits=[edge + 0.0 for edge in edges], inputCol=SCORE, outputCol="bucket"
    )
    buckets = bucketizer.transform(scored.withColumn(SCORE, col(SCORE) + 0.0)).groupBy(
        "bucket"
    )
    descending_window = Window.orderBy(desc("bucket"))
    points = buckets.agg(F.sum(LABEL).alias("hits"), count("*").alias("rows")).select(
        lit(edges)[col("bucket").cast("int")].alias("threshold"),
        F.sum("hits").over(descending_window).alias("tp"),
        F.sum(col("rows") - col("hits")).over(descending_window).alias("fp"),
    )
    exploded_thresholds = posexplode(lit(thresholds).cast("array<double>")).alias(
        "index", "wanted"
    )
    tp, fp = col("tp"), col("fp")
    return (
        points.select("*", exploded_thresholds)
        .filter(col("wanted") == col("threshold"))
        .select(
            (col("index") + 1).alias("recall_percent"),
            lit(fraud_count).cast("bigint").alias("frauds"),
            *_POINT_COLUMNS,
            ratio_or_zero(tp, tp + fp).alias("precision"),
            ratio_or_zero(tp, lit(fraud_count)).alias("recall"),
        )
    )


def _choose_point(scores: DataFrame, by: Sequence[str], point_agg: Column) -> DataFrame:
    summary = (
        curve_points(scores, by)
        .groupBy(*by)
        .agg(*_curve_summary(), point_agg.alias("point"))
    )
    return _with_metrics(summary.select("*", "point.*").drop("point"))


def _curve_summary() -> list[Column]:
    frauds = col("new_frauds")
    return [
        sum_or_zero(frauds + col("new_legit")).alias("payments"),
        sum_or_zero(frauds).alias("frauds"),
        ratio_or_zero(F.sum(frauds * col("precision")), F.sum(frauds)).alias(
            "average_precision"
        ),
    ]


def _best_point_by(metric: Column) -> Column:
    return max_by(struct(*_POINT_COLUMNS), struct(metric, "descent"))


def _lowest_threshold_point(is_eligible: Column) -> Column:
    """Return the eligible point with the lowest threshold, which also flags the most rows."""
    counts = [
        coalesce(F.max(when(is_eligible, col(name))), lit(0)).alias(name)
        for name in ("tp", "fp")
    ]
    return struct(
        F.min(when(is_eligible, col("threshold"))).alias("threshold"), *counts
    )


def _point_meeting_target(target: float, otherwise: Column) -> Column:
    best = _lowest_threshold_point(
        ratio_meets_target(col("tp"), col("tp") + col("fp"), target)
    )
    target_met = best["threshold"].isNotNull()
    return (
        when(target_met, best).otherwise(otherwise).withField("target_met", target_met)
    )


def _with_metrics(points: DataFrame) -> DataFrame:
    frauds = col("frauds")
    negative_counts = {
        "fn": frauds - col("tp"),
        "tn": col("payments") - frauds - col("fp"),
    }
    return points.withColumns(negative_counts).withColumns(binary_metrics())
