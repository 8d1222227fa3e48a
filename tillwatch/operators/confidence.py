"""Confidence bounds for precision and recall, and thresholds that meet their target out of sample.

The lowest threshold that meets a target in sample is partly fitted to noise, and misses it on new data about
half the time. A conservative threshold must meet the target with the lower confidence bound of its precision.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.metrics import (
    COUNTS,
    PRECISION_TARGET,
    binary_metrics,
    confusion_counts,
)
from tillwatch.functions.numbers import ratio_meets_target
from tillwatch.functions.times import utc_date, utc_week
from tillwatch.operators.curves import curve_points
from tillwatch.operators.payments import with_card_keys
from tillwatch.schema import CARD, DECISION, EMAIL, ID, LABEL, MERCHANT, SCORE, TIME

# At confidence 0.5 the bound equals the observed precision, so that threshold has no safety margin.
CONFIDENCES = (0.5, 0.95)


def wilson_bound(proportion: Column, trials: Column, quantile: float) -> Column:
    """Return the Wilson (1927) score bound for a proportion; a quantile below 0.5 gives a lower bound."""
    z = NormalDist().inv_cdf(quantile)
    adjusted_std = sqrt(proportion * (1 - proportion) * trials + z * z / 4)
    return proportion + (z * adjusted_std + z * z * (0.5 - proportion)) / (
        trials + z * z
    )


def lowest_confident_threshold(target: float, confidence: float) -> Column:
    """Aggregate ``curve_points`` to the lowest ``threshold`` whose ``precision_floor`` meets the target.

    The result is null if the rows are too few or too poorly ranked for any threshold to qualify. The bounds are
    pointwise and the lowest of many thresholds is selected, so actual confidence is somewhat below nominal.
    """
    lower_bound = wilson_bound(col("precision"), col("tp") + col("fp"), 1 - confidence)
    point = struct(
        "threshold",
        col("precision").alias("tuned_precision"),
        lower_bound.alias("precision_floor"),
    )
    return F.min(when(lower_bound >= target, point))


def backtest_thresholds(
    scores: DataFrame,
    target: float = PRECISION_TARGET,
    confidences: Sequence[float] = CONFIDENCES,
) -> DataFrame:
    """Tune a threshold per week and ``confidence`` level, and evaluate it on the following week.

    Rows with a null score are excluded. A null threshold flags nothing and gives a null ``target_held``.
    """
    scored = scores.filter(isnotnull(SCORE)).select(
        utc_week(TIME).alias("week_start"), LABEL, SCORE
    )
    threshold_aggs = (
        struct(
            lit(float(level)).alias("confidence"),
            lowest_confident_threshold(target, level).alias("point"),
        )
        for level in dict.fromkeys(confidences)
    )
    weekly_thresholds = (
        curve_points(scored, ["week_start"])
        .groupBy("week_start")
        .agg(array(*threshold_aggs).alias("choices"))
    )
    tuned = weekly_thresholds.select(
        date_add("week_start", 7).alias("week_start"), inline("choices")
    )
    tuned = tuned.select("week_start", "confidence", "point.*")

    # Small enough to broadcast: one row per calendar week and confidence level.
    grouped = scored.join(broadcast(tuned), "week_start").groupBy(*tuned.columns)
    counts = grouped.agg(
        *confusion_counts((col(SCORE) >= col("threshold")).eqNullSafe(True))
    )
    flagged_count = col("tp") + col("fp")
    target_held = when(
        flagged_count > 0, ratio_meets_target(col("tp"), flagged_count, target)
    ).alias("target_held")
    return counts.withColumns(binary_metrics()).select(
        *tuned.columns, *COUNTS[:3], "precision", "recall", target_held
    )


def clustered_intervals(
    decisions: DataFrame, cluster_keys: Mapping[str, Column], confidence: float = 0.95
) -> DataFrame:
    """Compute cluster-robust confidence intervals for the ``precision`` and ``recall`` of logged decisions.

    Payments from one stolen card tend to be caught or missed together, so they carry less information than
    independent payments. For each ``unit``, rows with the same key form a cluster, and a row with a null key is
    its own cluster. ``standard_error`` is that of a ratio of cluster totals (Cochran, 1977), and ``design_effect``
    is the ratio of its variance to the variance under independence. The result is a Wilson interval, with
    ``trials`` divided by the design effect when that exceeds 1.

    A metric with no trials has no row; with a single cluster, its standard error and interval are null.
    Clusters are pre-aggregated before the shuffle, so large clusters do not cause skew.
    """
    is_fraud = col(LABEL) == 1
    is_flagged = col(DECISION) == 1
    memberships = []
    for unit, key in cluster_keys.items():
        singleton_id = when(key.isNull(), col(ID)).alias("own")
        memberships.append(
            struct(
                lit(unit).alias("unit"), key.cast("string").alias("key"), singleton_id
            )
        )
    members = _drop_true_negatives(decisions).select(
        LABEL, DECISION, inline(array(*memberships))
    )
    conditions = {
        "hits": is_fraud & is_flagged,
        "precision": is_flagged,
        "recall": is_fraud,
    }
    clusters = members.groupBy("unit", "key", "own").agg(
        *(count_if(conditions[name]).alias(name) for name in conditions)
    )
    unpivoted = clusters.unpivot(
        ["unit", "hits"], ["precision", "recall"], "metric", "size"
    ).filter(col("size") > 0)

    hits = col("hits").cast("double")
    misses = (col("size") - col("hits")).cast("double")
    trials = F.sum("size")
    cluster_count = count("*")
    proportion = F.sum(hits) / trials
    residual_sum_squares = (
        (1 - proportion) ** 2 * F.sum(hits * hits)
        - 2 * proportion * (1 - proportion) * F.sum(hits * misses)
        + proportion**2 * F.sum(misses * misses)
    )
    clustered_variance = try_divide(
        greatest(residual_sum_squares, lit(0.0)) * cluster_count, cluster_count - 1
    )
    summary = unpivoted.groupBy("unit", "metric").agg(
        cluster_count.alias("clusters"),
        trials.alias("trials"),
        proportion.alias("estimate"),
        (sqrt(clustered_variance) / trials).alias("standard_error"),
        try_divide(clustered_variance, trials * proportion * (1 - proportion)).alias(
            "design_effect"
        ),
    )
    effective_trials = when(
        col("clusters") > 1, col("trials") / greatest("design_effect", lit(1.0))
    )
    quantiles = {"low": (1 - confidence) / 2, "high": (1 + confidence) / 2}
    return summary.withColumns(
        {
            bound: wilson_bound(col("estimate"), effective_trials, quantiles[bound])
            for bound in quantiles
        }
    )


def intervals_by_entity(
    decisions: DataFrame, payments: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute ``clustered_intervals`` by payment, email, card, merchant and day. Use the widest for planning."""
    enriched = _drop_true_negatives(decisions).join(
        with_card_keys(payments).select(ID, EMAIL, CARD, MERCHANT), ID, "left"
    )
    keys = {"payment": ID, "email": EMAIL, "card": CARD, "merchant": MERCHANT}
    return clustered_intervals(
        enriched,
        {unit: col(keys[unit]) for unit in keys} | {"day": utc_date(TIME)},
        confidence,
    )


def _drop_true_negatives(decisions: DataFrame) -> DataFrame:
    """Drop null decisions and true negatives. Most payments are true negatives, which affect neither metric."""
    return decisions.filter(
        isnotnull(DECISION) & ((col(LABEL) == 1) | (col(DECISION) == 1))
    )
