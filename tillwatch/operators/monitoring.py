"""Production model monitoring: alerts, recalibration, shadow scoring, rules and review outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
)

from tillwatch.functions.metrics import (
    COUNTS,
    PRECISION_TARGET,
    RATE_TOLERANCE,
    RECALL_TARGET,
    Routing,
    binary_metrics,
    class_counts,
    confusion_counts,
    missed_targets,
)
from tillwatch.functions.numbers import rate_change, rate_is_stable, ratio_meets_target
from tillwatch.functions.times import hours_between, utc_date, utc_month
from tillwatch.operators.curves import average_precision, threshold_for_precision
from tillwatch.operators.decisions import confusions
from tillwatch.operators.reviews import FOUND_FRAUD, get_latest_verdicts
from tillwatch.schema import DECISION, EMAIL, ID, LABEL, MERCHANT, SCORE, TIME
from tillwatch.sources.scratch import materialize


def period_metrics(
    decisions: DataFrame,
    period: Column,
    precision_target: float = PRECISION_TARGET,
    recall_target: float = RECALL_TARGET,
) -> DataFrame:
    """Compute counts, classification metrics, fraud rate and target alerts per period. Supports streams."""
    counts = decisions.groupBy(period).agg(
        *class_counts(), *confusion_counts(col(DECISION) == 1)
    )
    return counts.withColumns(
        {
            **binary_metrics(),
            "fraud_rate": col("frauds") / col("payments"),
            **missed_targets(precision_target, recall_target),
        }
    )


def with_drift(
    metrics: DataFrame, period: str, tolerance: float = RATE_TOLERANCE
) -> DataFrame:
    """Compare each period's fraud rate with the pooled rate of all earlier periods."""
    # The input has only one row per period, so this unpartitioned window stays small.
    prior_periods = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    baseline = F.sum("frauds").over(prior_periods), F.sum("payments").over(
        prior_periods
    )
    current = col("frauds"), col("payments")
    drifted = coalesce(~rate_is_stable(baseline, current, tolerance), lit(False))
    return metrics.withColumns(
        {"rate_change": rate_change(baseline, current), "drift_alert": drifted}
    )


def recalibrate_monthly(
    scores: DataFrame, target: float = PRECISION_TARGET
) -> DataFrame:
    """Tune the precision threshold on each month and evaluate it on the following month."""
    scored = scores.filter(col(SCORE).isNotNull()).withColumn(
        "score_month", utc_month(TIME)
    )
    thresholds = threshold_for_precision(scored, target, by=["score_month"]).select(
        add_months("score_month", 1).alias("score_month"),
        "threshold",
        col("precision").alias("tuned_precision"),
    )
    tp = col("tp")
    flagged = col("tp") + col("fp")
    target_met = ((flagged > 0) & ratio_meets_target(tp, flagged, target)).alias(
        "target_held"
    )
    # The thresholds have one row per month, so they are small enough to broadcast.
    return (
        scored.join(broadcast(thresholds), "score_month")
        .groupBy(*thresholds.columns)
        .agg(*confusion_counts(col(SCORE) >= col("threshold")))
        .withColumns(binary_metrics())
        .select(*thresholds.columns, *COUNTS[:3], "precision", "recall", target_met)
    )


def merchant_quality(
    scores: DataFrame, payments: DataFrame, target: float = PRECISION_TARGET
) -> DataFrame:
    """Compute average precision and a threshold per merchant; unmatched scores fall under a null merchant."""
    merchant_scores = scores.select(ID, LABEL, SCORE).join(
        payments.select(ID, MERCHANT), ID, "left"
    )
    return threshold_for_precision(
        materialize(merchant_scores.drop(ID)), target, by=[MERCHANT]
    )


def pair_with_shadow(scores: DataFrame, shadow_calls: DataFrame) -> DataFrame:
    """Return the id, label, ``live`` score and latest ``shadow`` score of each payment scored by both models."""
    latest_score = F.max(struct("logged_at", SCORE))[SCORE].alias("shadow")
    shadow = shadow_calls.filter(col(SCORE).isNotNull()).groupBy(ID).agg(latest_score)
    live = scores.filter(col(SCORE).isNotNull()).select(
        ID, LABEL, col(SCORE).alias("live")
    )
    return live.join(shadow, ID)


def compare_with_shadow(
    scores: DataFrame, shadow_calls: DataFrame, threshold: float = Routing.review_from
) -> DataFrame:
    """Return one row of metrics each for the live and shadow models, on the payments scored by both."""
    paired_scores = materialize(pair_with_shadow(scores, shadow_calls).drop(ID))

    flagged = {scorer: col(scorer) >= threshold for scorer in ("live", "shadow")}
    shared_tp = count_if(flagged["live"] & flagged["shadow"] & (col(LABEL) == 1))
    outcomes = confusions(
        paired_scores, "scorer", flagged, *class_counts(), shared_tp.alias("shared")
    )
    avg_precisions = average_precision(
        paired_scores.unpivot(LABEL, list(flagged), "scorer", SCORE), by=["scorer"]
    )
    return outcomes.join(
        avg_precisions.select("scorer", "average_precision"), "scorer", "left"
    ).select(
        "scorer",
        "payments",
        "frauds",
        "tp",
        "fp",
        (col("tp") - col("shared")).alias("caught_alone"),
        "precision",
        "recall",
        coalesce("average_precision", lit(0.0)).alias("average_precision"),
    )


def daily_latency(
    calls: DataFrame, target_ms: float = 100, accuracy: int = 10_000
) -> DataFrame:
    """Compute daily distinct, failed and slow call counts, and latency percentiles with relative error 1 / accuracy."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "latency_ms", [p / 100 for p in percentiles], accuracy
    )
    return (
        calls.distinct()
        .groupBy(utc_date("logged_at").alias("log_date"))
        .agg(
            count("*").alias("calls"),
            count_if(col(SCORE).isNull()).alias("failed_calls"),
            count_if(col("latency_ms") >= target_ms).alias("slow_calls"),
            *[
                estimates[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def rule_flags(
    payments: DataFrame,
    max_per_hour: int = 10,
    risk_threshold: float = Routing.review_from,
) -> DataFrame:
    """Flag payments whose email exceeds the hourly velocity limit, and risky payments without 3-D Secure.

    Requires ``email_txn_last_1h`` and a score column, which may be null.
    """
    exceeds_velocity = (col("email_txn_last_1h") > max_per_hour) & col(
        EMAIL
    ).isNotNull()
    is_risky = coalesce(col(SCORE) >= risk_threshold, lit(False))
    risky_without_3ds = is_risky & ~col("is_threeds").eqNullSafe(1)
    return payments.withColumns(
        {
            "velocity_rule": exceeds_velocity,
            "threeds_rule": risky_without_3ds,
            "flagged": exceeds_velocity | risky_without_3ds,
        }
    )


def review_outcomes(
    scores: DataFrame, reviews: DataFrame, routing: Routing = Routing()
) -> DataFrame:
    """Aggregate analyst review counts, verdicts and time to first review by month and routing decision."""
    verdict = col(FOUND_FRAUD)
    return (
        scores.join(get_latest_verdicts(reviews), ID, "left")
        .groupBy(
            utc_month(TIME).alias("payment_month"), routing.decide().alias("decision")
        )
        .agg(
            count("*").alias("payments"),
            count(verdict).alias("reviewed"),
            count_if(verdict == 1).alias("confirmed"),
            count_if(verdict == 0).alias("cleared"),
            count_if(verdict != col(LABEL)).alias("label_conflicts"),
            avg(hours_between(TIME, "first_reviewed_at")).alias("avg_hours_to_review"),
        )
    )
