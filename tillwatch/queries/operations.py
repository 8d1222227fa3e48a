"""Operational queries for production scoring: routing, rules, alerts, experiments and shadow testing."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.features.definition import compute_features
from tillwatch.features.velocity import rolling_count
from tillwatch.functions.metrics import Routing
from tillwatch.functions.times import HOUR, utc_week
from tillwatch.operators import monitoring
from tillwatch.operators.bursts import find_bursts
from tillwatch.operators.concordance import compare_rankings
from tillwatch.operators.confidence import backtest_thresholds
from tillwatch.operators.decisions import ab_test
from tillwatch.plans.thresholds import route_payments
from tillwatch.queries.inputs import read_table
from tillwatch.schema import DECISION, EMAIL, ID, SCORE, TIME
from tillwatch.sources.scratch import new_work_folder


def route_decisions(
    spark: SparkSession, data_dir: str, routing: Routing = Routing()
) -> DataFrame:
    """Write and return a block, review or allow decision for each scored payment."""
    scores = read_table(spark, data_dir, "score_log")
    return route_payments(scores, new_work_folder(spark, "decisions"), routing)


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two business rules: over ten payments per email in an hour, and high risk without 3-D Secure."""
    features = {"email_txn_last_1h": rolling_count(EMAIL, HOUR)}
    features_df = compute_features(
        read_table(spark, data_dir, "payments"), features, [ID, EMAIL, "is_threeds"]
    )
    scored = features_df.join(
        read_table(spark, data_dir, "score_log").select(ID, SCORE), ID, "left"
    )
    return monitoring.rule_flags(scored).drop(EMAIL, "is_threeds")


def payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more payments from the same email or card, with gaps of at most ten minutes."""
    return find_bursts(read_table(spark, data_dir, "payments"))


def weekly_performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly precision, recall and fraud rate, with alerts for missed targets and drift."""
    predictions = read_table(spark, data_dir, "score_log").dropna(subset=[DECISION])
    weekly_metrics = monitoring.period_metrics(
        predictions, utc_week(TIME).alias("week_start")
    )
    metric_columns = (
        "payments",
        "frauds",
        "tp",
        "fp",
        "precision",
        "recall",
        "fraud_rate",
        "rate_change",
    )
    alert_columns = ("precision_alert", "recall_alert", "drift_alert")
    return monitoring.with_drift(weekly_metrics, "week_start").select(
        "week_start", *metric_columns, *alert_columns
    )


def monthly_threshold_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each month at the threshold tuned on the previous month."""
    return monitoring.recalibrate_monthly(read_table(spark, data_dir, "score_log"))


def guarded_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each week at the previous week's threshold for 70% precision, with and without a confidence margin."""
    return backtest_thresholds(read_table(spark, data_dir, "score_log"))


def threshold_ab_test(
    spark: SparkSession,
    data_dir: str,
    lenient_threshold: float = 0.25,
    strict_threshold: float = 0.9785,
) -> DataFrame:
    """A/B test a lenient threshold against a strict one on a 50/50 traffic split."""
    return ab_test(
        read_table(spark, data_dir, "score_log"), lenient_threshold, strict_threshold
    )


def shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shadow and live scorers on the payments that both scored."""
    shadow_log = read_table(spark, data_dir, "shadow_log")
    return monitoring.compare_with_shadow(
        read_table(spark, data_dir, "score_log"), shadow_log
    )


def shadow_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for the live and shadow scorers and test whether the difference is statistically significant."""
    paired_scores = monitoring.pair_with_shadow(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "shadow_log"),
    )
    return compare_rankings(paired_scores, "live", "shadow")


def shadow_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shadow scorer's daily failures and latency percentiles against the 100 ms target."""
    return monitoring.daily_latency(read_table(spark, data_dir, "shadow_log"))


def review_queue_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize analyst review volume, outcomes and turnaround time by month and route."""
    reviews = read_table(spark, data_dir, "analyst_reviews")
    return monitoring.review_outcomes(read_table(spark, data_dir, "score_log"), reviews)
