"""Precision-recall curves, threshold selection and evaluation reports for the score log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from tillwatch.functions.metrics import COUNTS, Costs
from tillwatch.functions.times import format_month
from tillwatch.operators import curves, decisions
from tillwatch.operators.bootstrap import threshold_intervals
from tillwatch.operators.confidence import intervals_by_entity
from tillwatch.operators.monitoring import merchant_quality
from tillwatch.plans import thresholds
from tillwatch.queries.inputs import read_table, table_path
from tillwatch.schema import DECISION, MERCHANT, TIME
from tillwatch.sources.scratch import new_work_folder


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return curves.pr_curve(read_table(spark, data_dir, "score_log"))


def approx_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the precision-recall curve with 100 points for plotting."""
    return curves.approx_pr_curve(read_table(spark, data_dir, "score_log"))


def average_precision_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision per month and overall (period ``all``)."""
    periods = explode(array(format_month(TIME), lit("all")))
    scores = read_table(spark, data_dir, "score_log").withColumn("period", periods)
    fraud_rate = (col("frauds") / col("payments")).alias("fraud_rate")
    period_metrics = curves.average_precision(scores, by=["period"])
    return period_metrics.select(
        "period", "payments", "frauds", fraud_rate, "average_precision"
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1, with its confusion matrix counts."""
    operating_point = curves.best_f1_threshold(read_table(spark, data_dir, "score_log"))
    return operating_point.select("threshold", *COUNTS, "precision", "recall", "f1")


def best_benefit_threshold(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Return the threshold that maximizes net financial benefit."""
    operating_point = curves.best_benefit_threshold(
        read_table(spark, data_dir, "score_log"), costs
    )
    financial_columns = (
        "fraud_prevented",
        "fraud_missed",
        "review_cost",
        "net_benefit",
    )
    return operating_point.select("threshold", "tp", "fp", "fn", *financial_columns)


def precision_target_thresholds(
    spark: SparkSession,
    data_dir: str,
    target_percents: Sequence[int] = (50, 60, 70, 80, 90, 95, 99),
) -> DataFrame:
    """Return the threshold and recall for each precision target, or the best achievable point if it cannot be met."""
    operating_points = curves.thresholds_for_precisions(
        read_table(spark, data_dir, "score_log"), target_percents
    )
    return operating_points.select(
        "target_percent", "threshold", "tp", "fp", "precision", "recall", "target_met"
    )


def merchant_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision and the precision-targeted threshold for each merchant."""
    merchant_metrics = merchant_quality(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "payments"),
    )
    threshold_columns = ("threshold", "target_met", "precision", "recall")
    return merchant_metrics.select(
        MERCHANT, "payments", "frauds", "average_precision", *threshold_columns
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for the logged decisions, with averages."""
    return decisions.class_report(
        decisions.confusion(read_table(spark, data_dir, "score_log"))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds from 0.2 to 0.8, flagging those near the precision-targeted threshold."""
    scores = read_table(spark, data_dir, "score_log")
    return decisions.threshold_sweep(scores, _precision_threshold(scores))


def compare_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged and precision-targeted decisions on each metric."""
    scores = read_table(spark, data_dir, "score_log")
    predictions = decisions.apply_threshold(
        scores, _precision_threshold(scores), thresholds.OPTIMIZED
    )
    return decisions.compare_decisions(predictions, DECISION, thresholds.OPTIMIZED)


def threshold_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the precision-targeted threshold, its metrics and their deltas."""
    return threshold_intervals(read_table(spark, data_dir, "score_log"))


def optimize_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scored payments with their precision-targeted decisions."""
    output_dir = new_work_folder(spark, "optimized")
    return thresholds.optimize_precision(
        spark, table_path(data_dir, "score_log"), output_dir
    ).rows


def clustered_decision_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for logged precision and recall, clustered by email, card, merchant or day."""
    return intervals_by_entity(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "payments"),
    )


def business_impact_report(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Report performance, review workload and financial impact for the logged and optimized decisions."""
    baseline_path = table_path(data_dir, "score_log")
    output_dir = new_work_folder(spark, "optimized")
    thresholds.optimize_precision(spark, baseline_path, output_dir)
    return thresholds.report_business_impact(
        spark, baseline_path, f"{output_dir}/predictions", costs
    )


def _precision_threshold(scores: DataFrame) -> float:
    return curves.threshold_for_precision(scores).first()["threshold"]
