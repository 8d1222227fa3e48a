"""Tune the threshold for a precision target on stored predictions and estimate its business impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tillwatch.functions.metrics import PRECISION_TARGET, Costs, Routing
from tillwatch.functions.times import TimestampLike, timestamp_literal
from tillwatch.operators.curves import threshold_for_precision
from tillwatch.operators.decisions import (
    apply_threshold,
    business_impact,
    compare_decisions,
    threshold_sweep,
)
from tillwatch.schema import DECISION, ID, SCORE, SCORE_LOG, TIME
from tillwatch.session import run_concurrently
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.exports import read_export
from tillwatch.sources.files import write_csv
from tillwatch.sources.filesystem import publishing
from tillwatch.sources.lookup_table import Lookup
from tillwatch.sources.reports import JobResult, collect_records, write_report

OPTIMIZED = "optimized_prediction"

_OPTIMIZED_SCHEMA = StructType(
    [
        *SCORE_LOG,
        StructField(OPTIMIZED, LongType()),
        StructField("optimized_threshold", DoubleType()),
        StructField("target_met", BooleanType()),
    ]
)


def read_predictions(spark: SparkSession, path: str, once: bool = False) -> DataFrame:
    """Read scores, labels and decisions from Parquet or from CSV with a header."""
    return read_export(spark, path, SCORE_LOG, "predictions", once=once).select(
        *SCORE_LOG.names
    )


def read_optimized_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictions written by ``optimize_precision``."""
    return read_export(
        spark, path, _OPTIMIZED_SCHEMA, "optimized predictions", once=True
    )


def optimize_precision(
    spark: SparkSession,
    predictions_path: str,
    output: str,
    target: float = PRECISION_TARGET,
    tune_before: TimestampLike | None = None,
) -> JobResult:
    """Classify scored payments at the threshold that maximizes recall for a precision target.

    Writes ``predictions`` to ``output`` as CSV, along with a report of the selected operating point,
    a comparison with the baseline decisions and a threshold sweep. Metrics are optimistically biased
    on the rows used for tuning. If ``tune_before`` is set, the threshold is tuned on payments before
    that time, and the comparison and sweep are evaluated on the later ones.
    """
    scores = read_predictions(spark, predictions_path).filter(col(SCORE).isNotNull())
    tuning_filter = (
        col(TIME) < timestamp_literal(tune_before) if tune_before else lit(True)
    )
    eval_filter = ~tuning_filter if tune_before else lit(True)
    with publishing(spark, output) as staging_dir:
        (operating_point,) = collect_records(
            threshold_for_precision(scores.filter(tuning_filter), target)
        )
        threshold = operating_point["threshold"]
        predictions = apply_threshold(scores, threshold, OPTIMIZED).withColumns(
            {
                "optimized_threshold": lit(threshold),
                "target_met": lit(operating_point["target_met"]),
            }
        )
        _, comparison, sweep = run_concurrently(
            spark,
            lambda: write_csv(predictions, f"{staging_dir}/predictions"),
            lambda: collect_records(
                compare_decisions(predictions.filter(eval_filter), DECISION, OPTIMIZED)
            ),
            lambda: collect_records(
                threshold_sweep(scores.filter(eval_filter), threshold)
            ),
        )
        report = {**operating_point, "change": comparison, "other_thresholds": sweep}
        write_report(spark, staging_dir, report)
    return JobResult(read_optimized_predictions(spark, f"{output}/predictions"), report)


def report_business_impact(
    spark: SparkSession, baseline_path: str, optimized_path: str, costs: Costs = Costs()
) -> DataFrame:
    """Compute the business impact of the baseline and optimized decisions, joined on payment ID."""
    optimized = read_optimized_predictions(spark, optimized_path)
    joined = read_predictions(spark, baseline_path, once=True).join(
        optimized.select(ID, OPTIMIZED), ID
    )
    return business_impact(joined, DECISION, OPTIMIZED, costs)


def route_payments(
    scores: DataFrame, output: str, routing: Routing = Routing()
) -> DataFrame:
    """Append a routing decision for each payment not yet logged, and return the full log.

    The log is partitioned by decision, so reading the review queue scans only that partition.
    """
    decision_log = AppendTable(
        scores.sparkSession, output, partition_by="decision", lookups=[Lookup(ID)]
    )
    decision_log.append_new(
        scores.select(ID, TIME, SCORE, routing.decide().alias("decision"))
    )
    return decision_log.read()
