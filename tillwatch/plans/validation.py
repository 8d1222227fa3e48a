"""Out-of-time validation of a payment table's train/holdout split."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import TimestampLike
from tillwatch.operators.validation import HoldoutLimits, validate_split
from tillwatch.plans.feature_tables import read_payments
from tillwatch.schema import DEFAULT_CUTOFF
from tillwatch.sources.exports import ExportLayout
from tillwatch.sources.filesystem import publishing
from tillwatch.sources.reports import collect_records, write_report


def validate_out_of_time(
    spark: SparkSession,
    payments_path: str,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    limits: HoldoutLimits = HoldoutLimits(),
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Validate the raw payments' time split and return one summary row. Failed checks are reported, not raised."""
    return validate_split(
        read_payments(spark, payments_path, layout, once=True), cutoff, limits
    )


def store_validation(
    spark: SparkSession,
    payments_path: str,
    output: str,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    layout: ExportLayout = ExportLayout(),
    limits: HoldoutLimits = HoldoutLimits(),
) -> None:
    """Run ``validate_out_of_time`` and write the result as a report."""
    with publishing(spark, output) as staging_dir:
        (report,) = collect_records(
            validate_out_of_time(spark, payments_path, cutoff, limits, layout)
        )
        write_report(spark, staging_dir, report)
