"""Ingestion and maintenance of the payment, label, feature and profile tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import TimestampLike
from tillwatch.operators.deliveries import audit_deliveries
from tillwatch.plans.entities import merge_all_months
from tillwatch.plans.feature_tables import export_payments
from tillwatch.plans.history_repair import repair_history, write_history
from tillwatch.plans.ingestion import (
    compact_payments,
    ingest_lines,
    merge_deliveries,
    merge_monthly,
    payment_table,
    init_payment_table,
)
from tillwatch.plans.labels import merge_labels
from tillwatch.plans.monthly_features import append_all_months
from tillwatch.queries.inputs import read_table
from tillwatch.schema import DEFAULT_CUTOFF, PAYMENTS
from tillwatch.sources.scratch import new_work_folder


def ingest_payment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into typed payments, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "payment_lines")
    return ingest_lines(lines, new_work_folder(spark, "ingestion")).accepted


def audit_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, failures by reason, and existing and new payments for each delivered file."""
    lines = read_table(spark, data_dir, "payment_lines")
    return audit_deliveries(lines, read_table(spark, data_dir, "payments"))


def upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected records into the payment table and return the updated table."""
    table_dir = new_work_folder(spark, "payments")
    init_payment_table(read_table(spark, data_dir, "payments"), table_dir)
    return merge_deliveries(read_table(spark, data_dir, "payment_lines"), table_dir)


def merge_analyst_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each payment's latest conclusive review into the label table and return the updated labels."""
    payments = read_table(spark, data_dir, "payments")
    reviews = read_table(spark, data_dir, "analyst_reviews")
    return merge_labels(payments, reviews, new_work_folder(spark, "labels"))


def append_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and append history and velocity features in monthly batches."""
    return append_all_months(
        read_table(spark, data_dir, "payments"), new_work_folder(spark, "months")
    )


def repair_history_after_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return the stored history rows invalidated by analyst label corrections."""
    payments = read_table(spark, data_dir, "payments")
    table_dir = new_work_folder(spark, "history")
    write_history(payments, table_dir)
    return repair_history(
        payments, read_table(spark, data_dir, "analyst_reviews"), table_dir
    )


def upsert_entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert email, card and merchant profiles in monthly batches and return the stored profiles."""
    return merge_all_months(
        read_table(spark, data_dir, "payments"), new_work_folder(spark, "profiles")
    )


def export_deidentified_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payments in timestamp order without buyer or card identifiers, and return the exported rows."""
    return export_payments(
        read_table(spark, data_dir, "payments"), new_work_folder(spark, "export")
    )


def compact_payment_table(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge monthly batches into the payment table, compact its older versions and return its history."""
    table_dir = new_work_folder(spark, "payments")
    init_payment_table(read_table(spark, data_dir, "payments"), table_dir)
    merge_monthly(read_table(spark, data_dir, "payment_lines"), table_dir)
    compact_payments(spark, table_dir, cutoff)
    return (
        payment_table(spark, table_dir)
        .history()
        .select(*PAYMENTS.names, "version", "replaced_in", "line_id")
    )
