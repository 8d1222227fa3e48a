"""Queries for out-of-time validation, drift detection and leakage checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tillwatch.features.tables import ADVANCED, BASE, FeatureSet, build_features
from tillwatch.models.boosting import NON_PREDICTOR_COLUMNS
from tillwatch.operators import validation
from tillwatch.operators.attribution import SEGMENTS, attribute_rate_change
from tillwatch.operators.expectations import AUDIT_SCHEMA, UnmetExpectationsError
from tillwatch.operators.payments import columns_of_type, time_split
from tillwatch.plans import validation as validation_job
from tillwatch.plans.acceptance import accept_payments
from tillwatch.queries.inputs import (
    materialize_features,
    read_table,
    table_path,
    text_predictors,
    with_categories,
)
from tillwatch.schema import ID, LABEL, MERCHANT, PRICE, TIME
from tillwatch.sources.reports import records_to_dataframe
from tillwatch.sources.scratch import new_work_folder


def audit_payment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments if they pass data quality checks; return violation counts per expectation either way."""
    try:
        audit = accept_payments(
            read_table(spark, data_dir, "payments"), new_work_folder(spark, "accepted")
        )
    except UnmetExpectationsError as exc:
        audit = exc.audit
    return records_to_dataframe(spark, audit, AUDIT_SCHEMA)


def validate_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the holdout follows the training period, is long enough and has a stable fraud rate."""
    return validation_job.validate_out_of_time(spark, table_path(data_dir, "payments"))


def leakage_audit(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = ADVANCED
) -> DataFrame:
    """Find features whose training values change when holdout payments are included."""
    feature_builder = partial(build_features, feature_set=feature_set)
    return validation.leakage_audit(
        read_table(spark, data_dir, "payments"), feature_builder
    )


def holdout_checklist(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = BASE
) -> DataFrame:
    """Return the holdout validation results, one row per check, including an empirical leakage check."""
    audit = leakage_audit(spark, data_dir, feature_set)
    return validation.build_checklist(validate_out_of_time(spark, data_dir), audit)


def first_holdout_payments(
    spark: SparkSession, data_dir: str, count: int = 1000
) -> DataFrame:
    """Return the earliest holdout payments in time order, for inspecting the split boundary."""
    payments = read_table(spark, data_dir, "payments").select(
        ID, TIME, MERCHANT, PRICE, LABEL
    )
    _, holdout = time_split(payments)
    return validation.get_earliest_rows(holdout, count).select(
        ID, "row_no", TIME, MERCHANT, PRICE, LABEL
    )


def merchant_fraud_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and holdout fraud rates per merchant to locate the source of a shift."""
    merchants = read_table(spark, data_dir, "merchants")
    return validation.merchant_stability(
        read_table(spark, data_dir, "payments"), merchants
    )


def fraud_rate_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the training-to-holdout fraud rate change to merchants, channels, card ranges and locations."""
    return attribute_rate_change(
        with_categories(read_table(spark, data_dir, "payments")), SEGMENTS
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-to-holdout drift and the share of unseen values for each categorical predictor."""
    df = with_categories(read_table(spark, data_dir, "payments"))
    return validation.category_drift(df, text_predictors(df))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-to-holdout drift in each numeric predictor's distribution and missing-value rate."""
    df = materialize_features(spark, data_dir, ADVANCED)
    return validation.numeric_drift(
        df, columns_of_type(df, NumericType, ignore=NON_PREDICTOR_COLUMNS)
    )
