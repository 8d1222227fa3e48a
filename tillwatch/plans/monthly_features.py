"""Compute history and velocity features incrementally by month, without rereading earlier months.

The output directory holds the ``features`` table, partitioned by month, and each month's
``state``: a compact summary of all payments to date, which is unioned with the next month's payments.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwatch.features.definition import Features, compute_features, derived_feature
from tillwatch.features.history import (
    MERCHANT_FRAUD_COUNT,
    MERCHANT_FRAUD_RATE,
    prior_fraud_counts,
    prior_fraud_rate,
    prior_sum,
)
from tillwatch.features.velocity import LONGEST_WINDOW, trailing_window_features
from tillwatch.functions.times import end_of_month, timestamp_literal, utc_month
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.payments import filter_valid_time, filter_by_month, list_months
from tillwatch.schema import CITY, EMAIL, ID, LABEL, MERCHANT, PRICE, TIME
from tillwatch.session import run_concurrently
from tillwatch.sources.files import read_parquet, write_parquet
from tillwatch.sources.filesystem import children, exists, publishing

_MONTH = "payment_month"
_BUYER_KEYS = (EMAIL, CITY, "bin_number", "last_four_digits")
_PAYMENT_COUNT = "payments"


def append_all_months(payments: DataFrame, output: str) -> DataFrame:
    """Append all pending months, oldest first, and return the full table."""
    for month in list_months(payments):
        append_month(payments, month, output)
    if not exists(payments.sparkSession, output):
        return _compute_feature_rows(_timeline_rows(payments))
    return read_monthly_features(payments.sparkSession, output)


def append_month(payments: DataFrame, month: date, output: str) -> None:
    """Append one month's partition, unless that month is already complete."""
    spark, month = payments.sparkSession, month.replace(day=1)
    # A month's state is published last, so it serves as the completion marker.
    state_dirs = children(spark, f"{output}/state", "month=")
    completed_months = [
        date.fromisoformat(name.removeprefix("month=")) for name in state_dirs
    ]
    if month in completed_months:
        return
    timeline_df = _timeline_rows(filter_by_month(payments, month))
    if completed_months:
        _require_next_month(payments, completed_months[-1], month)
        previous_state_df = read_parquet(
            spark, f"{output}/state/{state_dirs[-1]}/rows", timeline_df.schema
        )
        timeline_df = timeline_df.unionByName(previous_state_df)

    def write_features() -> None:
        partition_path = f"{output}/features/{_MONTH}={month}"
        if not exists(spark, partition_path):
            features_df = _compute_feature_rows(timeline_df).filter(
                col(_MONTH) == month.isoformat()
            )
            write_parquet(features_df.drop(_MONTH), partition_path)

    with publishing(spark, f"{output}/state/month={month}") as staging_dir:
        run_concurrently(
            spark,
            write_features,
            lambda: write_parquet(
                _compact_timeline(timeline_df, month), f"{staging_dir}/rows"
            ),
        )


def read_monthly_features(spark: SparkSession, output: str) -> DataFrame:
    """Read the features for all months appended so far."""
    features_df = read_parquet(spark, f"{output}/features", what="monthly features")
    return features_df.select(ID, _MONTH, *features_df.drop(ID, _MONTH).columns)


def _require_next_month(payments: DataFrame, last_completed: date, month: date) -> None:
    if month < last_completed:
        raise ValueError(f"{month} cannot be appended after {last_completed}")
    if (month - last_completed).days > 31:
        in_skipped_months = (
            col(TIME) > timestamp_literal(end_of_month(last_completed))
        ) & (col(TIME) < timestamp_literal(month))
        if not filter_valid_time(payments).filter(in_skipped_months).isEmpty():
            raise ValueError(
                f"the payments between {last_completed} and {month} must be appended first"
            )


def _timeline_rows(payments: DataFrame) -> DataFrame:
    payment_count = lit(1).cast("bigint").alias(_PAYMENT_COUNT)
    return payments.select(
        ID,
        TIME,
        col(LABEL).cast("bigint"),
        PRICE,
        MERCHANT,
        *_BUYER_KEYS,
        payment_count,
    )


def _compute_feature_rows(timeline_df: DataFrame) -> DataFrame:
    return compute_features(
        timeline_df, _feature_definitions(), keep=[ID, utc_month(TIME).alias(_MONTH)]
    )


def _feature_definitions() -> Features:
    counts = prior_fraud_counts()
    rate = derived_feature(
        prior_fraud_rate,
        counts[MERCHANT_FRAUD_COUNT],
        prior_sum(MERCHANT, _PAYMENT_COUNT),
    )
    return {**counts, MERCHANT_FRAUD_RATE: rate, **trailing_window_features()}


def _compact_timeline(timeline_df: DataFrame, month: date) -> DataFrame:
    """Compact the timeline into far fewer rows that yield the same features for later months.

    Payments within the next month's trailing windows are kept as is. Older frauds are aggregated by merchant
    and buyer keys. Older legitimate payments only affect the merchant fraud rate, so they are aggregated by merchant.
    """
    is_recent = col(TIME) > timestamp_literal(end_of_month(month) - LONGEST_WINDOW)
    fraud_keys = [when(col(LABEL) > 0, col(name)).alias(name) for name in _BUYER_KEYS]
    sums = [F.sum(name).alias(name) for name in (LABEL, _PAYMENT_COUNT)]
    older_grouped = timeline_df.filter(~is_recent).groupBy(MERCHANT, *fraud_keys)
    return union_by_name(
        [
            timeline_df.filter(is_recent),
            older_grouped.agg(F.min(ID).alias(ID), F.max(TIME).alias(TIME), *sums),
        ]
    )
