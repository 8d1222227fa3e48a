"""Profiling and feature ranking queries for the payments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ByteType, NumericType, StringType

from tillwatch.features.definition import compute_features
from tillwatch.features.tables import ADVANCED, BASE, build_features
from tillwatch.operators import distributions, profiling, separation
from tillwatch.operators.melting import FEATURE
from tillwatch.operators.payments import columns_of_type
from tillwatch.operators.separation import RANK
from tillwatch.plans.entities import write_merchant_reach
from tillwatch.plans.feature_tables import store_features
from tillwatch.plans.separation import (
    NON_FEATURE_COLUMNS,
    analyse_separation,
    top_feature_box_stats,
    rank_measurements,
)
from tillwatch.queries.inputs import (
    materialize_features,
    read_table,
    table_path,
    with_categories,
)
from tillwatch.schema import ID, LABEL, MERCHANT, PRICE, TIME
from tillwatch.session import apply_runtime_settings
from tillwatch.sources.files import read_parquet
from tillwatch.sources.scratch import new_work_folder

_CALENDAR_PARTS = ("hour", "day_of_week", "day_of_month", "month")
_F_TEST_COLUMNS = (
    "n_fraud",
    "n_legit",
    "mean_fraud",
    "mean_legit",
    "diff_abs",
    "f_statistic",
    "p_value",
)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, time range and class imbalance of the raw payments."""
    return profiling.dataset_summary(
        read_parquet(spark, table_path(data_dir, "payments"))
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of fraudulent and legitimate payments."""
    return profiling.class_distribution(read_table(spark, data_dir, "payments"))


def column_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, null count, cardinality and mode frequency of each raw column."""
    return profiling.level_counts(read_table(spark, data_dir, "payments"))


def sample_payments(
    spark: SparkSession, data_dir: str, size: int = 100_000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of payments for plotting and inspection."""
    payments = read_table(spark, data_dir, "payments").select(
        ID, TIME, MERCHANT, PRICE, "is_threeds", LABEL
    )
    return profiling.sample_rows(payments, size, seed)


def separation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base features, rank them by ANOVA and chi-square, and write both rankings."""
    work_dir = new_work_folder(spark, "separation")
    store_features(
        apply_runtime_settings(spark),
        table_path(data_dir, "payments"),
        f"{work_dir}/features",
        BASE,
    )
    return analyse_separation(
        spark, f"{work_dir}/features", f"{work_dir}/rankings"
    ).rows


def top_fraud_signals(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the numeric base features that best separate fraud from legitimate payments, in rank order."""
    ranking = rank_measurements(
        build_features(read_table(spark, data_dir, "payments"), BASE)
    )
    return _select_f_test_columns(separation.top_features(ranking, count))


def anova_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all numeric advanced features, including flags, by ANOVA F-statistic."""
    features = build_features(read_table(spark, data_dir, "payments"), ADVANCED)
    numeric_cols = columns_of_type(features, NumericType, NON_FEATURE_COLUMNS)
    return _select_f_test_columns(
        separation.rank_features(
            separation.anova(features, numeric_cols, skip_nulls=True)
        )
    )


def risk_flag_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rates of each risk flag and 3-D Secure between fraudulent and legitimate payments."""
    features = build_features(read_table(spark, data_dir, "payments"), ADVANCED)
    flag_cols = [
        "is_threeds",
        *columns_of_type(features, ByteType, ignore=_CALENDAR_PARTS),
    ]
    return separation.flag_contrast(features, flag_cols)


def category_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contingency table of each categorical feature against the label."""
    df = with_categories(read_table(spark, data_dir, "payments"))
    return separation.contingency_table(df, columns_of_type(df, StringType))


def chi_square_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical features by a chi-square test of independence from the label."""
    df = with_categories(read_table(spark, data_dir, "payments"))
    ranking = separation.rank_features(
        separation.chi_square(df, columns_of_type(df, StringType))
    )
    return ranking.select(FEATURE, RANK, "statistic", "dof", "p_value", "unique_levels")


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-class box plot statistics for the six most discriminative numeric base features."""
    features = materialize_features(spark, data_dir, BASE)
    return top_feature_box_stats(features, rank_measurements(features))


def approx_class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate per-class quantiles of price and the one-hour velocity features."""
    features = BASE.features(
        "email_txn_last_1h", "card_txn_last_1h", "merchant_txn_last_1h"
    )
    df = compute_features(
        read_table(spark, data_dir, "payments"), features, keep=[LABEL, PRICE]
    )
    return distributions.approx_quantiles(df, [PRICE, *features])


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and cards per merchant, monthly and overall, from stored sketches."""
    return write_merchant_reach(
        read_table(spark, data_dir, "payments"), new_work_folder(spark, "reach")
    )


def _select_f_test_columns(ranking: DataFrame) -> DataFrame:
    return ranking.withColumnRenamed("statistic", "f_statistic").select(
        FEATURE, RANK, *_F_TEST_COLUMNS
    )
