"""Shared helpers for loading and preparing query inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillwatch.features.tables import FeatureSet, build_features
from tillwatch.models.boosting import NON_PREDICTOR_COLUMNS
from tillwatch.operators.payments import (
    TRAIN,
    columns_of_type,
    filter_valid_time,
    drop_identifiers,
    train_test_label,
    with_card_keys,
)
from tillwatch.schema import TABLES
from tillwatch.session import apply_runtime_settings
from tillwatch.sources.files import read_parquet
from tillwatch.sources.scratch import materialize, materialize_split


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a source table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the runtime settings to the session and read a source table with its declared schema."""
    return read_parquet(
        apply_runtime_settings(spark),
        table_path(data_dir, table_name),
        TABLES[table_name],
        f"table {table_name}",
    )


def materialize_features(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet
) -> DataFrame:
    """A feature table, built once for a query that reads it several times."""
    return materialize(
        build_features(read_table(spark, data_dir, "payments"), feature_set)
    )


def materialize_feature_splits(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet
) -> tuple[DataFrame, DataFrame]:
    """Materialize the time-based train and holdout feature splits separately, so reading one never scans the other."""
    return materialize_split(
        build_features(read_table(spark, data_dir, "payments"), feature_set),
        train_test_label() == TRAIN,
    )


def with_categories(payments: DataFrame) -> DataFrame:
    """The dated payments with all text columns of a feature table, none of which needs a shuffle."""
    return drop_identifiers(
        with_card_keys(filter_valid_time(payments)), keep_row_key=True
    )


def text_predictors(df: DataFrame) -> list[str]:
    """Return the names of the string columns that can be used as predictors."""
    return columns_of_type(df, StringType, ignore=NON_PREDICTOR_COLUMNS)
