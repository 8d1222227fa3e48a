"""Storing a feature table, filling its gaps, and exporting payments without identifiers."""

import logging
from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import NumericType

from tillwatch.features.tables import ADVANCED, FeatureSet, build_features
from tillwatch.functions.times import TimestampLike
from tillwatch.models.boosting import NON_PREDICTOR_COLUMNS
from tillwatch.models.imputation import (
    ImputerModel,
    MedianImputer,
    missing_indicator_name,
)
from tillwatch.operators.expectations import Expectation, observe_expectations
from tillwatch.operators.melting import FEATURE
from tillwatch.operators.payments import (
    sort_by_time,
    columns_of_type,
    drop_identifiers,
    train_test_label,
    time_split,
    with_parsed_time,
)
from tillwatch.schema import DEFAULT_CUTOFF, ID, LABEL, PAYMENTS, RESULT_COLUMNS, TIME
from tillwatch.sources.exports import ExportLayout, read_export
from tillwatch.sources.files import read_parquet, write_parquet
from tillwatch.sources.filesystem import publishing, read_json, require_path, write_json
from tillwatch.sources.reports import Report, observe_aggregates
from tillwatch.sources.scratch import Workspace

_SUMMARY_FILE = "_summary.json"

_log = logging.getLogger(__name__)


def read_payments(
    spark: SparkSession,
    path: str,
    layout: ExportLayout = ExportLayout(),
    once: bool = False,
) -> DataFrame:
    """Read a raw payment export from Parquet or CSV with a header. The ID, time and label columns are required."""
    optional_cols = set(PAYMENTS.names) - {ID, TIME, LABEL}
    return read_export(
        spark, path, PAYMENTS, "raw payments", layout, optional_cols, once
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """A stored feature table."""
    return read_parquet(spark, path, what="feature table")


def store_features(
    spark: SparkSession,
    payments_path: str,
    output: str,
    feature_set: FeatureSet = ADVANCED,
    layout: ExportLayout = ExportLayout(),
    expectations: Sequence[Expectation] = (),
) -> DataFrame:
    """Build a feature table from the raw payments, and store it as Parquet together with its ``build_summary``.

    Further columns pass through, under a longer name if a feature or a result has theirs. Rows without a
    readable time are left out and counted; it is an error if that is all of them. If the payments do not
    meet the ``expectations``, which cost no further scan, nothing is stored.
    """
    payments = read_payments(spark, payments_path, layout)
    renames = _resolve_name_collisions(payments, feature_set)
    payments, get_metrics = observe_aggregates(
        with_parsed_time(payments.withColumnsRenamed(renames)),
        *_build_summary_aggregates(),
    )
    payments, check_expectations = observe_expectations(payments, expectations)
    with publishing(spark, output) as staging_dir, Workspace() as workspace:
        features = build_features(payments, feature_set, workspace.store)
        features.write.parquet(staging_dir, mode="append", compression="snappy")
        summary = {
            **get_metrics(),
            "columns": len(features.columns),
            "renamed_columns": renames,
        }
        if expectations:
            summary["audit"] = check_expectations()
        if summary["unreadable_rows"]:
            if not summary["payments"]:
                raise ValueError(
                    f"no payment in {payments_path} has a readable {TIME}; is the time pattern right?"
                )
            _log.warning(
                "%d rows of %s have no readable %s",
                summary["unreadable_rows"],
                payments_path,
                TIME,
            )
        write_json(spark, f"{staging_dir}/{_SUMMARY_FILE}", summary)
    return read_parquet(spark, output, features.schema)


def read_build_summary(spark: SparkSession, features_path: str) -> Report:
    """Read a build's summary: counts of payments, frauds, unparseable rows and columns, time range, and renames."""
    return read_json(
        spark, require_path(spark, f"{features_path}/{_SUMMARY_FILE}", "build summary")
    )


def write_imputed_features(
    features: DataFrame, output: str, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a median ``imputer`` on the rows before the cutoff, and write it along with all imputed ``features``.

    Return the imputed cells with their payment ID and train/test split. Only columns with missing values are searched.
    """
    spark = features.sparkSession
    numeric_cols = columns_of_type(features, NumericType, ignore=NON_PREDICTOR_COLUMNS)
    with publishing(spark, output) as staging_dir:
        MedianImputer(inputCols=numeric_cols).fit(time_split(features, cutoff)[0]).save(
            f"{staging_dir}/imputer"
        )
        imputer = ImputerModel.load(f"{staging_dir}/imputer")
        write_parquet(
            imputer.fill_columns(with_parsed_time(features)), f"{staging_dir}/features"
        )
    imputed_df = read_features(spark, f"{output}/features").withColumn(
        "side", train_test_label(cutoff)
    )
    missing_flags = (
        imputed_df.selectExpr(
            *(f"max(`{missing_indicator_name(name)}`)" for name in numeric_cols)
        ).first()
        or ()
    )
    pruned_imputer = imputer.copy(
        {imputer.inputCols: list(compress(numeric_cols, missing_flags))}
    )
    return pruned_imputer.filled_cells(imputed_df, ID, "side").select(
        ID, FEATURE, "side", "filled_value", "train_values"
    )


def export_payments(payments: DataFrame, output: str) -> DataFrame:
    """Write payments with valid timestamps, without identifiers, in ascending time order within and across files."""
    return write_parquet(drop_identifiers(sort_by_time(payments)), output)


def _build_summary_aggregates() -> list[Column]:
    return [
        count(TIME).alias("payments"),
        count(when(col(LABEL) == 1, col(TIME))).alias("frauds"),
        (count("*") - count(TIME)).alias("unreadable_rows"),
        F.min(TIME).alias("first_payment"),
        F.max(TIME).alias("last_payment"),
    ]


def _resolve_name_collisions(
    payments: DataFrame, feature_set: FeatureSet
) -> dict[str, str]:
    """Return a rename mapping for extra columns that could collide with a feature, result or internal column."""
    extra_cols = [name for name in payments.columns if name not in PAYMENTS.names]
    reserved_names = {*feature_set.features(), *RESULT_COLUMNS} if extra_cols else set()
    used_names = {name.lower() for name in payments.columns}
    renames = {}
    for name in extra_cols:
        if name.lower() in reserved_names or name.startswith("_"):
            renames[name] = name
            while renames[name].lower() in used_names:
                renames[name] = f"export_{renames[name]}"
            used_names.add(renames[name].lower())
    return renames
