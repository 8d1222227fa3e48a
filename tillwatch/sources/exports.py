"""Readers for tables exported by other systems, regardless of file names, column order or extra columns."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillwatch.operators.payments import event_time
from tillwatch.schema import TIME
from tillwatch.sources.files import csv_header, read_csv, read_parquet
from tillwatch.sources.filesystem import read_leading_bytes, require_path
from tillwatch.sources.scratch import materialize
from tillwatch.sources.time_layouts import detect_times

# Pass as the time pattern to infer timestamp formats from the data.
AUTO_DETECT = "auto"

# Machine-formatted numbers. Zero-padded values, such as postcodes, are identifiers and stay strings.
_NUMBER_PATTERNS = {
    "bigint": r"\A-?(?:0|[1-9]\d{0,17})\z",
    "double": r"\A(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?|NaN)\z",
}


@dataclass(frozen=True)
class ExportLayout:
    """Format options for an export: its Spark datetime pattern and whether quoted fields span lines.

    The default timestamp format is ``YYYY-MM-DD HH:MM:SS[.ffffff]``; ``AUTO_DETECT`` accepts common formats.
    With ``line_breaks``, each CSV file is read by a single task; without it, multiline records raise an error.
    """

    time_pattern: str | None = None
    line_breaks: bool = False


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    description: str,
    layout: ExportLayout = ExportLayout(),
    optional: Collection[str] = (),
    once: bool = False,
) -> DataFrame:
    """Read a Parquet or CSV export, returning the ``schema`` columns in their declared types, then any extras.

    The format is detected from file content, and CSV must have a header. Columns are matched by name, and
    missing ``optional`` columns are filled with nulls. Dots and backticks in names are replaced with
    underscores because Spark would parse them as syntax. Most jobs scan a few columns repeatedly, so CSV
    is materialized to a temporary table and the types of its extra columns are inferred. Set ``once`` to
    skip both steps for a single-pass read.
    """
    is_csv = read_leading_bytes(
        spark, require_path(spark, path, description), 4
    ) not in (b"PAR1", None)
    df = (
        _read_csv_by_header(spark, path, schema, layout)
        if is_csv
        else _read_parquet_as_utc(spark, path)
    )
    df = df.toDF(*(re.sub("[.`]", "_", name) for name in df.columns))
    if missing := [
        name for name in schema.names if name not in (*df.columns, *optional)
    ]:
        raise ValueError(
            f"{description} at {path} lack these columns: {', '.join(missing)}"
        )

    columns = {
        f.name: (col(f.name) if f.name in df.columns else lit(None)).cast(f.dataType)
        for f in schema
    }
    infer_time_format = (
        layout.time_pattern == AUTO_DETECT and df.schema[TIME].dataType == StringType()
    )
    keep_raw_time = infer_time_format or (
        schema[TIME].dataType == StringType() and not layout.time_pattern
    )
    columns[TIME] = (
        col(TIME) if keep_raw_time else event_time(df, TIME, layout.time_pattern)
    )
    extra_cols = [name for name in df.columns if name not in columns]
    df = df.select(
        *(column.alias(name) for name, column in columns.items()), *extra_cols
    )
    df = infer_numeric_types(materialize(df), extra_cols) if is_csv and not once else df
    return (
        detect_times(df, TIME, "_layout").drop("_layout") if infer_time_format else df
    )


def infer_numeric_types(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast each of ``columns`` to a numeric type if it has non-null values and all of them are numbers."""
    candidates = [
        (name, dtype) for name in columns for dtype in reversed(_NUMBER_PATTERNS)
    ]
    if not candidates:
        return df
    type_checks = df.agg(
        *(
            bool_and(col(name).rlike(_NUMBER_PATTERNS[dtype]))
            for name, dtype in candidates
        )
    )
    narrowest_types = {
        name: dtype
        for (name, dtype), all_match in zip(candidates, type_checks.first())
        if all_match
    }
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in narrowest_types.items()}
    )


def _read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, layout: ExportLayout
) -> DataFrame:
    dtypes = {
        field.name: field.dataType
        for field in schema
        if field.name != TIME or not layout.time_pattern
    }
    header = csv_header(spark, path, layout.line_breaks)
    read_schema = StructType(
        [StructField(name, dtypes.get(name, StringType())) for name in header]
    )
    return read_csv(spark, path, read_schema, line_breaks=layout.line_breaks)


def _read_parquet_as_utc(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, interpreting timezone-naive timestamps as UTC."""
    file_schema = read_parquet(spark, path).schema
    utc_fields = [
        StructField(f.name, TimestampType()) if f.dataType == TimestampNTZType() else f
        for f in file_schema
    ]
    return read_parquet(spark, path, StructType(utc_fields))
