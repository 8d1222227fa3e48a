"""Load exports with different schemas, column orders and timestamp formats into one payment table."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, map_from_arrays
from pyspark.sql.types import StringType

from tillwatch.functions.metrics import class_counts
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.payments import event_time
from tillwatch.plans.feature_tables import read_payments
from tillwatch.schema import ID, PAYMENTS, TIME
from tillwatch.session import run_concurrently
from tillwatch.sources.exports import AUTO_DETECT, ExportLayout, infer_numeric_types
from tillwatch.sources.files import read_parquet, write_parquet
from tillwatch.sources.filesystem import publishing
from tillwatch.sources.reports import JobResult, Report, read_report, write_report
from tillwatch.sources.scratch import temporarily
from tillwatch.sources.time_layouts import detect_times

_EXPORT = "export_no"
_WRITTEN = "_written_time"
_UNNAMED = "_unnamed_time"
_LAYOUT = "_time_layout"


class Export(NamedTuple):
    """The path and layout of an export."""

    path: str
    layout: ExportLayout = ExportLayout()


def import_exports(
    spark: SparkSession, exports: Sequence[Export], output: str
) -> JobResult:
    """Write the typed ``payments`` of all exports, with each export's list index as ``export_no``.

    Missing columns are filled with null, and extra columns are kept. Rows with unparseable timestamps go
    to ``unreadable``, and ``times`` records how each row's timestamp was parsed. The report lists each
    export's counts and detected formats. Fails if no row has a parseable timestamp or a record is malformed.
    """
    union_df = union_by_name(
        _read(spark, export, export_no) for export_no, export in enumerate(exports)
    )
    extra_cols = union_df.drop(*PAYMENTS.names, _EXPORT, _WRITTEN, _UNNAMED).columns
    with publishing(spark, output) as staging_dir, temporarily(
        union_df
    ) as materialized_df:
        parsed_df = _with_detected_times(
            infer_numeric_types(materialized_df, extra_cols)
        )
        report = {"exports": _summarize_exports(parsed_df)}
        if report["exports"] and not any(
            export["payments"] for export in report["exports"]
        ):
            raise ValueError(
                f"no row of these exports has a readable {TIME}; are their time patterns right?"
            )

        output_cols = (*PAYMENTS.names, *extra_cols, _EXPORT)
        tables = {
            "payments": parsed_df.filter(isnotnull(TIME)).select(*output_cols),
            "unreadable": parsed_df.filter(isnull(TIME))
            .withColumn(TIME, col(_WRITTEN))
            .select(*output_cols),
            "times": parsed_df.select(
                ID, _EXPORT, col(_LAYOUT).alias("time_layout"), TIME
            ),
        }
        run_concurrently(
            spark,
            *(
                partial(write_parquet, df, f"{staging_dir}/{name}")
                for name, df in tables.items()
            ),
        )
        write_report(spark, staging_dir, report)
    return JobResult(read_parquet(spark, f"{output}/payments"), report)


def import_unknown_exports(
    spark: SparkSession, paths: Sequence[str], output: str, line_breaks: bool = False
) -> JobResult:
    """Run ``import_exports`` with automatic timestamp format detection."""
    return import_exports(
        spark,
        [Export(path, ExportLayout(AUTO_DETECT, line_breaks)) for path in paths],
        output,
    )


def read_imported_times(spark: SparkSession, output: str) -> DataFrame:
    """Read each imported row's export number, detected format and timestamp, with its export's ``unreadable_rows``."""
    exports = read_report(spark, output)["exports"]
    export_numbers, counts = (
        lit([export[name] for export in exports])
        for name in (_EXPORT, "unreadable_rows")
    )
    unreadable_by_export = map_from_arrays(
        export_numbers.cast("array<int>"), counts.cast("array<bigint>")
    )
    return read_parquet(spark, f"{output}/times").withColumn(
        "unreadable_rows", unreadable_by_export[col(_EXPORT)]
    )


def _read(spark: SparkSession, export: Export, export_no: int) -> DataFrame:
    """Read an export and parse its timestamps, or keep them in a separate string column for format detection."""
    df = read_payments(
        spark,
        export.path,
        ExportLayout(line_breaks=export.layout.line_breaks),
        once=True,
    )
    if (
        export.layout.time_pattern == AUTO_DETECT
        and df.schema[TIME].dataType == StringType()
    ):
        time_cols = {TIME: lit(None).cast("timestamp_ltz"), _UNNAMED: col(TIME)}
    else:
        time_cols = {TIME: event_time(df, pattern=export.layout.time_pattern)}
    return df.withColumns(
        {**time_cols, _WRITTEN: col(TIME).cast("string"), _EXPORT: lit(export_no)}
    )


def _with_detected_times(df: DataFrame) -> DataFrame:
    if _UNNAMED not in df.columns:
        return df.withColumn(_LAYOUT, lit(None).cast("string"))
    return detect_times(df, _UNNAMED, _LAYOUT, col(_EXPORT)).withColumn(
        TIME, coalesce(TIME, _UNNAMED)
    )


def _summarize_exports(parsed_df: DataFrame) -> list[Report]:
    """Count each export's total ``rows`` and ``frauds``, valid ``payments``, unparseable rows and rows per format."""
    summaries = {}
    counts_df = (
        parsed_df.groupBy(_EXPORT, isnotnull(TIME), _LAYOUT)
        .agg(*class_counts())
        .orderBy(_EXPORT, _LAYOUT)
    )
    for (
        export_no,
        has_valid_time,
        layout,
        row_count,
        fraud_count,
    ) in counts_df.collect():
        empty_summary = {
            _EXPORT: export_no,
            "rows": 0,
            "frauds": 0,
            "payments": 0,
            "unreadable_rows": 0,
            "time_layouts": {},
        }
        summary = summaries.setdefault(export_no, empty_summary)
        summary["rows"] += row_count
        summary["frauds"] += fraud_count
        summary["payments" if has_valid_time else "unreadable_rows"] += row_count
        if layout:
            summary["time_layouts"][layout] = row_count
    return list(summaries.values())
