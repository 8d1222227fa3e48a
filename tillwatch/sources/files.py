"""Parquet and CSV sources and sinks. Sinks never overwrite existing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.filesystem import publishing, require_path

# CSV with a header row, quotes escaped by doubling, preserved whitespace and UTC timestamps.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# Spark reads an empty field as nullValue. With the default nullValue, quoted empty strings become null too.
_NULL_SENTINEL = "\0null\0"


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    what: str = "table",
) -> DataFrame:
    """Read a Parquet file or directory. ``what`` describes the input in the error raised if it is missing."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(require_path(spark, path, what))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    what: str = "CSV input",
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV with a header row, failing if a header, record or value does not match the schema.

    Unquoted empty fields are read as null, and quoted ones as empty strings.

    Without a schema, types are inferred at the cost of a second pass. Enabling ``line_breaks``
    allows multiline quoted fields, but each file is then read by a single task.
    """
    # Disable column pruning: Spark only detects a wrong field count when it parses every field.
    return spark.read.options(**_CSV_DIALECT, columnPruning=False).csv(
        require_path(spark, path, what),
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        multiLine=line_breaks,
        mode="FAILFAST",
        nullValue=_NULL_SENTINEL,
    )


def csv_header(spark: SparkSession, path: str, line_breaks: bool = False) -> list[str]:
    """Return the column names from the CSV header row."""
    return spark.read.options(**_CSV_DIALECT).csv(path, multiLine=line_breaks).columns


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Atomically write a Snappy-compressed Parquet table and return a DataFrame that reads it back."""
    with publishing(rows.sparkSession, path) as staging_dir:
        rows.write.parquet(
            staging_dir, mode="append", partitionBy=partition_by, compression="snappy"
        )
    return read_parquet(rows.sparkSession, path, rows.schema).select(*rows.columns)


def write_csv(
    rows: DataFrame, path: str, extension: str = "csv", compression: str | None = None
) -> None:
    """Write CSV with a header row, nulls as empty fields, and full-precision numbers and timestamps."""
    writer = rows.write.options(**_CSV_DIALECT, extension=extension)
    writer.csv(
        path, compression=compression, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
