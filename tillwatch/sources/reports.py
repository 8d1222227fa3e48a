"""Job metrics reports, stored as JSON alongside the job's output."""

import json
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import from_json, inline, lit, struct, to_json
from pyspark.sql.types import ArrayType, StructType

from tillwatch.sources.filesystem import read_json, require_path, write_json

Report = dict[str, Any]

_REPORT_FILE = "report.json"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


class JobResult(NamedTuple):
    """A job's stored output and its report."""

    rows: DataFrame
    report: Report


def collect_records(summary: DataFrame) -> list[Report]:
    """Collect a summary to the driver as JSON-compatible dicts. Its size must not grow with data volume."""
    json_rows = summary.select(to_json(struct("*"), _JSON_OPTIONS)).collect()
    return [json.loads(json_str) for (json_str,) in json_rows]


def records_to_dataframe(
    spark: SparkSession, records: list[Report], schema: str
) -> DataFrame:
    """Build a DataFrame from records and a DDL schema; the inverse of ``collect_records``."""
    records_array = from_json(
        lit(json.dumps(records)), ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(inline(records_array))


def observe_aggregates(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], Report]]:
    """Return an observed DataFrame and a function that fetches its aggregates after an action has read all rows.

    The aggregates are computed during that action, so they need no extra scan or Spark job.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, to_json(struct(*aggregates), _JSON_OPTIONS).alias("record")
    )
    return observed_df, lambda: json.loads(observation.get["record"])


def write_report(spark: SparkSession, output_dir: str, report: Report) -> None:
    """Write a job's report to its output directory."""
    write_json(spark, f"{output_dir}/{_REPORT_FILE}", report)


def read_report(spark: SparkSession, output_dir: str) -> Report:
    """Read a job's report from its output directory."""
    return read_json(
        spark, require_path(spark, f"{output_dir}/{_REPORT_FILE}", "report")
    )
