"""Publish an export to the warehouse only if it meets its data quality expectations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.expectations import (
    PAYMENT_EXPECTATIONS,
    Expectation,
    observe_expectations,
)
from tillwatch.operators.payments import with_parsed_time
from tillwatch.sources.filesystem import publishing, read_json, require_path, write_json
from tillwatch.sources.reports import Report

_AUDIT_FILE = "_audit.json"


def read_expectations(spark: SparkSession, path: str) -> list[Expectation]:
    """Read expectations from a JSON array of {name, condition, tolerance} objects."""
    return [
        Expectation(**entry)
        for entry in read_json(spark, require_path(spark, path, "expectations"))
    ]


def accept_payments(
    payments: DataFrame,
    output: str,
    expectations: Sequence[Expectation] = PAYMENT_EXPECTATIONS,
) -> list[Report]:
    """Write all payments with parsed timestamps and their audit, in one scan with no shuffle. Return the audit.

    Nothing is published on ``UnmetExpectationsError``, so a corrected export can reuse the output path.
    """
    observed_df, check_expectations = observe_expectations(
        with_parsed_time(payments), expectations
    )
    with publishing(payments.sparkSession, output) as staging_dir:
        observed_df.write.parquet(staging_dir, mode="append", compression="snappy")
        write_json(
            payments.sparkSession,
            f"{staging_dir}/{_AUDIT_FILE}",
            audit := check_expectations(),
        )
    return audit


def read_audit(spark: SparkSession, output: str) -> list[Report]:
    """Read the audit that was written when the table was accepted."""
    return read_json(spark, require_path(spark, f"{output}/{_AUDIT_FILE}", "audit"))
