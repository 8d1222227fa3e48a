"""Tests that data quality expectations block invalid exports without running an extra Spark job."""

import json
from functools import partial
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.rows import make_payment, payments
from tests.support.work import count_spark_jobs
from tillwatch.features.tables import BASE
from tillwatch.operators.expectations import (
    AUDIT_SCHEMA,
    PAYMENT_EXPECTATIONS,
    Expectation,
    UnmetExpectationsError,
)
from tillwatch.plans.acceptance import accept_payments, read_expectations, read_audit
from tillwatch.plans.feature_tables import read_build_summary, store_features
from tillwatch.queries.inputs import read_table, table_path
from tillwatch.sources.reports import records_to_dataframe

VALID_DATE_EXPECTATION = Expectation("readable", "payment_date IS NOT NULL", 0.29)


def make_export(spark, unparseable_count):
    """Create 100 payments, of which `unparseable_count` use a second, synthetic timestamp format."""
    timestamps = ["2024-06-01 10:00:00"] * (100 - unparseable_count) + [
        "01.06.2024 10:00"
    ] * unparseable_count
    return payments(
        spark,
        [
            make_payment(payment_id, timestamp)
            for payment_id, timestamp in enumerate(timestamps)
        ],
    )


def test_export_one_row_over_tolerance_is_rejected_and_leaves_no_output(spark, folder):
    with pytest.raises(
        UnmetExpectationsError,
        match="30 of 100 rows break readable, such as payment 70",
    ):
        accept_payments(make_export(spark, 30), folder, [VALID_DATE_EXPECTATION])
    assert not Path(folder).exists()

    audit = accept_payments(make_export(spark, 29), folder, [VALID_DATE_EXPECTATION])
    assert audit == read_audit(spark, folder) and audit[0]["violations"] == 29
    assert spark.read.parquet(folder).count() == 100


def test_null_condition_is_a_violation_and_empty_table_passes(spark, tmp_path, folder):
    config_path = tmp_path / "expected.json"
    config_path.write_text(
        json.dumps(
            [
                {"name": "priced", "condition": "price > 0"},
                {"name": "any", "condition": "true"},
            ]
        )
    )
    expectations = read_expectations(spark, str(config_path))
    with pytest.raises(UnmetExpectationsError) as exc_info:
        accept_payments(make_export(spark, 0), folder, expectations)
    assert [
        (row["violations"], row["first_violation"]) for row in exc_info.value.audit
    ] == [(100, 0), (0, None)]
    assert [
        row["met"] for row in accept_payments(payments(spark, []), folder, expectations)
    ] == [True, True]
    with pytest.raises(ValueError, match="tolerance"):
        Expectation("odd", "true", 5)


def test_audit_and_write_run_in_a_single_job(spark, small_dir, folder):
    assert (
        count_spark_jobs(
            spark,
            partial(accept_payments, read_table(spark, small_dir, "payments"), folder),
        )
        == 1
    )


def test_feature_build_audits_each_row_once_and_writes_nothing_on_rejection(
    spark, small_dir, folder
):
    build = partial(
        store_features, spark, table_path(small_dir, "payments"), folder, BASE
    )
    with pytest.raises(UnmetExpectationsError, match="dated"):
        build(expectations=[Expectation("dated", "payment_date IS NOT NULL")])
    build(expectations=PAYMENT_EXPECTATIONS)
    audit_df = records_to_dataframe(
        spark, read_build_summary(spark, folder)["audit"], AUDIT_SCHEMA
    )
    assert_same_rows(audit_df, run_reference_query("audit_payment_quality", small_dir))
