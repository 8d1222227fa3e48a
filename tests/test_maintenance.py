"""Stored tables are identical after single, repeated, incremental and interrupted loads."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.rows import get_file_mtimes, collect_by_key
from tests.support.settings import with_settings
from tillwatch.operators.deliveries import REASONS
from tillwatch.operators.payments import filter_by_month
from tillwatch.plans.entities import (
    merge_all_months,
    merge_month,
    profile_table,
    write_rings,
)
from tillwatch.plans.feature_tables import export_payments
from tillwatch.plans.history_repair import history_table, repair_history, write_history
from tillwatch.plans.ingestion import (
    compact_payments,
    ingest_lines,
    merge_deliveries,
    payment_table,
    init_payment_table,
)
from tillwatch.plans.labels import merge_labels
from tillwatch.plans.thresholds import route_payments
from tillwatch.queries.inputs import read_table
from tillwatch.schema import ID, LABEL, PERSONAL_COLUMNS, TIME
from tillwatch.sources import versioned_table

JUNE, JULY, AUGUST, SEPTEMBER = (date(2024, month, 1) for month in range(6, 10))


@pytest.fixture(scope="module")
def payments(spark, awkward_dir):
    return read_table(spark, awkward_dir, "payments")


@pytest.fixture(scope="module")
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "payment_lines")


@pytest.fixture(scope="module")
def reviews(spark, awkward_dir):
    return read_table(spark, awkward_dir, "analyst_reviews")


def test_ingestion_processes_each_line_exactly_once(lines, awkward_dir, folder):
    ingest_lines(lines.filter("line_id < 60"), folder)
    accepted_df, quarantine_df = ingest_lines(lines, folder)
    assert_same_rows(
        accepted_df, run_reference_query("ingest_payment_csv", awkward_dir)
    )

    validated = run_reference_query("judged_lines", awkward_dir).to_pylist()
    rejected = {
        row["line_id"]: (row["reason"], row["raw_line"])
        for row in validated
        if row["reason"] in REASONS
    }
    quarantined = collect_by_key(quarantine_df, "line_id")
    assert {
        line_id: (row["reason"], row["raw_line"])
        for line_id, row in quarantined.items()
    } == rejected
    assert {reason for reason, _ in rejected.values()} == set(REASONS)


def test_payment_upsert_is_order_independent_and_idempotent(
    payments, lines, awkward_dir, folder
):
    init_payment_table(payments, folder)
    merge_deliveries(lines.filter("line_id >= 60"), folder)
    merge_deliveries(lines.filter("line_id < 60"), folder)
    merged_mtimes = get_file_mtimes(folder)
    init_payment_table(payments, folder)
    assert_same_rows(
        merge_deliveries(lines, folder),
        run_reference_query("upsert_payments", awkward_dir),
    )
    assert get_file_mtimes(folder) == merged_mtimes


def test_compaction_tolerates_failure_and_replayed_merge(
    spark, payments, lines, awkward_dir, folder, monkeypatch
):
    init_payment_table(payments, folder)
    merge_deliveries(lines, folder)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(versioned_table, "write_json", lambda *_: 1 / 0)
        compact_payments(spark, folder, "2100-01-01")
    assert len(payment_table(spark, folder).versions) == 2

    compact_payments(spark, folder, "2100-01-01")
    compacted_mtimes = get_file_mtimes(folder)
    assert_same_rows(
        merge_deliveries(lines, folder),
        run_reference_query("upsert_payments", awkward_dir),
    )
    assert (
        payment_table(spark, folder).versions == [0]
        and get_file_mtimes(folder) == compacted_mtimes
    )


def test_label_merge_is_order_independent_and_idempotent(
    spark, payments, reviews, awkward_dir, folder
):
    merge_labels(payments, reviews.filter("review_id >= 300"), folder)
    merge_labels(payments, reviews.filter("review_id < 300"), folder)
    merged_mtimes = get_file_mtimes(f"{folder}/labels")
    labels_df = merge_labels(payments, reviews, folder)
    assert_same_rows(
        labels_df, run_reference_query("merge_analyst_labels", awkward_dir)
    )
    assert get_file_mtimes(f"{folder}/labels") == merged_mtimes
    unmatched_reviews = collect_by_key(
        spark.read.parquet(f"{folder}/unknown_reviews"), "review_id"
    )
    assert (
        unmatched_reviews.keys()
        == collect_by_key(reviews.filter(col(ID) == 999).distinct(), "review_id").keys()
    )


def test_repaired_history_matches_full_rebuild(
    spark, payments, reviews, awkward_dir, folder
):
    write_history(payments, f"{folder}/repaired")
    repair_history(payments, reviews.filter("review_id < 150"), f"{folder}/repaired")
    repair_history(payments, reviews, f"{folder}/repaired")
    assert repair_history(payments, reviews, f"{folder}/repaired").isEmpty()

    merged_labels = run_reference_query("merge_analyst_labels", awkward_dir)
    labels_df = spark.createDataFrame(merged_labels.select([ID, "merged_label"]))
    write_history(
        payments.join(labels_df, ID).withColumn(LABEL, col("merged_label")),
        f"{folder}/rebuilt",
    )
    assert_same_rows(
        *(
            history_table(spark, f"{folder}/{name}").read()
            for name in ("repaired", "rebuilt")
        )
    )


def test_monthly_profile_merge_is_order_independent_and_idempotent(
    spark, payments, awkward_dir, folder
):
    for month in (SEPTEMBER, JUNE, SEPTEMBER):
        merge_month(filter_by_month(payments, month), month, folder)
    assert_same_rows(
        merge_all_months(payments, folder),
        run_reference_query("upsert_entity_profiles", awkward_dir),
    )
    assert profile_table(spark, folder).labels == [
        "2024-09",
        "2024-06",
        "2024-07",
        "2024-08",
    ]


def test_review_queue_is_partitioned_separately_without_duplicates(
    spark, awkward_dir, folder
):
    scores_df = read_table(spark, awkward_dir, "score_log")
    route_payments(scores_df.filter(col(ID) < 300), folder)
    route_payments(scores_df, folder)
    expected_routes = run_reference_query("route_decisions", awkward_dir).to_pylist()
    queue = collect_by_key(spark.read.parquet(f"{folder}/load=*/decision=review"))
    assert queue.keys() == {
        row[ID] for row in expected_routes if row["decision"] == "review"
    }


def test_export_is_sorted_by_time_across_files(spark, payments, folder):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_payments(payments, folder)
    files = [pq.ParquetFile(path) for path in sorted(Path(folder).glob("*.parquet"))]
    timestamps = [
        timestamp for file in files for timestamp in file.read()[TIME].to_pylist()
    ]
    assert len(files) > 1 and timestamps == sorted(timestamps)
    assert not {ID, *PERSONAL_COLUMNS} & set(files[0].schema.names)
    assert files[0].metadata.row_group(0).column(0).compression == "SNAPPY"


def test_stored_ring_member_counts_match_ring_summary(spark, small_dir, folder):
    rings = collect_by_key(
        write_rings(read_table(spark, small_dir, "payments"), folder), "ring_id"
    )
    member_counts = Counter(
        (row["ring_id"], row["entity_kind"])
        for row in spark.read.parquet(folder).collect()
    )
    kinds = ("email", "card")
    assert member_counts == {
        (ring_id, kind): row[f"{kind}s"]
        for ring_id, row in rings.items()
        for kind in kinds
    }
