"""Tests for the known-fraud count lookups used in real-time decisions."""

import random

import pytest
from tests.support.rows import utc_time
from tests.support.work import rows_scanned
from tillwatch.functions.times import HOUR
from tillwatch.operators.reviews import known_fraud_totals, known_frauds_from_totals
from tillwatch.queries.inputs import read_table
from tillwatch.schema import CARD, EMAIL, ID, MERCHANT, TIME
from tillwatch.sources.lookup_table import lookup_writer


def test_rows_scanned_for_small_batch_stay_bounded_as_history_grows(spark, folder):
    def measure_rows_scanned(history_size):
        entity_exprs = (
            f"string(id) AS {EMAIL}",
            f"string(id) AS {CARD}",
            f"1L AS {MERCHANT}",
        )
        timestamp_expr = f"timestamp_seconds(id) AS {TIME}"
        changes_df = spark.range(history_size).selectExpr(
            f"id AS {ID}", timestamp_expr, *entity_exprs, "1 AS change"
        )
        lookup_writer(
            known_fraud_totals(changes_df).orderBy("entity", "at"), "entity"
        ).parquet(f"{folder}/{history_size}")
        batch_df = changes_df.filter(f"{ID} = 7").withColumn(
            TIME, changes_df[TIME] + HOUR
        )
        known_frauds_df = known_frauds_from_totals(
            batch_df, spark.read.parquet(f"{folder}/{history_size}")
        )
        assert known_frauds_df.collect() == [(7, 1, 1, 3607)]
        return rows_scanned(known_frauds_df)

    assert 0 < measure_rows_scanned(80_000) <= 1.5 * measure_rows_scanned(5000) < 5000
