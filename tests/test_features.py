"""Hand-computed examples and property-based tests for payment features."""

from datetime import timedelta
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from tests.support.rows import (
    utc_time,
    column,
    make_df,
    collect_by_key,
    make_payment,
    payments,
)
from tillwatch.features import history, row_level, velocity
from tillwatch.features.definition import FeatureSettings, compute_features
from tillwatch.features.sequences import sequence_features
from tillwatch.features.tables import ADVANCED, AS_OF, BASE, build_features
from tillwatch.functions.times import HOUR
from tillwatch.models.boosting import select_predictors
from tillwatch.operators.payments import split_by_label, parse_time, time_split
from tillwatch.operators.validation import leakage_audit
from tillwatch.queries.inputs import read_table
from tillwatch.schema import EMAIL, PERSONAL_COLUMNS


@pytest.fixture(scope="module")
def worked_example(spark):
    rows = [
        (1, "a", "2024-08-30 10:00:00", 10.0, 1, 1),
        (2, "a", "2024-08-30 10:30:00", 20.0, 0, 1),
        (3, "a", "2024-08-30 11:00:00", 30.0, 1, 2),
        (4, "a", "2024-08-30 11:00:00", 40.0, 0, None),
        (5, "a", "2024-08-31 10:00:00", 100.0, 0, 2),
        (6, None, "2024-09-01 00:00:00", 5.0, 1, 1),
        (7, None, "2024-09-01 00:10:00", 15.0, 0, 1),
        (8, "b", "2024-09-02 17:59:00", 6000.0, 0, 3),
    ]
    return payments(
        spark,
        [
            make_payment(
                payment_id,
                timestamp,
                label,
                buyer_email=email,
                price=price,
                merchant_id=merchant_id,
            )
            for payment_id, email, timestamp, price, label, merchant_id in reversed(
                rows
            )
        ],
    )


def test_features_match_hand_computed_values(worked_example):
    expected = {
        "day_of_week": [5, 5, 5, 5, 6, 7, 7, 1],
        "is_weekend": [1, 1, 1, 1, 1, 1, 1, 0],
        "is_business_hours": [1, 1, 1, 1, 1, 0, 0, 1],
        "night_weekend": [0, 0, 0, 0, 0, 1, 1, 0],
        "email_has_prior_fraud_count": [0, 1, 1, 2, 2, 0, 1, 0],
        "merchant_fraud_rate": [0, 1 / 2, 0, 0, 1 / 2, 1 / 3, 2 / 4, 0],
        "email_txn_last_1h": [0, 1, 2, 2, 0, 0, 1, 0],
        "email_amount_last_24h": [0, 10, 70, 60, 90, 0, 5, 0],
        "email_total_txn_count": [5, 5, 5, 5, 5, 2, 2, 1],
        "email_unique_merchants": [3, 3, 3, 3, 3, 1, 1, 1],
        "email_std_price": [35.3553] * 5 + [7.0711] * 2 + [None],
        "cross_border_large_txn": [None] * 8,
    }
    rows = collect_by_key(build_features(worked_example, ADVANCED))
    for name, values in expected.items():
        assert [rows[payment_id][name] for payment_id in range(1, 9)] == pytest.approx(
            values, abs=1e-4
        ), name


@pytest.mark.parametrize(
    ("feature_set", "predictors"), [(BASE, 60), (ADVANCED, 88), (AS_OF, 88)]
)
def test_feature_tables_have_expected_column_counts_and_no_pii(
    worked_example, feature_set, predictors
):
    features_df = build_features(worked_example, feature_set)
    assert len(select_predictors(features_df)) == predictors
    assert len(features_df.columns) == predictors + 5
    assert not set(PERSONAL_COLUMNS) & set(features_df.columns)


def test_amount_flags_respect_custom_settings(worked_example):
    amount_features = row_level.amount(
        FeatureSettings(micro_price=16, round_price_unit=20)
    )
    features_df = compute_features(worked_example, amount_features)
    assert column(features_df, "is_micro_txn") == [1, 0, 0, 0, 0, 1, 1, 0]
    assert column(features_df, "is_round_price") == [0, 1, 0, 1, 1, 0, 0, 1]


def test_label_delay_boundary_is_inclusive(worked_example):
    delayed_features = history.fraud_history(FeatureSettings(label_delay=HOUR))
    counts = column(
        compute_features(worked_example, delayed_features),
        "email_has_prior_fraud_count",
    )
    assert counts == [0, 0, 1, 1, 2, 0, 0, 0]
    with pytest.raises(ValueError, match="own label"):
        FeatureSettings(label_delay=timedelta(0))


def test_rolling_amount_keeps_precision_after_large_price_leaves_window(spark):
    prices = {"00:00": 1e30, "00:10": 1e17, "00:20": 0.01, "01:05": 0.02, "01:15": 0.04}
    rows = [
        make_payment(n, f"2024-06-01 {time}:00", price=prices[time])
        for n, time in enumerate(prices)
    ]
    amounts_df = compute_features(
        payments(spark, rows), {"amount": velocity.rolling_amount(EMAIL, HOUR)}
    )
    assert column(amounts_df, "amount") == pytest.approx(
        [0, 1e30, 1e30 + 1e17, 1e17, 0.03], rel=1e-12
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a", "b"]), st.integers(0, 8)),
        min_size=1,
        max_size=25,
    )
)
def test_rolling_count_matches_brute_force(spark, events):
    rows = [
        make_payment(
            payment_id,
            f"{utc_time('2024-06-01', minutes=20 * step):%F %T}",
            buyer_email=email,
        )
        for payment_id, (email, step) in enumerate(events)
    ]
    counts_df = compute_features(
        payments(spark, rows), {"count": velocity.rolling_count(EMAIL, HOUR)}
    )
    assert column(counts_df, "count") == [
        sum(
            other_email == email and step - 3 < other_step <= step
            for other_email, other_step in events
        )
        - 1
        for email, step in events
    ]


def test_as_of_features_have_no_leakage(spark, awkward_dir):
    audit_df = leakage_audit(
        read_table(spark, awkward_dir, "payments"),
        partial(build_features, feature_set=AS_OF),
    )
    rows = collect_by_key(audit_df, "feature")
    assert len(rows) == 65
    assert all(row["compared_rows"] > 0 and not row["leaks"] for row in rows.values())


def test_sequence_features_are_independent_of_block_size(worked_example):
    rows = collect_by_key(sequence_features(worked_example, steps=2, block_rows=2))
    assert rows == collect_by_key(sequence_features(worked_example, steps=2))
    assert [rows[n]["email_back_1_hours"] for n in range(1, 6)] == [
        None,
        0.5,
        0.5,
        0,
        23,
    ]
    assert [rows[n]["email_back_2_other_merchant_id"] for n in range(1, 6)] == [
        None,
        None,
        1,
        1,
        0,
    ]


def test_splits_by_time_and_label(worked_example):
    training_df, holdout_df = time_split(worked_example)
    assert (
        sorted(collect_by_key(training_df)),
        sorted(collect_by_key(holdout_df)),
    ) == ([1, 2, 3, 4, 5], [6, 7, 8])
    assert [
        split_df.count()
        for split_df in time_split(worked_example, "2024-08-30T14:00+03:00")
    ] == [2, 6]
    assert [split_df.count() for split_df in split_by_label(worked_example)] == [3, 5]


def test_timestamps_of_any_type_or_pattern_are_parsed_as_utc(spark):
    string_df = make_df(
        spark, "payment_id bigint, payment_date string", [(1, "08.09.2024 00:30")]
    )
    ntz_df = string_df.withColumn(
        "payment_date", expr("TIMESTAMP_NTZ '2024-09-08 00:30:00'")
    )
    assert column(
        parse_time(string_df, pattern="dd.MM.yyyy HH:mm"), "payment_date"
    ) == [utc_time("2024-09-08 00:30")]
    assert column(parse_time(ntz_df), "payment_date") == [utc_time("2024-09-08 00:30")]
    assert column(parse_time(string_df), "payment_date") == [None]
    with pytest.raises(SparkRuntimeException, match="unreadable payment_date: 08.09"):
        parse_time(string_df, strict=True).collect()
