"""Tests for which columns are shuffled during a feature build."""

import pytest

from tests.support.rows import collect_by_key
from tests.support.settings import with_settings
from tests.support.traffic import make_payments_df
from tillwatch.features.definition import compute_features
from tillwatch.features.tables import ADVANCED, AS_OF, build_features
from tillwatch.features.velocity import trailing_window_features
from tillwatch.operators.slices import MIN_SPLIT_ROWS
from tillwatch.operators.validation import leakage_audit
from tillwatch.schema import CITY, EMAIL, ID, LABEL


def get_shuffled_columns(df):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(df.sparkSession, settings):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    return [
        set(node.schema().fieldNames())
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def test_running_totals_and_derivable_features_are_not_shuffled(spark):
    with with_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        nodes = [
            build_features(make_payments_df(spark, 50), AS_OF)
            ._jdf.queryExecution()
            .executedPlan()
        ]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    shuffled_cols = {
        name
        for node in nodes
        if node.nodeName() == "Exchange"
        for name in node.schema().fieldNames()
    }
    measure_cols = {
        name for feature in AS_OF.features().values() for name in feature.measures
    }
    assert {"price", "email_avg_price"} <= shuffled_cols
    assert not shuffled_cols & {
        *measure_cols,
        "price_log",
        "hour",
        "email_price_cv",
        "new_email_and_card",
    }


def test_leakage_audit_shuffles_only_required_columns(spark):
    shuffles = get_shuffled_columns(
        leakage_audit(make_payments_df(spark, 50), build_features)
    )
    assert [columns for columns in shuffles if CITY in columns] == [
        {ID, "_micros", CITY, LABEL}
    ] * 2
    assert not any({EMAIL, "merchant_fraud_rate"} <= columns for columns in shuffles)


def test_sliced_windows_shuffle_inputs_instead_of_measure_columns(spark):
    features = trailing_window_features()
    with with_settings(spark, {MIN_SPLIT_ROWS: "1"}):
        shuffled_cols = set().union(
            *get_shuffled_columns(
                compute_features(make_payments_df(spark, 50), features)
            )
        )
    assert "_slice" in shuffled_cols
    assert not shuffled_cols & {
        name for feature in features.values() for name in feature.measures
    }


def test_sliced_build_matches_unsliced_features(spark):
    payments_df = make_payments_df(spark, 200)
    features = ADVANCED.features()
    expected = collect_by_key(compute_features(payments_df, features))
    with with_settings(spark, {MIN_SPLIT_ROWS: "1"}):
        actual = collect_by_key(build_features(payments_df).select(ID, *features))
    assert actual == {
        payment_id: pytest.approx(row) for payment_id, row in expected.items()
    }
