"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from tests.support.settings import with_settings
from tillwatch.features.tables import ADVANCED, BASE, build_features
from tillwatch.operators.payments import time_split
from tillwatch.operators.slices import MIN_SPLIT_ROWS
from tillwatch.queries import evaluation, features, operations, statistics, validation
from tillwatch.queries.inputs import read_table
from tillwatch.sources.scratch import materialize


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("feature_set", "entities"), [(BASE, 3), (ADVANCED, 5)])
def test_feature_table_shuffles_once_per_entity(
    spark, small_dir, feature_set, entities
):
    plan = get_executed_plan(
        build_features(read_table(spark, small_dir, "payments"), feature_set)
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert len([key for key in shuffle_keys if key != "payment_id"]) == entities


@pytest.mark.usefixtures("eager_slicing")
@pytest.mark.parametrize(
    "query",
    [
        features.velocity_features,
        features.as_of_link_features,
        features.card_merchant_profile_features,
        evaluation.precision_recall_curve,
        operations.monthly_threshold_recalibration,
        statistics.category_label_counts,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_row_features_prune_columns_and_parse_timestamp_once(spark, small_dir):
    plan = get_executed_plan(features.calendar_features(spark, small_dir))
    assert "ReadSchema: struct<payment_id:bigint,payment_date:string>" in plan
    assert "Exchange" not in plan and plan.count("RLIKE") == 1


@pytest.mark.parametrize(("feature_set", "entities"), [(BASE, 3), (ADVANCED, 5)])
def test_sliced_build_scans_raw_table_twice_and_shuffles_once_per_entity(
    spark, small_dir, feature_set, entities
):
    captured_plans = []

    def capture_and_materialize(df):
        captured_plans.append(get_executed_plan(df))
        return materialize(df)

    settings = {
        MIN_SPLIT_ROWS: "1",
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with with_settings(spark, settings):
        plan = get_executed_plan(
            build_features(
                read_table(spark, small_dir, "payments"),
                feature_set,
                capture_and_materialize,
            )
        )
    shuffles = [
        keys
        for keys in re.findall(r"Exchange hashpartitioning\((.*)", plan)
        if "payment_id" not in keys
    ]
    assert len(shuffles) == entities and all("_slice" in keys for keys in shuffles)
    assert (
        sum(
            step_plan.count("/payments.parquet")
            for step_plan in (*captured_plans, plan)
        )
        == 2
    )


def test_cutoff_filter_is_pushed_down_for_string_timestamps(spark, small_dir):
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        train_df, _ = time_split(read_table(spark, small_dir, "payments"))
        assert re.search(
            r"PushedFilters: .*LessThanOrEqual\(payment_date,2024-09-01",
            get_executed_plan(train_df),
        )
        holdout_df = validation.first_holdout_payments(spark, small_dir)
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(payment_date,2024-09-01",
            get_executed_plan(holdout_df),
        )
