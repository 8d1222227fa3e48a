"""Tests that window aggregates match a brute-force reference regardless of how groups are sliced."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tests.support.rows import collect_dicts, make_df, collect_by_key
from tests.support.settings import with_settings
from tillwatch.functions.moments import sample_std
from tillwatch.operators.joins import join_null_safe, lookup_join
from tillwatch.operators.measures import (
    PrecedingMax,
    GroupDistinct,
    GroupMoments,
    GroupSum,
    LaggedSum,
    RunningDistinct,
    RunningMoments,
    RunningSum,
)
from tillwatch.operators.slices import MIN_SPLIT_ROWS, SLICE, plan_slices
from tillwatch.operators.windows import with_measures

SCHEMA = "id bigint, key string, time bigint, amount bigint, tag string"
PARTITION_CONFIGS = {
    "whole groups": {},
    "a few slices": {MIN_SPLIT_ROWS: "1"},
    "a slice per row": {MIN_SPLIT_ROWS: "1", "spark.sql.shuffle.partitions": "100"},
}


def make_rows(count=300):
    rng = random.Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"]),
            rng.choice([7, 7, rng.randrange(-30, 30)]),
            rng.choice([None, -5, 1_000_000, 1_000_001]),
            rng.choice([None, "", str(rng.randrange(25))]),
        )
        for row_id in rng.sample(range(count), count)
    ]


def expected_stddev(rows):
    amounts = [row[3] for row in rows if row[3] is not None]
    return (
        pytest.approx(statistics.stdev(amounts), abs=1e-7) if len(amounts) > 1 else None
    )


def reference_window_aggregates(rows, row_id, key, time):
    group = [row for row in rows if row[1] == key]
    running_rows = [row for row in group if (row[2], row[0]) <= (time, row_id)]
    preceding_rows = [row for row in running_rows if row[0] != row_id]
    return {
        "id": row_id,
        "sum_so_far": sum(row[3] or 0 for row in running_rows),
        "sum_before": sum(row[3] or 0 for row in preceding_rows),
        "sum_until_now": sum(row[3] or 0 for row in group if row[2] <= time),
        "rows_5_back": sum(row[2] <= time - 5 for row in group),
        "previous_time": max((row[2] for row in preceding_rows), default=None),
        "tags_so_far": len({row[4] for row in running_rows}),
        "tags": len({row[4] for row in group}),
        "size": len(group),
        "overall_rank": sum((row[2], row[0]) <= (time, row_id) for row in rows),
        "std_so_far": expected_stddev(running_rows),
        "std": expected_stddev(group),
    }


@pytest.mark.parametrize("layout", PARTITION_CONFIGS)
def test_measures_match_brute_force(spark, layout):
    rows = make_rows()
    group_keys = ("key",)
    amount = col("amount")
    measures = {
        "sum_so_far": RunningSum(group_keys, amount),
        "sum_before": RunningSum(group_keys, amount, inclusive=False),
        "sum_until_now": LaggedSum(group_keys, amount, 0),
        "rows_5_back": LaggedSum(group_keys, lit(1), 5),
        "previous_time": PrecedingMax(group_keys, col("time")),
        "tags_so_far": RunningDistinct(group_keys, struct("tag")),
        "tags": GroupDistinct(group_keys, col("tag")),
        "size": GroupSum(group_keys, lit(1)),
        "std": GroupMoments(group_keys, amount),
        "overall_rank": RunningSum((), lit(1)),
        "std_so_far": RunningMoments(group_keys, amount),
    }
    with with_settings(spark, PARTITION_CONFIGS[layout]):
        result_df = with_measures(
            make_df(spark, SCHEMA, rows), measures, order=("time", "id")
        )
        result_df = result_df.withColumns(
            {name: sample_std(col(name)) for name in ("std", "std_so_far")}
        )
        actual = collect_by_key(result_df.select("id", *measures), "id")
    assert actual == {
        row[0]: reference_window_aggregates(rows, *row[:3]) for row in rows
    }


@pytest.mark.parametrize("lag", [None, 0, 3600])
def test_rows_with_same_key_and_time_are_spread_across_slices_with_and_without_lag(
    spark, lag
):
    is_duplicate = col("id") % 3 == 0
    df = spark.range(240_000).select(
        "id",
        when(is_duplicate, -1).otherwise(col("id")).alias("key"),
        when(is_duplicate, 5).otherwise(col("id")).alias("time"),
    )
    (slices,) = plan_slices(df, {("key",): [0, 3600]}, ["time", "id"]).values()
    slice_sizes_df = slices.assign(df, slices.place(lag)).groupBy("key", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 240_000 / 8


def test_groups_without_skew_are_not_sliced(spark):
    df = spark.range(200_000).withColumn("key", col("id") % 1000)
    assert plan_slices(df, {("key",): []}, ["id"]) == {}


def test_query_plan_stays_small_with_thousands_of_slices(spark):
    df = spark.range(40_000)
    with with_settings(
        spark, {MIN_SPLIT_ROWS: "1", "spark.sql.shuffle.partitions": "2000"}
    ):
        ranked_df = with_measures(
            df, {"rank": RunningSum((), lit(1), inclusive=False)}, order=["id"]
        )
    assert len(ranked_df._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    assert ranked_df.filter(col("rank") != col("id")).isEmpty()


@pytest.mark.parametrize("layout", PARTITION_CONFIGS)
def test_lookup_join_returns_each_input_row_once(spark, layout):
    rows = make_rows()
    names = {"hot": "H", None: "N", "cold 1": "C", "absent": "A"}
    lookup_df = make_df(spark, "key string, name string", names.items())
    with with_settings(spark, PARTITION_CONFIGS[layout]):
        joined_df = lookup_join(
            make_df(spark, SCHEMA, rows), {"key": lookup_df}, ["id"]
        )
        assert joined_df.columns == ["id", "key", "time", "amount", "tag", "name"]
        assert {
            row_id: row["name"]
            for row_id, row in collect_by_key(joined_df, "id").items()
        } == {row[0]: names.get(row[1]) for row in rows}


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("left", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3), ("right", 4)])
    joined = collect_dicts(
        join_null_safe(left_df, right_df, ["key"], "full").orderBy("key")
    )
    assert [tuple(row.values()) for row in joined] == [
        (None, 1, 3),
        ("left", 2, None),
        ("right", None, 4),
    ]
