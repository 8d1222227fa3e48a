"""The population stability index detects injected drift, identifies the shifted bin and ignores sampling noise."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows
from tests.support.rows import utc_time, column, collect_dicts, make_df
from tests.support.streams import append_to_stream, with_lost_commit
from tillwatch.operators.stability import (
    Baseline,
    DriftLimits,
    daily_stability,
    fit_baseline,
)
from tillwatch.schema import SCORE_LOG
from tillwatch.streaming.drift import DriftMonitor

UNIFORM_BASELINE = Baseline(
    "fraud_probability", [step / 10 for step in range(1, 10)], [0, *[100_000] * 10]
)


def make_scored_rows(day, scores):
    return [
        {
            "payment_date": utc_time("2024-09-01 12:00", days=day),
            "fraud_probability": score,
        }
        for score in scores
    ]


def test_bin_edges_are_exact_quantiles_and_ties_share_a_bin(spark, eager_slicing):
    values = [None, math.nan, *[0.0, -0.0] * 300, *map(float, range(1, 401))]
    df = make_df(spark, "price double", [(value,) for value in values])
    baseline = fit_baseline(df, "price", cuts=(10, 250, 500, 750))
    assert baseline == Baseline("price", [0.0, 151.0, 391.0], [2, 0, 750, 240, 10])
    assert dict(df.groupBy(baseline.bin_number()).count().collect()) == {
        0: 2,
        2: 750,
        3: 240,
        4: 10,
    }


def test_stable_days_raise_no_alert_regardless_of_sample_size(spark):
    rng = random.Random(0)
    daily_rows = [
        make_scored_rows(day, [rng.random() for _ in range(size)])
        for day, size in enumerate([1, 10, 40, 500] * 50)
    ]
    results = collect_dicts(
        daily_stability(
            make_df(spark, SCORE_LOG, sum(daily_rows, [])), UNIFORM_BASELINE
        )
    )
    assert len(results) == 200 and not any(day["drifted"] for day in results)
    assert sum(day["stability_index"] >= DriftLimits.index for day in results) > 50


def test_drift_is_evaluated_per_group_and_never_flagged_for_empty_baseline(spark):
    stable_df = make_df(
        spark, SCORE_LOG, make_scored_rows(0, [n / 1000 for n in range(1000)])
    ).withColumn("arm", lit("a"))
    combined_df = stable_df.union(
        stable_df.withColumns({"fraud_probability": lit(0.55), "arm": lit(None)})
    )
    stability_df = daily_stability(combined_df, UNIFORM_BASELINE, by=["arm"])
    assert dict(stability_df.select("arm", "drifted").collect()) == {
        "a": False,
        None: True,
    }
    empty_baseline = fit_baseline(make_df(spark, SCORE_LOG, []))
    assert daily_stability(combined_df, empty_baseline).select(
        "noise_limit", "drifted"
    ).collect() == [(None, False)]


def test_stream_emits_each_finalized_day_once_and_identifies_shifted_bin(spark, folder):
    uniform = [n / 1000 for n in range(1000)]
    daily_rows = [
        make_scored_rows(0, uniform),
        make_scored_rows(1, uniform + [0.95] * 300),
        make_scored_rows(2, uniform + [None] * 100),
        make_scored_rows(3, uniform),
    ]
    monitor = DriftMonitor(folder)
    monitor.set_baseline(spark, UNIFORM_BASELINE)
    start_query = with_lost_commit(monitor.start, f"{folder}/checkpoint")
    for batch, finalized_days in (
        (daily_rows[0] + daily_rows[1][:600], 1),
        (daily_rows[1][600:] + daily_rows[2] + daily_rows[3], 3),
    ):
        feed = append_to_stream(spark, f"{folder}/inbox", SCORE_LOG, batch)
        start_query(feed).awaitTermination()
        assert monitor.days(spark).read().count() == finalized_days

    stability_df = monitor.close(
        append_to_stream(
            spark, f"{folder}/inbox", SCORE_LOG, make_scored_rows(0, [1.0] * 500)
        )
    )
    assert_same_rows(
        stability_df,
        daily_stability(
            make_df(spark, SCORE_LOG, sum(daily_rows, [])), UNIFORM_BASELINE
        ),
    )
    assert column(stability_df, "drifted", "payment_day") == [False, True, True, False]
    drifted_df = (
        stability_df.filter("drifted")
        .orderBy("payment_day")
        .select("moved_bin", "moved_from", "moved_to", "day_share")
    )
    assert drifted_df.collect() == [
        (10, 0.9, None, 400 / 1300),
        (0, None, None, 100 / 1100),
    ]
    with pytest.raises(RuntimeError, match="was closed"):
        monitor.start(feed)
    with pytest.raises(FileExistsError):
        monitor.set_baseline(spark, UNIFORM_BASELINE)
    with pytest.raises(FileNotFoundError, match="baseline"):
        DriftMonitor(f"{folder}/other").start(feed)
