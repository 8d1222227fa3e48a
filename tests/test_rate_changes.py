"""CUSUM alerts promptly and once per injected rate change, with few false positives. All feeds are synthetic."""

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.rows import utc_time, column, write_tables
from tests.support.streams import append_to_stream, with_lost_commit
from tillwatch.queries.inputs import read_table
from tillwatch.schema import SCORE_LOG, TIME
from tillwatch.sources.append_table import AppendTable
from tillwatch.streaming.cusum import ChangeLimits, run_daily_cusum
from tillwatch.streaming.feeds import Recording, replay
from tillwatch.streaming.rate_changes import RateChangeMonitor


def make_labelled_rows(frauds_by_day, payments=200):
    return [
        (
            day * payments + n,
            utc_time("2024-06-01", days=day, minutes=7 * n),
            int(n < fraud_count),
        )
        for day, fraud_count in enumerate(frauds_by_day)
        for n in range(payments)
    ]


def days_until_alert(rates, rng):
    daily_counts = (
        {"payments": 5000, "frauds": fraud_count}
        for fraud_count in rng.binomial(5000, rates).tolist()
    )
    statuses = (day["status"] for day in run_daily_cusum(daily_counts, ChangeLimits()))
    return next(
        (
            (day, status)
            for day, status in enumerate(statuses)
            if status in ("rising", "falling")
        ),
        None,
    )


def test_cusum_quickly_detects_30_percent_change_at_100_daily_frauds_with_few_false_positives():
    rng = np.random.default_rng(0)
    assert days_until_alert([0.02] * 365, rng) is None
    assert (
        np.mean([days_until_alert([0.02] * 365, rng) is not None for _ in range(500)])
        < 0.04
    )
    for factor, direction in ((1.3, "rising"), (0.7, "falling")):
        alerts = [
            days_until_alert([0.02] * 40 + [0.02 * factor] * 60, rng)
            for _ in range(500)
        ]
        assert (
            np.mean([40 <= day < 48 and status == direction for day, status in alerts])
            > 0.98
        )
        assert np.median([day for day, _ in alerts]) < 43


def test_sustained_change_alerts_once_across_restarts_and_batch_replay(
    spark, tmp_path, folder
):
    data_dir = write_tables(
        tmp_path, score_log=make_labelled_rows([20] * 20 + [40] * 30 + [10] * 20)
    )
    monitor = RateChangeMonitor(folder)
    recording = Recording(read_table(spark, data_dir, "score_log"), TIME)
    feeds = replay(
        [recording],
        with_lost_commit(monitor.start, f"{folder}/checkpoint"),
        f"{folder}/inbox",
        deliveries=4,
    )
    alerts_df = monitor.alerts(spark).selectExpr("string(payment_day)", "status")
    assert sorted(alerts_df.collect()) == [
        ("2024-06-23", "rising"),
        ("2024-07-22", "falling"),
    ]

    assert_same_rows(
        monitor.close(*feeds),
        run_reference_query("stream_fraud_rate_changes", data_dir),
    )
    with pytest.raises(RuntimeError, match="was closed"):
        monitor.start(*feeds)


def test_day_is_emitted_after_watermark_and_learning_period_requires_fraud(
    spark, folder, monkeypatch
):
    monitor = RateChangeMonitor(
        folder, limits=ChangeLimits(learning_days=1, change=0.5, alert_limit=1)
    )

    def process_and_get_statuses(rows):
        query = monitor.start(
            append_to_stream(spark, f"{folder}/inbox", SCORE_LOG, rows)
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2
        return column(monitor.days(spark).read(), "status", "payment_day")

    assert (
        process_and_get_statuses(make_labelled_rows([0, 0, 1, 1, 5], payments=5))
        == ["learning"] * 3
    )
    late_row = (0, utc_time("2024-06-01"), 1)
    next_day_row = (0, utc_time("2024-06-06 01:00:01"), 0)
    # The first attempt fails after persisting its state, but before writing the daily results.
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        original_append = AppendTable.append
        patch.setattr(
            AppendTable,
            "append",
            lambda *args, note=None: 1 / 0 if note else original_append(*args, note),
        )
        process_and_get_statuses([late_row, next_day_row])
    assert process_and_get_statuses([]) == [*["learning"] * 3, "stable", "rising"]
