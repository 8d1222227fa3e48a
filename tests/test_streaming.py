"""Tests that streaming results match batch results regardless of micro-batch boundaries or replays."""

from functools import partial

import pytest

from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.rows import utc_time, column, collect_by_key
from tests.support.streams import append_to_stream, with_lost_commit
from tests.support.work import rows_scanned
from tillwatch.queries.inputs import read_table
from tillwatch.schema import ANALYST_REVIEWS, PAYMENT_FEED, SCORE_LOG
from tillwatch.streaming import (
    admission,
    alerts,
    feedback,
    landing,
    monitor,
    velocity,
    watchlist,
)
from tillwatch.streaming.feeds import Recording, read_parquet_stream, replay


def make_message(payment_id, minute, delay=0):
    event_time = utc_time("2024-09-01 10:00", minutes=minute)
    received = utc_time("2024-09-01 10:00", minutes=minute + delay)
    return {
        "payment_id": payment_id,
        "payment_date": event_time,
        "received_at": received,
        "buyer_email": "a@x.example",
    }


@pytest.fixture
def feed(spark, awkward_dir):
    return Recording(read_table(spark, awkward_dir, "payment_feed"), "received_at")


def test_landing_is_idempotent_on_batch_replay(spark, feed, awkward_dir, folder):
    job = partial(
        landing.land_payments,
        merchants=read_table(spark, awkward_dir, "merchants"),
        output=folder,
    )
    replay(
        [feed],
        with_lost_commit(job, f"{folder}/checkpoint"),
        f"{folder}/inbox",
        deliveries=4,
    )
    landed_df = landing.landing_table(spark, folder).read()
    assert_same_rows(
        landed_df.drop("arrival_date"),
        run_reference_query("stream_land_payments", awkward_dir),
    )
    assert all(
        row["arrival_date"] == row["received_at"].date()
        for row in collect_by_key(landed_df).values()
    )


def test_velocity_is_idempotent_on_batch_replay(spark, feed, awkward_dir, folder):
    job = partial(velocity.track_velocity, output=folder)
    replay(
        [feed],
        with_lost_commit(job, f"{folder}/checkpoint"),
        f"{folder}/inbox",
        deliveries=5,
    )
    assert_same_rows(
        velocity.close_velocity(spark, folder),
        run_reference_query("stream_velocity", awkward_dir),
    )
    rejected_df = (
        feed.rows.groupBy(admission.classify_arrival().alias("timing"))
        .count()
        .filter("timing != 'on_time'")
    )
    assert admission.Admissions(spark, folder).set_aside_counts() == dict(
        rejected_df.collect()
    )


def test_velocity_emits_only_finalized_rows(spark, folder):
    def run_batch(*messages):
        stream_df = append_to_stream(spark, f"{folder}/inbox", PAYMENT_FEED, messages)
        velocity.track_velocity(stream_df, folder).awaitTermination()
        return column(
            velocity.velocity_table(spark, folder).read(), "email_txn_last_1h"
        )

    assert run_batch(make_message(1, 0), make_message(2, 60)) == []
    assert run_batch(make_message(3, 0, delay=60), make_message(4, 61)) == [1, 1]
    assert run_batch(make_message(5, 0)) == [1, 1]
    assert admission.Admissions(spark, folder).set_aside_counts() == {"out_of_order": 1}


def test_expired_batches_are_not_reread(spark, folder):
    day = 24 * 60
    for payment_id, minute in enumerate([0, 40 * day, 80 * day, 80 * day + 1]):
        stream_df = append_to_stream(
            spark, f"{folder}/inbox", PAYMENT_FEED, [make_message(payment_id, minute)]
        )
        velocity.track_velocity(stream_df, folder).awaitTermination()
    assert sorted(collect_by_key(admission.Admissions(spark, folder).counted())) == [
        2,
        3,
    ]
    assert column(velocity.close_velocity(spark, folder), "email_txn_last_1h") == [
        0,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3]], [[0], [1], [2], [3]]], ids=["one batch", "four batches"]
)
def test_deduplicates_payment_id_repeated_weeks_later(spark, folder, batches):
    day = 24 * 60
    last_day = [
        make_message(payment_id, 42 * day) for payment_id in (1, *range(10, 20))
    ]
    days = [
        [make_message(1, 0)],
        [make_message(2, 40 * day)],
        [make_message(3, 41 * day)],
        last_day,
    ]
    for batch in batches:
        stream_df = append_to_stream(
            spark,
            f"{folder}/inbox",
            PAYMENT_FEED,
            [msg for n in batch for msg in days[n]],
        )
        velocity.track_velocity(stream_df, folder).awaitTermination()
    alerts.raise_alerts(spark, folder).awaitTermination()
    assert sorted(collect_by_key(velocity.close_velocity(spark, folder))) == [
        1,
        2,
        3,
        *range(10, 20),
    ]
    assert alerts.close_alerts(spark, folder).isEmpty()

    for restart in (
        partial(velocity.track_velocity, stream_df),
        partial(alerts.raise_alerts, spark),
    ):
        with pytest.raises(RuntimeError, match="was closed"):
            restart(folder)


def test_alerts_are_idempotent_on_batch_replay(spark, feed, awkward_dir, folder):
    raise_alerts = with_lost_commit(
        partial(alerts.raise_alerts, spark, folder), f"{folder}/alert_checkpoint"
    )

    def start_job(stream_df):
        admission.admit_deliveries(stream_df, folder).awaitTermination()
        return raise_alerts()

    replay([feed], start_job, f"{folder}/inbox", deliveries=3)
    assert_same_rows(
        alerts.close_alerts(spark, folder),
        run_reference_query("stream_email_alerts", awkward_dir),
    )


def test_alert_is_emitted_once_when_hourly_window_closes(spark, folder):
    def run_batch(*messages):
        stream_df = append_to_stream(spark, f"{folder}/inbox", PAYMENT_FEED, messages)
        admission.admit_deliveries(stream_df, folder).awaitTermination()
        query = alerts.raise_alerts(spark, folder, max_per_hour=2)
        query.awaitTermination()
        payment_counts = [
            row["payments"]
            for row in alerts.alert_table(spark, folder).read().collect()
        ]
        return payment_counts, query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert run_batch(
        make_message(1, 0), make_message(2, 1), make_message(3, 2), make_message(4, 119)
    ) == ([], 2)
    assert run_batch(
        make_message(5, 59, delay=60),
        make_message(4, 119, delay=1),
        make_message(6, 500),
    ) == ([4], 1)
    assert alerts.close_alerts(spark, folder, max_per_hour=2).count() == 1


def test_monitor_is_idempotent_on_batch_replay(spark, awkward_dir, folder):
    job = with_lost_commit(
        partial(monitor.monitor_daily, output=folder), f"{folder}/checkpoint"
    )
    replay(
        [Recording(read_table(spark, awkward_dir, "score_log"))],
        job,
        f"{folder}/inbox",
        deliveries=3,
    )
    daily_metrics_df = monitor.metrics_table(spark, folder).read()
    assert_same_rows(
        daily_metrics_df, run_reference_query("stream_daily_monitor", awkward_dir)
    )


def test_watchlist_is_idempotent_on_batch_replay_with_compaction(
    spark, awkward_dir, folder
):
    payments_df = read_table(spark, awkward_dir, "payments")
    job = partial(
        watchlist.watch_cards, payments=payments_df, output=folder, compact_after=2
    )
    review_feed = Recording(read_table(spark, awkward_dir, "analyst_reviews"))
    replay(
        [review_feed],
        with_lost_commit(job, f"{folder}/checkpoint"),
        f"{folder}/inbox",
        deliveries=3,
    )
    watchlist_df = watchlist.get_watchlist_table(spark, folder).read()
    assert_same_rows(
        watchlist_df, run_reference_query("stream_card_watchlist", awkward_dir)
    )
    assert watchlist.get_watchlist_table(spark, folder).versions == [0]


def test_rows_scanned_for_small_review_batch_do_not_scale_with_history(
    spark, folder, monkeypatch
):
    scan_counts, recount = [], watchlist._recount
    monkeypatch.setattr(
        watchlist,
        "_recount",
        lambda df: scan_counts.append(rows_scanned(df)) or recount(df),
    )

    def count_scanned_rows(size):
        cards_df = spark.range(size).selectExpr(
            "id AS payment_id", "id DIV 2 AS bin_number", "1L AS last_four_digits"
        )
        reviews_df = cards_df.selectExpr(
            "*", "payment_id AS review_id", "now() AS reviewed_at", "'fraud' AS verdict"
        )
        for batch_df in (reviews_df, reviews_df.filter("payment_id IN (7, 4001)")):
            batch_df.write.parquet(input_dir := f"{folder}/{size}/inbox", mode="append")
            stream_df = read_parquet_stream(spark, input_dir, ANALYST_REVIEWS)
            watchlist.watch_cards(
                stream_df, cards_df, f"{folder}/{size}", card_buckets=2
            ).awaitTermination()
        return scan_counts[-1]

    short_history_scan = count_scanned_rows(5000)
    long_history_scan = count_scanned_rows(80_000)
    assert (
        short_history_scan < 2500 and 0 < long_history_scan <= 1.5 * short_history_scan
    )


def test_salting_does_not_change_feedback_join_results(spark, awkward_dir, folder):
    feeds = [
        Recording(read_table(spark, awkward_dir, name))
        for name in ("score_log", "analyst_reviews")
    ]
    replay(
        feeds,
        partial(feedback.join_feedback, output=folder, salts=3),
        f"{folder}/inbox",
        deliveries=1,
    )
    assert_same_rows(
        feedback.read_feedback_pairs(spark, folder),
        run_reference_query("stream_feedback_join", awkward_dir),
    )


def test_feedback_join_waits_for_slower_stream_then_evicts_state(spark, folder):
    def run_batch(predictions, reviews):
        scores = [
            (payment_id, utc_time("2024-06-01", days=day), 0, 0.9, 1)
            for payment_id, day in predictions
        ]
        verdicts = [
            (day, payment_id, utc_time("2024-06-01", days=day), "fraud")
            for payment_id, day in reviews
        ]
        query = feedback.join_feedback(
            append_to_stream(spark, f"{folder}/scores", SCORE_LOG, scores),
            append_to_stream(spark, f"{folder}/reviews", ANALYST_REVIEWS, verdicts),
            folder,
        )
        query.awaitTermination()
        return sum(
            operator["numRowsTotal"]
            for operator in query.lastProgress["stateOperators"]
        )

    run_batch([], [(1, 14), (1, 14), (2, 15), (9, 90)])
    state_row_count = run_batch(
        [(payment_id, 0) for payment_id in range(100)] + [(200, 100)], [(9, 95)]
    )
    assert feedback.read_feedback_pairs(spark, folder).select(
        "payment_id", "agrees"
    ).collect() == [(1, True)]
    assert state_row_count < 10 and feedback.count_late_rows(spark, folder) == {}

    run_batch([(300, 50), (301, 99)], [(200, 91), (301, 100)])
    assert sorted(collect_by_key(feedback.read_feedback_pairs(spark, folder))) == [
        1,
        301,
    ]
    late_rows = collect_by_key(feedback.read_late_rows(spark, folder))
    assert {key: row["outcome"] for key, row in late_rows.items()} == {
        300: "late_prediction",
        200: "late_review",
    }
