"""Tests that partner counts match a brute-force window scan and streaming alerts handle late data and restarts."""

import random
from datetime import timedelta
from functools import partial

import pytest

from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.rows import utc_time, collect_dicts, make_df, collect_by_key
from tests.support.streams import append_to_stream, with_lost_commit
from tillwatch.functions.times import HOUR
from tillwatch.operators.links import LinkRules, count_recent_partners
from tillwatch.queries.inputs import read_table
from tillwatch.schema import PAYMENT_FEED, TIME
from tillwatch.streaming.admission import admit_deliveries
from tillwatch.streaming.feeds import Recording, replay
from tillwatch.streaming.links import LinkMonitor

START = "2024-09-08 03:00"


def make_message(payment_id, paid_at, email, card, delay=timedelta(0)):
    """Create a payment message with a synthetic email and card."""
    timestamps = {TIME: paid_at, "received_at": paid_at + delay}
    return {
        "payment_id": payment_id,
        **timestamps,
        "buyer_email": email,
        "bin_number": 1,
        "last_four_digits": card,
    }


def process_batch(spark, monitor, messages):
    admit_deliveries(
        append_to_stream(spark, f"{monitor.output}/inbox", PAYMENT_FEED, messages),
        monitor.output,
    ).awaitTermination()
    monitor.start(spark).awaitTermination()


@pytest.mark.usefixtures("eager_slicing")
def test_partner_counts_match_brute_force_for_hot_keys_ties_and_pre_epoch_times(spark):
    rng = random.Random(1)
    windows = {"short": timedelta(microseconds=4), "long": timedelta(microseconds=30)}
    messages = [
        make_message(
            payment_id,
            utc_time("1970-01-01", microseconds=rng.randrange(-100, 100)),
            rng.choice(["guest", "guest", None, "", str(rng.randrange(20))]),
            rng.choice([7, None, rng.randrange(25), rng.randrange(25)]),
        )
        for payment_id in range(-300, 600)
    ]

    def count_partners(msg, key_col, partner_col, duration):
        window_rows = (
            row
            for row in messages
            if row[key_col] == msg[key_col]
            and msg[TIME] - duration < row[TIME] <= msg[TIME]
        )
        return (
            0
            if msg[key_col] is None
            else len({row[partner_col] for row in window_rows} - {None})
        )

    link_cols = {
        "email_cards": ("buyer_email", "last_four_digits"),
        "card_emails": ("last_four_digits", "buyer_email"),
    }
    actual = collect_by_key(
        count_recent_partners(
            make_df(spark, PAYMENT_FEED, [*messages, {"payment_id": 999}]), windows
        )
    )
    assert len(actual) == len(messages)
    for msg in messages:
        expected = {
            f"{link}_last_{name}": count_partners(msg, *link_cols[link], windows[name])
            for link in link_cols
            for name in windows
        }
        assert actual[msg["payment_id"]] == {
            "payment_id": msg["payment_id"],
            **expected,
        }


def test_alerts_match_reference_query_after_restarts_and_batch_replay(
    spark, awkward_dir, folder
):
    monitor = LinkMonitor(folder)
    start_monitor = with_lost_commit(
        partial(monitor.start, spark), f"{folder}/link_alert_checkpoint"
    )

    def run_pipeline(stream_df):
        admit_deliveries(stream_df, folder).awaitTermination()
        return start_monitor()

    replay(
        [Recording(read_table(spark, awkward_dir, "payment_feed"), "received_at")],
        run_pipeline,
        f"{folder}/inbox",
        deliveries=3,
    )
    assert_same_rows(
        monitor.close(spark), run_reference_query("stream_link_alerts", awkward_dir)
    )


def test_hot_email_spans_all_partitions_and_alert_waits_for_allowed_lateness(
    spark, folder
):
    def count_pairs_per_partition():
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", 1)
            .load(f"{folder}/link_alert_checkpoint")
        )
        return [
            count
            for _, count in state_df.filter("key.entity = 'guest'")
            .groupBy("partition_id")
            .count()
            .collect()
        ]

    monitor = LinkMonitor(folder, LinkRules(HOUR, HOUR))
    hot_key_messages = [
        make_message(payment_id, utc_time(START), "guest", payment_id // 2)
        for payment_id in range(4000)
    ]
    last_event_time = utc_time(START, hours=1, microseconds=-1)
    process_batch(
        spark,
        monitor,
        [*hot_key_messages, make_message(-1, last_event_time + HOUR, "other", 0)],
    )
    assert (
        len(counts := count_pairs_per_partition()) == 8
        and sum(counts) == 2000
        and max(counts) < 2000 / 4
    )

    process_batch(
        spark,
        monitor,
        [
            make_message(-2, last_event_time, "guest", 9999, delay=HOUR),
            make_message(-3, utc_time(START, hours=3), None, None),
        ],
    )
    (alert,) = collect_dicts(monitor.findings(spark).read())
    assert list(alert.values()) == [
        "email",
        "guest",
        utc_time(START),
        utc_time(START, hours=1),
        2001,
        4001,
    ]
    assert count_pairs_per_partition() == []


def test_rejects_windows_that_could_miss_payments(spark):
    with pytest.raises(ValueError, match="step"):
        LinkRules(HOUR, 2 * HOUR)
    with pytest.raises(ValueError, match="window"):
        count_recent_partners(make_df(spark, PAYMENT_FEED, []), {"none": timedelta(0)})
