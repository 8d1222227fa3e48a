"""Test that batch and streaming burst detection match sequential sessionization of each entity's payments."""

import random
from datetime import timedelta

import pytest
from tests.support.rows import utc_time, collect_dicts, make_df
from tests.support.streams import append_to_stream
from tillwatch.operators.bursts import BurstRules, find_bursts
from tillwatch.queries.inputs import read_table
from tillwatch.schema import PAYMENT_FEED
from tillwatch.streaming.admission import admit_deliveries
from tillwatch.streaming.bursts import BurstMonitor

# One hour before a DST transition in the Spark session time zone.
START = "2024-09-08 03:00"


def make_message(payment_id, minutes, delay=0, email="a", **columns):
    paid_at, received_at = (
        utc_time(START, minutes=minutes + offset) for offset in (0, delay)
    )
    return {
        "payment_id": payment_id,
        "payment_date": paid_at,
        "received_at": received_at,
        "buyer_email": email,
        **columns,
    }


def collect_burst_spans(bursts_df):
    return sorted(
        (row["first_paid"], row["last_paid"], row["payments"])
        for row in collect_dicts(bursts_df)
    )


def process_batch(spark, monitor, messages):
    feed_df = append_to_stream(spark, f"{monitor.output}/inbox", PAYMENT_FEED, messages)
    admit_deliveries(feed_df, monitor.output).awaitTermination()
    query = monitor.start(spark)
    query.awaitTermination()
    return query


@pytest.mark.parametrize(
    "gap", [timedelta(microseconds=7), timedelta(minutes=10), timedelta(hours=30)]
)
def test_sessions_split_exactly_when_inactivity_exceeds_gap(spark, gap):
    rng = random.Random(1)
    microsecond = timedelta(microseconds=1)
    sessions = [[utc_time(START)]]
    for interval in rng.choices(
        [0 * gap, gap / 3, gap - microsecond, gap, gap + microsecond, 2 * gap], k=400
    ):
        paid_at = sessions[-1][-1] + interval
        if interval > gap:
            sessions.append([])
        sessions[-1].append(paid_at)
    df = make_df(
        spark,
        PAYMENT_FEED,
        [
            {"payment_date": paid_at, "buyer_email": ""}
            for session in sessions
            for paid_at in session
        ],
    )
    assert collect_burst_spans(find_bursts(df, BurstRules(gap, 2))) == [
        (session[0], session[-1], len(session)) for session in sessions if session[1:]
    ]


def test_burst_escalates_only_when_small_payments_strictly_precede_large_ones(spark):
    prices = {
        "tried": [None, 1.0, 900.0],
        "fell": [900.0, 1.0, 900.0],
        "small": [1.0, 2.0, None],
        None: [1.0] * 3,
    }
    messages = [
        make_message(0, minute, 0, email, price=price)
        for email in prices
        for minute, price in enumerate(prices[email])
    ]
    messages += [
        make_message(0, 0, 0, "tied", price=price) for price in (1.0, 50.0, 50.0)
    ]
    bursts_df = find_bursts(make_df(spark, PAYMENT_FEED, messages)).select(
        "entity", "amount", "small_payments", "escalating"
    )
    expected = [
        ("fell", 1801, 1, False),
        ("small", 3, 2, False),
        ("tied", 101, 1, False),
        ("tried", 901, 1, True),
    ]
    assert sorted(bursts_df.collect()) == expected
    with pytest.raises(ValueError, match="gap"):
        BurstRules(timedelta(0))


def test_payment_at_max_lateness_merges_sessions_and_burst_is_emitted_when_final(
    spark, folder
):
    monitor = BurstMonitor(folder)
    process_batch(
        spark,
        monitor,
        [make_message(1, 0), make_message(2, 20), make_message(3, 70, email="b")],
    )
    process_batch(spark, monitor, [make_message(4, 10, delay=60)])
    assert monitor.findings(spark).read().isEmpty()
    query = process_batch(spark, monitor, [make_message(5, 200, email="b")])
    assert collect_burst_spans(monitor.findings(spark).read()) == [
        (utc_time(START), utc_time(START, minutes=20), 3)
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_hot_key_sessions_merge_before_shuffle_and_use_one_state_row(
    spark, folder, capsys
):
    monitor = BurstMonitor(folder)
    query = process_batch(
        spark,
        monitor,
        [make_message(payment_id, payment_id / 100) for payment_id in range(9000)],
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    query.explain()
    assert "MergingSessions" in capsys.readouterr().out.rpartition("Exchange")[2]
    with pytest.raises(ValueError, match="other rules"):
        BurstMonitor(folder, BurstRules(min_payments=2)).close(spark)
    assert [
        payment_count for *_, payment_count in collect_burst_spans(monitor.close(spark))
    ] == [9000]
