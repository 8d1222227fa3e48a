"""Tests that stateful streaming velocity matches batch results, distributes hot keys and keeps state bounded."""

import math
import random
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, length, spark_partition_id

from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.rows import utc_time, column, make_df
from tests.support.streams import append_to_stream, with_lost_commit
from tillwatch.features.definition import compute_features
from tillwatch.features.velocity import trailing_window_features
from tillwatch.queries.inputs import read_table
from tillwatch.schema import PAYMENT_FEED
from tillwatch.streaming import admission, keyed_velocity
from tillwatch.streaming.feeds import Recording, replay
from tillwatch.streaming.velocity_state import TOTALS_SHARD


def make_message(payment_id, seconds, delay=0, **columns):
    paid_at, received_at = (
        utc_time("2024-09-01 10:00", seconds=seconds + offset) for offset in (0, delay)
    )
    return {
        "payment_id": payment_id,
        "payment_date": paid_at,
        "received_at": received_at,
        **columns,
    }


def process_batch(spark, folder, messages):
    """Append a batch, then run the admission and velocity streams from their checkpoints."""
    admission.admit_deliveries(
        append_to_stream(spark, f"{folder}/inbox", PAYMENT_FEED, messages), folder
    ).awaitTermination()
    keyed_velocity.follow_velocity(spark, folder, state_keys=16).awaitTermination()


def test_velocity_matches_reference_query_after_restarts_and_batch_replay(
    spark, awkward_dir, folder
):
    start_velocity = with_lost_commit(
        partial(keyed_velocity.follow_velocity, spark, folder),
        f"{folder}/keyed_checkpoint",
    )

    def run_pipeline(stream_df):
        admission.admit_deliveries(stream_df, folder).awaitTermination()
        return start_velocity()

    replay(
        [Recording(read_table(spark, awkward_dir, "payment_feed"), "received_at")],
        run_pipeline,
        f"{folder}/inbox",
        deliveries=3,
    )
    assert_same_rows(
        keyed_velocity.close_keyed_velocity(spark, folder),
        run_reference_query("stream_velocity", awkward_dir),
    )
    with pytest.raises(RuntimeError, match="was closed"):
        keyed_velocity.follow_velocity(spark, folder)


def test_windows_ending_mid_slice_match_batch_features_and_emit_only_when_final(
    spark, folder
):
    rng, messages = random.Random(3), []
    for payment_id in range(400):
        seconds = 3600 * rng.choice([0, 1, 2, 6, 7, 24, 25]) + rng.choice(
            [0, 10, rng.uniform(0, 35)]
        )
        columns = {
            "buyer_email": rng.choice([None, "", "a"]),
            "price": rng.choice([None, 0.1, -3.0, 99.99]),
        }
        messages.append(
            make_message(
                payment_id, seconds, rng.choice([0, 3600]), merchant_id=1, **columns
            )
        )
    messages.sort(key=lambda msg: msg["received_at"])

    process_batch(spark, folder, messages[:200])
    latest_arrival = messages[199]["received_at"]
    ages = {
        msg["payment_id"]: (latest_arrival - msg["payment_date"]).total_seconds()
        for msg in messages[:200]
    }
    finalized_ids = set(
        column(keyed_velocity.keyed_velocity_table(spark, folder).read(), "payment_id")
    )
    assert (
        {n for n in ages if ages[n] > 3611}
        <= finalized_ids
        <= {n for n in ages if ages[n] > 3600}
    )

    process_batch(spark, folder, messages[200:])
    expected_df = compute_features(
        make_df(spark, PAYMENT_FEED, messages), trailing_window_features()
    )
    assert_same_rows(keyed_velocity.close_keyed_velocity(spark, folder), expected_df)


def test_state_is_bounded_and_expired_large_prices_do_not_affect_sums(spark, folder):
    daily_prices = [[1e40, 0.1, 0.2], [1e308, 1e308, 0.0], *[[5.0, 2.0, 0.25]] * 3]
    state_sizes = []
    for day, prices in enumerate(daily_prices):
        messages = [
            make_message(3 * day + n, 90_000 * day, price=price, merchant_id=day)
            for n, price in enumerate(prices)
        ]
        process_batch(spark, folder, messages)
        state_df = spark.read.format("statestore").load(f"{folder}/keyed_checkpoint")
        shards_df = state_df.select(inline("value.groupState.shards"))
        state_sizes.append(shards_df.agg(count("*"), F.sum(length("entries"))).first())
    assert len(set(state_sizes[1:])) == 1 and state_sizes[1][0] > 0

    amounts = column(
        keyed_velocity.close_keyed_velocity(spark, folder), "email_amount_last_24h"
    )
    assert amounts == pytest.approx(
        [0.3, 1e40, 1e40, 1e308, 1e308, math.inf, *[2.25, 5.25, 7.0] * 3], rel=1e-12
    )


def test_hot_merchant_spans_all_partitions_and_totals_are_preaggregated(spark):
    skewed_df = make_df(
        spark,
        PAYMENT_FEED,
        [make_message(n, n / 10, merchant_id=1) for n in range(9000)],
    )
    entries_df = (
        keyed_velocity.state_entries(skewed_df)
        .filter("entity = '=1'")
        .repartition(8, "key")
    )
    partition_counts = [
        row["count"]
        for row in entries_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_counts) == 8 and max(partition_counts) < 9000 / 4
    row_count, payment_count = (
        entries_df.filter(col("shard") == TOTALS_SHARD)
        .agg(count("*"), F.sum("payments"))
        .first()
    )
    assert payment_count == 9000 and row_count < 150
