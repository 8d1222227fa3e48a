"""Trailing email, card and merchant velocity features for streaming payments.

Once the feed has advanced ``MAX_DELAY`` past a payment, no on-time arrival can fall in its windows,
so its row is final. Each micro-batch computes those rows with the batch velocity features, using a
``LONGEST_WINDOW`` lookback over admitted payments. This prevents training-serving skew and spreads
hot keys across many tasks. For many small batches, ``keyed_velocity`` avoids rereading the lookback.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillwatch.features.definition import compute_features
from tillwatch.features.velocity import (
    LONGEST_WINDOW,
    MERCHANT_WINDOW,
    trailing_window_features,
)
from tillwatch.functions.times import to_micros
from tillwatch.operators.joins import join_null_safe
from tillwatch.operators.payments import with_card_keys
from tillwatch.schema import CARD, EMAIL, ID, TIME
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.scratch import Workspace
from tillwatch.streaming.admission import MAX_DELAY, Admissions
from tillwatch.streaming.feeds import start


def velocity_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of finalized velocity rows. Each load records its exclusive cutoff in microseconds."""
    return AppendTable(spark, f"{output}/velocity")


def track_velocity(
    feed: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Admit the feed's deliveries and append each counted payment's velocity row once it is final."""
    Admissions(feed.sparkSession, output).require_open()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        admissions = Admissions(batch.sparkSession, output)
        admissions.admit(batch, batch_id)
        if admissions.clock is not None:
            table = velocity_table(batch.sparkSession, output)
            _finalize_payments(
                admissions, table, until=admissions.clock - to_micros(MAX_DELAY)
            )

    return start(
        feed.writeStream.foreachBatch(process_batch), f"{output}/checkpoint", every
    )


def close_velocity(spark: SparkSession, output: str) -> DataFrame:
    """Finalize the pending payments and return all velocity rows. Call only after the feed has permanently ended."""
    admissions = Admissions(spark, output)
    table = velocity_table(spark, output)
    admissions.close()
    _finalize_payments(admissions, table, until=(admissions.clock or 0) + 1)
    return table.read()


def _finalize_payments(admissions: Admissions, table: AppendTable, until: int) -> None:
    since = table.last_note()
    event_micros = unix_micros(TIME)
    if since is None:
        context = admissions.counted()
        is_due = event_micros < until
    elif since < until:
        is_due = (event_micros >= since) & (event_micros < until)
        context = _select_window_context(
            admissions.counted(since - to_micros(LONGEST_WINDOW)), is_due, since
        )
    else:
        return
    with Workspace() as workspace:
        features = compute_features(
            context, trailing_window_features(), keep=[ID, TIME], store=workspace.store
        )
        table.append(features.filter(is_due).drop(TIME), note=until)


def _select_window_context(recent: DataFrame, is_due: Column, since: int) -> DataFrame:
    """Select all payments in the merchant window, plus older ones sharing an email or card with a due payment."""
    context = recent = with_card_keys(recent)
    is_needed = unix_micros(TIME) > since - to_micros(MERCHANT_WINDOW)
    for key in (EMAIL, CARD):
        due_keys = (
            recent.filter(is_due).select(key, lit(True).alias(f"due_{key}")).distinct()
        )
        context = join_null_safe(context, due_keys, [key], "left")
        is_needed = is_needed | col(f"due_{key}")
    return context.filter(is_needed)
