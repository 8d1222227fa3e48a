"""Streaming velocity alerts for emails with too many payments in a one-hour tumbling window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.functions.times import HOUR
from tillwatch.schema import EMAIL, PRICE, TIME
from tillwatch.sources.append_table import AppendTable
from tillwatch.streaming.admission import MAX_DELAY, Admissions
from tillwatch.streaming.feeds import format_interval, start

MAX_PER_HOUR = 10


def find_high_velocity_hours(
    payments: DataFrame, max_per_hour: int = MAX_PER_HOUR
) -> DataFrame:
    """Return each email and UTC hour with more than ``max_per_hour`` payments, for batch or streaming input."""
    return (
        payments.filter(col(EMAIL).isNotNull())
        .groupBy(EMAIL, window(TIME, format_interval(HOUR)))
        .agg(
            count("*").alias("payments"),
            sum_or_zero(PRICE).alias("amount"),
            count_if(~col("is_threeds").eqNullSafe(1)).alias("without_threeds"),
        )
        .filter(col("payments") > max_per_hour)
        .withColumn("hour_start", col("window.start"))
        .select(EMAIL, "hour_start", "payments", "amount", "without_threeds")
    )


def alert_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of raised alerts."""
    return AppendTable(spark, f"{output}/alerts")


def raise_alerts(
    spark: SparkSession,
    output: str,
    max_per_hour: int = MAX_PER_HOUR,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Stream the payments ``admit_deliveries`` writes to ``output`` and alert on finalized high-velocity hours.

    The watermark finalizes an hourly window and evicts its state as soon as none of its payments can
    still arrive on time.
    """
    admission_log = Admissions(spark, output)
    admission_log.require_open()
    admitted_df = admission_log.counted_stream().withWatermark(
        TIME, format_interval(MAX_DELAY)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        admission_log.require_open()
        alert_table(batch_df.sparkSession, output).append_batch(batch_df, batch_id)

    writer = find_high_velocity_hours(
        admitted_df, max_per_hour
    ).writeStream.foreachBatch(write_batch)
    return start(writer, f"{output}/alert_checkpoint", every)


def close_alerts(
    spark: SparkSession, output: str, max_per_hour: int = MAX_PER_HOUR
) -> DataFrame:
    """Close the feed, write any pending alerts and return all alerts. Call only after the feed has permanently ended."""
    admission_log = Admissions(spark, output)
    table = alert_table(spark, output)
    alerts_df = find_high_velocity_hours(admission_log.all_counted(), max_per_hour)
    admission_log.close()
    table.append(
        alerts_df.join(table.read(), [EMAIL, "hour_start"], "left_anti")
        if table.loads
        else alerts_df
    )
    return table.read()
