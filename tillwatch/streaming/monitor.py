"""Maintain a table of daily decision quality metrics from a stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.metrics import COUNTS, PRECISION_TARGET, RECALL_TARGET
from tillwatch.functions.times import utc_date
from tillwatch.operators.joins import join_null_safe
from tillwatch.operators.monitoring import period_metrics
from tillwatch.schema import TIME
from tillwatch.sources.scratch import temporarily
from tillwatch.sources.versioned_table import VersionedTable
from tillwatch.streaming.feeds import start

_DAY = "payment_day"


def metrics_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the metrics table, with one row per day."""
    return VersionedTable(spark, f"{output}/metrics", key=[_DAY], part=year(_DAY))


def monitor_daily(
    decisions: DataFrame,
    output: str,
    precision_target: float = PRECISION_TARGET,
    recall_target: float = RECALL_TARGET,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the metrics for the days updated by each micro-batch.

    State is only a few counts per day, so no watermark is needed and late rows are never dropped. Batches
    contain daily totals rather than increments, so replays are idempotent. With just one row per day, the
    table is fully rewritten each time; a version is vacuumed one batch after it is replaced.
    """
    daily_metrics = period_metrics(
        decisions, utc_date(TIME).alias(_DAY), precision_target, recall_target
    )
    daily_metrics = daily_metrics.select(
        _DAY,
        "payments",
        (col("payments") - sum(map(col, COUNTS))).alias("undecided"),
        *COUNTS,
        "precision",
        "recall",
        "fraud_rate",
        (col("precision_alert") | col("recall_alert")).alias("alert"),
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        table = metrics_table(batch.sparkSession, output)
        table.vacuum()
        with temporarily(batch) as updates:
            table.replace(
                updates.union(
                    join_null_safe(table.read(), updates, [_DAY], "left_anti")
                )
                if table.exists
                else updates
            )

    writer = daily_metrics.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, f"{output}/checkpoint", every)
