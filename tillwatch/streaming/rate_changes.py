"""Streaming alerts for sustained changes in the fraud rate, overall or per merchant or other group.

Watermarked windows aggregate each UTC day and emit it once it is final. Spark does not allow keyed state
after such windows, so each micro-batch cogroups a series' new days with its persisted state (five numbers)
and resumes the sequential test in ``cusum`` from there.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, window
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.functions.metrics import class_counts
from tillwatch.functions.times import DAY, HOUR, utc_date
from tillwatch.schema import LABEL, TIME
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.reports import observe_aggregates
from tillwatch.sources.scratch import Workspace
from tillwatch.streaming import cusum
from tillwatch.streaming.cusum import (
    FALLING,
    STATE_SCHEMA,
    RISING,
    RESULT_SCHEMA,
    ChangeLimits,
    CusumState,
    run_daily_cusum,
)
from tillwatch.streaming.feeds import EndOfStream, format_interval, start

# Pickle the executor-side code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cusum)

_DAY = "payment_day"


@dataclass(frozen=True)
class RateChangeMonitor:
    """Detects fraud rate changes and writes to ``output``. Each combination of ``by`` values is a separate series.

    A day is final once event time is ``disorder`` (the watermark delay) past its end. Later rows are dropped
    and reported in the query progress as ``numRowsDroppedByWatermark``.
    """

    output: str
    by: Sequence[str] = ()
    limits: ChangeLimits = ChangeLimits()
    disorder: timedelta = HOUR

    def start(
        self, labels: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Append each finalized day with its status. The baseline is relearned after an alert to avoid repeats."""
        if self._ending(labels.sparkSession).is_declared:
            raise RuntimeError(
                f"the feed of {self.output} was closed; start afresh in a new folder"
            )
        return self._start(labels, every)

    def close(self, labels: DataFrame) -> DataFrame:
        """Evaluate the pending days and return all daily results.

        Call only after the feed has permanently ended and the query has stopped.
        """
        self._ending(labels.sparkSession).declare()
        self._start(labels, None).awaitTermination()
        return self.days(labels.sparkSession).read()

    def days(self, spark: SparkSession) -> AppendTable:
        """Return the table of finalized days, partitioned by status."""
        return AppendTable(spark, f"{self.output}/days", partition_by="status")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Return the days on which a rising or falling rate was detected."""
        return self.days(spark).read().where(col("status").isin(RISING, FALLING))

    def _start(self, labels: DataFrame, every: timedelta | None) -> StreamingQuery:
        watermarked = self._ending(labels.sparkSession).watermark(
            labels.select(*self.by, TIME, LABEL), TIME, self.disorder
        )
        daily_counts = watermarked.groupBy(
            *self.by, window(TIME, format_interval(DAY))
        ).agg(*class_counts())
        daily_counts = daily_counts.select(
            *self.by, utc_date("window.start").alias(_DAY), "payments", "frauds"
        )
        return start(
            daily_counts.writeStream.foreachBatch(self._store),
            f"{self.output}/checkpoint",
            every,
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's CUSUM state and daily results.

        Each results load records the id of its state load, so state from a failed attempt is never read.
        """
        days_table = self.days(batch.sparkSession)
        state_table = AppendTable(batch.sparkSession, f"{self.output}/memories")
        with Workspace() as workspace:
            # Materialize replayed batches too; otherwise their window state would not be committed.
            daily_counts, get_metrics = observe_aggregates(
                batch, count("*").alias("days")
            )
            daily_counts, state_load_id = (
                workspace.store(daily_counts),
                days_table.last_note(),
            )
            if batch_id < days_table.loads:
                return
            schema = StructType(
                [
                    *daily_counts.schema,
                    *StructType.fromDDL(f"{RESULT_SCHEMA}, {STATE_SCHEMA}"),
                ]
            )
            results = batch.sparkSession.createDataFrame(
                to_arrow_schema(schema).empty_table()
            )
            if get_metrics()["days"]:
                previous_state = (
                    results
                    if state_load_id is None
                    else state_table.read([state_load_id])
                )
                results = workspace.store(
                    self._judge(daily_counts, previous_state, schema)
                )
                last_day = max_by(struct(*schema.names), _DAY).alias("last")
                state_table.append(
                    results.union(previous_state)
                    .groupBy(*self.by)
                    .agg(last_day)
                    .select("last.*")
                )
                state_load_id = state_table.loads - 1
            days_table.append(results.drop("memory"), note=state_load_id)

    def _judge(
        self, daily_counts: DataFrame, previous_state: DataFrame, schema: StructType
    ) -> DataFrame:
        settings = self.limits
        arrow_schema = to_arrow_schema(schema)

        def resume_cusum(new_days: pa.Table, state_rows: pa.Table) -> pa.Table:
            state = (
                CusumState(**state_rows["memory"][0].as_py())
                if len(state_rows)
                else CusumState()
            )
            return pa.Table.from_pylist(
                [*run_daily_cusum(new_days.sort_by(_DAY).to_pylist(), settings, state)],
                arrow_schema,
            )

        return (
            daily_counts.groupBy(*self.by)
            .cogroup(previous_state.groupBy(*self.by))
            .applyInArrow(resume_cusum, schema)
        )

    def _ending(self, spark: SparkSession) -> EndOfStream:
        return EndOfStream(spark, f"{self.output}/ending")
