"""Streaming alerts for days on which scores, or another numeric column, drift from the baseline distribution.

State is one count per bin for each open day, aggregated map-side before the shuffle. The baseline is
persisted with the job, so every day is evaluated against the same baseline across restarts.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import HOUR
from tillwatch.operators.stability import Baseline, DriftLimits, daily_stability
from tillwatch.schema import TIME
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.filesystem import (
    exists,
    publishing,
    read_json,
    require_path,
    write_json,
)
from tillwatch.streaming.feeds import EndOfStream, start


@dataclass(frozen=True)
class DriftMonitor:
    """A drift monitoring job that writes to ``output``. Each group of the ``by`` columns is evaluated separately.

    A day is finalized once event time passes its end by ``disorder``, the watermark delay. Rows arriving after
    that are dropped and reported as ``numRowsDroppedByWatermark`` in the query progress.
    """

    output: str
    by: Sequence[str] = ()
    limits: DriftLimits = DriftLimits()
    disorder: timedelta = HOUR

    def has_baseline(self, spark: SparkSession) -> bool:
        """Return whether a baseline has been saved, which the job needs in order to start."""
        return exists(spark, f"{self.output}/baseline")

    def set_baseline(self, spark: SparkSession, baseline: Baseline) -> None:
        """Save the baseline that each day is compared with. A different baseline requires a new output folder."""
        with publishing(spark, f"{self.output}/baseline") as staging_path:
            write_json(spark, f"{staging_path}/bins.json", asdict(baseline))

    def start(
        self, stream_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that appends the ``daily_stability`` metrics of each finalized day."""
        if self._ending(stream_df.sparkSession).is_declared:
            raise RuntimeError(
                f"the feed of {self.output} was closed; start afresh in a new folder"
            )
        return self._start(stream_df, every)

    def close(self, stream_df: DataFrame) -> DataFrame:
        """Finalize the open days and return all days. The feed must have permanently ended and the query stopped."""
        self._ending(stream_df.sparkSession).declare()
        self._start(stream_df, None).awaitTermination()
        return self.days(stream_df.sparkSession).read()

    def days(self, spark: SparkSession) -> AppendTable:
        """Return the table of finalized days, with one load per micro-batch."""
        return AppendTable(spark, f"{self.output}/days")

    def _start(self, stream_df: DataFrame, every: timedelta | None) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.days(batch_df.sparkSession).append_batch(batch_df, batch_id)

        spark = stream_df.sparkSession
        baseline = Baseline(
            **read_json(
                spark,
                require_path(spark, f"{self.output}/baseline/bins.json", "baseline"),
            )
        )
        watermarked_df = self._ending(spark).watermark(
            stream_df.select(*self.by, TIME, baseline.column), TIME, self.disorder
        )
        stability_df = daily_stability(watermarked_df, baseline, self.limits, self.by)
        return start(
            stability_df.writeStream.foreachBatch(write_batch),
            f"{self.output}/checkpoint",
            every,
        )

    def _ending(self, spark: SparkSession) -> EndOfStream:
        return EndOfStream(spark, f"{self.output}/ending")
