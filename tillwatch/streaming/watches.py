"""Base class for streaming jobs that detect patterns in admitted payments using Spark's event-time state."""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.schema import TIME
from tillwatch.session import apply_runtime_settings
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.filesystem import exists, read_json, write_json
from tillwatch.streaming.admission import MAX_DELAY, Admissions
from tillwatch.streaming.feeds import EndOfStream, format_interval, start


@dataclass(frozen=True)
class PaymentMonitor(ABC):
    """Monitors the payments that ``admit_deliveries`` writes to ``output``. ``rules`` are fixed on the first run.

    File names are prefixed with ``finding``, so several monitor types can share one directory.
    """

    finding: ClassVar[str]

    output: str
    rules: Any

    @abstractmethod
    def find(self, payments: DataFrame) -> DataFrame:
        """Return the findings in a payment stream that has an event-time watermark."""

    def start(
        self, spark: SparkSession, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that appends each finding once no late payment can change it."""
        Admissions(spark, self.output).require_open()
        self._require_same_rules(spark)
        return self._start(spark, every)

    def close(self, spark: SparkSession) -> DataFrame:
        """Finalize the pending findings and return all findings.

        Call only after the feed has permanently ended and the query has stopped.
        """
        self._require_same_rules(spark)
        Admissions(spark, self.output).close()
        self._ending(spark).declare()
        self._start(spark, None).awaitTermination()
        return self.findings(spark).read()

    def findings(self, spark: SparkSession) -> AppendTable:
        """Return the table of finalized findings, with one load per micro-batch."""
        return AppendTable(spark, f"{self.output}/{self.finding}s")

    def _start(self, spark: SparkSession, every: timedelta | None) -> StreamingQuery:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.findings(batch.sparkSession).append_batch(batch, batch_id)

        admitted = Admissions(
            apply_runtime_settings(spark), self.output
        ).counted_stream()
        # A payment that is exactly MAX_DELAY late is still admitted, so its state must not be evicted yet.
        watermarked = self._ending(spark).watermark(
            admitted, TIME, MAX_DELAY + timedelta(milliseconds=1)
        )
        writer = self.find(watermarked).writeStream.foreachBatch(write_batch)
        return start(writer, f"{self.output}/{self.finding}_checkpoint", every)

    def _require_same_rules(self, spark: SparkSession) -> None:
        """Save the rules on the first run and raise if they later change.

        State is built under the original rules, so changing them would give findings consistent with neither set.
        """
        rules = {
            name: format_interval(value) if isinstance(value, timedelta) else value
            for name, value in asdict(self.rules).items()
        }
        if not exists(spark, path := f"{self.output}/{self.finding}_rules.json"):
            write_json(spark, path, rules)
        if (stored_rules := read_json(spark, path)) != rules:
            raise ValueError(
                f"{self.output} was started with other rules: {stored_rules}"
            )

    def _ending(self, spark: SparkSession) -> EndOfStream:
        return EndOfStream(spark, f"{self.output}/{self.finding}_ending")
