"""Deduplicate the live feed, admitting only the first on-time delivery of each payment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import DAY, HOUR, to_micros
from tillwatch.schema import ID, PAYMENT_FEED, TIME
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.filesystem import exists, write_json
from tillwatch.sources.lookup_table import Lookup
from tillwatch.streaming.feeds import read_parquet_stream, start

# A delivery is on time if it arrives at most this long after the payment's event time.
MAX_DELAY = HOUR
# Lookback over which loads are read as context for trailing windows. It exceeds the longest window.
_RECENT_WINDOW = 2 * DAY
_CLOSED_MARKER_FILE = "_closed.json"

ON_TIME = "on_time"


def classify_arrival() -> Column:
    """Classify a delivery as ``undated``, ``ahead`` (received before its event time), ``late`` or ``on_time``."""
    delay = unix_micros("received_at") - unix_micros(TIME)
    return (
        when(delay.isNull(), "undated")
        .when(delay < 0, "ahead")
        .when(delay > to_micros(MAX_DELAY), "late")
        .otherwise(ON_TIME)
    )


def earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of each payment. Spark's ``dropDuplicates`` would keep an arbitrary one."""
    earliest = min_by(struct(*deliveries.drop(ID).columns), "received_at").alias(
        "first"
    )
    return deliveries.groupBy(ID).agg(earliest).select(ID, "first.*")


class Admissions:
    """A log of admitted and quarantined deliveries, with one load per micro-batch.

    Each load's metadata records the latest arrival time of that load and of the others from the last two days.
    A batch reads this metadata, plus the stored ids in its own id ranges regardless of age. Deduplication
    therefore covers the full history, while the cost per batch does not grow with the log.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._table = AppendTable(
            spark, f"{output}/deliveries", "timing", [Lookup(ID, carried=["timing"])]
        )
        self._closed_mark = f"{output}/{_CLOSED_MARKER_FILE}"
        self._clocks = dict(self._table.last_note() or ())

    @property
    def clock(self) -> int | None:
        """The latest arrival time so far, in epoch microseconds."""
        return max(self._clocks.values(), default=None)

    def counted(self, paid_after: int | None = None) -> DataFrame:
        """Return admitted payments from recent loads, optionally only those after ``paid_after`` (epoch microseconds)."""
        load_ids = [
            load_id
            for load_id, max_arrival in self._clocks.items()
            if paid_after is None or max_arrival > paid_after
        ]
        admitted_df = self._table.read(load_ids).filter(col("timing") == ON_TIME)
        return (
            admitted_df
            if paid_after is None
            else admitted_df.filter(col(TIME) > timestamp_micros(lit(paid_after)))
        )

    def all_counted(self) -> DataFrame:
        """Return all admitted payments."""
        return self._table.read().filter(col("timing") == ON_TIME)

    def counted_stream(self) -> DataFrame:
        """Return all admitted payments as a stream, which can be started before any are written."""
        return read_parquet_stream(
            self._spark, f"{self._table.path}/load=*/timing={ON_TIME}", PAYMENT_FEED
        )

    def set_aside(self) -> DataFrame:
        """Return all deliveries quarantined for not arriving on time."""
        return self._table.read().filter(col("timing") != ON_TIME)

    def set_aside_counts(self) -> dict[str, int]:
        """Count quarantined deliveries by ``timing``."""
        return (
            dict(self.set_aside().groupBy("timing").count().collect())
            if self._table.loads
            else {}
        )

    def close(self) -> None:
        """Mark the feed as permanently closed."""
        if not exists(self._spark, self._closed_mark):
            write_json(self._spark, self._closed_mark, {"clock": self.clock})

    def require_open(self) -> None:
        """Raise if the feed is closed, since new deliveries would change finalized results."""
        if exists(self._spark, self._closed_mark):
            raise RuntimeError(
                f"the feed of {self._table.path} was closed; start afresh in a new folder"
            )

    def admit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Classify, deduplicate and append a micro-batch, unless an earlier attempt already wrote it.

        Results may be finalized up to ``MAX_DELAY`` before the latest arrival time. If the feed is out of order,
        an on-time delivery can have an event time before that cutoff; it is quarantined as ``out_of_order``.
        """
        self.require_open()
        if batch_id < self._table.loads:
            return
        classified_df = batch_df.withColumn("timing", classify_arrival())
        on_time_df = classified_df.filter(col("timing") == ON_TIME)
        deduped_df = earliest_deliveries(on_time_df)
        max_arrivals = {}
        if self.clock is not None:
            is_out_of_order = unix_micros(TIME) < self.clock - to_micros(MAX_DELAY)
            admitted_df = self._table.read_near(on_time_df, ID).filter(
                col("timing") == ON_TIME
            )
            deduped_df = deduped_df.join(admitted_df, ID, "left_anti")
            deduped_df = deduped_df.withColumn(
                "timing", when(is_out_of_order, "out_of_order").otherwise(ON_TIME)
            )
            lookback_start = self.clock - to_micros(_RECENT_WINDOW)
            max_arrivals = {
                load_id: max_arrival
                for load_id, max_arrival in self._clocks.items()
                if max_arrival >= lookback_start
            }

        (batch_max_arrival,) = batch_df.agg(F.max(unix_micros("received_at"))).first()
        if batch_max_arrival is not None:
            max_arrivals[batch_id] = batch_max_arrival
        quarantined_df = classified_df.filter(col("timing") != ON_TIME)
        self._table.append(
            deduped_df.unionByName(quarantined_df), note=list(max_arrivals.items())
        )
        self._clocks = max_arrivals


def admit_deliveries(
    feed: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch of the feed to its ``Admissions``."""
    Admissions(feed.sparkSession, output).require_open()

    def admit_batch(batch_df: DataFrame, batch_id: int) -> None:
        Admissions(batch_df.sparkSession, output).admit(batch_df, batch_id)

    return start(
        feed.writeStream.foreachBatch(admit_batch),
        f"{output}/admission_checkpoint",
        every,
    )
