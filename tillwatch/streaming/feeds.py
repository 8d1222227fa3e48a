"""Helpers for reading file streams, starting streaming queries and replaying stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    percentile_approx,
    pmod,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.functions.times import timestamp_literal
from tillwatch.session import run_concurrently
from tillwatch.sources.files import write_parquet
from tillwatch.sources.filesystem import exists

# The minimum number of deliveries for a replay to exercise a restart.
DEFAULT_DELIVERIES = 2


def read_parquet_stream(
    spark: SparkSession, input_path: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_path)
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and watermarks."""
    return f"{duration.total_seconds():f} seconds"


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: timedelta | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval or, if unset, run it until the available data is processed."""
    trigger = (
        {"processingTime": format_interval(every)} if every else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


class EndOfStream:
    """Permanently ends a feed. With no more rows to advance the watermark, a far-future marker row advances it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    @property
    def is_declared(self) -> bool:
        """Whether the feed has ended."""
        return exists(self._spark, f"{self._folder}/marker")

    def declare(self) -> None:
        """Write the end-of-stream marker. The query's next run flushes all remaining state."""
        if not self.is_declared:
            marker_df = self._spark.range(1, numPartitions=1).select(
                timestamp_literal("9999-12-31 23:59:59").alias("at")
            )
            write_parquet(marker_df, f"{self._folder}/marker")

    def watermark(
        self, stream_df: DataFrame, time_col: str, delay: timedelta
    ) -> DataFrame:
        """Apply a watermark to the stream that the end-of-stream marker also advances."""
        marker_df = read_parquet_stream(
            self._spark,
            f"{self._folder}/marker*",
            StructType.fromDDL("at timestamp_ltz"),
        )
        combined_df = stream_df.withColumn("_is_row", lit(True)).unionByName(
            marker_df.toDF(time_col), allowMissingColumns=True
        )
        # The filter must reference the time column, or Spark would push it below the watermark, which would miss the marker.
        return (
            combined_df.withWatermark(time_col, format_interval(delay))
            .filter(col("_is_row") | isnull(time_col))
            .drop("_is_row")
        )


@dataclass(frozen=True, eq=False)
class Recording:
    """A stored table to replay, ordered by its ``arrival`` time column if set and unordered otherwise."""

    rows: DataFrame
    arrival: str | None = None

    def delivery_number(self, deliveries: int) -> Column:
        """Return a column that buckets the rows into deliveries of roughly equal size."""
        if self.arrival is None:
            return pmod(xxhash64(self.rows.columns[0]), deliveries)
        arrival_micros = unix_micros(self.arrival)
        percentiles = [index / deliveries for index in range(deliveries)]
        (bounds,) = self.rows.agg(
            percentile_approx(arrival_micros, percentiles, 100)
        ).first()
        return sum(
            ((arrival_micros > bound).cast("int") for bound in (bounds or [])[1:]),
            lit(0),
        )


def replay(
    recordings: Sequence[Recording],
    job: Callable[..., StreamingQuery],
    input_path: str,
    deliveries: int = DEFAULT_DELIVERIES,
) -> list[DataFrame]:
    """Replay stored tables unchanged through a streaming job for a backfill or test run, and return its input streams.

    ``job`` receives one stream per recording and must stop once it has processed the available data. It is
    restarted for each delivery, so it resumes from its checkpoint just as it would after a failure.
    """
    spark = recordings[0].rows.sparkSession
    delivery_cols = [recording.delivery_number(deliveries) for recording in recordings]

    def write_delivery(feed_index: int, delivery_index: int) -> DataFrame:
        df = recordings[feed_index].rows
        write_parquet(
            df.filter(delivery_cols[feed_index] == delivery_index),
            f"{input_path}/{feed_index}/delivery-{delivery_index}",
        )
        return read_parquet_stream(spark, f"{input_path}/{feed_index}", df.schema)

    for delivery_index in range(deliveries):
        write_tasks = [
            partial(write_delivery, feed_index, delivery_index)
            for feed_index in range(len(recordings))
        ]
        streams = run_concurrently(spark, *write_tasks)
        job(*streams).awaitTermination()
    return streams
