"""Ingest an at-least-once payment feed into a deduplicated landing table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import utc_date
from tillwatch.operators.joins import lookup_join
from tillwatch.schema import ID, MERCHANT
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.lookup_table import Lookup
from tillwatch.streaming.admission import earliest_deliveries, classify_arrival
from tillwatch.streaming.feeds import start


def landing_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table written by ``land_payments``, partitioned by arrival date."""
    return AppendTable(
        spark, f"{output}/payments", partition_by="arrival_date", lookups=[Lookup(ID)]
    )


def land_payments(
    feed: DataFrame, merchants: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append each payment's first delivery, enriched with its arrival timing and merchant city and segment.

    A redelivery can arrive at any time, so incoming ids are deduplicated against the stored ids in the
    same ranges. Streaming state would have to either expire ids or grow without bound.
    """
    merchant_lookup = merchants.select(MERCHANT, "merchant_city", "merchant_segment")
    merchant_lookup = merchant_lookup.withColumn("merchant_known", lit(True))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = landing_table(batch.sparkSession, output)
        if batch_id < table.loads:
            return
        enriched = lookup_join(
            batch.withColumn("timing", classify_arrival()),
            {MERCHANT: merchant_lookup},
            [ID, "received_at"],
        )
        enriched = earliest_deliveries(enriched).fillna({"merchant_known": False})
        table.append(
            table.unseen(enriched, keys_from=batch).withColumn(
                "arrival_date", utc_date("received_at")
            )
        )

    return start(
        feed.writeStream.foreachBatch(write_batch), f"{output}/checkpoint", every
    )
