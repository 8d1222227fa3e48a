"""Ingest CSV deliveries and merge them into the payment table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, year

from tillwatch.functions.times import (
    TimestampLike,
    format_month,
    utc_date,
    utc_datetime,
)
from tillwatch.operators.deliveries import (
    accepted,
    get_latest_versions,
    parse_lines,
    get_rejected_lines,
)
from tillwatch.operators.payments import filter_valid_time
from tillwatch.schema import DEFAULT_CUTOFF, ID, PAYMENTS, TIME
from tillwatch.session import run_concurrently
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.filesystem import require_path
from tillwatch.sources.lookup_table import Lookup
from tillwatch.sources.scratch import materialize
from tillwatch.sources.versioned_table import VersionedTable


class IngestionResult(NamedTuple):
    """The stored tables of typed payments and rejected lines."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_lines(lines: DataFrame, output: str) -> IngestionResult:
    """Append each line to the ``accepted`` or ``quarantine`` table, skipping lines already ingested."""
    spark = lines.sparkSession
    parsed_df = materialize(parse_lines(lines))
    accepted_table, quarantine_table = (
        AppendTable(spark, f"{output}/{name}", lookups=[Lookup("line_id")])
        for name in IngestionResult._fields
    )
    run_concurrently(
        spark,
        lambda: accepted_table.append_new(
            accepted(parsed_df).select("line_id", *PAYMENTS.names)
        ),
        lambda: quarantine_table.append_new(get_rejected_lines(parsed_df)),
    )
    return IngestionResult(accepted_table.read(), quarantine_table.read())


def payment_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the payment table, partitioned by month. Each row records its latest source delivery."""
    return VersionedTable(spark, path, key=[ID], part=format_month(TIME))


def init_payment_table(payments: DataFrame, path: str) -> None:
    """Write the payments with valid timestamps as version 0, unless the table already exists."""
    table = payment_table(payments.sparkSession, path)
    if not table.exists:
        provenance = {
            "origin": lit("kept"),
            "line_id": lit(None).cast("bigint"),
            "delivered_at": lit(None).cast("timestamp_ltz"),
        }
        table.replace(
            filter_valid_time(payments.select(*PAYMENTS.names)).withColumns(provenance)
        )


def merge_deliveries(lines: DataFrame, path: str) -> DataFrame:
    """Upsert the delivered payments, writing only those rows.

    A line is applied only if it is newer than the stored row's source line, so the merge is idempotent
    and handles out-of-order deliveries. The table version is the month of the latest delivery, as YYYYMM.
    """
    table = payment_table(lines.sparkSession, path)
    delivery_order = struct("delivered_at", "line_id")
    existing_df = table.read().select(
        ID, "origin", delivery_order.alias("stored_delivery")
    )
    in_initial_load = col("origin").isin("kept", "replaced")
    table.upsert(
        get_latest_versions(lines)
        .join(existing_df, ID, "left")
        .filter(isnull("origin") | (delivery_order > col("stored_delivery")))
        .withColumn("origin", when(in_initial_load, "replaced").otherwise("inserted"))
        .drop("stored_delivery"),
        version=lines.agg(F.max(_delivery_month())).first()[0],
    )
    return table.read().drop("delivered_at")


def merge_monthly(lines: DataFrame, path: str) -> None:
    """Merge the deliveries a month at a time, oldest first, so that each month gets a version."""
    for (month,) in sorted(lines.select(_delivery_month()).distinct().collect()):
        merge_deliveries(lines.filter(_delivery_month() == month), path)


def compact_payments(
    spark: SparkSession, path: str, before: TimestampLike = DEFAULT_CUTOFF
) -> list[str]:
    """Compact the versions older than the month of ``before`` into version 0, then vacuum the table.

    Obsolete directories from an earlier run are never deleted. Their paths are returned for their owner to delete.
    """
    table = payment_table(spark, require_path(spark, path, "payment table"))
    cutoff = utc_datetime(before)
    table.compact(before=100 * cutoff.year + cutoff.month)
    return table.vacuum()


def _delivery_month() -> Column:
    delivery_date = utc_date("delivered_at")
    return coalesce(100 * year(delivery_date) + F.month(delivery_date), lit(0))
