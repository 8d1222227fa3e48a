"""Merge analyst verdicts into the payment label table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, greatest, isnull, lit, when

from tillwatch.functions.times import format_month
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.payments import event_time
from tillwatch.operators.reviews import (
    FOUND_FRAUD,
    get_latest_verdicts,
    verdict_precedence_struct,
)
from tillwatch.schema import ID, LABEL
from tillwatch.session import run_concurrently
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.lookup_table import Lookup
from tillwatch.sources.versioned_table import VersionedTable


def label_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the label table, partitioned by payment month."""
    return VersionedTable(
        spark, f"{output}/labels", key=[ID], part=col("payment_month")
    )


def merge_labels(payments: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Upsert labels from the payments and reviews into the ``labels`` table, and return it.

    The table stores each payment's highest-precedence review, so reviews may be duplicated, split across
    runs or out of order. Reviews with no matching payment are quarantined in ``unknown_reviews``.
    """
    spark = payments.sparkSession
    table = label_table(spark, output)
    run_concurrently(
        spark,
        lambda: table.upsert(_changed_labels(payments, reviews, table)),
        lambda: _quarantine_unmatched_reviews(
            payments, reviews, f"{output}/unknown_reviews"
        ),
    )
    return table.read().drop("payment_month")


def _changed_labels(
    payments: DataFrame, reviews: DataFrame, table: VersionedTable
) -> DataFrame:
    month = coalesce(format_month(event_time(payments)), lit("undated"))
    verdicts_df = get_latest_verdicts(reviews).select(
        ID, verdict_precedence_struct().alias("winner")
    )
    updates_df = payments.select(ID, month.alias("payment_month"), LABEL).join(
        verdicts_df, ID, "left"
    )

    if table.exists:
        existing_verdict = when(
            col("review_id").isNotNull(), verdict_precedence_struct()
        ).alias("standing")
        existing_df = table.read().withColumnRenamed("merged_label", FOUND_FRAUD)
        is_unchanged = equal_null("winner", "standing") & equal_null(
            LABEL, "original_label"
        )
        updates_df = (
            updates_df.join(
                existing_df.select(ID, "original_label", existing_verdict), ID, "left"
            )
            .withColumn("winner", greatest("winner", "standing"))
            .filter(~is_unchanged)
        )

    merged_label = coalesce(col("winner")[FOUND_FRAUD], LABEL)
    return updates_df.select(
        ID,
        col(LABEL).alias("original_label"),
        merged_label.alias("merged_label"),
        (merged_label != col(LABEL)).alias("changed"),
        "winner.review_id",
        "winner.reviewed_at",
        "payment_month",
    )


def _quarantine_unmatched_reviews(
    payments: DataFrame, reviews: DataFrame, path: str
) -> None:
    payment_lookup = {ID: payments.select(ID, lit(True).alias("known"))}
    unmatched_df = lookup_join(
        reviews.distinct(), payment_lookup, ["review_id"]
    ).filter(isnull("known"))
    AppendTable(reviews.sparkSession, path, lookups=[Lookup("review_id")]).append_new(
        unmatched_df.drop("known")
    )
