"""Filter and deduplicate analyst verdicts, and compute point-in-time counts of known fraud."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    lower,
    max_by,
    posexplode,
    struct,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.operators.joins import lookup_join, union_by_name
from tillwatch.operators.measures import PrecedingMax, RunningSum
from tillwatch.operators.payments import filter_valid_time, with_card_keys
from tillwatch.operators.windows import with_measures
from tillwatch.schema import CARD, EMAIL, ID, MERCHANT, TIME
from tillwatch.sources.lookup_table import build_key_filter
from tillwatch.sources.scratch import Store, materialize

FOUND_FRAUD = "found_fraud"

KNOWN_FRAUDS = {
    "email_known_frauds": EMAIL,
    "card_known_frauds": CARD,
    "merchant_known_frauds": MERCHANT,
}


def filter_decisive_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose trimmed, lowercased verdict is ``fraud`` or ``legit``, and add a 0/1 label."""
    verdict = lower(trim("verdict"))
    return reviews.filter(verdict.isin("fraud", "legit")).select(
        "review_id",
        ID,
        "reviewed_at",
        verdict.alias("verdict"),
        (verdict == "fraud").cast("bigint").alias(FOUND_FRAUD),
    )


def verdict_precedence_struct() -> Column:
    """Build a struct that orders reviews by time, then id. The greatest value takes precedence."""
    return struct("reviewed_at", "review_id", FOUND_FRAUD)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed payment's latest decisive review and the time of its first one."""
    return (
        filter_decisive_reviews(reviews)
        .groupBy(ID)
        .agg(
            F.max(verdict_precedence_struct()).alias("winner"),
            F.min("reviewed_at").alias("first_reviewed_at"),
        )
        .select(ID, "winner.*", "first_reviewed_at")
    )


def known_fraud_history(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the confirmed frauds for each payment's email, card and merchant as of the payment time."""
    return known_frauds_from_changes(
        with_card_keys(filter_valid_time(payments)),
        materialize(verdict_changes(payments, reviews)),
    )


def known_frauds_from_changes(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute point-in-time known fraud counts from materialized ``verdict_changes``.

    ``payments`` must have valid timestamps and card keys. Fraud confirmations and reversals are
    unioned with the payments and accumulated in time order. Payments sort first on equal
    timestamps, so only strictly earlier reviews are counted.
    """
    timeline = union_by_name(
        [payments.select(ID, TIME, *KNOWN_FRAUDS.values()), changes]
    ).withColumns({"at": unix_micros(TIME), "is_review": col("change").isNotNull()})
    totals = {
        name: RunningSum((key,), col("change")) for name, key in KNOWN_FRAUDS.items()
    }
    with_totals = with_measures(timeline, totals, order=("at", "is_review", ID))
    return with_totals.filter(~col("is_review")).select(ID, *totals)


def verdict_changes(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Emit +1 when a payment is confirmed as fraud and -1 when that is reversed, at the review time."""
    payments = with_card_keys(filter_valid_time(payments)).select(
        ID, TIME, *KNOWN_FRAUDS.values()
    )
    verdicts = filter_decisive_reviews(reviews).groupBy(
        ID, unix_micros("reviewed_at").alias("at")
    )
    verdicts = verdicts.agg(max_by(FOUND_FRAUD, "review_id").alias(FOUND_FRAUD))
    previous = {"previous": PrecedingMax((ID,), struct("at", FOUND_FRAUD))}
    reviewed = lookup_join(
        with_measures(verdicts, previous, order=["at"]), {ID: payments}, ["at"]
    )

    paid_at = unix_micros(TIME)
    previous_label = when(
        col("previous.at") >= paid_at, col("previous")[FOUND_FRAUD]
    ).otherwise(0)
    return (
        reviewed.withColumn("change", col(FOUND_FRAUD) - previous_label)
        .filter((col("at") >= paid_at) & (col("change") != 0))
        .withColumn(TIME, timestamp_micros("at"))
        .select(*payments.columns, "change")
    )


def known_fraud_totals(changes: DataFrame, store: Store = materialize) -> DataFrame:
    """Return each ``entity``'s running ``total`` of known frauds, valid over ``(at, until]`` in epoch microseconds."""
    entity_keys = ("kind", "entity")
    event_time = col("at")
    deltas = store(
        _explode_by_entity(changes, "change")
        .groupBy(*entity_keys, event_time)
        .agg(F.sum("change").alias("change"))
    )
    totals = store(
        with_measures(
            deltas, {"total": RunningSum(entity_keys, col("change"))}, order=["at"]
        )
    )
    with_next = with_measures(
        totals.withColumn("back", -event_time),
        {"next": PrecedingMax(entity_keys, col("back"))},
        ["back"],
    )
    return with_next.select(
        *entity_keys,
        event_time,
        coalesce(-col("next"), lit(sys.maxsize)).alias("until"),
        "total"
    )


def known_frauds_from_totals(payments: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the same counts as ``known_frauds_from_changes`` from materialized totals.

    Only the totals for the payments' entities and time range are read.
    """
    lookups = _explode_by_entity(payments, ID)
    min_time, max_time = lookups.agg(F.min("at"), F.max("at")).first()
    totals = totals.filter(
        build_key_filter(lookups, "entity")
        & (col("at") < max_time)
        & (col("until") >= min_time)
    )
    timeline = union_by_name([lookups, totals.drop("until")]).withColumn(
        "is_review", isnotnull("total")
    )
    latest = {
        "latest": PrecedingMax(
            ("entity",), when(col("is_review"), struct("at", "total"))
        )
    }
    with_latest = with_measures(timeline, latest, order=("at", "is_review", ID)).filter(
        ~col("is_review")
    )
    counts = (
        sum_or_zero(when(col("kind") == kind, col("latest.total")))
        for kind in range(len(KNOWN_FRAUDS))
    )
    return with_latest.groupBy(ID).agg(
        *(count.alias(name) for count, name in zip(counts, KNOWN_FRAUDS))
    )


def _explode_by_entity(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode to one row per entity ``kind``, with the key as ``entity`` and epoch microseconds as ``at``."""
    entity_keys = (
        concat_ws("=", lit(key), col(key).cast("string"))
        for key in KNOWN_FRAUDS.values()
    )
    return df.select(
        *keep_columns,
        unix_micros(TIME).alias("at"),
        posexplode(array(*entity_keys)).alias("kind", "entity")
    )
