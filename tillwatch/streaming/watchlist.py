"""Maintain a watchlist of cards with analyst-confirmed fraud from a stream of reviews."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.cards import card_key
from tillwatch.functions.times import format_month
from tillwatch.operators.reviews import (
    FOUND_FRAUD,
    get_latest_verdicts,
    verdict_precedence_struct,
)
from tillwatch.schema import CARD, ID
from tillwatch.sources.filesystem import exists, publishing, read_json, write_json
from tillwatch.sources.lookup_table import Lookup, LookupTable, build_key_filter
from tillwatch.sources.scratch import temporarily
from tillwatch.sources.versioned_table import VersionedTable
from tillwatch.streaming.feeds import start

CARD_BUCKETS, COMPACT_AFTER = 32, 32

_CARD_BY_PAYMENT_LOOKUP = Lookup(ID, carried=[CARD])


def get_watchlist_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the watchlist table, with one row per card, partitioned by the month of its last confirmation."""
    return VersionedTable(
        spark, f"{output}/watchlist", [CARD], format_month("last_confirmed_at")
    )


def watch_cards(
    reviews: DataFrame,
    payments: DataFrame,
    output: str,
    every: timedelta | None = None,
    card_buckets: int = CARD_BUCKETS,
    compact_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Insert, update and delete watchlist cards as verdicts arrive, however late or out of order.

    The payment-to-card lookup is written once, by id range. A second table holds each reviewed payment's
    highest-precedence verdict, sorted by card in ``card_buckets`` partitions (fixed on the first run).
    Each micro-batch pushes its ids and cards down to the scans of these tables to skip unrelated data.
    Card counts are recomputed rather than incremented, so replays are idempotent. A table is compacted
    when it reaches ``compact_after`` versions, which is the only step that requires a full scan.
    """
    spark = reviews.sparkSession
    payment_cards = payments.select(ID, card_key().alias(CARD)).dropna()
    if not exists(spark, f"{output}/cards"):
        with publishing(spark, f"{output}/cards") as staging_dir:
            LookupTable(
                spark,
                f"{staging_dir}/rows",
                _CARD_BY_PAYMENT_LOOKUP,
                payment_cards.schema,
            ).add(payment_cards)
            write_json(
                spark, f"{staging_dir}/layout.json", {"card_buckets": card_buckets}
            )
    card_lookup = LookupTable(
        spark, f"{output}/cards/rows", _CARD_BY_PAYMENT_LOOKUP, payment_cards.schema
    )
    bucket = pmod(
        xxhash64(CARD), read_json(spark, f"{output}/cards/layout.json")["card_buckets"]
    ).cast("string")

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        verdicts = VersionedTable(
            spark, f"{output}/verdicts", [CARD, ID], bucket, looked_up=True
        )
        watchlist = get_watchlist_table(spark, output)
        with temporarily(
            get_latest_verdicts(batch)
            .drop("first_reviewed_at")
            .join(card_lookup.near(batch), ID)
        ) as incoming:
            partitions = {
                partition
                for (partition,) in incoming.select(bucket).distinct().collect()
            }
            read_verdicts = partial(
                verdicts.read, partitions, keys=build_key_filter(incoming, CARD)
            )
            verdicts.upsert(
                _filter_newer_verdicts(incoming, read_verdicts())
                if verdicts.exists
                else incoming
            )
            affected_verdicts = read_verdicts().join(
                incoming.select(CARD).distinct(), CARD, "left_semi"
            )
            watchlist.upsert(
                _recount(affected_verdicts), delete_where=col("confirmed_frauds") == 0
            )
        for table in (verdicts, watchlist):
            if len(table.versions) >= compact_after:
                # Versions replaced by the previous compaction no longer have readers, so they can be vacuumed.
                table.vacuum()
                table.compact()

    return start(
        reviews.writeStream.foreachBatch(upsert_batch), f"{output}/checkpoint", every
    )


def _filter_newer_verdicts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    joined = incoming.join(
        existing.select(ID, verdict_precedence_struct().alias("standing")), ID, "left"
    )
    return joined.filter(
        isnull("standing") | (verdict_precedence_struct() > col("standing"))
    ).drop("standing")


def _recount(verdicts: DataFrame) -> DataFrame:
    confirmed_at = when(col(FOUND_FRAUD) == 1, col("reviewed_at"))
    return verdicts.groupBy(CARD).agg(
        count(confirmed_at).alias("confirmed_frauds"),
        F.max(confirmed_at).alias("last_confirmed_at"),
    )
