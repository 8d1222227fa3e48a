"""Detect bursts by sessionizing each email's and card's payments into runs with a short inactivity gap.

Bursts are typical of card testing and of cashing out a stolen card. A tumbling hourly window can split a run,
and a trailing window reports it once per payment; a burst is a single row regardless of its duration.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_interval,
    pmod,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.functions.times import to_micros
from tillwatch.operators.payments import filter_valid_time, with_card_keys
from tillwatch.schema import CARD, EMAIL, PRICE, TIME

_ENTITY_KINDS = {"email": EMAIL, "card": CARD}
_ENTITY_KEY = ("entity_kind", "entity")
_TOTALS = ("payments", "amount", "small_payments", "without_threeds")


@dataclass(frozen=True)
class BurstRules:
    """Thresholds for burst detection.

    Payments at most ``gap`` apart belong to the same run, and a run of at least ``min_payments`` is a burst.
    A payment below ``small_price`` is small. A burst that starts with only small payments and continues with
    a larger one is ``escalating``: the card was tested and then used.
    """

    gap: timedelta = timedelta(minutes=10)
    min_payments: int = 3
    small_price: float = 50.0

    def __post_init__(self):
        if self.gap <= timedelta(0):
            raise ValueError("gap must be positive")


def find_bursts(payments: DataFrame, rules: BurstRules = BurstRules()) -> DataFrame:
    """Find bursts in a batch DataFrame, ignoring invalid timestamps and null email or card keys.

    Payments in the same gap-sized time bucket always belong to one run, so buckets are pre-aggregated before
    the shuffle. A task then sees at most one row per entity and time bucket, even for hot keys.
    """
    start_micros = unix_micros(TIME)
    gap_micros = to_micros(rules.gap)
    buckets = to_singleton_runs(filter_valid_time(payments), rules).groupBy(
        *_ENTITY_KEY, (start_micros - pmod(start_micros, gap_micros)).alias("slot")
    )
    runs = buckets.agg(F.min(TIME).alias(TIME), *_run_merge_aggregates())
    session_gap_secs = (unix_micros("last_paid") - start_micros + gap_micros).cast(
        "decimal(18,0)"
    ) / 1_000_000
    return merge_runs(runs, make_interval(secs=session_gap_secs), rules)


def to_singleton_runs(payments: DataFrame, rules: BurstRules) -> DataFrame:
    """Convert each batch or streaming payment to single-payment runs, one for its email and one for its card."""
    entities = (
        struct(lit(kind).alias("entity_kind"), col(key).alias("entity"))
        for kind, key in _ENTITY_KINDS.items()
    )
    # A stream allows only one event-time column, so copies must not carry its watermark metadata.
    paid_at = timestamp_micros(unix_micros(TIME))
    is_small = col(PRICE) < rules.small_price
    runs = with_card_keys(payments).select(
        inline(array(*entities)),
        TIME,
        paid_at.alias("last_paid"),
        when(is_small, paid_at).alias("first_small"),
        when(~is_small, paid_at).alias("first_large"),
        lit(1).alias("payments"),
        coalesce(PRICE, lit(0.0)).alias("amount"),
        is_small.eqNullSafe(True).cast("int").alias("small_payments"),
        (~col("is_threeds").eqNullSafe(1)).cast("int").alias("without_threeds"),
    )
    return runs.filter(col("entity").isNotNull())


def merge_runs(
    runs: DataFrame, session_gap: Column | str, rules: BurstRules
) -> DataFrame:
    """Merge each run with those starting at most ``session_gap`` after its own start, and return the bursts."""
    sessions = runs.groupBy(*_ENTITY_KEY, session_window(TIME, session_gap)).agg(
        F.min(TIME).alias("first_paid"), *_run_merge_aggregates()
    )
    is_escalating = (
        (col("first_small") < col("first_large")).eqNullSafe(True).alias("escalating")
    )
    bursts = sessions.filter(col("payments") >= rules.min_payments)
    return bursts.select(
        *_ENTITY_KEY, "first_paid", "last_paid", *_TOTALS, is_escalating
    )


def _run_merge_aggregates() -> list[Column]:
    first_timestamps = (
        F.min(name).alias(name) for name in ("first_small", "first_large")
    )
    return [
        F.max("last_paid").alias("last_paid"),
        *first_timestamps,
        *(F.sum(name).alias(name) for name in _TOTALS),
    ]
