"""Decompose a fraud rate change into traffic mix effects and within-segment rate effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from tillwatch.functions.times import TimestampLike
from tillwatch.operators.melting import PLACE, VALUE, column_name, melt
from tillwatch.operators.payments import TEST, filter_valid_time, train_test_label
from tillwatch.schema import BIN_PREFIX, CITY, DEFAULT_CUTOFF, LABEL, MERCHANT
from tillwatch.sources.reports import observe_aggregates
from tillwatch.sources.scratch import materialize

# Dimensions in which an attack or a traffic shift usually shows up.
SEGMENTS = (
    MERCHANT,
    "merchant_segment",
    "payment_channel",
    "is_threeds",
    "card_type",
    BIN_PREFIX,
    "buyer_country",
    CITY,
)


def attribute_rate_change(
    payments: DataFrame, columns: Sequence[str], cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Attribute the fraud rate change at ``cutoff`` to each ``level`` of each column (Kitagawa, 1955).

    ``mix_effect`` is the change in the level's share of payments, weighted by how far its rate is from the
    overall rate. ``rate_effect`` comes from the change in its own rate. ``effect`` is their sum and adds up to
    the total change over the levels of any one column. A level present in only one period is assumed to have
    a constant rate, so it has only a mix effect.

    Null is treated as a level, payments without a valid timestamp are excluded, and effects are null if either
    period is empty. All columns are counted in a single scan, and only the counts are shuffled.
    """
    is_after = col("_after")
    is_fraud = col(LABEL) == 1
    melted = melt(
        filter_valid_time(payments),
        columns,
        "string",
        (train_test_label(cutoff) == TEST).alias("_after"),
        LABEL,
    )
    conditions = {
        "rows_before": ~is_after,
        "frauds_before": ~is_after & is_fraud,
        "rows_after": is_after,
        "frauds_after": is_after & is_fraud,
    }
    level_counts = melted.groupBy(PLACE, VALUE).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    level_counts, get_observed = observe_aggregates(
        level_counts,
        *(F.sum(when(col(PLACE) == 0, col(name))).alias(name) for name in conditions),
    )
    level_counts = materialize(level_counts)
    totals = {name: lit(count).cast("long") for name, count in get_observed().items()}

    periods = ("before", "after")
    share_before, share_after = (
        try_divide(f"rows_{period}", totals[f"rows_{period}"]) for period in periods
    )
    overall_before, overall_after = (
        try_divide(totals[f"frauds_{period}"], totals[f"rows_{period}"])
        for period in periods
    )
    level_rates = [
        try_divide(f"frauds_{period}", f"rows_{period}") for period in periods
    ]
    rate_before = coalesce(*level_rates)
    rate_after = coalesce(*reversed(level_rates))
    mix_effect = (
        (share_after - share_before)
        * (rate_before + rate_after - overall_before - overall_after)
        / 2
    )
    rate_effect = (rate_after - rate_before) * (share_before + share_after) / 2
    effects = (
        mix_effect.alias("mix_effect"),
        rate_effect.alias("rate_effect"),
        (mix_effect + rate_effect).alias("effect"),
    )
    return level_counts.select(
        column_name(columns), col(VALUE).alias("level"), *conditions, *effects
    )
