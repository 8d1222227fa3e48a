"""Email, card and merchant aggregates that can be merged incrementally without rescanning payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    xxhash64,
)

from tillwatch.functions.cards import card_key
from tillwatch.functions.metrics import class_counts
from tillwatch.functions.moments import merge_moments, moments, sample_std
from tillwatch.functions.times import format_month
from tillwatch.operators.joins import join_null_safe
from tillwatch.operators.payments import filter_valid_time
from tillwatch.schema import EMAIL, MERCHANT, PRICE, TIME

ENTITY_KEY = ("entity_kind", "entity_key")


def profile_entities(payments: DataFrame) -> DataFrame:
    """Compute counts, first and last timestamps, and price moments per email, card and merchant."""
    keys = {
        "email": col(EMAIL),
        "card": card_key(),
        "merchant": col(MERCHANT).cast("string"),
    }
    entities = map_from_arrays(lit(list(keys)), array(*keys.values()))
    return (
        filter_valid_time(payments)
        .select("*", explode(entities).alias(*ENTITY_KEY))
        .groupBy(*ENTITY_KEY)
        .agg(
            *class_counts(),
            F.min(TIME).alias("first_seen"),
            F.max(TIME).alias("last_seen"),
            moments(PRICE).alias("prices"),
        )
    )


def merge_profiles(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the profiles in ``updates``, merged with any ``existing`` profiles built from other payments."""
    merge_fns = {
        "payments": _null_safe_add,
        "frauds": _null_safe_add,
        "first_seen": least,
        "last_seen": greatest,
        "prices": merge_moments,
    }
    updates = updates.withColumnsRenamed({name: f"new_{name}" for name in merge_fns})
    merged_cols = [
        merge_fn(col(name), col(f"new_{name}")).alias(name)
        for name, merge_fn in merge_fns.items()
    ]
    return join_null_safe(updates, existing, ENTITY_KEY, "left").select(
        *ENTITY_KEY, *merged_cols
    )


def describe_profiles(profiles: DataFrame) -> DataFrame:
    """Replace each profile's price moments with the mean and sample standard deviation."""
    price_moments = col("prices")
    with_stats = profiles.withColumns(
        {"avg_price": price_moments["mean"], "std_price": sample_std(price_moments)}
    )
    return with_stats.drop("prices")


def reach_sketches(payments: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute the payment count and HyperLogLog sketches of emails and cards per merchant and month.

    A sketch takes at most about ``2 ** precision_bits`` bytes; at 14 bits its error is under 1%.
    Keys are hashed first because sketches ignore nulls and empty strings.
    """
    return (
        filter_valid_time(payments)
        .groupBy(MERCHANT, format_month(TIME).alias("period"))
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg(xxhash64(EMAIL), precision_bits).alias("customers"),
            hll_sketch_agg(xxhash64(card_key()), precision_bits).alias("cards"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct customers and cards per month, plus an ``all`` rollup across months."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("customers", "cards")
    ]
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy(MERCHANT, "period")
        .agg(F.sum("payments").alias("payments"), *estimates)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
