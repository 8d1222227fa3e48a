"""Profile features for a payment's email, card, merchant and BIN prefix, and the links between them.

By default a profile aggregates all of the entity's payments, including future ones. With
``FeatureSettings(as_of=True)`` it is point-in-time and covers only the current and prior payments.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillwatch.features.definition import (
    Feature,
    Features,
    FeatureSettings,
    derived_feature,
    measure_feature,
    column_feature,
)
from tillwatch.functions.moments import sample_std
from tillwatch.functions.numbers import flag, nudged_ratio
from tillwatch.operators.measures import (
    GroupDistinct,
    GroupMoments,
    GroupSum,
    RunningDistinct,
    RunningMoments,
    RunningSum,
)
from tillwatch.schema import BIN_PREFIX, CARD, EMAIL, MERCHANT, PRICE


def email_profile(settings: FeatureSettings = FeatureSettings()) -> Features:
    """Return the email's activity and spending features, and the payment's deviation from its mean price."""
    count = entity_count(EMAIL, settings.as_of)
    mean = entity_mean(EMAIL, settings.as_of)
    std = entity_std(EMAIL, settings.as_of)
    return {
        "email_total_txn_count": count,
        "is_new_email": derived_feature(_is_only_payment, count),
        "email_avg_price": mean,
        "email_std_price": std,
        "email_unique_merchants": entity_distinct_count(
            EMAIL, MERCHANT, settings.as_of
        ),
        "price_deviation_from_avg": derived_feature(
            _relative_deviation, column_feature(PRICE), mean
        ),
        "email_price_cv": derived_feature(nudged_ratio, std, mean),
    }


def card_merchant_profile(settings: FeatureSettings = FeatureSettings()) -> Features:
    """Return card, merchant and BIN prefix activity features, and merchant mean price features."""
    count = entity_count(CARD, settings.as_of)
    mean = entity_mean(MERCHANT, settings.as_of)
    return {
        "card_total_txn_count": count,
        "is_new_card": derived_feature(_is_only_payment, count),
        "card_unique_merchants": entity_distinct_count(CARD, MERCHANT, settings.as_of),
        "merchant_unique_customers": entity_distinct_count(
            MERCHANT, EMAIL, settings.as_of
        ),
        "bin_total_txn_count": entity_count(BIN_PREFIX, settings.as_of),
        "merchant_avg_price": mean,
        "price_deviation_from_merchant_avg": derived_feature(
            _relative_deviation, column_feature(PRICE), mean
        ),
    }


def email_card_link(settings: FeatureSettings = FeatureSettings()) -> Features:
    """Count distinct cards per email and emails per card, and flag counts above their thresholds."""
    card_count = entity_distinct_count(EMAIL, CARD, settings.as_of)
    email_count = entity_distinct_count(CARD, EMAIL, settings.as_of)
    return {
        "email_unique_cards": card_count,
        "card_unique_emails": email_count,
        "email_many_cards": card_count.exceeds(settings.many_cards),
        "card_shared_emails": email_count.exceeds(settings.many_emails),
    }


def entity_count(key: str, as_of: bool = False) -> Feature:
    """Return the payment count per entity."""
    if as_of:
        return measure_feature("payments_so_far", RunningSum((key,), lit(1)))
    return measure_feature("payments", GroupSum((key,), lit(1)))


def entity_mean(key: str, as_of: bool = False) -> Feature:
    """Return the mean of the entity's non-null prices."""
    return derived_feature(lambda moments: moments["mean"], _price_moments(key, as_of))


def entity_std(key: str, as_of: bool = False) -> Feature:
    """Return the sample standard deviation of the entity's non-null prices, or null if there are fewer than two."""
    return derived_feature(sample_std, _price_moments(key, as_of))


def entity_distinct_count(key: str, column: str, as_of: bool = False) -> Feature:
    """Return the exact distinct count of ``column`` per entity, counting null as a value."""
    if as_of:
        return measure_feature(
            f"{column}_so_far", RunningDistinct((key,), struct(column)), column
        )
    return measure_feature(
        f"distinct_{column}", GroupDistinct((key,), col(column)), column
    )


def _price_moments(key: str, as_of: bool) -> Feature:
    if as_of:
        return measure_feature(
            "prices_so_far", RunningMoments((key,), col(PRICE)), PRICE
        )
    return measure_feature("prices", GroupMoments((key,), col(PRICE)), PRICE)


def _is_only_payment(count: Column) -> Column:
    return flag(count == 1)


def _relative_deviation(price: Column, mean: Column) -> Column:
    return nudged_ratio(F.abs(price - mean), mean)
