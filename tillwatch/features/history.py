"""Fraud history features for a payment's merchant, email, card, BIN prefix and city."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tillwatch.features.definition import (
    Feature,
    Features,
    FeatureSettings,
    derived_feature,
    measure_feature,
)
from tillwatch.functions.times import to_micros
from tillwatch.operators.measures import LaggedSum, RunningSum
from tillwatch.schema import BIN_PREFIX, CARD, CITY, EMAIL, LABEL, MERCHANT

MERCHANT_FRAUD_COUNT = "merchant_historic_fraud_count"
MERCHANT_FRAUD_RATE = "merchant_fraud_rate"

# Maps each prior fraud count feature to its entity key.
FRAUD_COUNTS = {
    MERCHANT_FRAUD_COUNT: MERCHANT,
    "email_has_prior_fraud_count": EMAIL,
    "card_has_prior_fraud_count": CARD,
    "bin_historic_fraud_count": BIN_PREFIX,
    "city_historic_fraud_count": CITY,
}


def fraud_history(settings: FeatureSettings = FeatureSettings()) -> Features:
    """Return the five prior fraud counts, the merchant's running fraud rate and prior fraud flags."""
    fraud_counts = prior_fraud_counts(settings)
    payment_count = prior_count(MERCHANT, settings)
    return {
        **fraud_counts,
        MERCHANT_FRAUD_RATE: derived_feature(
            prior_fraud_rate, fraud_counts[MERCHANT_FRAUD_COUNT], payment_count
        ),
        "email_ever_fraud": fraud_counts["email_has_prior_fraud_count"].exceeds(0),
        "card_ever_fraud": fraud_counts["card_has_prior_fraud_count"].exceeds(0),
    }


def prior_fraud_counts(
    settings: FeatureSettings = FeatureSettings(), label: str = LABEL
) -> Features:
    """Sum ``label`` over each entity's prior payments, excluding the current payment."""
    return {name: prior_sum(key, label, settings) for name, key in FRAUD_COUNTS.items()}


def prior_sum(
    key: str, column: str, settings: FeatureSettings = FeatureSettings()
) -> Feature:
    """Sum a column over the entity's prior payments whose labels are available at the current payment's time."""
    return _label_delayed_sum(
        f"prior_sum_of_{column}", key, col(column), settings, column
    )


def prior_count(key: str, settings: FeatureSettings = FeatureSettings()) -> Feature:
    """Count the entity's prior payments whose labels are available at the current payment's time."""
    return _label_delayed_sum("prior_count", key, lit(1), settings)


def prior_fraud_rate(frauds: Column, payments: Column) -> Column:
    """Return the prior fraud rate. The current payment counts in the denominator only."""
    return frauds / (payments + 1)


def _label_delayed_sum(
    name: str, key: str, value: Column, settings: FeatureSettings, *input_cols: str
) -> Feature:
    if settings.label_delay is None:
        return measure_feature(
            name, RunningSum((key,), value, inclusive=False), *input_cols
        )
    delay_micros = to_micros(settings.label_delay)
    return measure_feature(
        f"{name}_{delay_micros}", LaggedSum((key,), value, delay_micros), *input_cols
    )
