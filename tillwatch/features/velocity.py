"""Velocity features: recent transaction activity for a payment's email, card and merchant.

A window of length w at time t covers the entity's *other* payments in (t - w, t]. Payments with
the same timestamp are included, and those exactly w earlier are excluded.
"""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, rint, when

from tillwatch.features.definition import (
    Feature,
    Features,
    FeatureSettings,
    derived_feature,
    measure_feature,
    column_feature,
)
from tillwatch.functions.numbers import nudged_ratio
from tillwatch.functions.times import DAY, HOUR, to_micros
from tillwatch.operators.measures import LaggedSum
from tillwatch.schema import CARD, EMAIL, MERCHANT, PRICE

LONGEST_WINDOW, MERCHANT_WINDOW = DAY, HOUR

# Feature name -> (entity key, window length).
COUNT_WINDOWS = {
    "email_txn_last_1h": (EMAIL, HOUR),
    "email_txn_last_6h": (EMAIL, 6 * HOUR),
    "email_txn_last_24h": (EMAIL, DAY),
    "card_txn_last_1h": (CARD, HOUR),
    "card_txn_last_24h": (CARD, DAY),
    "merchant_txn_last_1h": (MERCHANT, MERCHANT_WINDOW),
}
AMOUNT_WINDOWS = {
    "email_amount_last_24h": (EMAIL, DAY),
    "card_amount_last_1h": (CARD, HOUR),
}

# A price is decomposed into one 60-bit limb per scale, plus a remainder below the smallest scale.
_LIMB_BASE = 2.0**60
_LIMB_SCALES = [2.0**power for power in range(33, 1024, 60)]
# Below this price, 90 billion payments can be summed in cents without overflowing 64 bits.
_FAST_PATH_PRICE_LIMIT = 1e6


def velocity(settings: FeatureSettings = FeatureSettings()) -> Features:
    """Return the trailing-window features, the merchant's count-to-price ratio and high-velocity flags."""
    window_features = trailing_window_features()
    return {
        **window_features,
        "merchant_txn_per_price_1h": derived_feature(
            nudged_ratio, window_features["merchant_txn_last_1h"], column_feature(PRICE)
        ),
        "email_high_velocity_1h": window_features["email_txn_last_1h"].exceeds(
            settings.busy_email_per_hour
        ),
        "card_high_velocity_1h": window_features["card_txn_last_1h"].exceeds(
            settings.busy_card_per_hour
        ),
    }


def trailing_window_features() -> Features:
    """Return payment count and amount features over the last 1, 6 and 24 hours."""
    counts = {name: rolling_count(*window) for name, window in COUNT_WINDOWS.items()}
    return counts | {
        name: rolling_amount(*window) for name, window in AMOUNT_WINDOWS.items()
    }


def rolling_count(key: str, window: timedelta) -> Feature:
    """Count the payments in the entity's trailing window."""
    return _window_sum("payments", key, lit(1), window)


def rolling_amount(key: str, window: timedelta) -> Feature:
    """Sum the non-null prices in the entity's trailing window; null if the current price is null.

    A window sum is the difference of two running totals, which must be exact or expired prices would
    leave rounding error behind. Typical prices are summed as integer cents, and the remainders of other
    prices as decimals with scale 18. Limbs are nonzero only for prices in the billions and above. They
    are summed as integers, skipping any limb that is zero throughout the table.
    """
    price = col(PRICE)

    def build_amount_feature(limbs: dict[float, Column]) -> Feature:
        decimal_limbs = {
            scale: limb.cast("decimal(28,0)") for scale, limb in limbs.items()
        }
        sums = [
            _window_sum(f"prices{n}", key, limb, window, PRICE)
            for n, limb in enumerate(decimal_limbs.values())
        ]
        sums = [*sums, _remainder_sum(key, window)]
        scales = [*decimal_limbs, 1.0]
        return derived_feature(
            lambda *totals: sum(
                total.cast("double") * scale for total, scale in zip(totals, scales)
            ),
            *sums,
        )

    def adapt(df: DataFrame, max_price: float) -> Feature:
        if max_price < _LIMB_SCALES[0]:
            return default_feature
        limbs = {
            scale: (price / scale % _LIMB_BASE).try_cast("bigint")
            for scale in reversed(_LIMB_SCALES)
        }
        large_prices_df = df.filter(
            (price >= _LIMB_SCALES[0]) | (price <= -_LIMB_SCALES[0])
        )
        nonzero_mask = large_prices_df.agg(
            *(bool_or(limb != 0) for limb in limbs.values())
        ).first()
        return build_amount_feature(dict(compress(limbs.items(), nonzero_mask)))

    default_feature = build_amount_feature({})
    return replace(default_feature, adapt=adapt)


def _remainder_sum(key: str, window: timedelta) -> Feature:
    """Sum the price remainders, using slow wide decimals only for windows with a non-fast-path price."""
    price = col(PRICE)
    is_fast_path = (F.abs(price) < _FAST_PATH_PRICE_LIMIT) & (
        rint(price * 100) / 100 == price
    )
    price_cents = when(is_fast_path, rint(price * 100).cast("bigint")).otherwise(0)
    remainder = (price % _LIMB_SCALES[0]).cast("decimal(28,18)")

    def combine_totals(cents: Column, end_total: Column, start_total: Column) -> Column:
        adjustment = when(is_fast_path, 0).otherwise(remainder) - cents.cast(
            "decimal(18,0)"
        ) * lit(Decimal("0.01"))
        return when(is_fast_path & (end_total == start_total), cents / 100).otherwise(
            (end_total - start_total - adjustment).cast("double")
        )

    totals = _window_boundary_totals(
        "other_prices", key, when(~is_fast_path, remainder), window, PRICE
    )
    return derived_feature(
        combine_totals, _window_sum("cents", key, price_cents, window, PRICE), *totals
    )


def _window_sum(
    name: str, key: str, value: Column, window: timedelta, *input_columns: str
) -> Feature:
    return derived_feature(
        lambda end_total, start_total: end_total - start_total - value,
        *_window_boundary_totals(name, key, value, window, *input_columns),
    )


def _window_boundary_totals(
    name: str, key: str, value: Column, window: timedelta, *input_columns: str
) -> list[Feature]:
    """Return the entity's running totals at the end and start of the window, in that order."""
    return [
        measure_feature(f"{name}_{lag}", LaggedSum((key,), value, lag), *input_columns)
        for lag in (0, to_micros(window))
    ]
