"""Row-level payment features: calendar, amount, card, merchant age and geography."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, isnull, lit, log1p, month, sqrt, when

from tillwatch.features.definition import Features, FeatureSettings, row_level_features
from tillwatch.functions.cards import bin_prefix
from tillwatch.functions.numbers import flag, nudged_ratio, round_down
from tillwatch.functions.times import (
    parse_timestamp,
    utc_date,
    utc_hour,
    whole_days_between,
)
from tillwatch.schema import CITY, PRICE, TIME


def calendar(settings: FeatureSettings = FeatureSettings()) -> Features:
    """Return date and time components (Monday is day 1), plus weekend and time-of-day flags."""
    day, hour = utc_date(TIME), utc_hour(TIME)
    weekday = F.weekday(day) + 1
    return row_level_features(
        hour=hour.cast("tinyint"),
        day_of_week=weekday.cast("tinyint"),
        day_of_month=dayofmonth(day).cast("tinyint"),
        month=month(day).cast("tinyint"),
        is_weekend=flag(weekday >= settings.first_weekend_day),
        is_night=flag(hour < 6),
        is_business_hours=flag(hour.between(9, 17)),
        is_late_night=flag((hour >= 22) | (hour < 6)),
    )


def amount(settings: FeatureSettings = FeatureSettings()) -> Features:
    """Return price transforms, a price band and flags. Out-of-domain inputs produce null rather than NaN."""
    price = col(PRICE)
    return row_level_features(
        price_log=log1p(price),
        price_sqrt=when(price >= 0, sqrt(price)),
        txn_per_price=nudged_ratio(lit(1.0), price),
        price_band=round_down(price / settings.price_band_width),
        is_round_price=flag((price > 0) & (price % settings.round_price_unit == 0)),
        is_micro_txn=flag(price < settings.micro_price),
        is_large_txn=flag(price > settings.large_price),
        has_installment=flag(col("installment") > 1),
    )


def card() -> Features:
    """Return BIN prefixes and a flag for cards with a null type, which are mostly foreign-issued."""
    return row_level_features(
        bin_first_2=bin_prefix(2),
        bin_first_4=bin_prefix(4),
        is_foreign_card=flag(isnull("card_type")),
    )


def merchant_geo(settings: FeatureSettings = FeatureSettings()) -> Features:
    """Return the merchant's age at payment time and flags for buyers from another city or country."""
    age_days = whole_days_between(parse_timestamp(col("merchant_register_date")), TIME)
    return row_level_features(
        merchant_age_days=age_days,
        is_new_merchant=flag(age_days < settings.new_merchant_days),
        is_cross_border=flag(col(CITY) != col("merchant_city")),
        is_foreign_buyer=flag(col("buyer_country") != settings.home_country),
    )
