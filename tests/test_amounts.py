"""Test that rolling amounts match a correctly rounded sum, regardless of which prices have left the window."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType

from tests.support.rows import column, make_payment, payments
from tests.support.settings import with_settings
from tillwatch.features.definition import compute_features
from tillwatch.features.velocity import rolling_amount
from tillwatch.functions.times import DAY
from tillwatch.operators.payments import columns_of_type
from tillwatch.operators.slices import MIN_SPLIT_ROWS
from tillwatch.schema import EMAIL

# Prices for a single email, on days far enough apart that their windows do not overlap.
PRICES_BY_DAY = {
    "2024-06-01": [1e40, 0.1],
    "2024-06-11": [2e19, 1.0, 0.25],
    "2024-06-21": [1e308, 1e308],
    "2024-07-01": [5.0, 1.0, -9e9 - 0.5, 9e9],
    "2024-07-11": [100 / 3] * 9001,
    "2024-07-21": [5.0, 2.0],
}


@pytest.mark.parametrize("min_split_rows", ["1000000", "1"], ids=["whole", "sliced"])
def test_rolling_amounts_match_fsum_within_tolerance(spark, min_split_rows):
    dated_prices = [
        (day, price) for day, prices in PRICES_BY_DAY.items() for price in prices
    ]
    rows = [
        make_payment(n, f"{day} 12:00:00", price=price, buyer_email="a")
        for n, (day, price) in enumerate(dated_prices)
    ]
    expected = {
        (day, price): math.fsum([-price, *PRICES_BY_DAY[day]])
        for day, price in set(dated_prices)
    }
    with with_settings(spark, {MIN_SPLIT_ROWS: min_split_rows}):
        amounts = column(
            compute_features(
                payments(spark, rows), {"amount": rolling_amount(EMAIL, DAY)}
            ),
            "amount",
        )
    assert amounts == pytest.approx(
        [expected[key] for key in dated_prices], rel=0, abs=1e-6
    )


def test_only_sub_cent_or_large_prices_use_decimal_fallback(spark):
    prices = [0.1, 0.2, 19.99, -5.0, None, math.nan, 0.125, 2e6]
    df = payments(
        spark,
        [
            make_payment(n, "2024-06-01 12:00:00", price=price)
            for n, price in enumerate(prices)
        ],
    )
    measures_df = df.withColumns(
        {
            name: measure.value
            for name, measure in rolling_amount(EMAIL, DAY).measures.items()
        }
    )
    fallback_df = measures_df.dropna(
        "all", subset=columns_of_type(measures_df, DecimalType)
    )
    assert column(fallback_df, "price") == [0.125, 2e6]


def test_mixed_precision_sums_match_decimal_arithmetic(spark):
    prices_by_day = {
        1: [0.1, 0.2, 0.7],
        11: [0.125, -0.125, 0.1, 0.2],
        21: [0.001, 2e6, 0.07, None],
        28: [1.1, 2.2, 0.0],
    }
    dated_prices = [
        (day, price) for day, prices in prices_by_day.items() for price in prices
    ]
    rows = [
        make_payment(n, f"2024-06-{day:02d} 12:00:00", price=price)
        for n, (day, price) in enumerate(dated_prices)
    ]
    totals = {
        day: sum(Decimal(str(price or 0)) for price in prices)
        for day, prices in prices_by_day.items()
    }
    amounts = column(
        compute_features(payments(spark, rows), {"amount": rolling_amount(EMAIL, DAY)}),
        "amount",
    )
    assert amounts == [
        None if price is None else float(totals[day] - Decimal(str(price)))
        for day, price in dated_prices
    ]
