"""Test that mix and rate effects sum to the fraud rate change and identify the injected cause."""

import pytest

from tests.support.rows import collect_dicts, make_payment, payments
from tillwatch.operators.attribution import attribute_rate_change

BEFORE = "2024-08-31 23:59:59"
AFTER = "2024-09-01 00:00:00"


def compute_city_effects(spark, segments):
    """Return each city's mix and rate effects, given (timestamp, city, payment count, fraud count) tuples."""
    rows = [
        make_payment(0, paid_at, int(n < fraud_count), buyer_city=city)
        for paid_at, city, total, fraud_count in segments
        for n in range(total)
    ]
    effects = collect_dicts(
        attribute_rate_change(payments(spark, rows), ["buyer_city"])
    )
    return {row["level"]: (row["mix_effect"], row["rate_effect"]) for row in effects}


def test_attributes_entire_change_to_level_with_increased_fraud_rate(spark):
    segments = [
        (BEFORE, "a", 100, 1),
        (BEFORE, None, 100, 2),
        (AFTER, "a", 100, 21),
        (AFTER, None, 100, 2),
    ]
    assert compute_city_effects(spark, segments) == {
        "a": (0, pytest.approx(0.1)),
        None: (0, 0),
    }


def test_added_and_removed_levels_yield_only_mix_effects_summing_to_total_change(spark):
    segments = [
        (BEFORE, "a", 100, 1),
        (BEFORE, "gone", 50, 0),
        (AFTER, "a", 200, 2),
        (AFTER, "new", 20, 10),
    ]
    effects = compute_city_effects(spark, [*segments, ("n/a", "undated", 5, 5)])
    assert {rate for _, rate in effects.values()} == {0} and max(
        effects, key=effects.get
    ) == "new"
    assert sum(mix for mix, _ in effects.values()) == pytest.approx(12 / 220 - 1 / 150)


def test_effects_are_null_when_a_period_is_empty(spark):
    assert compute_city_effects(spark, [(AFTER, "a", 3, 1)]) == {"a": (None, None)}
