"""A two-sided CUSUM test (Page, 1954) on one series of daily fraud counts.

This module runs on executors and is pickled by value, so it imports nothing from the library.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

LEARNING = "learning"
STABLE = "stable"
RISING = "rising"
FALLING = "falling"

RESULT_SCHEMA = (
    "baseline_rate double, rise_score double, fall_score double, status string"
)
STATE_SCHEMA = "memory struct<days: long, payments: long, frauds: long, rise_score: double, fall_score: double>"


@dataclass(frozen=True)
class ChangeLimits:
    """Settings for detecting a relative ``change`` from a baseline estimated over at least ``learning_days`` days.

    Each score is the log-likelihood ratio of that change since the most likely change point, and alerts above
    ``alert_limit``. With the defaults and 100 frauds a day, a 30% change is usually detected within 3 days, and
    within 8 in 99% of cases. The baseline is an estimate, so about one stable year in fifty has a false alert.
    """

    learning_days: int = 14
    change: float = 0.3
    alert_limit: float = 10.0

    def __post_init__(self):
        if not 0 < self.change < 1:
            raise ValueError("change must lie between 0 and 1")


class CusumState(NamedTuple):
    """State carried between days: the learning-period totals and the two CUSUM scores."""

    days: int = 0
    payments: int = 0
    frauds: int = 0
    rise_score: float = 0.0
    fall_score: float = 0.0


def run_daily_cusum(
    days: Iterable[dict], limits: ChangeLimits, memory: CusumState = CusumState()
) -> Iterator[dict]:
    """Given ordered daily ``payments`` and ``frauds``, yield each day with its result and updated state (``memory``)."""
    for day in days:
        result, memory = _judge(day["payments"], day["frauds"], limits, memory)
        yield {**day, **result, "memory": memory._asdict()}


def _judge(
    payments: int, frauds: int, limits: ChangeLimits, memory: CusumState
) -> tuple[dict, CusumState]:
    if memory.days < limits.learning_days or not memory.frauds:
        return {"status": LEARNING}, CusumState(
            memory.days + 1, memory.payments + payments, memory.frauds + frauds
        )
    baseline_rate = memory.frauds / memory.payments
    shift = limits.change * (baseline_rate * payments)
    rise_score = max(
        0.0, memory.rise_score + frauds * math.log(1 + limits.change) - shift
    )
    fall_score = max(
        0.0, memory.fall_score + frauds * math.log(1 - limits.change) + shift
    )
    status = (
        RISING
        if rise_score > limits.alert_limit
        else FALLING if fall_score > limits.alert_limit else STABLE
    )
    result = {
        "baseline_rate": baseline_rate,
        "rise_score": rise_score,
        "fall_score": fall_score,
        "status": status,
    }
    return result, (
        memory._replace(rise_score=rise_score, fall_score=fall_score)
        if status == STABLE
        else CusumState()
    )
