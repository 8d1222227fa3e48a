"""What an export is expected to look like, checked in the pass that reads it anyway.

An export with a new time format or a column gone blank still loads, and then quietly spoils a model. Jobs count
the rows that break each expectation while they write, and publish their output only if few enough did.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, when

from tillwatch.schema import EMAIL, ID, LABEL, MERCHANT, PRICE, TIME
from tillwatch.sources.reports import Report, observe_aggregates

AUDIT_SCHEMA = "expectation string, payments long, violations long, tolerance double, met boolean, first_violation long"


@dataclass(frozen=True)
class Expectation:
    """A SQL ``condition`` on one row. At most a share of ``tolerance`` of the rows may make it false or null."""

    name: str
    condition: str
    tolerance: float = 0.0

    def __post_init__(self):
        if not 0 <= self.tolerance <= 1:
            raise ValueError(f"the tolerance of {self.name} must lie between 0 and 1")


# For payments whose time is parsed. The tolerances let everyday dirt through, and stop a broken export.
PAYMENT_EXPECTATIONS = (
    Expectation("has_id", f"{ID} IS NOT NULL"),
    Expectation("binary_label", f"{LABEL} IN (0, 1)"),
    Expectation("readable_time", f"{TIME} IS NOT NULL", 0.01),
    Expectation("has_merchant", f"{MERCHANT} IS NOT NULL", 0.01),
    Expectation("positive_price", f"{PRICE} > 0 AND {PRICE} < double('inf')", 0.05),
    Expectation("positive_installments", "installment > 0", 0.05),
    Expectation("binary_threeds", "is_threeds IN (0, 1)", 0.05),
    Expectation(
        "whole_card",
        "bin_number BETWEEN 0 AND 999999 AND last_four_digits BETWEEN 0 AND 9999",
        0.05,
    ),
    Expectation("plausible_email", f"{EMAIL} LIKE '_%@_%'", 0.05),
)


class UnmetExpectationsError(ValueError):
    """Too many rows broke an expectation. ``audit`` has the findings for all of them."""

    def __init__(self, audit: list[Report]):
        complaint = "{violations} of {payments} rows break {expectation}, such as payment {first_violation}"
        super().__init__(
            "; ".join(
                complaint.format(**finding) for finding in audit if not finding["met"]
            )
        )
        self.audit = audit


def observe_expectations(
    payments: DataFrame, expectations: Sequence[Expectation]
) -> tuple[DataFrame, Callable[[], list[Report]]]:
    """The payments as they are, and a check to call once an action has read them all.

    The check returns an ``AUDIT`` record per expectation, or raises ``UnmetExpectations``. It starts no job.
    ``first_violation`` is the lowest id among the rows that break one, and an empty table meets all.
    """
    if not expectations:
        return payments, list
    breaches = (
        ~expr(expectation.condition).eqNullSafe(True) for expectation in expectations
    )
    tallies = (
        array(count_if(breaks), F.min(when(breaks, col(ID)))) for breaks in breaches
    )
    watched, seen = observe_aggregates(
        payments, count("*").alias("payments"), array(*tallies).alias("tallies")
    )

    def check() -> list[Report]:
        counts = seen()
        audit = [
            _build_audit_record(rule, counts["payments"], *tally)
            for rule, tally in zip(expectations, counts["tallies"])
        ]
        if not all(finding["met"] for finding in audit):
            raise UnmetExpectationsError(audit)
        return audit

    return watched, check


def _build_audit_record(
    expectation: Expectation,
    payments: int,
    violations: int,
    first_violation: int | None,
) -> Report:
    return {
        "expectation": expectation.name,
        "payments": payments,
        "violations": violations,
        "tolerance": float(expectation.tolerance),
        "met": violations <= payments * Fraction(str(expectation.tolerance)),
        "first_violation": first_violation,
    }
