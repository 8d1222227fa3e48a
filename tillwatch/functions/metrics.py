"""Confusion matrix counts and the classification, operational and financial metrics derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

from tillwatch.functions.numbers import ratio_or_zero, ratio_meets_target
from tillwatch.schema import LABEL, SCORE

COUNTS = ("tp", "fp", "fn", "tn")

PRECISION_TARGET = 0.70
RECALL_TARGET = 0.40
# A fraud rate is considered stable while its relative change is below this tolerance.
RATE_TOLERANCE = 0.3


@dataclass(frozen=True)
class Costs:
    """Unit costs of a missed fraud and a manual review, in the same currency."""

    loss_per_fraud: float = 1500
    cost_per_review: float = 5


@dataclass(frozen=True)
class Routing:
    """Score thresholds: block above ``block_above``, otherwise review at or above ``review_from``."""

    block_above: float = 0.98
    review_from: float = 0.50

    def decide(self, score_col: str = SCORE) -> Column:
        """Map the score to ``block``, ``review`` or ``allow``, or to ``unscored`` if it is null."""
        score = col(score_col)
        return (
            when(score.isNull(), "unscored")
            .when(score > self.block_above, "block")
            .when(score >= self.review_from, "review")
            .otherwise("allow")
        )


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, excluding rows with a null prediction."""
    is_fraud = col(LABEL) == 1
    conditions = (
        is_flagged & is_fraud,
        is_flagged & ~is_fraud,
        ~is_flagged & is_fraud,
        ~is_flagged & ~is_fraud,
    )
    return [
        count_if(condition).alias(name) for name, condition in zip(COUNTS, conditions)
    ]


def class_counts() -> list[Column]:
    """Return the ``payments`` and ``frauds`` count aggregates."""
    return [count("*").alias("payments"), count_if(col(LABEL) == 1).alias("frauds")]


def binary_metrics() -> dict[str, Column]:
    """Return precision, recall and F1 for the fraud class; each is 0 if its denominator is zero."""
    tp, fp, fn = map(col, COUNTS[:3])
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def operational_impact() -> dict[str, Column]:
    """Return the review queue size, false negative rate and false positive rate."""
    tp, fp, fn, tn = map(col, COUNTS)
    return {
        "review_queue": tp + fp,
        "missed_share": ratio_or_zero(fn, tp + fn),
        "false_positive_rate": ratio_or_zero(fp, fp + tn),
    }


def financial_impact(costs: Costs = Costs()) -> dict[str, Column]:
    """Return savings and cost metrics. ``net_benefit`` also subtracts losses from missed fraud."""
    tp, fp, fn = map(col, COUNTS[:3])
    prevented_loss = tp * costs.loss_per_fraud
    missed_loss = fn * costs.loss_per_fraud
    review_cost = (tp + fp) * costs.cost_per_review
    return {
        "fraud_prevented": prevented_loss,
        "fraud_missed": missed_loss,
        "review_cost": review_cost,
        "savings_vs_no_model": prevented_loss - review_cost,
        "net_benefit": prevented_loss - review_cost - missed_loss,
    }


def missed_targets(
    precision_target: float = PRECISION_TARGET, recall_target: float = RECALL_TARGET
) -> dict[str, Column]:
    """Return alerts for precision and recall below target. Neither fires when its denominator is zero."""
    tp, fp, fn = map(col, COUNTS[:3])
    return {
        "precision_alert": ~ratio_meets_target(tp, tp + fp, precision_target),
        "recall_alert": ~ratio_meets_target(tp, tp + fn, recall_target),
    }
