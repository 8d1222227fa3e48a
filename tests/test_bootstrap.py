"""Test confidence intervals against a row-level reference bootstrap. All scores are synthetic."""

import numpy as np
import pytest

from tests.support.compare import run_reference_query
from tests.support.rows import collect_dicts, make_df
from tillwatch.operators import bootstrap
from tillwatch.operators.bootstrap import Resampling, threshold_intervals
from tillwatch.operators.curves import curve_points
from tillwatch.queries.evaluation import threshold_uncertainty
from tillwatch.schema import DECISION, LABEL, SCORE

SCORES_SCHEMA = f"{SCORE} double, {LABEL} long, {DECISION} long"


def by_name(intervals_df):
    return {
        (row.pop("metric"), row.pop("policy")): row
        for row in collect_dicts(intervals_df)
    }


def reference_statistics(rows, weights, threshold=None):
    """Compute all statistics for each row of ``weights`` at the given threshold."""
    score, label, decision = np.array(rows, float).T
    order = np.argsort(-score)
    threshold_indices = np.flatnonzero(np.diff(score[order], append=-1))
    tp, flagged = (
        np.cumsum(counts[:, order], axis=1)[:, threshold_indices]
        for counts in (weights * label, weights)
    )
    meets_target = (10 * tp >= 7 * flagged) & (np.diff(flagged, prepend=0) > 0)
    thresholds = np.where(
        meets_target.any(axis=1),
        np.where(meets_target, score[order][threshold_indices], 2).min(axis=1),
        0.5,
    )
    stats = {("threshold", "optimized"): thresholds}
    has_decision = ~np.isnan(decision)
    policies = {
        "baseline": decision == 1,
        "optimized": has_decision & (score >= (threshold or thresholds[0])),
    }
    for policy, flags in policies.items():
        stats["precision", policy] = (
            weights @ (flags * label) / np.maximum(weights @ flags, 1)
        )
        stats["recall", policy] = (
            weights @ (flags * label) / np.maximum(weights @ (has_decision * label), 1)
        )
    for metric in ("precision", "recall"):
        stats[metric, "difference"] = (
            stats[metric, "optimized"] - stats[metric, "baseline"]
        )
    return stats


def make_scored_rows(shape):
    rng = np.random.default_rng(1)
    score = np.round(rng.random(1500), 3)
    fraud_probability = {
        "falling": score**0.7,
        "hovering": 0.68,
        "cliff": score > 0.1,
        "hopeless": score / 9,
    }[shape]
    score = np.where(score > 0.1, score, 0.01)
    decisions = [
        None if n % 9 == 0 else int(value + rng.normal(0, 0.2) > 0.6)
        for n, value in enumerate(score)
    ]
    rows = list(
        zip(
            score.tolist(),
            (rng.random(1500) < fraud_probability).astype(int).tolist(),
            decisions,
        )
    )
    return rows + [(0.01, 0, 0)] * 700


@pytest.mark.parametrize("shape", ["falling", "hovering", "cliff", "hopeless"])
def test_intervals_match_reference_bootstrap(spark, shape):
    rows = make_scored_rows(shape)
    actual = by_name(
        threshold_intervals(
            make_df(spark, SCORES_SCHEMA, [*rows, (None, 1, 1)]),
            0.7,
            Resampling(block_scores=64),
        )
    )
    estimates = reference_statistics(rows, np.ones((1, len(rows))))
    weights = np.random.default_rng(2).poisson(1, (4000, len(rows))).astype(float)
    for name, values in reference_statistics(
        rows, weights, estimates["threshold", "optimized"][0]
    ).items():
        p01, p05, p95, p99 = np.quantile(values, [0.01, 0.05, 0.95, 0.99])
        assert actual[name]["estimate"] == pytest.approx(estimates[name][0])
        assert (
            p01 <= actual[name]["low"] <= p05 and p95 <= actual[name]["high"] <= p99
        ), name


def test_intervals_depend_on_seed_but_not_row_order_or_partitioning(
    spark, eager_slicing
):
    rows = make_scored_rows("falling")
    baseline = by_name(threshold_intervals(make_df(spark, SCORES_SCHEMA, rows)))
    assert baseline == by_name(
        threshold_intervals(make_df(spark, SCORES_SCHEMA, rows[::-1]).repartition(5))
    )
    assert baseline != by_name(
        threshold_intervals(
            make_df(spark, SCORES_SCHEMA, rows), resampling=Resampling(seed=1)
        )
    )


def test_candidate_threshold_count_grows_sublinearly(spark):
    def count_candidates(num_rows):
        df = spark.range(num_rows).selectExpr(
            f"id / {num_rows} AS {SCORE}", f"int(rand(1) < id / {num_rows}) AS {LABEL}"
        )
        return bootstrap._candidate_thresholds(curve_points(df), 0.7)[1].count()

    assert count_candidates(320_000) < 5 * count_candidates(20_000)


def test_intervals_collapse_to_defaults_when_all_scores_are_null(spark):
    actual = by_name(threshold_intervals(make_df(spark, SCORES_SCHEMA, [(None, 1, 1)])))
    assert set(actual.pop(("threshold", "optimized")).values()) == {0.5}
    assert len(actual) == 6 and all(set(row.values()) == {0} for row in actual.values())


def test_threshold_uncertainty_estimates_match_compare_decisions(spark, awkward_dir):
    actual = by_name(threshold_uncertainty(spark, awkward_dir))
    expected = {
        row["metric"]: row
        for row in run_reference_query("compare_decisions", awkward_dir).to_pylist()
    }
    assert len(actual) == 7 and all(
        row["low"] <= row["estimate"] <= row["high"] for row in actual.values()
    )
    for (metric, policy), row in actual.items():
        assert metric == "threshold" or row["estimate"] == pytest.approx(
            expected[metric][policy]
        )
