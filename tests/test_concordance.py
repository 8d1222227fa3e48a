"""Test ROC AUC and standard errors against a pairwise comparison of all fraudulent and legitimate payments."""

import numpy as np
import pytest

from tests.support.rows import make_df, collect_by_key
from tillwatch.operators.concordance import compare_rankings

SCHEMA = "payment_id long, is_fraud_transaction long, old double, new double"


def test_auc_comparison_with_tied_scores_matches_pairwise_reference(
    spark, eager_slicing
):
    rng = np.random.default_rng(0)
    is_fraud = rng.random(900) < 0.2
    old_scores = np.round(rng.normal(is_fraud * 0.3, 0.4))
    new_scores = rng.normal(is_fraud * 2.0)
    rows = [
        *zip(range(900), map(int, is_fraud), old_scores, new_scores),
        (900, 1, None, 0.0),
        (901, 0, 5.0, None),
    ]
    results = collect_by_key(
        compare_rankings(make_df(spark, SCHEMA, rows), "old", "new"), "scorer"
    )

    old_concordance, new_concordance = (
        (np.sign(score[is_fraud, None] - score[~is_fraud]) + 1) / 2
        for score in (old_scores, new_scores)
    )
    for scorer, concordance in {
        "old": old_concordance,
        "new": new_concordance,
        "difference": new_concordance - old_concordance,
    }.items():
        variance = sum(
            means.var(ddof=1) / len(means)
            for means in (concordance.mean(axis=0), concordance.mean(axis=1))
        )
        actual = [
            results[scorer][name] for name in ("payments", "roc_area", "standard_error")
        ]
        assert actual == pytest.approx([900, concordance.mean(), variance**0.5])
    assert results["difference"]["low"] > 0


def test_auc_is_null_for_single_class(spark):
    result_df = compare_rankings(
        make_df(spark, SCHEMA, [(1, 1, 0.1, 0.2), (2, 1, 0.3, 0.1)]), "old", "new"
    )
    assert result_df.drop("scorer").collect() == [(2, 2, None, None, None, None)] * 3
