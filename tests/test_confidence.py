"""Test coverage of confidence bounds and confidence-adjusted thresholds on simulated payments with known ground truth."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, rand

from tests.support.rows import collect_dicts, make_df
from tillwatch.operators.confidence import (
    clustered_intervals,
    lowest_confident_threshold,
    wilson_bound,
)
from tillwatch.operators.curves import curve_points
from tillwatch.schema import DECISION, ID, LABEL, SCORE

DECISIONS_SCHEMA = f"{ID} long, {LABEL} long, {DECISION} long, card long"


def collect_by_unit_and_metric(intervals_df):
    return {(row["unit"], row["metric"]): row for row in collect_dicts(intervals_df)}


def test_wilson_bounds_match_published_values(spark):
    # Examples from Newcombe (1998): successes, trials, and the bounds of the 95% Wilson score interval.
    examples = [
        (81, 263, 0.2553, 0.3662),
        (15, 148, 0.0624, 0.1605),
        (0, 20, 0.0, 0.1611),
        (1, 29, 0.0061, 0.1718),
    ]
    df = make_df(spark, "hits long, trials long, low double, high double", examples)
    bounds = (
        wilson_bound(col("hits") / col("trials"), col("trials"), quantile)
        for quantile in (0.025, 0.975)
    )
    for low, high, *actual in df.select("low", "high", *bounds).collect():
        assert actual == pytest.approx([low, high], abs=5e-5)


def test_thresholds_meet_target_precision_at_about_their_confidence_level(spark):
    # Scores are uniform and equal the fraud probability, so true precision is at least 0.7 for thresholds >= 0.4.
    scores_df = spark.range(0, 200_000, numPartitions=4).select(
        (col("id") % 400).alias("trial"), rand(1).alias(SCORE)
    )
    scores_df = scores_df.withColumn(LABEL, (rand(99) < col(SCORE)).cast("long"))
    threshold_exprs = (
        lowest_confident_threshold(0.7, confidence)["threshold"]
        for confidence in (0.5, 0.95)
    )
    _, unadjusted_thresholds, adjusted_thresholds = zip(
        *curve_points(scores_df, ["trial"])
        .groupBy("trial")
        .agg(*threshold_exprs)
        .collect()
    )
    assert 0.35 < fmean(threshold >= 0.4 for threshold in unadjusted_thresholds) < 0.6
    assert fmean(threshold >= 0.4 for threshold in adjusted_thresholds) > 0.9
    assert fmean(adjusted_thresholds) < 0.52


def test_duplicate_payments_per_card_do_not_narrow_clustered_intervals(spark):
    rng = random.Random(1)
    card_rows = [
        (int(rng.random() < 0.6), int(rng.random() < 0.5), card) for card in range(400)
    ]
    decisions_df = make_df(
        spark,
        DECISIONS_SCHEMA,
        [(payment_id, *row) for payment_id, row in enumerate(card_rows * 9)],
    )
    cluster_keys = {"payment": lit(None).cast("long"), "card": col("card")}
    duplicated, deduplicated = (
        collect_by_unit_and_metric(clustered_intervals(df, cluster_keys))
        for df in (decisions_df, decisions_df.filter(f"{ID} < 400"))
    )
    for metric in ("precision", "recall"):
        assert duplicated["card", metric]["design_effect"] == pytest.approx(9, rel=0.01)
        assert duplicated["payment", metric]["design_effect"] == pytest.approx(
            1, rel=0.01
        )
        for statistic in ("clusters", "estimate", "standard_error", "low", "high"):
            assert duplicated["card", metric][statistic] == pytest.approx(
                deduplicated["payment", metric][statistic]
            )


def test_intervals_match_card_level_cluster_bootstrap(spark):
    rng, card_labels = random.Random(2), []
    for _ in range(600):
        fraud_probability = rng.choice([0.1, 0.95, 0.95])
        card_labels.append(
            [
                int(rng.random() < fraud_probability)
                for _ in range(rng.choice([1, 1, 2, 12]))
            ]
        )
    rows = [
        (label, 1, card) for card, labels in enumerate(card_labels) for label in labels
    ]
    decisions_df = make_df(
        spark,
        DECISIONS_SCHEMA,
        [(payment_id, *row) for payment_id, row in enumerate(rows)],
    )
    actual = collect_by_unit_and_metric(
        clustered_intervals(decisions_df, {"card": col("card")})
    )["card", "precision"]
    resamples = (rng.choices(card_labels, k=len(card_labels)) for _ in range(2000))
    precisions = sorted(
        sum(map(sum, sample)) / sum(map(len, sample)) for sample in resamples
    )
    assert (actual["low"], actual["high"]) == pytest.approx(
        (precisions[50], precisions[-50]), abs=0.008
    )


def test_single_cluster_has_null_interval_and_zero_trial_metrics_are_omitted(spark):
    decisions_df = make_df(
        spark,
        DECISIONS_SCHEMA,
        [(1, 1, 0, 5), (2, 1, 0, 5), (3, 1, None, 6), (4, 0, 0, 7)],
    )
    actual = collect_by_unit_and_metric(
        clustered_intervals(decisions_df, {"card": col("card"), "payment": col(ID)})
    )
    assert set(actual) == {("card", "recall"), ("payment", "recall")}
    assert [
        actual["card", "recall"][name] for name in ("trials", "standard_error", "low")
    ] == [2, None, None]
    assert actual["payment", "recall"]["high"] > 0.5
