"""Leaf refitting converges to the optimum over the full dataset and returns a standard model."""

import math

import pytest
from pyspark.sql.functions import col, floor, lit
from tests.support.quality import average_precision
from tillwatch.functions.times import timestamp_literal
from tillwatch.models.boosting import BoostingSettings, train_model
from tillwatch.models.refitting import RefitSettings, refit_leaves
from tillwatch.plans.refitting import refit_and_score
from tillwatch.schema import ID, LABEL, SCORE, TIME


def make_payments(spark, fraud_percentages, day="2024-08-01"):
    """Generate 1,000 payments at each of the prices 0, 1 and 2, with the given fraud percentage per price."""
    price = (col("id") % 3).cast("int")
    label = (floor(col("id") / 3) % 100 < lit(fraud_percentages)[price]).cast("long")
    return (
        spark.range(3000)
        .select("id", timestamp_literal(day), label, price.cast("double"))
        .toDF(ID, TIME, LABEL, "price")
    )


def predict_scores_by_price(model, df):
    return [
        row[SCORE]
        for row in model.score(df)
        .select("price", SCORE)
        .distinct()
        .orderBy("price")
        .collect()
    ]


@pytest.fixture(scope="module")
def misled(spark):
    """Train a model on biased data where price 1 has a higher fraud rate than price 2."""
    return train_model(
        make_payments(spark, [2, 30, 10]),
        BoostingSettings(rounds=3, depth=2, missing="lowest"),
    )


def test_refitted_leaves_converge_to_weighted_fraud_rates_of_full_dataset(
    spark, misled
):
    fraud_percentages = [2, 10, 30]
    df = make_payments(spark, fraud_percentages)
    fraud_weight = 258 / 42
    original_scores = predict_scores_by_price(misled, df)
    refit = refit_leaves(misled, df, RefitSettings(steps=7, caution=1e-6))
    optimal_scores = [
        fraud_weight * pct / (fraud_weight * pct + 100 - pct)
        for pct in fraud_percentages
    ]
    assert predict_scores_by_price(refit.model, df) == pytest.approx(
        optimal_scores, abs=1e-3
    )
    assert refit.losses == sorted(refit.losses, reverse=True) and len(refit.losses) == 8
    assert (
        predict_scores_by_price(misled, df) == original_scores
        and original_scores[1] > original_scores[2]
    )
    with pytest.raises(ValueError, match="positive"):
        RefitSettings(caution=0)
