"""Calibration of raw scores to fraud probabilities using isotonic regression."""

import math

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, when

from tillwatch.functions.metrics import class_counts
from tillwatch.schema import SCORE

CALIBRATED = "calibrated_probability"


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit a non-decreasing step function to the labels and return each step's ``from_score`` and probability.

    Uses every scored row without rounding scores. Score ranges are pooled in parallel. The result is
    small: step values are distinct fractions, so n rows yield at most about n ** (2/3) steps.
    """
    # Adding zero normalizes -0.0 to 0.0; sorting would otherwise treat them as distinct.
    counts = (
        scores.filter(isnotnull(SCORE))
        .groupBy((col(SCORE) + 0.0).alias("score"))
        .agg(*class_counts())
    )
    estimator = IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="payments"
    )
    model = estimator.fit(counts.withColumn("rate", col("frauds") / col("payments")))
    lower_bounds = {}
    for score, probability in zip(
        model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
    ):
        lower_bounds.setdefault(min(probability, 1.0), score)
    steps = {"from_score": list(lower_bounds.values()), CALIBRATED: list(lower_bounds)}
    return scores.sparkSession.createDataFrame(
        pa.table(steps, pa.schema(dict.fromkeys(steps, pa.float64())))
    )


def calibrate(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the calibrated probability, clamping low scores to the first step. Null if ``steps`` is empty."""
    lower_bounds = sorted(bound for (bound,) in steps.select("from_score").collect())
    splits = [-math.inf, *(lower_bounds or [0.0]), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_score", outputCol="_step", handleInvalid="keep"
    )
    step_lookup = bucketizer.transform(
        steps.withColumn("_score", col("from_score"))
    ).select("_step", CALIBRATED)
    bucketed = bucketizer.transform(scores.withColumn("_score", col(SCORE) + 0.0))
    bucketed = bucketed.withColumn(
        "_step", when(col("_step") == 0, 1.0).otherwise(col("_step"))
    )
    return bucketed.join(broadcast(step_lookup), "_step", "left").drop(
        "_step", "_score"
    )
