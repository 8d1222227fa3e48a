"""Feature importances and learning curves for fitted models."""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.features.definition import Features
from tillwatch.models.boosting import FraudModel
from tillwatch.operators.curves import average_precision
from tillwatch.operators.melting import FEATURE
from tillwatch.operators.separation import rank_features
from tillwatch.schema import LABEL, SCORE
from tillwatch.sources.scratch import materialize

STAGES = 5


def stage_rounds(model: FraudModel, num_stages: int = STAGES) -> list[int]:
    """Return ``num_stages`` roughly evenly spaced boosting rounds, or fewer if the model has fewer trees."""
    return sorted(
        {
            math.ceil(model.trees.getNumTrees * stage / num_stages)
            for stage in range(1, num_stages + 1)
        }
    )


def learning_curve(
    model: FraudModel, holdout_df: DataFrame, num_stages: int = STAGES
) -> DataFrame:
    """Compute holdout average precision at ``num_stages`` evenly spaced boosting rounds."""
    rounds_per_stage, remainder = divmod(model.trees.getNumTrees, num_stages)
    if remainder:
        raise ValueError(
            f"{model.trees.getNumTrees} trees do not divide into {num_stages} stages"
        )
    scores = model.score_in_stages(holdout_df, stage_rounds(model, num_stages))
    scores = materialize(scores.select("rounds", LABEL, SCORE))
    stage = col("id").cast("int")
    return (
        holdout_df.sparkSession.range(1, num_stages + 1, numPartitions=1)
        .select(stage.alias("stage"), (stage * rounds_per_stage).alias("rounds"))
        .join(average_precision(scores, by=["rounds"]), "rounds", "left")
        .fillna(0)
        .withColumnsRenamed({"payments": "holdout_rows", "frauds": "holdout_frauds"})
        .select(
            "stage", "rounds", "holdout_rows", "holdout_frauds", "average_precision"
        )
    )


def importance_table(
    spark: SparkSession, model: FraudModel, families: Mapping[str, Features]
) -> DataFrame:
    """Rank predictors by importance, with totals per family. Predictors without a family are grouped as ``raw``."""
    family_by_feature = {
        name: family for family, features in families.items() for name in features
    }
    records = [
        {
            FEATURE: name,
            "family": family_by_feature.get(name, "raw"),
            "importance": importance,
        }
        for name, importance in model.importances().items()
    ]
    importance_df = spark.createDataFrame(pa.Table.from_pylist(records))
    family_importance = F.sum("importance").over(Window.partitionBy("family"))
    return rank_features(
        importance_df.withColumn("family_importance", family_importance),
        by="importance",
    )
