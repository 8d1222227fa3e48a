"""Refit a model's leaf values on all payments before the cutoff and evaluate the improvement."""

from pyspark.sql import DataFrame

from tillwatch.functions.times import TimestampLike
from tillwatch.models.boosting import FraudModel
from tillwatch.models.refitting import RefitSettings, refit_leaves
from tillwatch.operators.curves import average_precision
from tillwatch.operators.payments import time_split
from tillwatch.schema import DEFAULT_CUTOFF, ID, LABEL, SCORE, TIME
from tillwatch.sources.files import read_parquet, write_parquet
from tillwatch.sources.filesystem import publishing
from tillwatch.sources.reports import JobResult, write_report

_SCORE_BEFORE = "probability_before"


def refit_and_score(
    features: DataFrame,
    model: FraudModel,
    output: str,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    settings: RefitSettings = RefitSettings(),
) -> JobResult:
    """Write the refitted ``model``, holdout ``scores`` before and after, and a report of loss and average precision.

    Refitting changes the scores, so retune the threshold before serving the model.
    """
    spark, (train_df, holdout_df) = features.sparkSession, time_split(features, cutoff)
    with publishing(spark, output) as staging_dir:
        refit = refit_leaves(model, train_df, settings)
        refit.model.save(f"{staging_dir}/model")
        scored_df = refit.model.score(
            model.score(holdout_df, into=_SCORE_BEFORE)
        ).select(ID, TIME, LABEL, _SCORE_BEFORE, SCORE)
        comparison_df = (
            write_parquet(scored_df, f"{staging_dir}/scores")
            .select(LABEL, _SCORE_BEFORE, SCORE)
            .toDF(LABEL, "before", "after")
        )
        metrics_df = average_precision(
            comparison_df.unpivot(LABEL, None, "stage", SCORE), by=["stage"]
        )
        avg_precision_by_stage = dict(
            metrics_df.select("stage", "average_precision").collect()
        )
        write_report(
            spark,
            staging_dir,
            report := {
                "training_losses": refit.losses,
                "average_precision": avg_precision_by_stage,
            },
        )
    return JobResult(read_parquet(spark, f"{output}/scores", scored_df.schema), report)
