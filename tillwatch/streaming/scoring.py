"""Shadow mode: score streaming feature rows and log the decisions without acting on them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.functions.metrics import Routing
from tillwatch.models.boosting import FraudModel
from tillwatch.schema import ID, SCORE, SCORE_LOG, TIME
from tillwatch.sources.append_table import AppendTable
from tillwatch.streaming.feeds import start


def feature_schema(model: FraudModel) -> StructType:
    """Return the schema of a model's input stream: id, event time and features, without the label."""
    return StructType([SCORE_LOG[ID], SCORE_LOG[TIME], *model.schema])


def shadow_score(
    features: DataFrame,
    model: FraudModel,
    output: str,
    routing: Routing = Routing(),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Score a stream with a fitted model, and log each row exactly once.

    Each micro-batch is scored as a static DataFrame, so skewed category levels are salted as in any other job.
    """

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        decisions = model.score(batch).select(
            ID, TIME, SCORE, routing.decide().alias("decision")
        )
        AppendTable(batch.sparkSession, f"{output}/log").append_batch(
            decisions, batch_id
        )

    return start(
        features.writeStream.foreachBatch(score_batch), f"{output}/checkpoint", every
    )


def read_shadow_decisions(spark: SparkSession, output: str) -> DataFrame:
    """Read the logged scores and decisions."""
    return AppendTable(spark, f"{output}/log").read()
