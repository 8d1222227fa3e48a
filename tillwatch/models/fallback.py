"""Fallback scoring for when the live velocity features are unavailable."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillwatch.features.tables import INTERACTIONS
from tillwatch.features.velocity import velocity
from tillwatch.models.boosting import (
    BoostingSettings,
    FraudModel,
    fit_preprocessing,
    select_predictors,
    train_model,
)
from tillwatch.schema import SCORE
from tillwatch.session import run_concurrently


@dataclass(frozen=True, eq=False)
class ResilientScorer:
    """A primary model paired with a standby model trained without the live features."""

    primary: FraudModel
    standby: FraudModel

    @classmethod
    def train(
        cls, train_df: DataFrame, settings: BoostingSettings = BoostingSettings()
    ) -> "ResilientScorer":
        """Train both models concurrently on the same data."""
        live_features = set(velocity())
        live_features |= {
            name
            for name, flags in INTERACTIONS.items()
            if live_features.intersection(flags)
        }
        predictors = select_predictors(train_df)
        standby_predictors = [name for name in predictors if name not in live_features]
        preprocessing = fit_preprocessing(train_df, settings)
        primary, standby = run_concurrently(
            train_df.sparkSession,
            lambda: train_model(train_df, settings, predictors, preprocessing),
            lambda: train_model(train_df, settings, standby_predictors, preprocessing),
        )
        return cls(primary, standby)

    @property
    def live_columns(self) -> list[str]:
        """The predictors that are unavailable during an outage."""
        return [
            name
            for name in self.primary.predictors
            if name not in self.standby.predictors
        ]

    def score(self, df: DataFrame, into: str = SCORE) -> DataFrame:
        """Score every row, falling back to the standby if any live column is absent or all are null in that row."""
        if not self.live_columns or not set(self.live_columns) <= set(df.columns):
            return self.standby.score(df, into)
        scored = self.standby.score(self.primary.score(df, into), "_standby")
        is_outage = coalesce(*self.live_columns).isNull()
        final_score = when(is_outage, col("_standby")).otherwise(col(into))
        return scored.withColumn(into, final_score).drop("_standby")
