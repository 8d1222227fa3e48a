"""Base class and helpers for custom MLlib ``Pipeline`` stages: keyword Params and persistence."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession


def param(name: str, doc: str) -> Param:
    """Declare a Param in a class body. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


def require_predictors(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the missing predictor columns."""
    existing_cols = set(df.columns)
    if missing := [name for name in predictors if name not in existing_cols]:
        raise ValueError(f"the rows lack these predictors: {', '.join(missing)}")
    return df


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that takes Params as keyword arguments and saves other state, such as tables, separately."""

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._set(**kwargs)

    def save_files(self, path: str) -> None:
        """Save any state that is not stored in Params."""

    def load_files(self, spark: SparkSession, path: str) -> None:
        """Load the state written by ``save_files``."""

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_files(path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage.load_files(self.sparkSession, path)
        return stage
