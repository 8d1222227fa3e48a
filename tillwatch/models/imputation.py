"""Median imputation with missing-value indicators, fitted on training data.

Both null and NaN count as missing. A fitted imputer stores only three numbers per column, so it needs
no join and works on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, posexplode
from pyspark.sql.types import IntegralType

from tillwatch.models.stages import Stage, param, require_predictors
from tillwatch.operators.distributions import exact_medians
from tillwatch.operators.melting import FEATURE, PLACE, column_name
from tillwatch.operators.payments import columns_of_type


class ImputationStats(NamedTuple):
    """A column's fill value and its counts of ``known`` and ``missing`` training values."""

    value: float
    known: int = 0
    missing: int = 0


class MedianImputer(Stage, Estimator, HasInputCols, HasOutputCol):
    """Computes the exact median of each of the ``inputCols`` over all rows, using 0 if all values are missing."""

    def _fit(self, train_df: DataFrame) -> "ImputerModel":
        num_rows = train_df.count()
        columns = self.getInputCols()
        medians = dict.fromkeys(columns, (0.0, 0)) | (
            exact_medians(train_df, columns, num_rows) if columns else {}
        )
        stats = {
            name: ImputationStats(median, known, num_rows - known)
            for name, (median, known) in medians.items()
        }
        return self._copyValues(ImputerModel(fills=stats))


class ImputerModel(Stage, Model, HasInputCols, HasOutputCol):
    """Imputes missing values using stored fill values.

    As a pipeline stage it adds one array, ``outputCol``: the imputed ``inputCols``, then a 0/1 indicator for each
    column that had missing values in training. Other indicators are omitted because they were constant in training.
    """

    fills = param(
        "fills",
        "for each column: its fill, and its numbers of known and of missing training values",
    )

    def fill_of(self, column: str) -> ImputationStats:
        """Return the imputation statistics for a column."""
        return ImputationStats(*self.getOrDefault(self.fills)[column])

    def sources(self) -> list[str]:
        """Return the source column for each element of the output array."""
        return [*self.getInputCols(), *self._marked()]

    def fill_columns(self, df: DataFrame) -> DataFrame:
        """Impute each column in place and add its indicator. Types are kept unless the fill value is fractional."""
        dtypes = dict(require_predictors(df, self.getInputCols()).dtypes)
        exprs = {}
        for name in self.getInputCols():
            if missing_indicator_name(name) in dtypes:
                raise ValueError(
                    f"the rows already have a column {missing_indicator_name(name)}"
                )
            dtype = dtypes[name] if self.fill_of(name).value.is_integer() else "double"
            exprs[name], exprs[missing_indicator_name(name)] = (
                self._filled(name, dtype),
                f"tinyint({_is_missing(name)})",
            )
        return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})

    def filled_cells(self, imputed_df: DataFrame, *id_cols: str) -> DataFrame:
        """Unpivot ``fill_columns`` output to ``feature``, ``filled_value`` and ``train_values`` per imputed cell."""
        columns = self.getInputCols()
        cell_exprs = (
            f"if(`{missing_indicator_name(name)}` = 1, double(`{name}`), NULL)"
            for name in columns
        )
        melted = imputed_df.select(
            *id_cols,
            posexplode(_double_array(list(cell_exprs))).alias(PLACE, "filled_value"),
        )
        known_count = lit([self.fill_of(name).known for name in columns]).cast(
            "array<bigint>"
        )[col(PLACE)]
        imputed_cells = melted.filter(isnotnull("filled_value")).withColumn(
            FEATURE, column_name(columns)
        )
        return imputed_cells.select(
            *id_cols, FEATURE, "filled_value", known_count.alias("train_values")
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        integral_cols = columns_of_type(df, IntegralType)
        values = [
            self._filled(name, "double", name in integral_cols)
            for name in self.getInputCols()
        ]
        indicators = [
            f"double({_is_missing(name, name in integral_cols)})"
            for name in self._marked()
        ]
        require_predictors(df, self.getInputCols())
        return df.withColumn(self.getOutputCol(), _double_array(values + indicators))

    def _marked(self) -> list[str]:
        return [name for name in self.getInputCols() if self.fill_of(name).missing]

    def _filled(self, name: str, dtype: str, is_integral: bool = False) -> str:
        fill_expr = f"cast(double('{self.fill_of(name).value!r}') AS {dtype})"
        return f"if({_is_missing(name, is_integral)}, {fill_expr}, cast(`{name}` AS {dtype}))"


def missing_indicator_name(column: str) -> str:
    """Return the name of the indicator column that is 1 where ``column`` was imputed."""
    return f"{column}_missing"


def _is_missing(name: str, is_integral: bool = False) -> str:
    """Build a null-or-NaN SQL predicate. Integers skip the NaN check to keep generated code small enough to compile."""
    return (
        f"(`{name}` IS NULL)"
        if is_integral
        else f"(`{name}` IS NULL OR isnan(double(`{name}`)))"
    )


def _double_array(expressions: Sequence[str]) -> Column:
    """Build an ``array<double>`` from a single SQL string, which is much faster than one JVM call per expression."""
    return F.expr(f"cast(array({', '.join(expressions)}) AS array<double>)")
