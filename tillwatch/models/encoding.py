"""Ordinal encoding of categorical predictors, fitted on training data."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from tillwatch.functions.barrier import with_codegen_barrier
from tillwatch.models.stages import Stage, require_predictors
from tillwatch.operators.joins import (
    SALTS,
    join_null_safe,
    lookup_join,
    salted_lookup_join,
)
from tillwatch.operators.measures import RunningSum
from tillwatch.operators.melting import (
    FEATURE,
    PLACE,
    VALUE,
    column_name,
    melt,
    string_array_literal,
)
from tillwatch.operators.windows import with_measures
from tillwatch.schema import ID
from tillwatch.sources.files import read_parquet, write_parquet
from tillwatch.sources.scratch import materialize

UNSEEN_CODE = -1

# Session config key: the maximum size in bytes at which a column's lookup table is broadcast.
MAX_BROADCAST_BYTES_CONF = "spark.tillwatch.maxBroadcastCodeBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 16 * 1024 * 1024
_BYTES_PER_ROW = 32
# Columns with at most this many levels are encoded with an array literal instead of a join.
_MAX_INLINE_LEVELS = 32
# Salt buckets per shuffle task. Fewer levels than the total number of buckets can get more than one salt.
_SALTS_PER_TASK = 4


def fit_codes(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature``, ``level``, ``code`` and ``count``. Codes run from 0 per column, by code point, null last."""
    return _assign_codes(count_levels(train_df, columns), columns)


def count_levels(df: DataFrame, columns: Sequence[str], *group_cols: str) -> DataFrame:
    """Count occurrences of each ``value`` per column index (``place``), grouped by ``group_cols``."""
    return (
        melt(df, columns, "string", *group_cols)
        .groupBy(*group_cols, PLACE, VALUE)
        .count()
    )


def _assign_codes(level_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    indexed = with_measures(
        materialize(level_counts).withColumn("is_null", isnull(VALUE)),
        {"code": RunningSum((PLACE,), lit(1), inclusive=False)},
        order=("is_null", VALUE),
    )
    return indexed.select(
        column_name(columns),
        col(VALUE).alias("level"),
        col("code").cast("int"),
        "count",
    )


class Encoding:
    """Applies a stored code table, choosing the cheapest lookup strategy for each column based on its size."""

    def __init__(self, codes: DataFrame, columns: Sequence[str]):
        self.codes = codes
        self.columns = list(columns)
        size_bytes = F.sum(coalesce(octet_length("level"), lit(0)) + _BYTES_PER_ROW)
        inline_entry = when(col("code") < _MAX_INLINE_LEVELS, struct("code", "level"))
        inline_entries = when(
            count("*") <= _MAX_INLINE_LEVELS, sort_array(collect_list(inline_entry))
        )
        summary = (
            codes.groupBy(FEATURE)
            .agg(size_bytes, F.sum("count"), inline_entries["level"])
            .collect()
        )
        self._bytes = {name: num_bytes for name, num_bytes, _, _ in summary}
        self._training_rows = max(
            (num_rows for _, _, num_rows, _ in summary), default=0
        )
        self._levels = {name: levels for name, _, _, levels in summary}

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Encoding":
        """Fit an encoding for the given columns on the training data."""
        return cls(materialize(fit_codes(train_df, columns)), columns)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with its code, using ``UNSEEN_CODE`` for values not seen in training."""
        source_cols = [
            code_of(name) if name in self.columns else name for name in df.columns
        ]
        return self.attach(df).select(*source_cols).toDF(*df.columns)

    def attach(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Add a code column, named by ``code_of``, for each of ``columns`` (default: all fitted columns)."""
        columns = self.columns if columns is None else columns
        inline_levels = {
            name: levels
            for name in columns
            if (levels := self._levels.get(name, [])) is not None
        }
        df = df.withColumns(
            {
                code_of(name): _encode_inline(levels, name)
                for name, levels in inline_levels.items()
            }
        )

        broadcast_limit = int(
            df.sparkSession.conf.get(
                MAX_BROADCAST_BYTES_CONF, str(_DEFAULT_MAX_BROADCAST_BYTES)
            )
        )
        lookups = {
            name: self._table(name) for name in columns if name not in inline_levels
        }
        large_lookups = {
            name: lookup
            for name, lookup in lookups.items()
            if self._bytes[name] > broadcast_limit
        }
        if large_lookups and not df.isStreaming:
            df = lookup_join(df, large_lookups, row_key=[ID])
        for name, lookup in lookups.items():
            if name not in large_lookups:
                df = join_null_safe(df, broadcast(lookup), [name], "left")
            elif df.isStreaming:
                df = salted_lookup_join(
                    df, name, self._salted_table(name), row_key=[ID]
                )
        return df.fillna(UNSEEN_CODE, [code_of(name) for name in lookups])

    def _table(self, name: str, *extra_cols: Column) -> DataFrame:
        lookup_cols = col("level").alias(name), col("code").alias(code_of(name))
        return self.codes.filter(col(FEATURE) == name).select(*lookup_cols, *extra_cols)

    def _salted_table(self, name: str) -> DataFrame:
        """Return the lookup table with salt counts based on training frequency, since streams cannot be sampled."""
        total_salts = _SALTS_PER_TASK * int(
            self.codes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self._table(
            name, ceil(total_salts * col("count") / self._training_rows).alias(SALTS)
        )


class CategoryEncoder(Stage, Estimator, HasInputCols, HasOutputCol):
    """Fits codes for the ``inputCols``. Unlike MLlib's ``StringIndexer``, it stores them in a table of any size."""

    def _fit(self, train_df: DataFrame) -> "CategoryEncoderModel":
        return self._copyValues(
            CategoryEncoderModel(Encoding.fit(train_df, self.getInputCols()))
        )

    def fit_counted(self, level_counts: DataFrame) -> "CategoryEncoderModel":
        """Fit from the ``count_levels`` output for the ``inputCols``, summing over any grouping columns."""
        columns = self.getInputCols()
        totals = level_counts.groupBy(PLACE, VALUE).agg(F.sum("count").alias("count"))
        return self._copyValues(
            CategoryEncoderModel(
                Encoding(materialize(_assign_codes(totals, columns)), columns)
            )
        )


class CategoryEncoderModel(Stage, Model, HasInputCols, HasOutputCol):
    """Encodes the ``inputCols`` into a single array column, ``outputCol``."""

    def __init__(self, encoding: Encoding | None = None, **kwargs):
        super().__init__(**kwargs)
        self.encoding = encoding

    def save_files(self, path: str) -> None:
        write_parquet(self.encoding.codes, f"{path}/codes")

    def load_files(self, spark: SparkSession, path: str) -> None:
        self.encoding = Encoding(
            read_parquet(spark, f"{path}/codes"), self.getInputCols()
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        df = with_codegen_barrier(df)
        columns = self.getInputCols()
        encoded = self.encoding.attach(require_predictors(df, columns), columns)
        code_cols = list(map(code_of, columns))
        # Cast each element individually; casting only the whole array would box every code.
        code_array = array(*(col(name).cast("double") for name in code_cols))
        return encoded.withColumn(
            self.getOutputCol(), code_array.cast("array<double>")
        ).drop(*code_cols)


def code_of(column: str) -> str:
    """Return the name of the code column for a categorical column."""
    return f"_code_of_{column}"


def _encode_inline(levels: list[str | None], column: str) -> Column:
    position = array_position(string_array_literal(levels), col(column))
    return coalesce(
        position - 1, lit(levels.index(None) if None in levels else UNSEEN_CODE)
    ).cast("int")
