"""Optimizer barriers that prevent expression inlining and split whole-stage codegen."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

# Far above any realistic partition count, so coalescing to this number merges no partitions.
_MAX_PARTITIONS = 1 << 20


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression as a top-level column that is evaluated once per row and never inlined.

    Spark inlines a column's expression into every filter on it, which would repeat any string parsing,
    and constant-folds join keys. Neither optimization crosses a generator.
    """
    return explode(array(value))


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or the partition count.

    Spark fuses adjacent operators into one method. If that method is too large for the JVM to compile, the
    whole stage runs unfused and every join and projection copies every row. Fusion stops at a ``coalesce``.
    """
    return df.coalesce(_MAX_PARTITIONS)
