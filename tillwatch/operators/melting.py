"""Unpivot columns into rows, so that many columns can be processed in one scan.

Columns are identified by index, which is cheaper to hash and shuffle than a name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

PLACE = "place"
VALUE = "value"
FEATURE = "feature"


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, *id_columns: Column | str
) -> DataFrame:
    """Unpivot ``columns`` into rows with the ``id_columns``, the column index ``place`` and its ``value``."""
    values = array(*[col(name).cast(value_type) for name in columns]).cast(
        f"array<{value_type}>"
    )
    return df.select(*id_columns, posexplode(values).alias(PLACE, VALUE))


def column_name(columns: Sequence[str]) -> Column:
    """Return the source column name of a melted row, aliased as ``feature``."""
    return string_array_literal(columns)[col(PLACE)].alias(FEATURE)


def with_all_features(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace a summary's ``place`` index with the feature name, adding a null row for each missing column."""
    features = summary.sparkSession.range(1, numPartitions=1)
    features = features.select(
        posexplode(string_array_literal(columns)).alias(PLACE, FEATURE)
    )
    return features.join(summary, PLACE, "left").drop(PLACE)


def string_array_literal(values: Sequence[str | None]) -> Column:
    """Build a literal typed as ``array<string>``, even if it is empty or contains only nulls."""
    return lit(list(values)).cast("array<string>")
