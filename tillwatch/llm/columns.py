"""Helpers for joining results back to DataFrames with arbitrary schemas and possibly null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, xxhash64


def document_key() -> Column:
    """Build a non-null ``doc_key`` join key from ``doc_id`` and a hash of ``text``."""
    return concat_ws(":", F.hex(xxhash64("text")), col("doc_id").cast("string")).alias(
        "doc_key"
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def pack_other_columns(df: DataFrame, *excluded_columns: str) -> Column:
    """Pack all but the excluded columns into an ``others`` struct to avoid name collisions."""
    quoted_names = (
        f"`{name.replace('`', '``')}`" for name in df.drop(*excluded_columns).columns
    )
    return F.struct(*quoted_names).alias("others")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame with no key skew as the build side of a shuffle hash join.

    It grows with the corpus, so it is never broadcast at any size. The hint also avoids sorting the wide side.
    """
    return df.hint("shuffle_hash")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def attach(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a materialized (key, value) lookup table to add ``output_col``; null for unmatched keys.

    This is a plain join of two scans, so adaptive query execution can split skewed partitions.
    """
    lookup_key_col = unique_column_name(df, f"{output_col}_key")
    return df.join(
        lookup_df.toDF(lookup_key_col, output_col),
        join_key == col(lookup_key_col),
        "left",
    ).drop(lookup_key_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
