"""Data profiling for a payment table: size, class balance, column statistics and sampling."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when, xxhash64
from pyspark.sql.types import FractionalType, StringType

from tillwatch.functions.metrics import class_counts
from tillwatch.operators.measures import RunningSum
from tillwatch.operators.melting import FEATURE, PLACE, VALUE, with_all_features, melt
from tillwatch.operators.payments import columns_of_type, parse_time
from tillwatch.operators.windows import with_measures
from tillwatch.schema import ID, LABEL, TIME
from tillwatch.sources.scratch import materialize


def dataset_summary(payments: DataFrame) -> DataFrame:
    """Return one row with class counts and proportions, time range, invalid time count and column count."""
    total = count("*")
    frauds, legitimate = (count_if(col(LABEL) == label) for label in (1, 0))
    return parse_time(payments).agg(
        total.alias("payments"),
        frauds.alias("frauds"),
        legitimate.alias("legitimate"),
        try_divide(frauds, total).alias("fraud_rate"),
        try_divide(legitimate, total).alias("legitimate_share"),
        try_divide(legitimate, frauds).alias("imbalance"),
        F.min(TIME).alias("first_payment"),
        F.max(TIME).alias("last_payment"),
        (total - count(TIME)).alias("unreadable_times"),
        lit(len(payments.columns)).alias("column_count"),
    )


def class_distribution(df: DataFrame) -> DataFrame:
    """Return the row count and proportion of each class."""
    counts = df.groupBy(LABEL).agg(count("*").alias("payments"))
    return counts.withColumn(
        "share", col("payments") / F.sum("payments").over(Window.partitionBy())
    )


def level_counts(df: DataFrame) -> DataFrame:
    """Return each column's kind, null counts, exact cardinality and the count of its most frequent value."""
    # Adding zero normalizes -0.0 to 0.0, so that equal numbers stay equal after the cast to string.
    normalized_columns = {
        name: col(name) + 0 for name in columns_of_type(df, FractionalType)
    }
    melted = melt(df.withColumns(normalized_columns), df.columns, "string", LABEL)
    is_null = col(VALUE).isNull()
    summary = (
        melted.groupBy(PLACE, VALUE)
        .agg(*class_counts())
        .groupBy(PLACE)
        .agg(
            F.sum(when(is_null, col("payments"))).alias("null_rows"),
            F.sum(when(is_null, col("frauds"))).alias("null_frauds"),
            count("*").alias("unique_levels"),
            F.max("payments").alias("top_level_rows"),
        )
    )
    is_string = col(FEATURE).isin(columns_of_type(df, StringType))
    return (
        with_all_features(summary, df.columns)
        .fillna(0)
        .select(
            col(FEATURE).alias("column_name"),
            when(is_string, "categorical").otherwise("numeric").alias("column_kind"),
            *summary.columns[1:],
        )
    )


def sample_rows(
    df: DataFrame, size: int = 100_000, seed: int = 42, key: str = ID
) -> DataFrame:
    """Sample exactly ``min(size, df.count())`` rows uniformly; the result depends only on the seed and keys.

    Each key is hashed to a value between 0 and 1, and the rows with the lowest hashes are selected. Only rows
    below an overestimate of the hash cutoff are ranked; the cutoff is doubled until there are enough of them.
    """
    total = df.count()
    if total <= size:
        return df
    hashed = df.withColumn("_lot", xxhash64(lit(seed), key) / 2.0**64 + 0.5)
    hash_cutoff = (size + 6 * math.sqrt(size) + 10) / total
    while (
        candidates := materialize(hashed.filter(col("_lot") <= hash_cutoff))
    ).count() < size:
        hash_cutoff *= 2
    ranked = with_measures(
        candidates, {"_rank": RunningSum((), lit(1))}, order=("_lot", key)
    )
    return ranked.filter(col("_rank") <= size).select(*df.columns)
