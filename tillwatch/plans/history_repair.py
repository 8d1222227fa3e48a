"""Keep stored fraud history features in sync with label corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from tillwatch.features.definition import compute_features
from tillwatch.features.history import (
    FRAUD_COUNTS,
    MERCHANT_FRAUD_COUNT,
    MERCHANT_FRAUD_RATE,
    prior_count,
    prior_fraud_counts,
    prior_fraud_rate,
)
from tillwatch.functions.times import format_month
from tillwatch.operators.payments import filter_valid_time
from tillwatch.operators.reviews import FOUND_FRAUD, get_latest_verdicts
from tillwatch.schema import ID, LABEL, MERCHANT, TIME
from tillwatch.sources.scratch import materialize
from tillwatch.sources.versioned_table import VersionedTable

_MERCHANT_PAYMENTS = "merchant_prior_txn_count"


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of history features and the labels they were built from, partitioned by month."""
    return VersionedTable(spark, path, key=[ID], part=format_month(TIME))


def write_history(payments: DataFrame, path: str) -> None:
    """Rebuild the full history table from the payments' original labels."""
    features = {**prior_fraud_counts(), _MERCHANT_PAYMENTS: prior_count(MERCHANT)}
    history_df = compute_features(payments, features, keep=[ID, TIME, LABEL])
    history_table(payments.sparkSession, path).replace(_with_merchant_rate(history_df))


def repair_history(payments: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Apply all reviews to date to the table, and return the updated rows whose counts were stale.

    A corrected label changes the counts of the entity's later payments by one. These deltas are summed
    from the earliest correction onward; older months are not windowed, and only stale rows are upserted.
    """
    table = history_table(payments.sparkSession, path)
    correction = col("correction")
    corrections_df = materialize(
        table.read()
        .join(get_latest_verdicts(reviews), ID)
        .select(ID, TIME, (col(FOUND_FRAUD) - col(LABEL)).alias("correction"))
        .filter(correction != 0)
    )
    (earliest_micros,) = corrections_df.agg(F.min(unix_micros(TIME))).first()
    is_affected = col(TIME) >= timestamp_micros(lit(earliest_micros).cast("bigint"))

    deltas = {
        f"shift_{name}": feature
        for name, feature in prior_fraud_counts(label="correction").items()
    }
    affected_df = (
        filter_valid_time(payments)
        .filter(is_affected)
        .join(corrections_df.drop(TIME), ID, "left")
    )
    updated_df = materialize(
        compute_features(affected_df, deltas, keep=[ID, "correction"])
        .withColumn(
            "changed_counts", sum((col(name) != 0).cast("int") for name in deltas)
        )
        .filter((col("changed_counts") > 0) | correction.isNotNull())
        .join(table.read().filter(is_affected), ID)
        .withColumns({name: col(name) + col(f"shift_{name}") for name in FRAUD_COUNTS})
        .withColumn(LABEL, col(LABEL) + coalesce(correction, lit(0)))
        .transform(_with_merchant_rate)
        .drop("correction", *deltas)
    )
    table.upsert(updated_df.drop("changed_counts"))
    repaired_df = updated_df.filter(col("changed_counts") > 0)
    return repaired_df.select(ID, *FRAUD_COUNTS, MERCHANT_FRAUD_RATE, "changed_counts")


def _with_merchant_rate(rows: DataFrame) -> DataFrame:
    rate = prior_fraud_rate(col(MERCHANT_FRAUD_COUNT), col(_MERCHANT_PAYMENTS))
    return rows.withColumn(MERCHANT_FRAUD_RATE, rate)
