"""Parse and validate delivered CSV lines, recording a rejection reason for each invalid line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    greatest,
    isnull,
    lit,
    nullif,
    size,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from tillwatch.functions.barrier import prevent_inlining
from tillwatch.functions.csv_fields import read_amount, read_integer, split_fields
from tillwatch.functions.times import parse_timestamp
from tillwatch.schema import ID, LABEL, PAYMENT_LINES, PAYMENTS, TIME

REASON = "reason"
# Rejection reasons in priority order; a line gets the first one that applies.
REASONS = ("shape", "missing", "number", "time", "label")

_NUMBER_READERS = {LongType(): read_integer, DoubleType(): read_amount}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every line into typed payment columns and add a ``reason`` column.

    The reason is ``header`` for a file's first line, one of ``REASONS`` for a rejected line, and
    null for an accepted line.
    """
    tokenized = lines.withColumn(
        "fields", prevent_inlining(split_fields(col("raw_line")))
    )
    fields, empty = col("fields"), lit("")
    raw_values = {
        name: nullif(get(fields, index), empty)
        for index, name in enumerate(PAYMENTS.names)
    }
    numeric_values = {
        field.name: _NUMBER_READERS[field.dataType](raw_values[field.name])
        for field in PAYMENTS
        if field.dataType in _NUMBER_READERS
    }
    typed_values = {**numeric_values, TIME: parse_timestamp(raw_values[TIME])}
    typed_struct = struct(*[value.alias(name) for name, value in typed_values.items()])

    reject_conditions = (
        fields.isNull() | (size(fields) != len(raw_values)),
        raw_values[ID].isNull()
        | raw_values[TIME].isNull()
        | raw_values[LABEL].isNull(),
        greatest(
            *[raw_values[name].isNotNull() & isnull(name) for name in numeric_values]
        ),
        isnull(TIME),
        ~col(LABEL).isin(0, 1),
    )
    reason = when(col("line_no") == 1, "header")
    for name, condition in zip(REASONS, reject_conditions):
        reason = reason.when(condition, name)
    parsed = tokenized.withColumn("typed", prevent_inlining(typed_struct)).select(
        "*", "typed.*"
    )
    return parsed.select(
        *PAYMENT_LINES.names,
        *[
            name if name in typed_values else raw_value.alias(name)
            for name, raw_value in raw_values.items()
        ],
        prevent_inlining(reason).alias(REASON),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid payment."""
    return parsed.filter(isnull(REASON))


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines in their raw form, with the rejection reason."""
    return parsed.filter(col(REASON).isin(*REASONS)).select(
        *PAYMENT_LINES.names, REASON
    )


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by payment, keeping the latest delivery and breaking ties by highest line ID."""
    non_key_cols = [name for name in PAYMENTS.names if name != ID]
    latest = F.max(struct("delivered_at", "line_id", *non_key_cols)).alias("winner")
    return accepted(parse_lines(lines)).groupBy(ID).agg(latest).select(ID, "winner.*")


def audit_deliveries(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Count each file's lines by validation outcome, along with its existing and new payments."""
    reason = col(REASON)
    outcomes = {
        "data_lines": col("line_no") != 1,
        "accepted": reason.isNull(),
        **{f"bad_{name}": reason == name for name in REASONS},
    }
    # Before the join, aggregate each file to one row per payment and one row for all non-accepted lines.
    per_payment = (
        parse_lines(lines)
        .groupBy("file_name", when(reason.isNull(), col(ID)).alias(ID))
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            *[count_if(condition).alias(name) for name, condition in outcomes.items()],
        )
    )
    return (
        per_payment.join(payments.select(ID, lit(True).alias("known")), ID, "left")
        .groupBy("file_name")
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            *[F.sum(name).alias(name) for name in outcomes],
            count("known").alias("known_payments"),
            (count(ID) - count("known")).alias("new_payments"),
        )
    )
