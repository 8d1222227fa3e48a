"""Payment preprocessing: event time, entity keys, column roles and splits."""

from collections.abc import Collection
from datetime import UTC, date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType, StringType, TimestampType

from tillwatch.functions.barrier import prevent_inlining
from tillwatch.functions.cards import bin_prefix, card_key
from tillwatch.functions.times import (
    TimestampLike,
    end_of_month,
    timestamp_literal,
    parse_timestamp,
    utc_datetime,
    utc_month,
)
from tillwatch.schema import (
    BIN_PREFIX,
    CARD,
    DEFAULT_CUTOFF,
    ID,
    LABEL,
    PERSONAL_COLUMNS,
    TIME,
)

TRAIN, TEST = "train", "test"

_STRUCT_PREFIXES = {
    "_merchant_texts": ("merchant_",),
    "_means_texts": ("payment_", "card_"),
}


def parse_time(
    df: DataFrame, column: str = TIME, pattern: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse a time column as a UTC timestamp. Unparseable values become null, or raise an error if ``strict``."""
    time = event_time(df, column, pattern)
    if strict:
        error_message = concat(
            lit(f"unreadable {column}: "), col(column).cast("string")
        )
        time = coalesce(time, when(col(column).isNotNull(), raise_error(error_message)))
    return df.withColumn(column, time)


def event_time(df: DataFrame, column: str = TIME, pattern: str | None = None) -> Column:
    """Convert a string, date or timestamp column to UTC timestamps; unparseable values become null."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return col(column)
    if isinstance(data_type, StringType):
        return parse_timestamp(col(column), pattern)
    return parse_timestamp(col(column).cast("timestamp_ntz").cast("string"))


def with_parsed_time(payments: DataFrame) -> DataFrame:
    """Parse the time column once, keeping all payments; unparseable values become null."""
    is_parsed = isinstance(payments.schema[TIME].dataType, TimestampType)
    return (
        payments
        if is_parsed
        else payments.withColumn(TIME, prevent_inlining(event_time(payments)))
    )


def filter_valid_time(payments: DataFrame) -> DataFrame:
    """Parse the time column and keep only the payments with a valid timestamp."""
    return with_parsed_time(payments).filter(col(TIME).isNotNull())


def with_card_keys(payments: DataFrame) -> DataFrame:
    """Add the card key and the two BIN prefixes."""
    keys = {CARD: card_key(), "bin_first_2": bin_prefix(2), BIN_PREFIX: bin_prefix(4)}
    return payments.withColumns(keys)


def drop_identifiers(df: DataFrame, keep_row_key: bool = False) -> DataFrame:
    """Drop, where present, the columns that identify a buyer, a card or a payment."""
    return df.drop(*PERSONAL_COLUMNS, *(() if keep_row_key else (ID,)))


def columns_of_type(
    df: DataFrame, data_type: type[DataType], ignore: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns of a given type, such as ``StringType`` or ``NumericType``."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in ignore
    ]


def join_to_payments(
    payments: DataFrame, other: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add another table's columns to wide payment rows, by the id.

    The texts on the merchant, and those on the means of payment, are shuffled as one struct each. Unlike
    loose columns, equal structs are equal byte for byte, so the shuffle compresses them much better.
    """
    string_columns = columns_of_type(payments, StringType, ignore=(ID, TIME, CARD))
    struct_fields = {
        struct: [name for name in string_columns if name.startswith(prefixes)]
        for struct, prefixes in _STRUCT_PREFIXES.items()
    }
    unpacked = {
        name: col(struct)[name].alias(name)
        for struct, names in struct_fields.items()
        for name in names
    }
    packed = payments.withColumns(
        {struct: F.struct(*names) for struct, names in struct_fields.items() if names}
    )
    joined = packed.drop(*unpacked).join(other, ID, how)
    return joined.select(
        *(unpacked.get(name, name) for name in payments.columns),
        *other.drop(ID).columns,
    )


def train_test_label(cutoff: TimestampLike = DEFAULT_CUTOFF) -> Column:
    """Return ``train`` before the cutoff, ``test`` at or after it, and null if the time is null."""
    time = col(TIME)
    boundary = timestamp_literal(cutoff)
    return when(time < boundary, TRAIN).when(time >= boundary, TEST)


def time_split(
    df: DataFrame, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split rows with a valid time into those before the cutoff and those at or after it."""
    train_df = test_df = df
    if isinstance(df.schema[TIME].dataType, StringType):
        # Valid time strings sort chronologically, so predicate pushdown can skip most of the other split before parsing.
        cutoff_str = utc_datetime(cutoff).astimezone(UTC).isoformat(" ")[:19]
        train_df = df.filter(col(TIME) <= f"{cutoff_str}.999999")
        test_df = df.filter(col(TIME) >= cutoff_str)
    before_cutoff = col(TIME) < timestamp_literal(cutoff)
    return filter_valid_time(train_df).filter(before_cutoff), filter_valid_time(
        test_df
    ).filter(~before_cutoff)


def split_by_label(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fraudulent rows and the legitimate rows."""
    return df.filter(col(LABEL) == 1), df.filter(col(LABEL) == 0)


def sort_by_time(payments: DataFrame) -> DataFrame:
    """Sort payments with a valid time by time, then id. The id also spreads tied timestamps across partitions."""
    return filter_valid_time(payments).orderBy(TIME, ID)


def list_months(payments: DataFrame) -> list[date]:
    """Return the first day of each month that has payments, oldest first."""
    return sorted(
        row[0]
        for row in filter_valid_time(payments)
        .select(utc_month(TIME))
        .distinct()
        .collect()
    )


def filter_by_month(payments: DataFrame, month: date) -> DataFrame:
    """Return the payments with a valid time in ``month``, using a filter that can be pushed down to the scan."""
    month_start = month.replace(day=1)
    if isinstance(payments.schema[TIME].dataType, StringType):
        return filter_valid_time(
            payments.filter(col(TIME).startswith(month_start.isoformat()[:8]))
        )
    return filter_valid_time(payments).filter(
        col(TIME).between(
            timestamp_literal(month_start), timestamp_literal(end_of_month(month_start))
        )
    )
