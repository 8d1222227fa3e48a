"""Lag features that compare each payment with the previous payments of its card and email."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, struct, when

from tillwatch.features.definition import compute_features
from tillwatch.features.profiles import entity_count
from tillwatch.functions.numbers import flag, nudged_ratio
from tillwatch.functions.times import hours_between, utc_hour
from tillwatch.schema import CARD, EMAIL, ID, LABEL, MERCHANT, PRICE, TIME

# Maps each sequence name to its entity key and the linked key that is checked for changes.
_SEQUENCES = {"card": (CARD, EMAIL), "email": (EMAIL, CARD)}


def sequence_features(
    payments: DataFrame, steps: int = 3, block_rows: int = 5_000
) -> DataFrame:
    """Compute the time gap, price ratio and change flags at each lag for payments with a valid timestamp.

    No feature uses the label. Payments first get a row number within their entity, so that a long
    sequence can be partitioned into blocks that overlap by ``steps`` rows.
    """
    if not 0 < steps <= block_rows:
        raise ValueError("steps must be between 1 and block_rows")
    row_number_features = {
        f"{name}_place": entity_count(key, as_of=True)
        for name, (key, _) in _SEQUENCES.items()
    }
    passthrough_cols = [ID, TIME, LABEL, PRICE, "is_threeds", CARD, EMAIL, MERCHANT]
    df = compute_features(payments, row_number_features, passthrough_cols)
    for name in _SEQUENCES:
        df = _with_lagged_payments(df, name, steps, block_rows)
    return df.withColumn("hour", utc_hour(TIME)).drop(CARD, EMAIL, MERCHANT)


def _with_lagged_payments(
    df: DataFrame, name: str, steps: int, block_rows: int
) -> DataFrame:
    key, linked_key = _SEQUENCES[name]
    row_number = col(f"{name}_place")
    primary_block, last_block = (
        floor((row_number + offset) / block_rows) for offset in (0, steps)
    )
    block_window = Window.partitionBy(key, "_block").orderBy(row_number)
    payment = struct(TIME, PRICE, "is_threeds", MERCHANT, linked_key)

    features = {}
    for lag in range(1, steps + 1):
        lagged_payment = col(f"_back_{lag}")
        prefix = f"{name}_back_{lag}"
        features[f"{prefix}_hours"] = hours_between(lagged_payment[TIME], TIME)
        features[f"{prefix}_price_ratio"] = nudged_ratio(
            col(PRICE), lagged_payment[PRICE]
        )
        features[f"{prefix}_threeds"] = lagged_payment["is_threeds"]
        for column in (MERCHANT, linked_key):
            changed = when(
                lagged_payment.isNotNull(),
                ~lagged_payment[column].eqNullSafe(col(column)),
            )
            features[f"{prefix}_other_{column}"] = flag(changed)
    return (
        df.withColumn("_block", explode(sequence(primary_block, last_block)))
        .withColumns(
            {
                f"_back_{n}": F.lag(payment, n).over(block_window)
                for n in range(1, steps + 1)
            }
        )
        .filter(col("_block") == primary_block)
        .select(
            *df.columns,
            *[column.alias(feature_name) for feature_name, column in features.items()],
        )
    )
