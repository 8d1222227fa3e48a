"""Keys derived from a card's BIN and last four digits."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, substring


def card_key(
    bin_col: str = "bin_number", last_four_col: str = "last_four_digits"
) -> Column:
    """Concatenate the unpadded BIN and last four digits with an underscore; null if either is null."""
    return concat(
        col(bin_col).cast("string"), lit("_"), col(last_four_col).cast("string")
    )


def bin_prefix(length: int, bin_col: str = "bin_number") -> Column:
    """Return the first ``length`` digits of the BIN as a string."""
    return substring(col(bin_col).cast("string"), 1, length)
