"""Strict parsing of CSV lines and their numeric fields.

Spark's CSV parser repairs stray quotes, and its casts accept whitespace, signs and exponents.
These parsers reject such input so that malformed lines can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; null if a quote is unclosed or misplaced."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def read_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint; null if malformed or out of range."""
    return when(text.rlike(r"\A-?\d++\z"), text.try_cast("bigint"))


def read_amount(text: Column) -> Column:
    """Parse a 64-bit integer with an optional fractional part as a double; null for any other input."""
    fits_bigint = substring_index(text, ".", 1).try_cast("bigint").isNotNull()
    return when(
        text.rlike(r"\A-?\d++(?:\.\d++)?\z") & fits_bigint, text.try_cast("double")
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
