"""Parse timestamp strings by inferring their format from the text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    struct,
    when,
)

from tillwatch.functions.barrier import prevent_inlining

_YEAR = r"(?!0000)(?<year>\d{4})"
_MONTH = r"(?<month>\d\d)"
_DAY = r"(?<day>\d\d)"
_TIME_OF_DAY = r"(?<clock>\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
_OFFSET = r"(?<offset>Z|[+-]\d\d(?::?\d\d)?)"

# Regex for each timestamp layout. Only the last two can match the same string.
_LAYOUT_PATTERNS = {
    "plain": f"{_YEAR}-{_MONTH}-{_DAY} {_TIME_OF_DAY}",
    "iso": f"{_YEAR}-{_MONTH}-{_DAY}T{_TIME_OF_DAY}",
    "iso_offset": f"{_YEAR}-{_MONTH}-{_DAY}[T ]{_TIME_OF_DAY}{_OFFSET}",
    "year_slash": f"{_YEAR}/{_MONTH}/{_DAY} {_TIME_OF_DAY}",
    "day_first": f"{_DAY}[/.-]{_MONTH}[/.-]{_YEAR} {_TIME_OF_DAY}",
    "month_first": f"{_MONTH}[/.-]{_DAY}[/.-]{_YEAR} {_TIME_OF_DAY}",
}


def detect_times(
    df: DataFrame, column: str, layout_column: str, source: Column | None = None
) -> DataFrame:
    """Parse a string column to timestamps and add each value's detected layout; both are null if parsing fails.

    Layouts may be mixed, and values without an offset are treated as UTC. Dates that end in the year share one
    field order: month first if that parses more values, otherwise day first. Inferring the order takes one scan
    of the column and is done per value of ``source``, which must have low cardinality.
    """
    text = col(column)
    source = lit(0) if source is None else source
    parsed_counts = [
        count(_read(text, layout)) for layout in ("month_first", "day_first")
    ]
    date_orders = (
        df.groupBy(source.alias("source"))
        .agg(parsed_counts[0] > parsed_counts[1])
        .collect()
    )
    parsed = _layout_and_time(
        text, source, [name for name, is_month_first in date_orders if is_month_first]
    )
    timestamp = col("_found.time")
    output_cols = {
        column: timestamp,
        layout_column: when(timestamp.isNotNull(), col("_found.layout")),
    }
    return (
        df.withColumn("_found", prevent_inlining(parsed))
        .withColumns(output_cols)
        .drop("_found")
    )


def _layout_and_time(
    text: Column, source: Column, month_first_sources: Sequence
) -> Column:
    source_conditions = {
        "month_first": source.isin(month_first_sources),
        "day_first": ~source.isin(month_first_sources),
    }
    return coalesce(
        *(
            when(
                source_conditions.get(layout, lit(True))
                & text.rlike(_anchored_pattern(layout)),
                struct(lit(layout).alias("layout"), _parse(text, layout).alias("time")),
            )
            for layout in _LAYOUT_PATTERNS
        )
    )


def _read(text: Column, layout: str) -> Column:
    return when(text.rlike(_anchored_pattern(layout)), _parse(text, layout))


def _parse(text: Column, layout: str) -> Column:
    """Parse a string matching the layout to a timestamp; the cast validates the date and time of day."""
    zone = "${offset}" if _OFFSET in _LAYOUT_PATTERNS[layout] else "Z"
    return regexp_replace(
        text, _anchored_pattern(layout), "${year}-${month}-${day} ${clock}" + zone
    ).try_cast("timestamp_ltz")


def _anchored_pattern(layout: str) -> str:
    return rf"\A{_LAYOUT_PATTERNS[layout]}\z"
