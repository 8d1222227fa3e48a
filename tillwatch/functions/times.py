"""Timestamp and calendar helpers that use UTC regardless of the session or system time zone."""

import calendar
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

TimestampLike = str | date | datetime

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# The accepted timestamp format. Spark's cast is far more lenient, but it does reject invalid dates.
_TIMESTAMP_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_datetime(timestamp: TimestampLike) -> datetime:
    """Convert an ISO string, date or datetime to an aware datetime, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(str(timestamp))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def end_of_month(month: date) -> datetime:
    """Return the last microsecond of the month containing the given date."""
    last_day = month.replace(day=calendar.monthrange(month.year, month.month)[1])
    return datetime.combine(last_day, datetime.max.time(), UTC)


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Convert an ISO string, date or datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(utc_datetime(timestamp) - _EPOCH)))


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a UTC timestamp using ``YYYY-MM-DD HH:MM:SS[.ffffff]`` or a Spark ``pattern``; null if invalid."""
    utc_text = concat(text, lit("Z"))
    if pattern:
        return try_to_timestamp(utc_text, lit(pattern + "X"))
    return when(text.rlike(_TIMESTAMP_REGEX), utc_text.try_cast("timestamp_ltz"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / DAY.total_seconds())
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / HOUR.total_seconds()), 24)


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's week."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(utc_date(timestamp), "month")


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(HOUR)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in whole 24-hour periods, truncated toward zero."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(to_micros(DAY))
    )
