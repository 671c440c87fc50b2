"""Column expressions for timestamps.

They operate on epoch microseconds, so results are independent of the session time zone and
daylight saving time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

_DATE = r"\A\d{4}-\d\d-\d\d"
_MINUTE = rf"{_DATE}[T ]\d\d:\d\d"
_SECOND = rf"{_MINUTE}:\d\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, returning null for any other input.

    The offset defaults to UTC, the time to midnight and the seconds to 0.
    """
    normalized = (
        when(text.rlike(rf"{_SECOND}{_OFFSET}\z"), text)
        .when(text.rlike(rf"{_SECOND}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"{_MINUTE}{_OFFSET}\z"), regexp_replace(text, _MINUTE, "$0:00")
        )
        .when(text.rlike(rf"{_MINUTE}\z"), concat(text, lit(":00Z")))
        .when(text.rlike(rf"{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp_ltz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / 1e6


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing a timestamp."""
    epoch_micros = unix_micros(instant)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(time_bucket(instant, timedelta(hours=1)) * 3600)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_day(instant), "week")
