"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Direct subtraction would use session-local time and be skewed by DST changes."""
    return F.unix_micros(end) - F.unix_micros(start)
