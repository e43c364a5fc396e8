"""UTC calendar periods and elapsed times that don't depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_FIRST_MONDAY = 4  # 1970-01-05, in days since the epoch


def _epoch_day(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(_epoch_day(timestamp))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    epoch_day = _epoch_day(timestamp)
    return F.date_from_unix_date(epoch_day - F.pmod(epoch_day - _FIRST_MONDAY, 7))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Direct timestamp subtraction would be affected by local DST."""
    return F.unix_micros(end) - F.unix_micros(start)
