"""Arithmetic on wall-clock times (``timestamp_ntz``), independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` first interpret these values in the session
time zone, which shifts timestamps in a daylight-saving gap and distorts durations that span one.
These functions use interval arithmetic instead, which involves no time zone conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Earlier than any timestamp in the data, so that integer division always rounds down.
_ORIGIN = datetime.min


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: datetime | date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def units_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units between two timestamps."""
    return call_function("div", _to_column(end) - _to_column(start), lit(unit))


def time_bucket(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the sequential index of the bucket of width ``unit`` that contains a timestamp."""
    return units_between(timestamp_ntz_lit(_ORIGIN), timestamp, unit)


def time_bucket_start(bucket_index: Column | str, unit: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given ``time_bucket`` index."""
    return timestamp_ntz_lit(_ORIGIN) + lit(unit) * _to_column(bucket_index)


def truncate_time(timestamp: Column | str, unit: timedelta) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other unit."""
    return time_bucket_start(time_bucket(timestamp, unit), unit)


def minute_marks(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed between two timestamps: 10:00:59 to 10:01:00 is 1."""
    return time_bucket(end, MINUTE) - time_bucket(start, MINUTE)


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes between two timestamps, each truncated to the second."""
    return (time_bucket(end, SECOND) - time_bucket(start, SECOND)) / 60


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two timestamps, including the fractional part."""
    return units_between(start, end, MICROSECOND) / 1_000_000
