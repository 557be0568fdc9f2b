"""Calendar attributes of dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofyear,
    floor,
    lpad,
    substring_index,
    to_date,
    trunc,
    weekday,
)


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month, a cheaper grouping key than the month label."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return substring_index(to_date(day).cast("string"), "-", 2)


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(day) >= 5


def monday_week(day: Column | str) -> Column:
    """Return the week of the year, '00' to '53'. Unlike ISO, '01' starts on the first Monday."""
    week_number = floor((dayofyear(day) - weekday(day) + 6) / 7)
    return lpad(week_number.cast("string"), 2, "0")
