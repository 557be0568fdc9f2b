import hashlib
import math
from datetime import date, timedelta

import pytest
from pyspark.sql.types import StructType

from farehouse.functions import clock, dates, numbers
from farehouse.functions.keys import trip_key
from tests.builders import parse_timestamp, create_df, staged, trip, write_file
from tests.comparing import values


@pytest.mark.parametrize(
    ("start", "end", "marks", "elapsed"),
    [
        ("2024-01-10 10:00:59", "2024-01-10 10:01:00", 1, 1 / 60),
        ("2024-01-10 10:00:00", "2024-01-10 15:00:30", 300, 300.5),
        ("2024-01-10 10:00:40", "2024-01-10 10:00:10", 0, -0.5),
        ("2024-01-10 10:00:00.9", "2024-01-10 10:00:03.1", 0, 0.05),
        ("1969-12-31 23:59:30.5", "1970-01-01 00:00:00", 1, 0.5),
        ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 80, 80.0),
        ("2024-11-03 00:50:00", "2024-11-03 02:10:00", 80, 80.0),
    ],
)
def test_duration_functions_use_wall_clock_time(spark, start, end, marks, elapsed):
    df = create_df(
        spark,
        [(parse_timestamp(start), parse_timestamp(end))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    durations_df = df.select(
        clock.minute_marks("a", "b"), clock.elapsed_minutes("a", "b")
    )
    assert tuple(durations_df.first()) == (marks, elapsed)


def test_truncate_time_preserves_hour_in_dst_gap(spark):
    hour = clock.truncate_time(
        clock.timestamp_ntz_lit("2024-03-10 02:30:00"), clock.HOUR
    )
    assert values(spark.range(1).select(hour.alias("hour")), "hour") == [
        parse_timestamp("2024-03-10 02:00")
    ]


def test_calendar_attributes_match_python_over_full_calendar_cycle(spark):
    days = [date(1999, 1, 1) + timedelta(days=offset) for offset in range(29 * 366)]
    calendar_df = create_df(spark, [(day,) for day in days], "day date").select(
        "day",
        dates.monday_week("day").alias("week"),
        dates.is_weekend("day").alias("weekend"),
        dates.month_label("day").alias("month"),
    )
    assert values(calendar_df) == [
        (day, f"{day:%W}", day.isoweekday() in (6, 7), f"{day:%Y-%m}") for day in days
    ]


@pytest.mark.parametrize(
    ("row", "text"),
    [
        (trip(), "1|2024-01-10 10:00:00|2024-01-10 10:12:00|1|2|10.0|13.5"),
        (
            trip(
                "2024-03-10 02:30:00.250",
                vendor_id=None,
                fare_amount=12.35,
                total_amount=None,
            ),
            "|2024-03-10 02:30:00.25|2024-03-10 02:42:00.25|1|2|12.35|",
        ),
        (
            trip(total_amount=-0.0),
            "1|2024-01-10 10:00:00|2024-01-10 10:12:00|1|2|10.0|0.0",
        ),
    ],
)
def test_trip_key_hashes_business_key_as_string(spark, row, text):
    key = staged(spark, [row]).select(trip_key()).first()[0]
    assert key == hashlib.md5(text.encode()).hexdigest()


def test_parquet_predicate_pushdown_does_not_drop_nan(spark, tmp_path):
    rows = [{"x": -5.0}, {"x": math.nan}, {"x": None}]
    df = spark.read.parquet(
        write_file(tmp_path / "x", rows, StructType.fromDDL("x double"))
    )
    for predicate in (
        numbers.is_above("x", 0),
        numbers.is_at_least("x", 0),
        numbers.is_out_of_range("x", -9, 0),
    ):
        [actual] = values(df.where(predicate), "x")
        assert math.isnan(actual)
