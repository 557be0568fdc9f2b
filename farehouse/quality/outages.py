"""Outage detection: gaps in which one vendor reported no trips while other vendors did."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    sequence,
    try_divide,
    when,
)

from farehouse.functions.clock import (
    HOUR,
    time_bucket,
    time_bucket_start,
    timestamp_ntz_lit,
)
from farehouse.operators.frames import explode_variants

# Minimum expected trips for a gap to count as an outage. Such gaps almost never occur by chance.
MIN_MISSING_TRIPS = 20


def detect_vendor_outages(
    staged_df: DataFrame,
    start_date: date,
    end_date: date,
    min_missing: float = MIN_MISSING_TRIPS,
) -> DataFrame:
    """Return each vendor's outages in ``[start_date, end_date)``, at hourly granularity.

    ``expected_trips`` is the other vendors' row count during the gap, multiplied by the ratio of
    this vendor's rows to theirs over the rest of the period. Thresholding on this instead of gap
    length avoids false positives for small vendors and quiet nights. A gap is skipped if the other
    vendors have no rows outside it, because the ratio is undefined.
    All steps after the first aggregation operate on counts per vendor and hour.
    """
    start = timestamp_ntz_lit(start_date)
    end = timestamp_ntz_lit(end_date)
    pickup = col("pickup_ts")
    hourly_df = (
        staged_df.where((pickup >= start) & (pickup < end) & isnotnull("vendor_id"))
        .groupBy("vendor_id", time_bucket(pickup, HOUR).alias("hour"))
        .count()
    )

    vendor_window = Window.partitionBy("vendor_id")
    hour = col("hour")
    next_hour = coalesce(
        lead(hour).over(vendor_window.orderBy(hour)), time_bucket(end, HOUR)
    )
    vendor_total = F.sum("count").over(vendor_window)
    windowed_df = hourly_df.withColumns(
        {
            "is_first": hour == F.min(hour).over(vendor_window),
            "following": next_hour,
            "own_trips": vendor_total,
        }
    )
    gaps = explode_variants(
        {"since": when(col("is_first"), time_bucket(start, HOUR)), "until": hour},
        {"since": hour + 1, "until": col("following")},
    )
    gap_start = col("since")
    gap_end = col("until")
    other_vendors_total = hourly_df.agg(F.sum("count")).scalar() - col("own_trips")
    trip_ratio = try_divide("own_trips", other_vendors_total - col("other_trips"))
    return (
        windowed_df.select("vendor_id", "own_trips", gaps)
        .where(gap_start < gap_end)
        .withColumn("hour", explode(sequence(gap_start, gap_end - 1)))
        .join(
            hourly_df.groupBy("hour").agg(F.sum("count").alias("other_trips")), "hour"
        )
        .groupBy("vendor_id", "own_trips", "since", "until")
        .agg(F.sum("other_trips").alias("other_trips"))
        .select(
            "vendor_id",
            time_bucket_start(gap_start, HOUR).alias("silent_from"),
            time_bucket_start(gap_end, HOUR).alias("silent_until"),
            (gap_end - gap_start).alias("silent_hours"),
            "other_trips",
            (trip_ratio * col("other_trips")).alias("expected_trips"),
        )
        .where(col("expected_trips") >= min_missing)
    )
