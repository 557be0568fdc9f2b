"""Fleet utilization and speed metrics.

Concurrency and wait times use a sweep line over pickup and dropoff events instead of a self-join.
Events are aggregated by timestamp before any window function. To avoid skew from a busy day, vendor
or zone, concurrency is then computed per minute and wait times in evenly sized range partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from farehouse.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from farehouse.functions.dates import is_weekend
from farehouse.models.marts import sum_columns, trip_count
from farehouse.models.star import with_borough
from farehouse.operators.frames import explode_variants
from farehouse.operators.sequence import with_following_min

# Higher speeds indicate a meter or clock error.
MAX_SPEED_MPH = 80


def compute_peak_concurrency(fact: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per date and when it was first reached.

    A trip is active over the half-open interval [pickup, dropoff). Trips are split at midnight,
    so every date starts from zero and can be computed independently.
    """
    last_active_ts = col("dropoff_ts") - lit(MICROSECOND)
    active_days = sequence(
        time_bucket("pickup_ts", DAY), time_bucket(last_active_ts, DAY)
    )
    day_start = time_bucket_start("day", DAY)
    day_end = time_bucket_start(col("day") + 1, DAY)
    events = explode_variants(
        {"at": greatest("pickup_ts", day_start), "change": lit(1)},
        {"at": least("dropoff_ts", day_end), "change": lit(-1)},
    )
    events_by_ts = (
        fact.where(col("dropoff_ts") > col("pickup_ts"))
        .withColumn("day", explode(active_days))
        .select("day", events)
        .groupBy("day", "at")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )

    # Two-level prefix sum: find each minute's relative peak, then add the concurrency at its start.
    minute_window = Window.partitionBy("day", "minute").orderBy("at")
    minute_peaks = (
        events_by_ts.withColumn("minute", time_bucket("at", MINUTE))
        .withColumn("level", F.sum("change").over(minute_window))
        .groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            _first_peak(),
        )
    )
    offset = F.sum("change").over(Window.partitionBy("day").orderBy("minute")) - col(
        "change"
    )
    return (
        minute_peaks.select(
            "day", "starts", "peak.at", (offset - col("peak.depth")).alias("level")
        )
        .groupBy("day")
        .agg(F.sum("starts").alias("active_trips"), _first_peak())
        .select(
            to_date(day_start).alias("service_date"),
            "active_trips",
            (-col("peak.depth")).alias("peak_trips"),
            col("peak.at").alias("peak_at"),
        )
    )


def _first_peak() -> Column:
    return F.min(struct((-col("level")).alias("depth"), "at")).alias("peak")


def compute_next_pickup_waits(fact: DataFrame, max_wait: timedelta = HOUR) -> DataFrame:
    """Summarize the wait from a dropoff to the same vendor's next pickup in that zone.

    For each dropoff zone and hour, count and average the waits of at most ``max_wait``.
    """
    pickup_event = {
        "zone_id": col("pu_zone_id"),
        "at": col("pickup_ts"),
        "pickup": when(isnotnull("vendor_id"), col("pickup_ts")),
        "dropoffs": lit(0),
    }
    dropoff_event = {
        "zone_id": col("do_zone_id"),
        "at": col("dropoff_ts"),
        "pickup": lit(None).cast("timestamp_ntz"),
        "dropoffs": lit(1),
    }
    group_cols = ("vendor_id", "zone_id")
    events_by_ts = (
        fact.select("vendor_id", explode_variants(pickup_event, dropoff_event))
        .groupBy(*group_cols, "at")
        .agg(F.min("pickup").alias("pickup"), F.sum("dropoffs").alias("dropoffs"))
    )
    waits = (
        with_following_min(events_by_ts, group_cols, "at", "pickup")
        .where(col("dropoffs") > 0)
        .withColumn("wait", seconds_between("at", "least_later"))
    )
    matched_dropoffs = when(col("wait") <= max_wait.total_seconds(), col("dropoffs"))
    return waits.groupBy(
        col("zone_id").alias("do_zone_id"), hour("at").alias("dropoff_hour")
    ).agg(
        F.sum("dropoffs").alias("dropoffs"),
        coalesce(F.sum(matched_dropoffs), lit(0)).alias("followed"),
        (F.sum(matched_dropoffs * col("wait")) / F.sum(matched_dropoffs)).alias(
            "avg_wait_seconds"
        ),
    )


def compute_speed_profile(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compute speed (total miles / total hours) by pickup borough, weekend flag and hour.

    ``relative_speed`` is the ratio to the borough's overall speed, so values below 1 indicate
    congestion. Trips with a non-positive distance or a speed above ``MAX_SPEED_MPH`` are excluded.
    """
    miles = col("trip_distance")
    hours = seconds_between("pickup_ts", "dropoff_ts") / 3600
    time_cols = [is_weekend("pickup_date").alias("is_weekend"), "pickup_hour"]
    zone_totals = (
        fact.where((miles > 0) & (miles <= hours * MAX_SPEED_MPH))
        .groupBy("pu_zone_id", *time_cols)
        .agg(trip_count(), F.sum(miles).alias("miles"), F.sum(hours).alias("hours"))
    )
    borough_window = Window.partitionBy("pickup_borough")
    baseline_speed = F.sum("miles").over(borough_window) / F.sum("hours").over(
        borough_window
    )
    return (
        with_borough(zone_totals, dim_zone)
        .groupBy("pickup_borough", "is_weekend", "pickup_hour")
        .agg(*sum_columns("trip_count", "miles", "hours"))
        .withColumn("speed_mph", col("miles") / col("hours"))
        .withColumn("relative_speed", col("speed_mph") / baseline_speed)
        .drop("miles", "hours")
    )
