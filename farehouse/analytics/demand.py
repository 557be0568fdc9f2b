"""Demand per zone over time. Window functions run on hourly or daily aggregates, not raw trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    to_date,
    unix_date,
)

from farehouse.functions.clock import HOUR, time_bucket, time_bucket_start
from farehouse.functions.dates import is_weekend, month_start
from farehouse.models.marts import revenue_agg, trip_count
from farehouse.operators.frames import explode_variants


def compute_hourly_profile(
    fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Count trips per zone and hour for weekdays and weekends, and flag the peak hour of each."""
    hourly_stats = fact.groupBy(
        "pu_zone_id", is_weekend("pickup_date").alias("is_weekend"), "pickup_hour"
    ).agg(trip_count(), avg("passenger_count").alias("avg_passengers"))
    day_counts = dim_date.groupBy("is_weekend").agg(count("*").alias("days"))
    rank_window = Window.partitionBy("pu_zone_id", "is_weekend").orderBy(
        desc("trip_count"), "pickup_hour"
    )
    return (
        hourly_stats.withColumn("is_peak", row_number().over(rank_window) == 1)
        .join(dim_zone.withColumnRenamed("zone_id", "pu_zone_id"), "pu_zone_id", "left")
        .join(day_counts, "is_weekend")
        .select(
            "pu_zone_id",
            "borough",
            "zone",
            "is_weekend",
            "pickup_hour",
            "trip_count",
            (col("trip_count") / col("days")).alias("trips_per_day"),
            "avg_passengers",
            "is_peak",
        )
    )


def compute_daily_trend(fact: DataFrame) -> DataFrame:
    """Count daily trips per zone, with a 7-day moving average, 7-day lag and month-to-date revenue.

    The window frames span calendar days, so days without trips count as zero.
    """
    date_window = Window.partitionBy("pu_zone_id").orderBy(unix_date("pickup_date"))
    mtd_window = Window.partitionBy("pu_zone_id", month_start("pickup_date")).orderBy(
        "pickup_date"
    )
    trip_sum = F.sum("trip_count")
    daily_totals = fact.groupBy("pu_zone_id", "pickup_date").agg(
        trip_count(), revenue_agg()
    )
    return daily_totals.withColumns(
        {
            "avg_trips_7d": trip_sum.over(date_window.rangeBetween(-6, 0)) / 7,
            "trips_week_before": coalesce(
                trip_sum.over(date_window.rangeBetween(-7, -7)), lit(0)
            ),
            "revenue_month_to_date": F.sum("revenue").over(mtd_window),
        }
    ).drop("revenue")


def compute_hourly_net_flow(fact: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total since midnight."""
    events = explode_variants(
        {"zone_id": col("pu_zone_id"), "at": col("pickup_ts"), "is_pickup": lit(True)},
        {
            "zone_id": col("do_zone_id"),
            "at": col("dropoff_ts"),
            "is_pickup": lit(False),
        },
    )
    day_window = Window.partitionBy("zone_id", to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        fact.select(events)
        .groupBy("zone_id", time_bucket("at", HOUR).alias("hour_start"))
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("hour_start", time_bucket_start("hour_start", HOUR))
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("net_inflow_today", F.sum("net_inflow").over(day_window))
    )
