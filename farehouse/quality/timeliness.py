"""Late-arriving data and feed latency, which determine how long published metrics can change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, to_date, year

from farehouse.functions.clock import SECOND, time_bucket
from farehouse.functions.dates import month_label, month_start
from farehouse.models.marts import revenue_agg, trip_count
from farehouse.models.silver import filter_known_zones, filter_valid_trips
from farehouse.operators.percentiles import compute_order_statistics, percentile
from farehouse.schemas import BUSINESS_KEY

_LATENCY_PERCENTILES = {
    "p50_seconds": 50,
    "p95_seconds": 95,
    "p99_seconds": 99,
    "max_seconds": 100,
}


def summarize_late_arrivals(staged_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Aggregate valid trips by pickup month and the monthly file they first appeared in.

    ``share_known`` is the cumulative share of the month's trips received as of that file.
    ``months_late`` is negative for trips dated after their file's month.
    """
    first_source_month = F.min(col("source_month").cast("date")).alias("file")
    window = Window.partitionBy("month")
    trip_sum = F.sum("trip_count")
    return (
        filter_known_zones(filter_valid_trips(staged_df), zones_df)
        .groupBy(*BUSINESS_KEY)
        .agg(first_source_month)
        .groupBy(month_start(to_date("pickup_ts")).alias("month"), "file")
        .agg(trip_count(), revenue_agg())
        .select(
            month_label("month").alias("pickup_month"),
            month_label("file").alias("first_source_month"),
            (_month_number("file") - _month_number("month")).alias("months_late"),
            "trip_count",
            "revenue",
            (trip_sum.over(window.orderBy("file")) / trip_sum.over(window)).alias(
                "share_known"
            ),
        )
    )


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + month(date_column)


def compute_feed_latency(feed_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of dropoff-to-arrival latency per received date and vendor.

    Staged messages are deduplicated to their earliest arrival, and those without a dropoff time
    are excluded. Both timestamps are truncated to whole seconds.
    """
    messages_df = (
        feed_df.groupBy("message_id", "vendor_id", "dropoff_ts")
        .agg(F.min("received_at").alias("received_at"))
        .withColumn("received_date", to_date("received_at"))
        .withColumn(
            "seconds",
            time_bucket("received_at", SECOND) - time_bucket("dropoff_ts", SECOND),
        )
    )
    positions = {
        name: percentile(percent) for name, percent in _LATENCY_PERCENTILES.items()
    }
    stats_df = compute_order_statistics(
        messages_df, ("received_date", "vendor_id"), "seconds", positions
    )
    return stats_df.withColumnRenamed("size", "messages")
