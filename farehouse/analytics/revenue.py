"""Revenue and tips by borough. Trips are aggregated by zone before the borough lookup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, grouping, when

from farehouse.functions.dates import month_label, month_start
from farehouse.functions.numbers import is_finite
from farehouse.models.marts import CARD, revenue_agg, sum_columns, trip_count
from farehouse.models.star import with_borough
from farehouse.models.zone_history import join_zone_history_as_of
from farehouse.operators.frames import join_null_safe
from farehouse.operators.percentiles import (
    compute_order_statistics,
    percentile,
    upper_median,
)
from farehouse.schemas import ROUTE


def aggregate_borough_flows(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Aggregate monthly trips, revenue and mean duration by pickup and dropoff borough."""
    route_totals = fact.groupBy(month_start("pickup_date").alias("month"), *ROUTE).agg(
        trip_count(), revenue_agg(), F.sum("trip_duration_min").alias("minutes")
    )
    enriched = with_borough(
        with_borough(route_totals, dim_zone), dim_zone, "do_zone_id", "dropoff_borough"
    )
    mean_duration = (F.sum("minutes") / F.sum("trip_count")).alias("avg_duration_min")
    origin_window = Window.partitionBy("pickup_month", "pickup_borough")
    return (
        enriched.withColumn("pickup_month", month_label("month"))
        .groupBy("pickup_month", "pickup_borough", "dropoff_borough")
        .agg(*sum_columns("trip_count", "revenue"), mean_duration)
        .withColumn(
            "origin_share", col("trip_count") / F.sum("trip_count").over(origin_window)
        )
    )


def rollup(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Roll up trips, active days and revenue from pickup zone to borough, month and grand total."""
    daily_totals = fact.groupBy("pickup_date", "pu_zone_id").agg(
        trip_count(), revenue_agg()
    )
    rollup_cols = ("pickup_month", "pickup_borough", "pu_zone_id")
    level_name = (
        when(grouping("pickup_month") == 1, "total")
        .when(grouping("pickup_borough") == 1, "month")
        .when(grouping("pu_zone_id") == 1, "borough")
        .otherwise("zone")
    )
    return (
        with_borough(daily_totals, dim_zone)
        .withColumn("pickup_month", month_label("pickup_date"))
        .rollup(*rollup_cols)
        .agg(
            level_name.alias("rollup_level"),
            count_distinct("pickup_date").alias("active_days"),
            *sum_columns("trip_count", "revenue"),
        )
        .select("rollup_level", *rollup_cols, "trip_count", "active_days", "revenue")
    )


def aggregate_by_borough_at_pickup(
    fact: DataFrame, dim_zone: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate monthly trips and revenue by the pickup zone's borough as of pickup time.

    ``moved_trips`` counts trips that the unversioned zone dimension assigns to a different borough.
    """
    month = month_start("pickup_date").alias("month")
    zone_totals = (
        join_zone_history_as_of(fact, history, "pu_zone_id")
        .groupBy(month, "pu_zone_id", col("borough").alias("pickup_borough"))
        .agg(trip_count(), revenue_agg())
    )
    same_borough = col("pickup_borough").eqNullSafe(col("listed_borough"))
    moved_trips = F.sum(when(same_borough, 0).otherwise(col("trip_count"))).alias(
        "moved_trips"
    )
    return (
        with_borough(zone_totals, dim_zone, name="listed_borough")
        .groupBy(month_label("month").alias("pickup_month"), "pickup_borough")
        .agg(*sum_columns("trip_count", "revenue"), moved_trips)
    )


def filter_card_trips(fact: DataFrame) -> DataFrame:
    """Return trips with a known tip: card payments with finite tip and fare amounts."""
    is_card_payment = col("payment_type") == CARD
    return fact.where(
        is_card_payment & is_finite("tip_amount") & is_finite("fare_amount")
    )


def compute_robust_tip_rates(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compute fare-weighted and median card tip rates by borough and hour.

    Unlike the mean of ratios in the tip mart, both are robust to outliers such as a one-cent fare.
    """
    group_cols = ("pickup_borough", "pickup_hour")
    trips = with_borough(filter_card_trips(fact), dim_zone)
    totals = trips.groupBy(*group_cols).agg(
        count("*").alias("card_trips"),
        count_if(col("tip_amount") > 0).alias("tipped_trips"),
        (F.sum("tip_amount") / F.sum("fare_amount") * 100).alias("weighted_tip_pct"),
    )
    rates = trips.withColumn("rate", col("tip_amount") / col("fare_amount") * 100)
    median_bounds = compute_order_statistics(
        rates, group_cols, "rate", {"low": percentile(50), "high": upper_median}
    )
    medians = median_bounds.select(
        *group_cols, ((col("low") + col("high")) / 2).alias("median_tip_pct")
    )
    return join_null_safe(totals, medians, group_cols)
