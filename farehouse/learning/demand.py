"""Pickup demand forecasting per zone, and zone clustering by hourly demand profile."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    median,
    percentile,
    sequence,
    struct,
    transform,
    try_divide,
    weekday,
    when,
)

from farehouse.functions.clock import HOUR, WEEK
from farehouse.functions.dates import is_weekend
from farehouse.models.marts import trip_count
from farehouse.operators.clustering import k_means
from farehouse.storage.scratch import materialize

# The most recent service days set the forecast's overall level. Dates below this fraction of their
# weekday's typical volume are treated as bad timestamps and do not count as service days.
_RECENT_DAYS = 14
_MIN_VOLUME_RATIO = 0.1

# Prior strength: the trip count at which a zone's own pattern weighs as much as the pooled one.
_PRIOR_TRIPS = 10.0

_SLOT_COLUMNS = ["zone_id", "weekday", "pickup_hour"]


def forecast_week(fact: DataFrame, dim_zone: DataFrame, start_date: date) -> DataFrame:
    """Forecast hourly pickups per zone for the week from ``start_date``, using all earlier trips.

    Each forecast is the expected citywide trip count for the weekday times the share for the zone
    and hour. The output also includes the actual and previous week's counts. The trips are
    scanned once; later steps use counts aggregated by zone and hour.
    """
    pickup_date = col("pickup_date")
    hourly_counts = materialize(
        fact.where(pickup_date < start_date + WEEK)
        .groupBy(col("pu_zone_id").alias("zone_id"), pickup_date, "pickup_hour")
        .agg(count("*").alias("trips"))
        .withColumn("weekday", weekday(pickup_date)),
        "hourly-pickups",
    )

    def sum_trips_if(condition: Column) -> Column:
        return F.sum(when(condition, col("trips")))

    observed_counts = hourly_counts.groupBy(*_SLOT_COLUMNS).agg(
        sum_trips_if(pickup_date < start_date).alias("past_trips"),
        sum_trips_if(pickup_date >= start_date).alias("actual_trips"),
        sum_trips_if(
            (pickup_date >= start_date - WEEK) & (pickup_date < start_date)
        ).alias("week_before_trips"),
    )
    slots = (
        _build_week_slots(dim_zone, start_date)
        .join(observed_counts, _SLOT_COLUMNS, "left")
        .fillna(0)
    )
    weekday_totals = _estimate_weekday_totals(
        hourly_counts.where(pickup_date < start_date)
    )
    return (
        _with_share_of_day(slots)
        .join(weekday_totals, "weekday", "left")
        .select(
            "zone_id",
            (pickup_date.cast("timestamp_ntz") + lit(HOUR) * col("pickup_hour")).alias(
                "hour_start"
            ),
            "actual_trips",
            "week_before_trips",
            coalesce(col("share") * col("level"), lit(0.0)).alias("forecast_trips"),
        )
    )


def _build_week_slots(dim_zone: DataFrame, start_date: date) -> DataFrame:
    hour_of_week = explode(sequence(lit(0), lit(WEEK // HOUR - 1))).alias("hour")
    pickup_date = date_add(lit(start_date), floor(col("hour") / 24).cast("int"))
    return dim_zone.select("zone_id", hour_of_week).select(
        "zone_id",
        pickup_date.alias("pickup_date"),
        weekday(pickup_date).alias("weekday"),
        is_weekend(pickup_date).alias("is_weekend"),
        (col("hour") % 24).alias("pickup_hour"),
    )


def _with_share_of_day(slots: DataFrame) -> DataFrame:
    """Add each slot's ``share`` of daily trips, estimated with hierarchical smoothing.

    The prior is the zone's share of all trips times the citywide share for that hour. It is updated
    with the zone's hourly counts for the day type (weekday or weekend), then for the day of week.
    """

    def sum_past_trips(*partition_columns: str) -> Column:
        return F.sum("past_trips").over(Window.partitionBy(*partition_columns))

    def update_share(observed_trips: Column, total_column: str) -> Column:
        share = col("share")
        return (
            share
            * (observed_trips + _PRIOR_TRIPS)
            / (share * col(total_column) + _PRIOR_TRIPS)
        )

    total_trips = slots.agg(F.sum("past_trips")).scalar()
    slots_with_totals = slots.withColumns(
        {
            "zone_trips": sum_past_trips("zone_id"),
            "zone_hour_trips": sum_past_trips("zone_id", "is_weekend", "pickup_hour"),
            "kind_trips": sum_past_trips("is_weekend"),
            "hour_trips": sum_past_trips("is_weekend", "pickup_hour"),
            "weekday_trips": sum_past_trips("is_weekend", "weekday"),
        }
    )
    prior_share = try_divide("zone_trips", total_trips) * try_divide(
        "hour_trips", "kind_trips"
    )
    return (
        slots_with_totals.withColumn("share", prior_share)
        .withColumn("share", update_share(col("zone_hour_trips"), "kind_trips"))
        .withColumn("share", update_share(col("past_trips"), "weekday_trips"))
    )


def _estimate_weekday_totals(history: DataFrame) -> DataFrame:
    """Estimate the citywide trip count for each day of the week.

    Medians are robust to outliers such as storms and festivals. Dates are weighted by trip count,
    so spurious dates with only a trip or two do not bias the median downwards.
    """
    weekday_median = percentile("trips", 0.5, col("trips")).over(
        Window.partitionBy("weekday")
    )
    daily_counts = (
        history.groupBy("pickup_date", "weekday")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("usual", weekday_median)
        .withColumn("ratio", col("trips") / col("usual"))
    )
    service_days = daily_counts.where(col("ratio") >= _MIN_VOLUME_RATIO)
    recent_days = service_days.orderBy(desc("pickup_date")).limit(_RECENT_DAYS)
    trend = recent_days.agg(median("ratio")).scalar()
    weekday_baselines = daily_counts.groupBy("weekday").agg(
        F.max("usual").alias("usual")
    )
    return weekday_baselines.select("weekday", (col("usual") * trend).alias("level"))


def cluster_zones(
    fact: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zones with at least ``min_trips`` pickups by their hourly pickup distribution.

    Clusters are numbered from 1, ordered by their minimum zone id.
    """
    hourly_counts = fact.groupBy(col("pu_zone_id").alias("zone_id"), "pickup_hour").agg(
        trip_count()
    )
    count_map = map_from_entries(collect_list(struct("pickup_hour", "trip_count")))
    zones = hourly_counts.groupBy("zone_id").agg(
        F.sum("trip_count").alias("weight"), count_map.alias("hours")
    )
    profile = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(col("hours")[hour], lit(0)) / col("weight"),
    )
    points = zones.where(col("weight") >= min_trips).select(
        "zone_id", "weight", profile.alias("vector")
    )
    assignments = k_means(materialize(points, "zone-profiles"), num_clusters)
    min_zone_ids = (
        assignments.groupBy("cluster").agg(F.min("zone_id").alias("least")).collect()
    )
    sorted_clusters = [
        row.cluster for row in sorted(min_zone_ids, key=lambda row: row.least)
    ]
    cluster_number = array_position(
        lit(sorted_clusters).cast("array<int>"), col("cluster")
    ).cast("int")
    return assignments.select(
        "zone_id",
        col("weight").alias("trip_count"),
        cluster_number.alias("cluster_no"),
        col("distance").alias("centre_distance"),
    )
