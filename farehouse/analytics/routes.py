"""Reports per route: an ordered pair of pickup and dropoff zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lag,
    lit,
    stddev_pop,
    struct,
    when,
)

from farehouse.functions.dates import month_label
from farehouse.functions.numbers import is_finite
from farehouse.models.marts import TOP_ROUTES, rank_routes
from farehouse.operators.frames import explode_variants, join_null_safe
from farehouse.operators.percentiles import compute_order_statistics, percentile
from farehouse.quality.rules import DISTANCE_BOUNDS
from farehouse.schemas import ROUTE
from farehouse.storage.scratch import materialize

_DURATION_PERCENTILES = (50, 90, 99)


def compute_rank_changes(fact: DataFrame, top: int = TOP_ROUTES) -> DataFrame:
    """Each month's top routes with their rank among all routes of the calendar month before."""
    by_month = Window.partitionBy(*ROUTE).orderBy("month")
    is_adjacent = lag("month").over(by_month) == add_months("month", -1)

    def month_before(column: str) -> Column:
        return when(is_adjacent, lag(column).over(by_month))

    return (
        rank_routes(fact)
        .select(
            month_label("month").alias("pickup_month"),
            "rank_in_month",
            *ROUTE,
            "trip_count",
            month_before("rank_in_month").alias("previous_rank"),
            coalesce(month_before("trip_count"), lit(0)).alias("previous_trip_count"),
        )
        .where(col("rank_in_month") <= top)
        .withColumn("places_gained", col("previous_rank") - col("rank_in_month"))
    )


def compute_duration_percentiles(fact: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of each route's duration, and its median distance."""
    measures = explode_variants(
        {"is_duration": lit(True), "value": col("trip_duration_min").cast("double")},
        {"is_duration": lit(False), "value": col("trip_distance")},
    )
    positions = {
        f"p{percent}": percentile(percent) for percent in _DURATION_PERCENTILES
    }
    found = compute_order_statistics(
        fact.select(*ROUTE, measures), (*ROUTE, "is_duration"), "value", positions
    )
    is_duration = col("is_duration")
    return found.groupBy(*ROUTE).agg(
        F.max("size").alias("trip_count"),
        *(
            F.max(when(is_duration, col(name)))
            .cast("bigint")
            .alias(f"{name}_duration_min")
            for name in positions
        ),
        F.max(when(~is_duration, col("p50"))).alias("p50_distance"),
    )


def find_fare_outliers(
    fact: DataFrame, min_trips: int = 5, factor: float = 2.0
) -> DataFrame:
    """The trips charged more than ``factor`` times the median of a route with enough trips."""
    trips = fact.where(is_finite("fare_amount"))
    medians = compute_order_statistics(
        trips, ROUTE, "fare_amount", {"median_fare": percentile(50)}
    )
    # Once stored, the medians are known to be small, and the trips need no shuffle by route.
    usual = materialize(medians.where(col("size") >= min_trips), "route-fares")
    too_dear = col("fare_amount") > factor * col("median_fare")
    return (
        # Unlike an inner join, a semi join moves ahead of any shuffle that made the trips.
        join_null_safe(trips, usual, ROUTE, "left_semi", too_dear)
        .join(usual, list(ROUTE))
        .select(
            "trip_sk",
            *ROUTE,
            "trip_distance",
            "fare_amount",
            col("size").alias("route_trips"),
            "median_fare",
            (col("fare_amount") / col("median_fare")).alias("fare_ratio"),
        )
    )


def detect_flat_fares(
    fact: DataFrame, min_trips: int = 5, min_spread: float = 0.5
) -> DataFrame:
    """The routes that are charged a flat fare instead of by the meter.

    Such a fare is paid on most of a route's trips, at least ``min_trips`` of them, although their
    distances have a standard deviation of ``min_spread`` miles or more. Trips without a plausible
    distance or a finite fare are left out.
    """
    miles = col("trip_distance")
    fares = (
        fact.where(
            (miles > 0) & (miles <= DISTANCE_BOUNDS.high) & is_finite("fare_amount")
        )
        .groupBy(*ROUTE, col("fare_amount").alias("flat_fare"))
        .agg(count("*").alias("flat_trips"), stddev_pop(miles).alias("distance_spread"))
    )
    commonest = F.max(struct("flat_trips", "flat_fare", "distance_spread")).alias(
        "commonest"
    )
    flat_trips = col("flat_trips")
    return (
        fares.groupBy(*ROUTE)
        .agg(F.sum(flat_trips).alias("route_trips"), commonest)
        .select(*ROUTE, "route_trips", "commonest.*")
        .where((flat_trips * 2 > col("route_trips")) & (flat_trips >= min_trips))
        .where(col("distance_spread") >= min_spread)
    )
