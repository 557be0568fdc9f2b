"""Approximate aggregates with bounded size and known error, and deterministic sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from farehouse.functions.dates import month_label, month_start
from farehouse.functions.numbers import is_finite
from farehouse.models.marts import sum_columns, trip_count
from farehouse.models.star import with_borough
from farehouse.operators.frames import explode_variants
from farehouse.schemas import ROUTE

_FARE_PERCENTILES = (50, 90, 99)

# 2**14 registers give a sketch of at most 16 kB with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_fare_quantiles(
    fact: DataFrame, dim_zone: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate fare quantiles per month and borough.

    Each estimate is an observed fare within ``rank_error`` of the target rank.
    """
    # Merging per-task sketches adds error, so request ten times the required accuracy.
    accuracy = int(10 / rank_error)
    probabilities = [percent / 100 for percent in _FARE_PERCENTILES]
    return (
        with_borough(fact.where(is_finite("fare_amount")), dim_zone)
        .groupBy(month_start("pickup_date").alias("pickup_month"), "pickup_borough")
        .agg(
            trip_count(),
            percentile_approx("fare_amount", probabilities, accuracy).alias("fares"),
        )
        .withColumn("pickup_month", month_label("pickup_month"))
        .withColumns(
            {
                f"fare_p{percent}": col("fares")[i]
                for i, percent in enumerate(_FARE_PERCENTILES)
            }
        )
        .drop("fares")
    )


def build_daily_route_sketches(fact: DataFrame) -> DataFrame:
    """Build a trip count and HyperLogLog route sketch per pickup date, to be stored for reuse."""
    sketch = hll_sketch_agg(xxhash64(*ROUTE), _HLL_LG_CONFIG_K).alias("routes")
    return fact.groupBy("pickup_date").agg(trip_count(), sketch)


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per day, per month and overall by merging the daily sketches."""
    labels = {
        "day": col("pickup_date").cast("string"),
        "month": month_label("pickup_date"),
        "all": lit("all"),
    }
    periods = (
        {"period_kind": lit(kind), "period_label": labels[kind]} for kind in labels
    )
    estimate = hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes")
    return (
        sketches.select(explode_variants(*periods), "trip_count", "routes")
        .groupBy("period_kind", "period_label")
        .agg(*sum_columns("trip_count"), estimate)
    )


def find_frequent_routes(fact: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return routes that account for at least ``1 / support_denominator`` of all trips.

    Route cardinality is bounded by the number of zones, so each task's partial counts are already
    bounded in size. They cost no more than a frequency sketch and are exact.
    """
    route_counts = fact.groupBy(*ROUTE).agg(count("*").alias("estimated_trips"))
    return route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("estimated_trips")).scalar()
    ).where(col("estimated_trips") * support_denominator >= col("total_trips"))


def stratified_sample(fact: DataFrame, rows_per_stratum: int = 20) -> DataFrame:
    """Sample the trips with the smallest keys per month and pickup zone, with sampling weights.

    Keys are hashes, so the sample is pseudorandom but deterministic. Spark applies the limit in
    each task before the shuffle, so busy zones do not cause shuffle skew.
    """
    stratum_cols = ["month", "pu_zone_id"]
    trips = fact.withColumn("month", month_start("pickup_date"))
    stratum_sizes = trips.groupBy(*stratum_cols).agg(count("*").alias("stratum_trips"))
    row_num = row_number().over(Window.partitionBy(*stratum_cols).orderBy("trip_sk"))
    sample_size = least("stratum_trips", lit(rows_per_stratum))
    return (
        trips.withColumn("place", row_num)
        .where(col("place") <= rows_per_stratum)
        .join(stratum_sizes, stratum_cols)
        .select(
            "trip_sk",
            month_label("month").alias("pickup_month"),
            "pu_zone_id",
            "total_amount",
            "stratum_trips",
            (col("stratum_trips") / sample_size).alias("sample_weight"),
        )
    )
