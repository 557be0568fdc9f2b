"""Detect duplicate trips that exact deduplication misses because their timestamps differ slightly.

Group counts are materialized before being joined back to the trips. Spark can then broadcast them
if they are small, or split skewed partitions if they are not; it does neither while one side of the
join is still an aggregate.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from farehouse.functions.clock import MICROSECOND, MINUTE, time_bucket
from farehouse.functions.keys import concat_key_parts, trip_key
from farehouse.models.star import FACT_BUSINESS_KEY
from farehouse.operators.frames import ROWS_PER_TASK, union_all
from farehouse.operators.proximity import with_cluster
from farehouse.schemas import BUSINESS_KEY
from farehouse.storage.scratch import materialize

# Columns that must match exactly between duplicates: the business key without its timestamps.
_BLOCKING_COLUMNS = (
    "vendor_id",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
    "total_amount",
)

# Width of the time buckets within which each block is sorted, as a multiple of the tolerance.
_TIME_BUCKET_WIDTH = 1440

# A (block, time bucket) bin is skewed at this many sampled rows: about ROWS_PER_TASK / 5 trips.
_SKEW_SAMPLE_THRESHOLD = 20


def find_near_duplicate_groups(
    fact: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Return every trip that has near-duplicates, with its group's size and earliest trip.

    Two trips match if they share a blocking key and both their pickup and dropoff times are within
    ``tolerance``. Groups are the connected components of these matches.
    """
    candidates = materialize(_find_candidates(fact, tolerance), "runs")
    resolved = candidates.where(isnotnull("group_sk")).select(
        "trip_sk", "group_sk", "group_size"
    )
    grouped = resolved.unionByName(
        _cluster_candidates(candidates.where(isnull("group_sk")), tolerance)
    )
    return grouped.withColumn("is_first", col("trip_sk") == col("group_sk"))


def _cluster_candidates(candidates: DataFrame, tolerance: timedelta) -> DataFrame:
    """Cluster trips into duplicate groups, handling arbitrary match graphs and dense blocks."""
    points = candidates.select(
        "trip_sk",
        concat_key_parts(*map(col, _BLOCKING_COLUMNS)).alias("block"),
        time_bucket("pickup_ts", MICROSECOND).alias("x"),
        time_bucket("dropoff_ts", MICROSECOND).alias("y"),
    )
    trips = with_cluster(points, tolerance // MICROSECOND)
    groups = trips.groupBy("cluster").agg(
        min_by("trip_sk", struct("x", "y")).alias("group_sk"),
        count("*").alias("group_size"),
    )
    groups = materialize(groups.where(col("group_size") > 1), "groups")
    return trips.join(groups, "cluster").select("trip_sk", "group_sk", "group_size")


def _find_candidates(fact: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return candidate duplicates, with ``group_sk`` and ``group_size`` for resolved groups.

    Trips in skewed bins are passed through unresolved, so no single task has to sort them all.
    """
    keys = materialize(fact.select(*FACT_BUSINESS_KEY).toDF(*BUSINESS_KEY), "trip-keys")
    trips = keys.withColumn(
        "period", time_bucket("pickup_ts", tolerance * _TIME_BUCKET_WIDTH)
    )
    trips = trips.withColumn("bin", xxhash64(*_BLOCKING_COLUMNS, "period"))
    sample = trips.sample(min(1.0, 5 * _SKEW_SAMPLE_THRESHOLD / ROWS_PER_TASK), seed=0)
    skewed_counts = (
        sample.groupBy("bin").count().where(col("count") >= _SKEW_SAMPLE_THRESHOLD)
    )
    skewed_bins = materialize(skewed_counts.select("bin"), "crowded-bins")

    num_partitions = max(
        keys.count() // ROWS_PER_TASK, fact.sparkSession.sparkContext.defaultParallelism
    )
    unskewed_trips = trips.join(skewed_bins, "bin", "left_anti")
    runs = _resolve_runs(unskewed_trips.repartition(num_partitions, "bin"), tolerance)
    candidates = union_all(
        [runs, trips.join(skewed_bins, "bin", "left_semi").select(*BUSINESS_KEY)]
    )
    return candidates.withColumn("trip_sk", trip_key())


def _resolve_runs(trips: DataFrame, tolerance: timedelta) -> DataFrame:
    """Sessionize each block and ``period`` into runs, splitting at pickup gaps above ``tolerance``.

    Matches stay within a run unless it is near a period boundary. Away from boundaries, single-trip
    runs are dropped, and a run in which every trip matches the previous one is a complete group.
    All other runs are left unresolved, with a null ``group_sk``.
    """
    tolerance_us = tolerance // MICROSECOND
    x = col("x")
    y = col("y")
    period_us = tolerance_us * _TIME_BUCKET_WIDTH
    period_window = Window.partitionBy("bin", *_BLOCKING_COLUMNS, "period").orderBy(
        "x", "y"
    )
    run_window = Window.partitionBy("bin", *_BLOCKING_COLUMNS, "period", "run")

    def is_within_tolerance(left: Column, right: Column) -> Column:
        return coalesce(F.abs(left - right) <= tolerance_us, lit(False))

    time_cols = {
        "x": time_bucket("pickup_ts", MICROSECOND),
        "y": time_bucket("dropoff_ts", MICROSECOND),
    }
    proximity_flags = {
        "follows": is_within_tolerance(x, lag(x).over(period_window)),
        "precedes": is_within_tolerance(x, lead(x).over(period_window)),
        "ends_alike": is_within_tolerance(y, lag(y).over(period_window)),
        "at_edge": ~(x % period_us).between(tolerance_us, period_us - tolerance_us - 1),
    }
    continues_run = col("follows")
    near_boundary = col("at_edge")
    is_resolved = bool_and(~near_boundary & (~continues_run | col("ends_alike"))).over(
        run_window
    )
    first_trip_sk = min_by(trip_key(), struct(x, y)).over(run_window)
    return (
        trips.withColumns(time_cols)
        .withColumns(proximity_flags)
        .where(continues_run | col("precedes") | near_boundary)
        .withColumn("run", count_if(~continues_run).over(period_window))
        .select(
            *BUSINESS_KEY,
            when(is_resolved, first_trip_sk).alias("group_sk"),
            count("*").over(run_window).alias("group_size"),
        )
    )
