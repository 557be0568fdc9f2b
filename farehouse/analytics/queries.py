"""Reports over the star schema, each computed from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import demand, estimates, fleet, network, revenue, routes
from farehouse.analytics.near_duplicates import find_near_duplicate_groups
from farehouse.dataset import Dataset
from farehouse.models.star import build_date_dimension
from farehouse.models.zone_history import build_zone_history
from farehouse.storage.scratch import create_scratch_table
from farehouse.storage.table import by_month_of


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips, revenue and mean duration by pickup and dropoff borough."""
    data = Dataset(spark, data_dir)
    return revenue.aggregate_borough_flows(data.fact, data.dim_zone)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue from pickup zone to borough, month and grand total."""
    data = Dataset(spark, data_dir)
    return revenue.rollup(data.fact, data.dim_zone)


def borough_revenue_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips and revenue by the pickup zone's borough as of pickup time."""
    data = Dataset(spark, data_dir)
    history = build_zone_history(data.dim_zone, data.zone_revisions)
    return revenue.aggregate_by_borough_at_pickup(data.fact, data.dim_zone, history)


def tip_rate_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card tip rates by borough and hour, robust to outliers from very small fares."""
    data = Dataset(spark, data_dir)
    return revenue.compute_robust_tip_rates(data.fact, data.dim_zone)


def zone_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand per zone for weekdays and weekends."""
    data = Dataset(spark, data_dir)
    return demand.compute_hourly_profile(
        data.fact, data.dim_zone, build_date_dimension(data.silver)
    )


def zone_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips per pickup zone with 7-day trend metrics and month-to-date revenue."""
    return demand.compute_daily_trend(Dataset(spark, data_dir).fact)


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropoffs minus pickups per zone and hour, showing cab surpluses and shortages."""
    return demand.compute_hourly_net_flow(Dataset(spark, data_dir).fact)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per day, a lower bound on the required fleet size."""
    return fleet.compute_peak_concurrency(Dataset(spark, data_dir).fact)


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait from a dropoff to the same vendor's next pickup in that zone."""
    return fleet.compute_next_pickup_waits(Dataset(spark, data_dir).fact)


def borough_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average speed by pickup borough and hour for weekdays and weekends."""
    data = Dataset(spark, data_dir)
    return fleet.compute_speed_profile(data.fact, data.dim_zone)


def od_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month rank changes for each month's top origin-destination pairs."""
    return routes.compute_rank_changes(Dataset(spark, data_dir).fact)


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duration percentiles and median distance per route."""
    return routes.compute_duration_percentiles(Dataset(spark, data_dir).fact)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is more than twice the route median."""
    return routes.find_fare_outliers(Dataset(spark, data_dir).fact)


def flat_fare_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes where most trips have the same fare regardless of distance, e.g. to airports."""
    return routes.detect_flat_fares(Dataset(spark, data_dir).fact)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on the trip-weighted route graph."""
    data = Dataset(spark, data_dir)
    return network.compute_zone_pagerank(data.fact, data.dim_zone)


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zone-to-zone travel-time matrix, including pairs with too few direct trips."""
    return network.find_fastest_paths(Dataset(spark, data_dir).fact)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per month and pickup borough, within 0.1% rank error."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_fare_quantiles(data.fact, data.dim_zone)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct routes within 5% from stored daily sketches."""
    sketch_table = create_scratch_table(
        spark, "route_sketches", by_month_of("pickup_date")
    )
    sketch_table.overwrite(
        estimates.build_daily_route_sketches(Dataset(spark, data_dir).fact)
    )
    return estimates.estimate_distinct_routes(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of all trips."""
    return estimates.find_frequent_routes(Dataset(spark, data_dir).fact)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted audit sample stratified by month and pickup zone."""
    return estimates.stratified_sample(Dataset(spark, data_dir).fact)


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate trips using a one-minute tolerance on pickup and dropoff times."""
    return find_near_duplicate_groups(Dataset(spark, data_dir).fact)
