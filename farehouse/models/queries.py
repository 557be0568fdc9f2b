"""Queries that compute each warehouse model from a directory of source tables.

Models that the warehouse persists are written to a scratch table and then read back.
"""

from pyspark.sql import DataFrame, SparkSession

from farehouse.dataset import ALL_MONTHS, INITIAL_MONTHS, Dataset
from farehouse.models import marts
from farehouse.models.corrections import validate_corrections, build_version_history
from farehouse.models.silver import clean_single_month
from farehouse.models.staging import stage_months, stage_single_month
from farehouse.models.star import (
    build_date_dimension,
    format_dates_for_export,
    build_trip_facts,
)
from farehouse.models.zone_history import build_zone_history
from farehouse.storage.outputs import write_parquet
from farehouse.storage.scratch import create_scratch_folder, create_scratch_table
from farehouse.storage.table import BY_PICKUP_DATE, Partitioning


def _write_and_read_back(
    rows: DataFrame, name: str, partitioning: Partitioning | None = None
) -> DataFrame:
    return (
        create_scratch_table(rows.sparkSession, name, partitioning)
        .overwrite(rows)
        .read()
    )


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the first three monthly files in the staging schema."""
    return Dataset(spark, data_dir).staged


def stg_trips_single_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first month's rows with pickup date, pickup hour and elapsed minutes."""
    return stage_single_month(
        Dataset(spark, data_dir).delivered_month(INITIAL_MONTHS[0])
    )


def stg_trips_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all four files with their optional columns, handling schema drift in the last one."""
    month_paths = Dataset(spark, data_dir, ALL_MONTHS).catalogue.months
    return stage_months(spark, month_paths, keep_optional=True)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each valid trip between known zones."""
    return _write_and_read_back(
        Dataset(spark, data_dir).silver, "silver_trips", BY_PICKUP_DATE
    )


def silver_trips_single_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the first month using elapsed durations and write it partitioned by pickup date."""
    staged = stg_trips_single_month(spark, data_dir)
    trips = clean_single_month(staged, Dataset(spark, data_dir).zones)
    return write_parquet(
        trips, f"{create_scratch_folder(spark, 'silver')}/trips", ["pickup_date"]
    )


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver trips as fact rows with hashed surrogate keys."""
    trips = build_trip_facts(BY_PICKUP_DATE.arrange(Dataset(spark, data_dir).silver))
    return (
        create_scratch_table(spark, "fact_trip", BY_PICKUP_DATE)
        .overwrite(trips, arranged=True)
        .read()
    )


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone dimension."""
    return _write_and_read_back(Dataset(spark, data_dir).dim_zone, "dim_zone")


def dim_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 zone dimension, with each version's validity period."""
    dataset = Dataset(spark, data_dir)
    return _write_and_read_back(
        build_zone_history(dataset.dim_zone, dataset.zone_revisions), "dim_zone_history"
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pickup dates in silver, with their calendar attributes."""
    return _write_and_read_back(
        build_date_dimension(Dataset(spark, data_dir).silver), "dim_date"
    )


def dim_date_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension in its export format, with weekday numbers and names."""
    return format_dates_for_export(
        build_date_dimension(Dataset(spark, data_dir).silver)
    )


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue and average fare per mile for each pickup date."""
    return marts.daily_metrics(Dataset(spark, data_dir).fact)


def top_od_pairs_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten busiest origin-destination pairs."""
    return marts.top_routes(Dataset(spark, data_dir).fact)


def tip_rate_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tip rate by pickup borough and hour of day."""
    dataset = Dataset(spark, data_dir)
    return marts.compute_tip_rates(dataset.fact, dataset.dim_zone)


def card_vs_cash_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly shares of trips paid by card and by cash."""
    return marts.payment_shares(Dataset(spark, data_dir).fact)


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit history of every corrected trip."""
    dataset = Dataset(spark, data_dir)
    return build_version_history(
        dataset.fact, validate_corrections(dataset.corrections, dataset.zones)
    )
