"""Monthly batch job: land, stage, validate, clean and publish one monthly file."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farehouse.functions.dates import month_label, month_start
from farehouse.models.marts import daily_metrics, payment_shares
from farehouse.models.silver import DURATION_BOUNDS, Bounds, clean_single_month
from farehouse.models.staging import stage_single_month, stage_zones
from farehouse.plans.exports import EXPORT_ORDER
from farehouse.plans.landing import land_sources
from farehouse.quality.checks import Severity
from farehouse.quality.gate import run_gate
from farehouse.quality.rules import staging_checks
from farehouse.session import run_concurrently
from farehouse.sources.catalogue import Catalogue, first_day
from farehouse.storage.outputs import (
    replace_partitions,
    write_parquet,
    write_sorted_csv,
)
from farehouse.storage.table import Table


class MonthlyOutputs(NamedTuple):
    """The outputs of a run, read back from storage."""

    checks: DataFrame
    silver_trips: DataFrame
    silver_zones: DataFrame
    daily_metrics: DataFrame
    card_vs_cash_share: DataFrame


def run_monthly_batch(
    spark: SparkSession,
    month: str,
    trips_path: str,
    zones_path: str,
    root: str,
    duration: Bounds = DURATION_BOUNDS,
    severity: Severity = Severity.ERROR,
    keep_other_months: bool = False,
) -> MonthlyOutputs:
    """Process one month into ``raw``, ``audit``, ``silver`` and ``output`` under ``root``.

    Each step reads the previous step's output, so the sources are read once and the reports match
    the stored silver trips exactly. With severity ERROR, a failed staging check raises
    ``QualityError`` before silver is modified.

    By default, a run overwrites every output. With ``keep_other_months`` it overwrites only the
    partitions for ``month``, reads no stored trips from other months, and filters out source trips
    dated outside ``month``.
    """
    catalogue = Catalogue({month: trips_path}, zones_path)
    raw_trips, raw_zones = land_sources(spark, catalogue, f"{root}/raw").values()
    staged = stage_single_month(raw_trips)
    zones = stage_zones(raw_zones).drop("service_zone")

    checks = Table(spark, f"{root}/audit/staging_checks/{month}")
    run_gate(staged, staging_checks(duration), "stg_trips", checks, severity)

    def write_output(
        df: DataFrame, name: str, partition_col: str, is_small: bool = False
    ) -> DataFrame:
        if keep_other_months:
            return replace_partitions(df, f"{root}/{name}", partition_col, month)
        return write_parquet(df, f"{root}/{name}", [partition_col], arranged=is_small)

    def publish_report(name: str, report: DataFrame, month_col: Column) -> DataFrame:
        by_month = report.withColumn("pickup_month", month_col)
        stored = write_output(
            by_month, f"output/{name}", "pickup_month", is_small=True
        ).select(*report.columns)
        write_sorted_csv(stored, f"{root}/output/csv/{name}", EXPORT_ORDER[name])
        return stored

    month_filter = (
        month_start("pickup_date") == first_day(month)
        if keep_other_months
        else lit(True)
    )
    cleaned = clean_single_month(staged.where(month_filter), zones, duration)
    silver_trips, silver_zones = run_concurrently(
        spark,
        [
            partial(write_output, cleaned, "silver/trips", "pickup_date"),
            partial(write_parquet, zones, f"{root}/silver/zones"),
        ],
    )
    trips = silver_trips.where(month_filter)
    reports = run_concurrently(
        spark,
        [
            partial(
                publish_report,
                "daily_metrics",
                daily_metrics(trips),
                month_label("pickup_date"),
            ),
            partial(
                publish_report,
                "card_vs_cash_share",
                payment_shares(trips),
                col("pickup_month"),
            ),
        ],
    )
    return MonthlyOutputs(checks.read(), silver_trips, silver_zones, *reports)
