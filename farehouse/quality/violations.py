"""Data quality violations in staged rows, with enough detail to report them to a vendor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from farehouse.functions.dates import month_label
from farehouse.models.silver import ZONE_ROLES
from farehouse.models.staging import with_trip_times
from farehouse.operators.frames import explode_variants
from farehouse.quality.rules import (
    ACCEPTED_PAYMENT,
    PLAUSIBLE_DISTANCE,
    PLAUSIBLE_DURATION,
)
from farehouse.schemas import BUSINESS_KEY, TRIP_COLUMNS


def find_distance_violations(staged_df: DataFrame) -> DataFrame:
    """Return rows whose distance is out of range or NaN."""
    return PLAUSIBLE_DISTANCE.violations(staged_df)


def find_duration_violations(staged_df: DataFrame) -> DataFrame:
    """Return rows whose duration, measured in minute boundaries crossed, is out of range."""
    return PLAUSIBLE_DURATION.violations(with_trip_times(staged_df)).select(
        *staged_df.columns
    )


def find_payment_type_violations(staged_df: DataFrame) -> DataFrame:
    """Return the row count and percentage of each invalid payment code per file and vendor."""
    invalid_code = when(ACCEPTED_PAYMENT.fails(), col("payment_type")).alias(
        "payment_type"
    )
    vendor_month_window = Window.partitionBy("source_month", "vendor_id")
    return (
        staged_df.groupBy("source_month", "vendor_id", invalid_code)
        .agg(count("*").alias("failed_rows"))
        .withColumn("vendor_rows", F.sum("failed_rows").over(vendor_month_window))
        .where(isnotnull("payment_type"))
        .withColumn("failed_pct", col("failed_rows") / col("vendor_rows") * 100)
    )


def find_duplicate_keys(staged_df: DataFrame) -> DataFrame:
    """Return duplicate business keys with their counts of ``copies`` and distinct ``versions``.

    Both aggregations combine hot keys map-side before the shuffle. Months are compared as dates
    because min/max on strings would prevent hash aggregation.
    """
    month = col("source_month").cast("date")
    versions_df = staged_df.groupBy(*TRIP_COLUMNS).agg(
        count("*").alias("copies"),
        F.min(month).alias("first"),
        F.max(month).alias("last"),
    )
    trips_df = versions_df.groupBy(*BUSINESS_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return trips_df.where(col("copies") > 1).select(
        *BUSINESS_KEY,
        "copies",
        "versions",
        month_label("first").alias("first_source_month"),
        month_label("last").alias("last_source_month"),
    )


def find_orphan_zone_ids(staged_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return zone IDs missing from the lookup, with row count and pickup time range per role."""
    role_variants = (
        {"zone_role": lit(role), "location_id": col(column)}
        for role, column in ZONE_ROLES.items()
    )
    return (
        staged_df.select(explode_variants(*role_variants), "pickup_ts")
        .where(isnotnull("location_id"))
        .groupBy("zone_role", "location_id")
        .agg(
            count("*").alias("row_count"),
            F.min("pickup_ts").alias("first_pickup_ts"),
            F.max("pickup_ts").alias("last_pickup_ts"),
        )
        .join(zones_df, "location_id", "left_anti")
        .select(
            "zone_role", "location_id", "row_count", "first_pickup_ts", "last_pickup_ts"
        )
    )
