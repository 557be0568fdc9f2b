"""Reconciliation of tables that should be consistent with each other."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    to_date,
)

from farehouse.functions.dates import month_label
from farehouse.operators.frames import union_all
from farehouse.schemas import BUSINESS_KEY, TRIP_COLUMNS

RECONCILED_TABLES = (
    "fact_trip",
    "dim_date",
    "daily_metrics",
    "top_od_pairs_monthly",
    "card_vs_cash_share",
)

_MEASURES = (
    "fact_trips",
    "daily_trips",
    "top_pair_trips",
    "card_cash_trips",
    "daily_days",
    "dim_days",
)


def reconcile_marts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return monthly counts from each of the ``RECONCILED_TABLES`` and whether they reconcile."""

    def select_measures(df: DataFrame, month: Column, **measures: Column) -> DataFrame:
        measure_columns = (value.alias(name) for name, value in measures.items())
        return df.select(month.alias("pickup_month"), *measure_columns)

    month = col("pickup_month")
    trips = col("trip_count")
    one = lit(1)
    pickup_month = month_label("pickup_date")
    daily_counts_df = tables["fact_trip"].groupBy("pickup_date").count()
    measures_df = union_all(
        [
            select_measures(daily_counts_df, pickup_month, fact_trips=col("count")),
            select_measures(
                tables["daily_metrics"], pickup_month, daily_trips=trips, daily_days=one
            ),
            select_measures(
                tables["top_od_pairs_monthly"], month, top_pair_trips=trips
            ),
            select_measures(
                tables["card_vs_cash_share"],
                month,
                card_cash_trips=trips,
                stated_trips=col("month_trip_count"),
            ),
            select_measures(tables["dim_date"], month_label("date_day"), dim_days=one),
        ]
    )
    monthly_df = measures_df.groupBy("pickup_month").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _MEASURES),
        F.min("stated_trips").alias("least_stated"),
        F.max("stated_trips").alias("most_stated"),
    )
    fact_trips = col("fact_trips")
    is_reconciled = (
        (col("daily_trips") == fact_trips)
        & (col("daily_days") == col("dim_days"))
        & (greatest("top_pair_trips", "card_cash_trips") <= fact_trips)
        & (coalesce("least_stated", fact_trips) == fact_trips)
        & (coalesce("most_stated", fact_trips) == fact_trips)
    )
    return monthly_df.select(
        "pickup_month", *_MEASURES, is_reconciled.alias("reconciled")
    )


def reconcile_feed(feed_df: DataFrame, file_df: DataFrame) -> DataFrame:
    """Reconcile staged feed trips against the monthly file, per pickup date and vendor.

    A trip matches if any feed row equals any file row on every trip column. The inputs are
    unioned and aggregated instead of joined, so duplicates cannot cause join fan-out.
    """
    in_feed = col("in_feed")
    in_file = col("in_file")
    is_match = col("agrees")
    combined_df = feed_df.select(*TRIP_COLUMNS, lit(True).alias("is_feed")).unionByName(
        file_df.select(*TRIP_COLUMNS, lit(False).alias("is_feed"))
    )
    versions_df = combined_df.groupBy(*TRIP_COLUMNS).agg(
        bool_or("is_feed").alias("in_feed"), bool_or(~col("is_feed")).alias("in_file")
    )
    trips_df = versions_df.groupBy(*BUSINESS_KEY).agg(
        bool_or(in_feed & in_file).alias("agrees"),
        bool_or(in_feed).alias("in_feed"),
        bool_or(in_file).alias("in_file"),
    )
    return trips_df.groupBy(to_date("pickup_ts").alias("pickup_date"), "vendor_id").agg(
        count_if(~in_file).alias("feed_only"),
        count_if(~in_feed).alias("file_only"),
        count_if(is_match).alias("agreeing"),
        count_if(in_feed & in_file & ~is_match).alias("conflicting"),
    )
