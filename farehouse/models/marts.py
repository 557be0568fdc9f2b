"""The four analytics marts.

Each starts with one aggregation over the trips, which Spark partially aggregates before the shuffle.
Later joins and windows run only at date, zone or route grain, regardless of the number of trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    try_divide,
    when,
)

from farehouse.functions.dates import month_label, month_start
from farehouse.models.star import with_borough
from farehouse.operators.frames import explode_variants
from farehouse.schemas import ROUTE

# The payment codes whose shares are reported.
CARD, CASH = 1, 2
PAYMENT_LABELS = {CARD: "card", CASH: "cash"}

TOP_ROUTES = 10

# The fact table columns that the marts read.
MART_INPUTS = (
    "pickup_date",
    "pickup_hour",
    *ROUTE,
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
)


def trip_count() -> Column:
    return count("*").alias("trip_count")


def revenue_agg() -> Column:
    return F.sum("total_amount").alias("revenue")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum of each column aliased to its own name, for rolling up counts and sums."""
    return [F.sum(column).alias(column) for column in columns]


def _ratio(numerator: str, denominator: str) -> Column:
    return when(col(denominator) > 0, col(numerator) / col(denominator))


def _round_columns(df: DataFrame, **decimals: int) -> DataFrame:
    return df.withColumns(
        {name: F.round(name, scale) for name, scale in decimals.items()}
    )


def _aggregate_by_date(trips: DataFrame, *aggs: Column) -> DataFrame:
    return trips.groupBy("pickup_date").agg(trip_count(), *aggs)


def _revenue_aggs() -> list[Column]:
    return [
        revenue_agg(),
        avg(_ratio("fare_amount", "trip_distance")).alias("avg_fare_per_mile"),
    ]


def _payment_count_aggs() -> list[Column]:
    payment = col("payment_type")
    return [
        count_if(payment == code).alias(label) for code, label in PAYMENT_LABELS.items()
    ]


def daily_totals(trips: DataFrame) -> DataFrame:
    """Compute the totals per pickup date for both daily metrics and payment shares in one scan."""
    return _aggregate_by_date(trips, *_revenue_aggs(), *_payment_count_aggs())


def daily_metrics(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and average fare per mile (where distance > 0) by pickup date."""
    return daily_metrics_from_totals(_aggregate_by_date(trips, *_revenue_aggs()))


def daily_metrics_from_totals(totals: DataFrame) -> DataFrame:
    return _round_columns(
        totals.drop(*PAYMENT_LABELS.values()), revenue=2, avg_fare_per_mile=4
    )


def rank_routes(fact: DataFrame) -> DataFrame:
    """Rank the routes within each ``month`` by trip count, then revenue, then zone ids."""
    month = month_start("pickup_date").alias("month")
    routes = _round_columns(
        fact.groupBy(month, *ROUTE).agg(trip_count(), revenue_agg()), revenue=2
    )
    rank_window = Window.partitionBy("month").orderBy(
        desc("trip_count"), desc_nulls_last("revenue"), *ROUTE
    )
    return routes.withColumn("rank_in_month", row_number().over(rank_window))


def top_routes(fact: DataFrame, top: int = TOP_ROUTES) -> DataFrame:
    """Return each month's busiest origin-destination pairs."""
    top_ranked = rank_routes(fact).where(col("rank_in_month") <= top)
    return top_ranked.select(month_label("month").alias("pickup_month"), "*").drop(
        "month"
    )


def compute_tip_rates(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Average each trip's tip as a percentage of its fare, by pickup borough and hour."""
    return tip_rates_from_sums(compute_tip_sums(fact), dim_zone)


def compute_tip_sums(fact: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Compute additive partial aggregates for the tip rates, per pickup zone and hour."""
    tip_rate = _ratio("tip_amount", "fare_amount") * 100
    return fact.groupBy(*extra_group_cols, "pu_zone_id", "pickup_hour").agg(
        trip_count(),
        F.sum(tip_rate).alias("rate_sum"),
        count(tip_rate).alias("rated_trips"),
    )


def tip_rates_from_sums(tip_sums: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Roll up the output of ``compute_tip_sums`` into tip rates by pickup borough and hour."""
    mean_rate = try_divide(F.sum("rate_sum"), F.sum("rated_trips"))
    return (
        with_borough(tip_sums, dim_zone)
        .groupBy("pickup_borough", "pickup_hour")
        .agg(*sum_columns("trip_count"), F.round(mean_rate, 2).alias("tip_rate_pct"))
    )


def payment_shares(trips: DataFrame) -> DataFrame:
    """Compute card and cash trips as percentages of each month's trips across all payment types."""
    return payment_shares_from_totals(_aggregate_by_date(trips, *_payment_count_aggs()))


def payment_shares_from_totals(totals: DataFrame) -> DataFrame:
    monthly_totals = totals.groupBy(month_start("pickup_date").alias("month")).agg(
        F.sum("trip_count").alias("month_trip_count"),
        *sum_columns(*PAYMENT_LABELS.values())
    )
    payment_methods = (
        {
            "payment_type": lit(code),
            "payment_label": lit(label),
            "trip_count": col(label),
        }
        for code, label in PAYMENT_LABELS.items()
    )
    month = month_label("month").alias("pickup_month")
    return (
        monthly_totals.select(
            month, explode_variants(*payment_methods), "month_trip_count"
        )
        .where(col("trip_count") > 0)
        .withColumn(
            "share_pct", F.round(_ratio("trip_count", "month_trip_count") * 100, 2)
        )
    )


def build_marts(fact: DataFrame, dim_zone: DataFrame) -> dict[str, DataFrame]:
    """Build the four marts, keyed by table name."""
    return {
        "daily_metrics": daily_metrics(fact),
        "top_od_pairs_monthly": top_routes(fact),
        "tip_rate_borough_hour": compute_tip_rates(fact, dim_zone),
        "card_vs_cash_share": payment_shares(fact),
    }
