"""Audits of rows dropped during cleaning, mismatched totals, refunds and revenue adjustments."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    signum,
    to_date,
    when,
)

from farehouse.functions.clock import elapsed_minutes, minute_marks
from farehouse.functions.dates import month_label, month_start
from farehouse.models.marts import trip_count
from farehouse.models.silver import (
    DURATION_BOUNDS,
    first_failed_rule,
    filter_valid_trips,
    with_zone_rejection_reason,
)
from farehouse.models.staging import with_trip_times
from farehouse.models.star import FACT_BUSINESS_KEY, FACT_COLUMN_RENAMES, look_up_trips
from farehouse.operators.frames import explode_variants, join_null_safe, union_all
from farehouse.schemas import BUSINESS_KEY, CHARGES
from farehouse.storage.scratch import materialize

# Larger amounts are meter faults and could overflow when summed as cents.
MAX_AUDITED_AMOUNT = 1e9


def reconcile_staged_rows(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Return staged row counts and amounts by source file and outcome: kept or rejection reason.

    All valid rows are first counted as 'duplicate'. Offsetting adjustments then reclassify one row
    per trip as 'kept' or 'bad_zone', which avoids ranking the duplicates. Counts are aggregated per
    distinct amount, so the adjustments cancel exactly.
    """
    initial_outcomes = with_trip_times(staged).select(
        "source_month",
        "total_amount",
        coalesce(first_failed_rule(), lit("duplicate")).alias("outcome"),
        lit(1).alias("rows"),
    )
    latest_month = month_label(F.max(col("source_month").cast("date")))
    deduplicated = (
        filter_valid_trips(staged)
        .groupBy(*BUSINESS_KEY)
        .agg(latest_month.alias("source_month"))
    )
    final_outcome = when(isnull("reason"), "kept").otherwise("bad_zone")
    adjustments = with_zone_rejection_reason(deduplicated, zones).select(
        "source_month",
        "total_amount",
        explode_variants(
            {"outcome": lit("duplicate"), "rows": lit(-1)},
            {"outcome": final_outcome, "rows": lit(1)},
        ),
    )
    return (
        initial_outcomes.unionByName(adjustments)
        .groupBy("source_month", "outcome", "total_amount")
        .agg(F.sum("rows").alias("rows"))
        .where(col("rows") > 0)
        .groupBy("source_month", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") * col("total_amount")).alias("amount"),
        )
    )


def compare_duration_rules(staged: DataFrame) -> DataFrame:
    """Compare the rows kept and the minutes reported by each duration rule, per source file."""
    minute_boundaries = col("marks")
    elapsed = col("elapsed")
    kept_by = (
        when(elapsed <= DURATION_BOUNDS.high, "both")
        .when(minute_boundaries <= DURATION_BOUNDS.high, "marks_only")
        .otherwise("neither")
    )
    return (
        staged.where(col("dropoff_ts") >= col("pickup_ts"))
        .withColumn("marks", minute_marks("pickup_ts", "dropoff_ts"))
        .withColumn("elapsed", elapsed_minutes("pickup_ts", "dropoff_ts"))
        .groupBy("source_month", kept_by.alias("kept_by"))
        .agg(
            count("*").alias("row_count"),
            F.sum(minute_boundaries).alias("marks_minutes"),
            F.sum(elapsed).alias("elapsed_minutes"),
            count_if(minute_boundaries > elapsed).alias("longer_by_marks"),
        )
    )


def _to_cents(amount_col: str) -> Column:
    # Round half away from zero, avoiding the per-row decimal conversion in ``round``.
    return (col(amount_col) * 100 + signum(amount_col) / 2).cast("bigint")


def audit_total_amounts(fact: DataFrame) -> DataFrame:
    """Count trips whose total differs from their summed charges in cents, by month and vendor."""
    range_checks = (
        isnull(amount_col) | (F.abs(amount_col) <= MAX_AUDITED_AMOUNT)
        for amount_col in (*CHARGES, "total_amount")
    )
    charged_cents = sum(coalesce(_to_cents(charge), lit(0)) for charge in CHARGES)
    gap = col("gap")
    return (
        fact.withColumn(
            "gap",
            when(
                reduce(operator.and_, range_checks),
                _to_cents("total_amount") - charged_cents,
            ),
        )
        .groupBy(month_start("pickup_date").alias("pickup_month"), "vendor_id")
        .agg(
            trip_count(),
            count_if(gap.isNull()).alias("unchecked"),
            count_if(gap > 0).alias("overcharged"),
            count_if(gap < 0).alias("undercharged"),
            coalesce(F.sum(gap), lit(0)).alias("net_gap_cents"),
        )
        .withColumn("pickup_month", month_label("pickup_month"))
    )


def _rekey_refunds(staged: DataFrame) -> DataFrame:
    """Return each refund row with the business key of the fact row it would reverse."""
    return (
        staged.where(col("fare_amount") < 0)
        .withColumns(
            {
                amount_col: -col(amount_col)
                for amount_col in ("fare_amount", "total_amount")
            }
        )
        .withColumnsRenamed(FACT_COLUMN_RENAMES)
    )


def find_refunded_trips(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Return trips reversed by a refund: a staged row with the same key but negated amounts."""
    reversals = materialize(
        _rekey_refunds(staged)
        .groupBy(*FACT_BUSINESS_KEY)
        .agg(
            count("*").alias("refund_rows"),
            F.min("source_month").alias("first_refund_month"),
        ),
        "reversals",
    )
    return join_null_safe(
        look_up_trips(fact, reversals), reversals, FACT_BUSINESS_KEY
    ).select(
        "trip_sk",
        "pickup_date",
        "vendor_id",
        "total_amount",
        "refund_rows",
        "first_refund_month",
    )


def revenue_bridge(
    fact: DataFrame, corrections: DataFrame, staged: DataFrame
) -> DataFrame:
    """Reconcile trips and revenue by pickup month: reported - withdrawn + added - refunded = net.

    ``fact`` is as originally reported, and ``corrections`` holds each trip's effective correction.
    Refunds apply only to trips that are active after the corrections, so nothing is deducted twice.
    """
    flagged_keys = union_all(
        [
            fact.select(*FACT_BUSINESS_KEY, lit(True).alias("reported")),
            corrections.select(*FACT_BUSINESS_KEY, (~col("is_void")).alias("upserted")),
            _rekey_refunds(staged).select(
                *FACT_BUSINESS_KEY, lit(True).alias("refunded")
            ),
        ]
    )
    trips = flagged_keys.groupBy(*FACT_BUSINESS_KEY).agg(
        *(F.max(flag).alias(flag) for flag in ("reported", "upserted", "refunded"))
    )

    is_reported = isnotnull("reported")
    is_refunded = isnotnull("refunded")
    is_active = coalesce("upserted", is_reported)
    steps = {
        "reported": is_reported,
        "withdrawn": is_reported & ~is_active,
        "added": is_active & ~is_reported,
        "refunded": is_active & is_refunded,
        "net": is_active & ~is_refunded,
    }
    agg_exprs = []
    for step, condition in steps.items():
        amount = coalesce(F.sum(when(condition, col("total_amount"))), lit(0.0))
        agg_exprs += [
            count_if(condition).alias(f"{step}_trips"),
            amount.alias(f"{step}_revenue"),
        ]
    return (
        trips.where(is_reported | is_active)
        .groupBy(month_start(to_date("pickup_ts")).alias("pickup_month"))
        .agg(*agg_exprs)
        .withColumn("pickup_month", month_label("pickup_month"))
    )
