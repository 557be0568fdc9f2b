"""Merge late-arriving corrections into the fact table and restate the affected daily metrics."""

from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date

from farehouse.functions.clock import timestamp_ntz_lit
from farehouse.models.corrections import (
    filter_accepted_corrections,
    validate_corrections,
    get_latest_corrections,
)
from farehouse.models.marts import daily_metrics
from farehouse.operators.merge import filter_new_rows
from farehouse.plans.fact_store import FactStore
from farehouse.plans.layout import Warehouse
from farehouse.session import run_concurrently
from farehouse.storage.scratch import held, materialize
from farehouse.storage.table import Table

# Fact table property holding the maximum ``ingested_at`` merged so far.
CORRECTION_WATERMARK = "corrections_merged_through"


def merge_corrections(
    warehouse: Warehouse,
    corrections: DataFrame,
    zones: DataFrame,
    before: datetime | None = None,
) -> None:
    """Merge the corrections ingested since the last load, up to ``before`` (exclusive) if given.

    The watermark is updated last, so an interrupted load is safe to retry.
    """
    fact = FactStore.of(warehouse)
    ingested_at = col("ingested_at")
    if watermark := fact.table.properties.get(CORRECTION_WATERMARK):
        corrections = corrections.where(ingested_at > timestamp_ntz_lit(watermark))
    if before:
        corrections = corrections.where(ingested_at < timestamp_ntz_lit(before))
    new_watermark = corrections.agg(F.max(ingested_at).cast("string")).first()[0]
    if new_watermark is None:
        return
    quarantine = warehouse.table("rejected_corrections")
    apply_validated_corrections(
        fact, quarantine, validate_corrections(corrections, zones)
    )
    fact.table.set_properties({CORRECTION_WATERMARK: new_watermark})


def apply_validated_corrections(
    fact: FactStore, quarantine: Table, validated: DataFrame
) -> None:
    """Apply accepted corrections and quarantine rejected ones. This is idempotent."""
    apply_latest = partial(fact.correct, get_latest_corrections(validated))
    run_concurrently(
        quarantine.spark,
        [apply_latest, partial(_quarantine_rejected, quarantine, validated)],
    )


def _quarantine_rejected(quarantine: Table, validated: DataFrame) -> None:
    """Append rejected corrections and their reasons to quarantine, skipping duplicates."""
    # Materialize only when deduplicating against existing rejects, which rereads the input.
    maybe_materialize = held if quarantine.partitions else nullcontext
    with maybe_materialize(validated.where(isnotnull("reason")).distinct()) as rejected:
        quarantine.append(filter_new_rows(quarantine, rejected, ("correction_id",)))


def get_affected_dates(corrections: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the distinct pickup dates of accepted corrections, including superseded ones."""
    accepted = filter_accepted_corrections(
        validate_corrections(corrections, zones)
    ).where(isnotnull("pickup_ts"))
    return accepted.select(to_date("pickup_ts").alias("pickup_date")).distinct()


def restate_daily_metrics(warehouse: Warehouse, dates: DataFrame) -> DataFrame:
    """Recompute the stored daily metrics for ``dates`` and return before/after values for all dates.

    Only the fact partitions for ``dates`` are read. Rows for dates with no trips left are deleted.
    """
    fact = warehouse.table("fact_trip")
    metrics = warehouse.table("daily_metrics")
    previous_metrics = metrics.read()
    dates = materialize(dates, "restated-dates")
    months = metrics.partitions_of(dates)
    unchanged = metrics.read(months).join(dates, "pickup_date", "left_anti")
    restated = daily_metrics(fact.read(fact.partitions_of(dates)))
    metrics.replace(months, unchanged.unionByName(restated))

    before = previous_metrics.select(
        "pickup_date",
        col("trip_count").alias("trip_count_before"),
        col("revenue").alias("revenue_before"),
    )
    comparison = before.join(metrics.read(), "pickup_date", "full")
    return (
        comparison.join(dates.withColumn("touched", lit(True)), "pickup_date", "left")
        .fillna({"touched": False, "trip_count_before": 0, "trip_count": 0})
        .select("pickup_date", "touched", *comparison.columns[1:])
    )
