"""Quarantine trips with unknown zones and release them once their zones are in the lookup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from farehouse.models.silver import (
    ZONE_ROLES,
    clean_trips,
    deduplicate_trips,
    filter_valid_trips,
    with_zone_rejection_reason,
)
from farehouse.models.star import add_missing_zones
from farehouse.plans.fact_store import FactStore
from farehouse.plans.layout import Warehouse


def find_unknown_zone_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trips excluded from silver only for unknown zones, with the ``reason``."""
    # Zone ids are part of the business key, so only these few rows need a shuffle to deduplicate.
    unmatched = with_zone_rejection_reason(filter_valid_trips(staged), zones).where(
        isnotnull("reason")
    )
    return with_zone_rejection_reason(deduplicate_trips(unmatched), zones)


def store_silver_and_quarantine(
    warehouse: Warehouse, staged: DataFrame, zones: DataFrame
) -> None:
    """Overwrite the silver and quarantine tables so every valid trip is in exactly one of them."""
    warehouse.overwrite(
        {
            "silver_trips": clean_trips(staged, zones),
            "invalid_zones": find_unknown_zone_trips(staged, zones),
        }
    )


def replay_quarantine(warehouse: Warehouse, zone_history: DataFrame) -> DataFrame:
    """Move trips whose zones were both in ``zone_history`` at pickup time into the fact table.

    Returns the pre-replay quarantine rows with a ``status`` of 'released' or 'held'. Trips are
    inserted into the fact table, if missing, before they are deleted from the quarantine. A replay
    interrupted in between loses no data, and the next one completes it. If the zone dimension
    exists, new zones are added to it first to preserve referential integrity.
    """
    quarantine = warehouse.table("invalid_zones")
    dim_zone = warehouse.table("dim_zone")
    if dim_zone.exists:
        dim_zone.overwrite(
            add_missing_zones(dim_zone.read(), zone_history.where("is_current"))
        )
    trips = _with_status(quarantine.read(), zone_history)
    is_held = col("status") == "held"
    FactStore.of(warehouse).add_missing(trips.where(~is_held))
    quarantine.overwrite(trips.where(is_held).drop("status"))
    return trips


def _with_status(trips: DataFrame, zone_history: DataFrame) -> DataFrame:
    first_versions = zone_history.where(col("version_no") == 1).select(
        "zone_id", "valid_from"
    )
    valid_from = col("valid_from")
    is_known = isnotnull("zone_id") & (
        valid_from.isNull() | (valid_from <= col("pickup_ts"))
    )
    flagged = trips
    for role, column in ZONE_ROLES.items():
        flagged = (
            flagged.join(first_versions, col(column) == col("zone_id"), "left")
            .withColumn(f"{role}_known", is_known)
            .drop(*first_versions.columns)
        )
    status = when(col("pickup_known") & col("dropoff_known"), "released").otherwise(
        "held"
    )
    return flagged.select(*trips.columns, status.alias("status"))
