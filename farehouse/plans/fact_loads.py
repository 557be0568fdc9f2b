"""Incremental load strategies for adding a month to the fact table.

The high-water-mark load is the simplest, but it skips late-arriving trips and a single
future-dated trip can stall it. Merge and backfill use each trip's source file instead, and give
the same result as a full rebuild. Each load is a single commit, so it is safe to retry.
"""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when

from farehouse.models.silver import clean_trips, clean_trips_by_date
from farehouse.models.staging import stage_months, stage_zones
from farehouse.models.star import look_up_trips
from farehouse.plans.fact_store import FactStore
from farehouse.schemas import TRIP_DETAILS
from farehouse.sources.catalogue import Catalogue
from farehouse.sources.zones import read_zone_lookup
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Properties, Table

log = logging.getLogger(__name__)

# High-water mark for an empty table.
INITIAL_HIGH_WATER_MARK = "1900-01-01"

# Table properties holding the latest merged source month and the list of all merged months.
MONTH_WATERMARK = "merged_through_month"
MERGED_MONTHS = "merged_months"


def get_high_water_mark(fact: Table) -> Column:
    """Return the latest pickup date from the partition list, without reading any data."""
    return lit(_get_max_partition_date(fact)).cast("date")


def _get_max_partition_date(fact: Table) -> str:
    return max(fact.partitions, key=_parse_date_parts, default=INITIAL_HIGH_WATER_MARK)


def _parse_date_parts(label: str) -> list[int]:
    return [int(part) for part in label.rsplit("-", 2)]


def load_by_high_water_mark(
    fact: FactStore, silver: DataFrame, properties: Properties | None = None
) -> None:
    """Upsert trips on or after the high-water mark, or all of ``silver`` on the initial load.

    The high-water mark date is reloaded because it may have been incomplete.
    """
    if fact.table.exists:
        silver = silver.where(col("pickup_date") >= get_high_water_mark(fact.table))
    fact.load(silver, properties)


def extend_by_high_water_mark(
    fact: FactStore, silver: Table, properties: Properties | None = None
) -> None:
    """Upsert the silver partitions on or after the high-water mark.

    The data is read in small tasks and is not repartitioned.
    """
    high_water_mark = _parse_date_parts(_get_max_partition_date(fact.table))
    partitions = [
        label
        for label in silver.partitions
        if _parse_date_parts(label) >= high_water_mark
    ]
    fact.load(
        silver.read(partitions, small_tasks=True),
        properties,
        arranged=True,
        stored=True,
    )


def find_skipped_by_high_water_mark(
    stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the 'new' or 'changed' ``incoming`` fact rows dated before the high-water mark."""
    high_water_mark = stored.agg(
        coalesce(F.max("pickup_date"), lit(INITIAL_HIGH_WATER_MARK).cast("date"))
    ).scalar()
    with_mark_date = incoming.withColumn("mark_date", high_water_mark)
    late_trips = materialize(
        with_mark_date.where(col("pickup_date") < col("mark_date")), "late-trips"
    )
    details = struct(*TRIP_DETAILS)
    existing_details = col("held")
    existing_trips = look_up_trips(stored, late_trips).select(
        "trip_sk", details.alias("held")
    )
    return (
        late_trips.join(existing_trips, "trip_sk", "left")
        .where(~details.eqNullSafe(existing_details))
        .select(
            "trip_sk",
            when(existing_details.isNull(), "new").otherwise("changed").alias("kind"),
            "pickup_date",
            "mark_date",
            datediff("mark_date", "pickup_date").alias("days_behind"),
            "total_amount",
        )
    )


def get_merged_months(table: Table) -> set[str]:
    """Return the source months that have been fully merged into the table."""
    return set(table.properties.get(MERGED_MONTHS, "").split())


def merged_months_properties(months: Collection[str]) -> Properties:
    """Return the table properties that record ``months`` as merged, to commit with the data."""
    return {
        MONTH_WATERMARK: max(months, default=""),
        MERGED_MONTHS: " ".join(sorted(months)),
    }


def clean_months(
    spark: SparkSession, catalogue: Catalogue, months: Collection[str]
) -> DataFrame:
    """Return silver trips partitioned by pickup date, reading only the given months' trip files."""
    staged = stage_months(
        spark, {month: catalogue.months[month] for month in sorted(months)}
    )
    return clean_trips_by_date(
        staged, stage_zones(read_zone_lookup(spark, catalogue.zones))
    )


def merge_new_months(fact: FactStore, catalogue: Catalogue) -> list[str]:
    """Upsert all trips from monthly files after the watermark, and return the months merged.

    Logs a warning for each older month that is not yet merged. ``update_warehouse`` loads those too.
    """
    watermark = fact.table.properties.get(MONTH_WATERMARK, "")
    new_months = {month for month in catalogue.months if month > watermark}
    for month in sorted(
        catalogue.months.keys() - new_months - get_merged_months(fact.table)
    ):
        log.warning(
            "%s is below the watermark %s and has not been merged", month, watermark
        )
    if new_months:
        trips = clean_months(fact.table.spark, catalogue, new_months)
        fact.load(
            trips,
            merged_months_properties(get_merged_months(fact.table) | new_months),
            arranged=True,
        )
    return sorted(new_months)


def backfill(fact: FactStore, staged: DataFrame, zones: DataFrame) -> None:
    """Clean and load staged months of any age, without overwriting trips from a later file."""
    fact.load_unless_outdated(clean_trips(staged, zones))
