"""Incrementally load or withdraw monthly files without rebuilding the warehouse.

Silver and the fact table each commit their list of merged months atomically with their rows, so an
interrupted job can safely be rerun.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date

from farehouse.models.silver import DEDUPE_ORDER, clean_trips
from farehouse.models.staging import stage_months, stage_zones
from farehouse.models.star import (
    FACT_BUSINESS_KEY,
    build_trip_facts,
    add_missing_zones,
    build_zone_dimension,
)
from farehouse.operators.frames import join_null_safe
from farehouse.operators.merge import replace_where, upsert_newer
from farehouse.plans.fact_loads import (
    clean_months,
    merged_months_properties,
    get_merged_months,
)
from farehouse.plans.fact_store import FactStore
from farehouse.plans.layout import Warehouse
from farehouse.plans.refresh import refresh_marts
from farehouse.schemas import BUSINESS_KEY
from farehouse.session import run_concurrently
from farehouse.sources.catalogue import Catalogue, check_month
from farehouse.sources.zones import read_zone_lookup
from farehouse.storage.scratch import held
from farehouse.storage.table import Table


def update_warehouse(warehouse: Warehouse, catalogue: Catalogue) -> list[str]:
    """Merge the months missing from silver or the fact table and refresh the marts.

    Returns the newly merged months. Unlike rerunning the build, this does not reread loaded files
    or skip late-arriving trips. A backfilled month never overwrites trips from a later file.
    """
    spark = warehouse.spark
    silver = warehouse.table("silver_trips")
    fact = FactStore.of(warehouse)
    if unlisted_months := get_merged_months(silver) - catalogue.months.keys():
        raise ValueError(
            f"the catalogue lacks {', '.join(sorted(unlisted_months))}: list or withdraw it"
        )
    lookup_zones = build_zone_dimension(
        stage_zones(read_zone_lookup(spark, catalogue.zones))
    )
    # Existing trips are not revalidated, so zones removed from the lookup must be retained.
    warehouse.table("dim_zone").overwrite(
        add_missing_zones(lookup_zones, warehouse.read("dim_zone"))
    )

    missing_months = catalogue.months.keys() - (
        get_merged_months(silver) & get_merged_months(fact.table)
    )
    if missing_months:
        properties = merged_months_properties(catalogue.months)
        with held(clean_months(spark, catalogue, missing_months)) as trips:
            loads = (
                partial(upsert_newer, silver, trips, BUSINESS_KEY, DEDUPE_ORDER),
                partial(fact.load_unless_outdated, trips, stored=True),
            )
            run_concurrently(
                spark, [partial(load, properties, arranged=True) for load in loads]
            )
    _mark_run_finished(warehouse, catalogue)
    return sorted(missing_months)


def withdraw_month(warehouse: Warehouse, month: str) -> None:
    """Replace each trip loaded from a month's file with its top-ranked record in the other files.

    Trips with no replacement are deleted, and corrected trips are retained. The other files are
    filtered to the withdrawn trips' dates. A later update can reload the month.
    """
    spark = warehouse.spark
    silver = warehouse.table("silver_trips")
    fact = FactStore.of(warehouse)
    catalogue = warehouse.catalogue().without_month(check_month(month))
    staged = stage_months(spark, catalogue.months)
    zones = warehouse.read("stg_zones")
    month_filter = col("source_month") == month
    silver_trips = silver.read().where(month_filter)
    fact_trips = fact.table.read().where(month_filter)

    silver_keys = silver_trips.select(*BUSINESS_KEY, lit(False).alias("for_fact"))
    fact_keys = fact.uncorrected(fact_trips).select(*FACT_BUSINESS_KEY, lit(True))
    affected_dates = {
        *silver.partitions_of(silver_trips),
        *fact.table.partitions_of(fact_trips),
    }
    candidates = staged.where(to_date("pickup_ts").cast("string").isin(affected_dates))
    with held(
        join_null_safe(candidates, silver_keys.union(fact_keys), BUSINESS_KEY)
    ) as matched:

        def get_replacements(condition: Column) -> DataFrame:
            return clean_trips(matched.where(condition).drop("for_fact"), zones)

        def replace_month(table: Table, replacements: DataFrame) -> None:
            replace_where(
                table,
                month_filter,
                replacements,
                merged_months_properties(get_merged_months(table) - {month}),
            )

        facts = build_trip_facts(get_replacements(col("for_fact"))).unionByName(
            fact.corrected(fact_trips)
        )
        changes = ((silver, get_replacements(~col("for_fact"))), (fact.table, facts))
        run_concurrently(spark, [partial(replace_month, *change) for change in changes])
    _mark_run_finished(warehouse, catalogue)


def _mark_run_finished(warehouse: Warehouse, catalogue: Catalogue) -> None:
    refresh_marts(warehouse)
    warehouse.runs().add({"catalogue": catalogue.as_json(), "finished": True})
