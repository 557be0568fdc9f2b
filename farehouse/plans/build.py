"""Build the warehouse: staging views, silver, the star schema and the marts."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from farehouse.models import marts
from farehouse.models.silver import clean_trips_by_date
from farehouse.models.star import (
    build_date_dimension,
    build_trip_facts,
    add_missing_zones,
    build_zone_dimension,
)
from farehouse.operators.frames import union_all
from farehouse.plans.fact_loads import (
    extend_by_high_water_mark,
    merged_months_properties,
)
from farehouse.plans.fact_store import FactStore
from farehouse.plans.layout import MODELS, Warehouse
from farehouse.plans.refresh import monthly_tip_sums, fact_version_properties
from farehouse.session import run_concurrently
from farehouse.sources.catalogue import Catalogue
from farehouse.storage.files import Location
from farehouse.storage.table import Properties, Table

log = logging.getLogger(__name__)

# Table property holding the ID of the run that built the table.
BUILT_BY = "built_by_run"

Rows = TypeVar("Rows", DataFrame, Table)


class BuildStopped(RuntimeError):
    """Raised when a build is stopped on request. Rerun the build to resume it."""


@dataclass
class Run:
    """A resumable build run.

    ``built`` lists the tables written by this attempt. ``kept`` lists those skipped because an
    earlier attempt completed them.
    """

    warehouse: Warehouse
    run_id: str
    should_stop: Callable[[str], bool] | None = None
    built: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    _opened: dict[str, DataFrame] = field(default_factory=dict)

    def inputs(self, name: str) -> list[DataFrame]:
        """Return a DataFrame for each of a model's declared inputs."""
        return [self.read(source) for source in MODELS[name].inputs]

    def read(self, name: str) -> DataFrame:
        """Read a view or a table completed by this run, memoized so files are listed only once."""
        if name not in self._opened:
            self._opened[name] = self.warehouse.read(name)
        return self._opened[name]

    def store(
        self,
        name: str,
        source: Rows,
        properties: Properties | None = None,
        load: Callable[[Table, Rows, Properties], object] = Table.overwrite,
    ) -> Table:
        """Load a model's table from ``source``, unless this run has already built it."""
        table = self.warehouse.table(
            name, before_commit=partial(self._stop_if_asked, name)
        )
        if table.properties.get(BUILT_BY) == self.run_id:
            self.kept.append(name)
        else:
            load(table, source, {**(properties or {}), BUILT_BY: self.run_id})
            self.built.append(name)
            log.info("built %s", name)
        return table

    def _stop_if_asked(self, name: str) -> None:
        if self.should_stop and self.should_stop(name):
            raise BuildStopped(f"stopped before {name} was complete")


def build_warehouse(
    warehouse: Warehouse,
    catalogue: Catalogue,
    full_refresh: bool = False,
    should_stop: Callable[[str], bool] | None = None,
) -> Run:
    """Build every model from its stored upstream models, on an initial or incremental run.

    Tables are overwritten, except that an existing fact table is loaded incrementally by
    high-water mark unless ``full_refresh`` is set. On an incremental run, the dimensions retain
    the zones and dates that existing trips reference.

    An unfinished run is resumed if the input files are unchanged: each table records the run ID
    in the same commit as its data. ``should_stop`` is called with a model's name after its files
    are written but before they are committed. If it returns true, ``BuildStopped`` is raised.
    """
    spark, journal = warehouse.spark, warehouse.runs()
    run_metadata = {
        "catalogue": catalogue.as_json(),
        "files": [
            Location(spark, path).fingerprint()
            for path in catalogue.named_paths().values()
        ],
        "full_refresh": full_refresh,
        "finished": False,
    }
    if any(journal.latest.get(key) != value for key, value in run_metadata.items()):
        journal.add({"run_id": uuid.uuid4().hex, **run_metadata})
    run = Run(warehouse, journal.latest["run_id"], should_stop)

    for view in ("stg_trips", "stg_zones"):
        run.read(view).createOrReplaceTempView(view)
    month_properties = merged_months_properties(catalogue.months)
    incremental = warehouse.table("fact_trip").exists and not full_refresh
    for steps in (
        [
            partial(_store_silver, run, month_properties),
            partial(_store_zones, run, incremental),
        ],
        [
            partial(_store_fact, run, month_properties, incremental),
            partial(_store_dates, run, incremental),
        ],
    ):
        run_concurrently(spark, steps)
    _store_marts(run)

    journal.add({**journal.latest, "finished": True})
    return run


def _store_silver(run: Run, month_properties: Properties) -> None:
    staged, zones = run.inputs("silver_trips")

    def load(table: Table, trips: DataFrame, properties: Properties) -> None:
        table.overwrite(clean_trips_by_date(trips, zones), properties, arranged=True)

    run.store("silver_trips", staged, month_properties, load)


def _store_zones(run: Run, incremental: bool) -> None:
    zones = build_zone_dimension(*run.inputs("dim_zone"))
    existing = run.warehouse.table("dim_zone")
    if incremental and existing.exists:
        zones = add_missing_zones(zones, existing.read())
    run.store("dim_zone", zones)


def _store_dates(run: Run, incremental: bool) -> None:
    """Write the date dimension from pickup date partition values, without scanning the trips."""
    sources = [*MODELS["dim_date"].inputs, *(["fact_trip"] if incremental else [])]
    partitions = [
        value for name in sources for value in run.warehouse.table(name).partitions
    ]
    partitions_df = run.warehouse.spark.createDataFrame(
        pa.table({"label": pa.array(partitions, pa.string())})
    )
    pickup_dates = partitions_df.select(col("label").cast("date").alias("pickup_date"))
    run.store("dim_date", build_date_dimension(pickup_dates))


def _store_marts(run: Run) -> None:
    """Write the marts and the intermediate aggregates that ``refresh_marts`` builds on."""
    version_properties = fact_version_properties(run.warehouse.table("fact_trip"))
    daily_totals = marts.daily_totals(*run.inputs("daily_metrics"))
    routes = marts.top_routes(*run.inputs("top_od_pairs_monthly"))
    trips, dim_zone = run.inputs("tip_rate_borough_hour")

    def store_date_marts() -> None:
        # There is only one row per date, so use a single partition to avoid a shuffle.
        totals = (
            run.store("daily_totals", daily_totals, version_properties)
            .read()
            .coalesce(1)
        )
        store = partial(run.store, load=partial(Table.overwrite, arranged=True))
        reports = {
            "daily_metrics": marts.daily_metrics_from_totals(totals),
            "card_vs_cash_share": marts.payment_shares_from_totals(totals),
        }
        run_concurrently(
            run.warehouse.spark, [partial(store, *item) for item in reports.items()]
        )

    def store_tip_rates() -> None:
        tip_sums = run.store(
            "monthly_tip_sums", monthly_tip_sums(trips), version_properties
        ).read()
        run.store(
            "tip_rate_borough_hour", marts.tip_rates_from_sums(tip_sums, dim_zone)
        )

    store_routes = partial(
        run.store, "top_od_pairs_monthly", routes, version_properties
    )
    run_concurrently(
        run.warehouse.spark, [store_date_marts, store_tip_rates, store_routes]
    )


def _store_fact(run: Run, month_properties: Properties, incremental: bool) -> Table:
    (silver,) = map(run.warehouse.table, MODELS["fact_trip"].inputs)
    fact = FactStore.of(run.warehouse)

    def load_incremental(table: Table, trips: Table, properties: Properties) -> None:
        extend_by_high_water_mark(FactStore(table, fact.ledger), trips, properties)

    if incremental:
        return run.store("fact_trip", silver, load=load_incremental)
    if fact.ledger.exists:
        # The rebuilt table contains no corrections, so truncate the ledger.
        run.store("applied_corrections", fact.ledger.read(partitions=()))
    # Silver is also partitioned by pickup date, so a full load needs no shuffle. It includes every
    # trip, so later merges can start after its latest month.
    load = partial(Table.overwrite, arranged=True)
    return run.store(
        "fact_trip",
        build_trip_facts(silver.read(small_tasks=True)),
        month_properties,
        load,
    )


def build_model_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each built model's row count and, where applicable, the number of trips it covers."""

    def summarize_model(name: str, df: DataFrame) -> DataFrame:
        if "trip_count" in df.columns:
            trips_covered = coalesce(F.sum("trip_count"), lit(0))
        else:
            trips_covered = count("*") if "pickup_ts" in df.columns else lit(None)
        return df.agg(
            lit(name).alias("model"),
            lit(MODELS[name].layer).alias("layer"),
            lit(MODELS[name].materialization).alias("materialization"),
            count("*").alias("row_count"),
            trips_covered.cast("bigint").alias("trips_covered"),
        )

    return union_all(
        summarize_model(name, df) for name, df in warehouse.models().items()
    )
