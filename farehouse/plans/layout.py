"""Warehouse storage layout: one directory per layer, one subdirectory per table."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farehouse.models.staging import stage_months, stage_zones
from farehouse.session import run_concurrently
from farehouse.sources.catalogue import Catalogue
from farehouse.sources.zones import read_zone_lookup
from farehouse.storage.files import Location
from farehouse.storage.journal import Journal
from farehouse.storage.table import (
    BY_PICKUP_DATE,
    Partitioning,
    Table,
    by_date_of,
    by_month_of,
)


class Model(NamedTuple):
    """A model definition. ``inputs`` lists its upstream relations."""

    layer: str
    materialization: str
    partitioning: Partitioning | None = None
    inputs: tuple[str, ...] = ()
    description: str = ""


class ReleasePendingError(ValueError):
    """Raised when another job tries to modify the warehouse while a release is pending."""


# Placeholder in a model's inputs for all monthly files in the catalogue.
MONTHLY_FILES = "monthly_files"

# Models produced by a build, in dependency order.
MODELS = {
    "stg_trips": Model(
        "staging",
        "view",
        inputs=(MONTHLY_FILES,),
        description="All delivered trip rows under one schema, each with the month of its file.",
    ),
    "stg_zones": Model(
        "staging",
        "view",
        inputs=("zone_lookup",),
        description="The zone lookup with typed ids and the warehouse's column names.",
    ),
    "silver_trips": Model(
        "silver",
        "table",
        BY_PICKUP_DATE,
        inputs=("stg_trips", "stg_zones"),
        description="The latest delivery of every valid trip between two listed zones.",
    ),
    "fact_trip": Model(
        "marts",
        "incremental",
        BY_PICKUP_DATE,
        inputs=("silver_trips",),
        description="One row per trip under its hashed key, which later loads extend and correct.",
    ),
    "dim_zone": Model(
        "marts",
        "table",
        inputs=("stg_zones",),
        description="One row per zone, for both ends of a trip. Only the id is unique.",
    ),
    "dim_date": Model(
        "marts",
        "table",
        inputs=("silver_trips",),
        description="One row per date with a pickup, and its place in the calendar.",
    ),
    "daily_metrics": Model(
        "marts",
        "table",
        by_month_of("pickup_date"),
        inputs=("fact_trip",),
        description="Trips, revenue and mean fare per mile of each pickup date.",
    ),
    "top_od_pairs_monthly": Model(
        "marts",
        "table",
        inputs=("fact_trip",),
        description="Each month's ten busiest pairs of pickup and dropoff zone.",
    ),
    "tip_rate_borough_hour": Model(
        "marts",
        "table",
        inputs=("fact_trip", "dim_zone"),
        description="The mean tip as a percentage of the fare, by pickup borough and hour of day.",
    ),
    "card_vs_cash_share": Model(
        "marts",
        "table",
        Partitioning("pickup_month"),
        inputs=("fact_trip",),
        description="The shares of each month's trips that were paid by card and in cash.",
    ),
}

# Auxiliary tables maintained by other jobs.
SIDE_TABLES = {
    "feed_trips": Model("silver", "incremental", BY_PICKUP_DATE),
    "live_daily_metrics": Model("live", "incremental", by_month_of("pickup_date")),
    "live_zone_demand": Model("live", "incremental", by_date_of("window_start")),
    "feed_quality": Model("live", "incremental", by_month_of("hour_start")),
    "vendor_sessions": Model("live", "table"),
    "correction_matches": Model("live", "incremental", by_month_of("received_at")),
    "invalid_zones": Model("quarantine", "table", by_month_of("pickup_date")),
    "rejected_corrections": Model(
        "quarantine", "incremental", by_month_of("ingested_at")
    ),
    "rejected_messages": Model("quarantine", "incremental", by_month_of("received_at")),
    "daily_totals": Model("ledgers", "incremental"),
    "monthly_tip_sums": Model("ledgers", "incremental"),
    "applied_corrections": Model("ledgers", "incremental", by_month_of("pickup_date")),
    "daily_metrics_trips": Model("ledgers", "incremental", by_date_of("pickup_ts")),
    "zone_demand_trips": Model("ledgers", "incremental", by_date_of("pickup_ts")),
    "match_events": Model("ledgers", "incremental", by_date_of("pickup_ts")),
    "test_results": Model("audit", "table"),
    "mart_reconciliation": Model("audit", "table"),
    "release_reports": Model("audit", "incremental"),
    "data_dictionary": Model("audit", "table"),
}

STORED_TABLES = {
    name: model
    for name, model in (MODELS | SIDE_TABLES).items()
    if model.materialization != "view"
}


class Warehouse:
    """The tables and views under one root directory.

    While a release is pending, readers see the pre-release snapshot. Only a warehouse opened with
    ``candidate`` set can read or write the release's changes.
    """

    def __init__(self, spark: SparkSession, root: str, candidate: bool = False):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._candidate = candidate

    def table(
        self, name: str, before_commit: Callable[[], None] | None = None
    ) -> Table:
        """Open the current version of a table for writing."""
        if self._pending_release():
            raise ReleasePendingError(
                f"a release of {self.root} has not ended; run it again"
            )
        return self._open(name, before_commit)

    def overwrite(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently, each in its own commit."""
        writes = [
            partial(self.table(name).overwrite, df) for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def runs(self) -> Journal:
        """Return the journal of build starts, build completions and updates."""
        return Journal(Location(self.spark, f"{self.root}/_runs"))

    def releases(self) -> Journal:
        """Return the release journal. A pending release pins the ``versions`` that readers see."""
        return Journal(Location(self.spark, f"{self.root}/_releases"))

    def catalogue(self) -> Catalogue:
        """Return the source catalogue of the latest build or update."""
        return self._catalogue(self._pending_release())

    def read(self, name: str) -> DataFrame:
        """Read a model from its table, or from the latest sources if it is a staging view."""
        return self._read(name, self._pending_release())

    def models(
        self, names: Iterable[str] = MODELS, in_small_tasks: Collection[str] = ()
    ) -> dict[str, DataFrame]:
        """Read the named models (default: all), never mixing pre- and post-release versions."""
        names, release = list(names), self._pending_release()
        reads = [
            partial(self._read, name, release, name in in_small_tasks) for name in names
        ]
        return dict(zip(names, run_concurrently(self.spark, reads), strict=True))

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the models and auxiliary tables, opening only those it references."""
        referenced = (
            set(re.findall(r"\w+", statement.lower())) & (MODELS | SIDE_TABLES).keys()
        )
        existing = (
            name
            for name in referenced
            if name not in STORED_TABLES or self._open(name).exists
        )
        for name, df in self.models(existing).items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def _pending_release(self) -> Mapping:
        latest = {} if self._candidate else self.releases().latest
        return latest if "versions" in latest else {}

    def _open(
        self, name: str, before_commit: Callable[[], None] | None = None
    ) -> Table:
        if name not in STORED_TABLES:
            raise ValueError(f"{name} is not one of a warehouse's stored tables")
        model = STORED_TABLES[name]
        path = f"{self.root}/{model.layer}/{name}"
        return Table(self.spark, path, model.partitioning, before_commit)

    def _catalogue(self, release: Mapping) -> Catalogue:
        run = release or self.runs().latest
        if not run:
            raise FileNotFoundError(f"no warehouse has been built at {self.root}")
        return Catalogue(**run["catalogue"])

    def _read(
        self, name: str, release: Mapping, small_tasks: bool = False
    ) -> DataFrame:
        if name == "stg_trips":
            return stage_months(self.spark, self._catalogue(release).months)
        if name == "stg_zones":
            return stage_zones(
                read_zone_lookup(self.spark, self._catalogue(release).zones)
            )
        if version := release.get("versions", {}).get(name):
            return self._open(name).read_version(version, small_tasks=small_tasks)
        return self._open(name).read(small_tasks=small_tasks)
