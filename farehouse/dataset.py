"""Access to the folder of source tables used by each package's predefined queries."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse import schemas
from farehouse.models.silver import clean_trips, clean_trips_by_date
from farehouse.models.staging import stage_months, stage_zones
from farehouse.models.star import build_trip_facts, build_zone_dimension
from farehouse.sources.catalogue import Catalogue, month_table_name
from farehouse.sources.declared import read_with_schema
from farehouse.sources.trips import read_month
from farehouse.sources.zones import read_zone_lookup

# The predefined queries cover an initial load of three months and one incremental month, whose
# feed and corrections arrive in two loads. The month before them is only archived as CSV text.
ARCHIVED_MONTH = "2023-12"
INITIAL_MONTHS = ("2024-01", "2024-02", "2024-03")
INCREMENTAL_MONTH = "2024-04"
ALL_MONTHS = (*INITIAL_MONTHS, INCREMENTAL_MONTH)
SECOND_LOAD_START = datetime(2024, 4, 16)


class Dataset:
    """Lazy DataFrames over a folder with one ``<table>.parquet`` per source table."""

    def __init__(
        self, spark: SparkSession, folder: str, months: Sequence[str] = INITIAL_MONTHS
    ):
        self.spark = spark
        self.folder = folder
        self.catalogue = Catalogue(
            {month: self.month_path(month) for month in months},
            self.path("zone_lookup"),
        )

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def month_path(self, month: str) -> str:
        return self.path(month_table_name(month))

    def delivered_month(self, month: str) -> DataFrame:
        return read_month(self.spark, self.month_path(month))

    @cached_property
    def staged(self) -> DataFrame:
        return stage_months(self.spark, self.catalogue.months)

    @cached_property
    def zones(self) -> DataFrame:
        return stage_zones(read_zone_lookup(self.spark, self.catalogue.zones))

    @cached_property
    def silver(self) -> DataFrame:
        return clean_trips(self.staged, self.zones)

    @cached_property
    def silver_by_date(self) -> DataFrame:
        return clean_trips_by_date(self.staged, self.zones)

    @cached_property
    def fact(self) -> DataFrame:
        return build_trip_facts(self.silver)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return build_zone_dimension(self.zones)

    @cached_property
    def feed(self) -> DataFrame:
        return self._read("trip_feed", schemas.FEED)

    @cached_property
    def corrections(self) -> DataFrame:
        return self._read("trip_corrections", schemas.CORRECTIONS)

    @cached_property
    def archive_lines(self) -> DataFrame:
        return self._read("trip_archive_lines", schemas.ARCHIVE_LINES)

    @cached_property
    def zone_revisions(self) -> DataFrame:
        return self._read("zone_revisions", schemas.ZONE_REVISIONS)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_with_schema(self.spark, self.path(table_name), schema)
