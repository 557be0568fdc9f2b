"""The star schema: the trip fact table and its zone and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, dayofweek, get, lit, month, year

from farehouse.functions.dates import is_weekend, monday_week
from farehouse.functions.keys import trip_key
from farehouse.operators.merge import Keys
from farehouse.schemas import BUSINESS_KEY, FACT_TRIP, enforce_schema

# Silver columns that are renamed in the fact table.
FACT_COLUMN_RENAMES = {"pu_location_id": "pu_zone_id", "do_location_id": "do_zone_id"}
FACT_BUSINESS_KEY = tuple(FACT_COLUMN_RENAMES.get(name, name) for name in BUSINESS_KEY)

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def build_trip_facts(silver: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one fact row per silver trip, with its surrogate key and any ``extra_cols``."""
    facts = silver.withColumn("trip_sk", trip_key()).withColumnsRenamed(
        FACT_COLUMN_RENAMES
    )
    return enforce_schema(facts, FACT_TRIP, *extra_cols)


def look_up_trips(fact: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the fact rows whose business key is in ``lookup_keys``, which has one row per key.

    Materialize ``lookup_keys`` first. The keys, or a prefilter built from them if there are many,
    filter the trips before deduplication and hashing, which a join on ``trip_sk`` would prevent.
    """
    return Keys.counted(lookup_keys.select(*FACT_BUSINESS_KEY)).found_in(fact)


def build_zone_dimension(zones: DataFrame) -> DataFrame:
    """Build one row per zone in the lookup. Names can repeat, so only ``zone_id`` is unique."""
    return zones.withColumnRenamed("location_id", "zone_id")


def add_missing_zones(dim_zone: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append the ``candidates`` whose ``zone_id`` is not already in the zone dimension."""
    return dim_zone.unionByName(
        candidates.join(dim_zone, "zone_id", "left_anti").to(dim_zone.schema)
    )


def with_borough(
    df: DataFrame,
    dim_zone: DataFrame,
    zone_col: str = "pu_zone_id",
    name: str = "pickup_borough",
) -> DataFrame:
    """Add the borough of each row's pickup zone, or of another zone column."""
    boroughs = dim_zone.select(
        col("zone_id").alias(zone_col), col("borough").alias(name)
    )
    return df.join(boroughs, zone_col, "left")


def build_date_dimension(trips: DataFrame) -> DataFrame:
    """Build one row per distinct pickup date, including out-of-range dates."""
    day = col("date_day")
    dates = trips.select(col("pickup_date").alias("date_day")).distinct()
    return dates.withColumns(
        {
            "year": year(day),
            "month": month(day),
            "day": dayofmonth(day),
            "week_of_year": monday_week(day),
            "is_weekend": is_weekend(day),
        }
    )


def format_dates_for_export(dim_date: DataFrame) -> DataFrame:
    """Format the date dimension for export, with weekday numbers (Sunday is 0) and names."""
    weekday = dayofweek("date_day") - 1
    return dim_date.select(
        "date_day",
        *(col(part).alias(f"{part}_num") for part in ("year", "month", "day")),
        weekday.alias("day_of_week_num"),
        get(lit(list(DAY_NAMES)), weekday).alias("day_name"),
        col("is_weekend").cast("int"),
    )
