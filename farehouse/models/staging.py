"""Staging layer: rename and cast raw data to the warehouse schema. No rows are filtered here."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    hour,
    lit,
    raise_error,
    to_date,
    trim,
    when,
)
from pyspark.sql.types import StructType

from farehouse.functions.clock import elapsed_minutes, minute_marks
from farehouse.operators.frames import union_all
from farehouse.schemas import (
    RAW_TRIP,
    OPTIONAL_COLUMNS,
    SINGLE_MONTH_TRIP,
    STAGED_MONTH,
    STAGED_TRIP,
    enforce_schema,
)
from farehouse.session import run_concurrently
from farehouse.sources.trips import read_month


def stage_trips(raw_trips: DataFrame) -> DataFrame:
    """Rename and cast the 15 trip columns of a file, feed or correction, and append any others."""
    raw_names = {name.lower(): name for name in raw_trips.columns}
    cast_exprs = [
        f"CAST(`{raw_names.pop(source)}` AS {field.dataType.simpleString()}) AS {field.name}"
        for source, field in zip(RAW_TRIP.names, STAGED_TRIP, strict=True)
    ]
    passthrough_exprs = [
        f"`{name}` AS `{lower_name}`" for lower_name, name in raw_names.items()
    ]
    return raw_trips.selectExpr(*cast_exprs, *passthrough_exprs)


def stage_months(
    spark: SparkSession, month_paths: Mapping[str, str], keep_optional: bool = False
) -> DataFrame:
    """Union monthly files, tagging each row with the ``source_month`` of its file.

    Each file is cast separately and unioned by column name, so months may differ in column order
    and numeric types. ``keep_optional`` includes the columns that are only present in some months.
    """
    tasks = [
        partial(_stage_month, spark, *source, keep_optional)
        for source in month_paths.items()
    ]
    return union_all(run_concurrently(spark, tasks))


def _stage_month(
    spark: SparkSession, month: str, path: str, keep_optional: bool
) -> DataFrame:
    trips = stage_trips(read_month(spark, path)).withColumn("source_month", lit(month))
    # Optional columns missing from this file are filled with nulls.
    return trips.to(
        StructType([*STAGED_MONTH, *(OPTIONAL_COLUMNS if keep_optional else ())])
    )


def with_trip_times(trips: DataFrame, elapsed: bool = False) -> DataFrame:
    """Add ``pickup_date``, ``pickup_hour`` and ``trip_duration_min`` to staged trips.

    The warehouse measures duration as the number of minute boundaries crossed. The single-month
    job and the staging checks use ``elapsed`` fractional minutes.
    """
    duration_func = elapsed_minutes if elapsed else minute_marks
    return trips.withColumns(
        {
            "pickup_date": to_date("pickup_ts"),
            "pickup_hour": hour("pickup_ts"),
            "trip_duration_min": duration_func("pickup_ts", "dropoff_ts"),
        }
    )


def stage_single_month(raw_trips: DataFrame) -> DataFrame:
    """Stage trips in the single-month job's narrower schema, with duration in elapsed minutes."""
    return enforce_schema(
        with_trip_times(stage_trips(raw_trips), elapsed=True), SINGLE_MONTH_TRIP
    )


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """Stage the zone lookup with bigint ids. A non-integer id fails the job, reporting its value."""
    zones = raw_zones.toDF(*map(str.lower, raw_zones.columns))
    if dict(zones.dtypes)["locationid"] == "string":
        trimmed_id = trim("locationid")
        parsed_id = when(
            trimmed_id.rlike(r"\A-?[0-9]+\z"), trimmed_id.try_cast("bigint")
        )
        error_msg = format_string(
            "zone lookup: LocationID '%s' is not an integer", "locationid"
        )
        zones = zones.withColumn(
            "locationid", coalesce(parsed_id, raise_error(error_msg))
        )
    return zones.withColumnRenamed("zone_name", "zone").select(
        col("locationid").cast("bigint").alias("location_id"),
        "borough",
        "zone",
        "service_zone",
    )
