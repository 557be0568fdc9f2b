"""Reader for the monthly trip files, whose schema drifts from month to month."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.schemas import RAW_TRIP, MONTHLY_FILE, SchemaError

log = logging.getLogger(__name__)


class ColumnChange(NamedTuple):
    """One difference between a file and the declared schema: 'added', 'missing' or 'retyped'."""

    column_name: str
    change: str
    declared_type: str | None
    delivered_type: str | None


def detect_schema_drift(
    actual: StructType, declared: StructType = MONTHLY_FILE
) -> list[ColumnChange]:
    """Compare a file's schema with the declared schema, ignoring column order and case."""
    actual_types = _types_by_name(actual)
    declared_types = _types_by_name(declared)
    changes = []
    for name in {**declared_types, **actual_types}:
        if actual_types.get(name) != declared_types.get(name):
            change = (
                "missing"
                if name not in actual_types
                else "retyped" if name in declared_types else "added"
            )
            changes.append(
                ColumnChange(
                    name, change, declared_types.get(name), actual_types.get(name)
                )
            )
    return changes


def read_month(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw monthly Parquet file, validating its footer against the declared schema.

    Schema drift is logged, and a file missing any of the 15 trip columns raises ``SchemaError``.
    Passing the declared schema to the reader would silently fill such a column with nulls.
    """
    trips = spark.read.parquet(path)
    drift = detect_schema_drift(trips.schema)
    missing_columns = {name for name, change, *_ in drift if change == "missing"}
    if missing_required := [name for name in RAW_TRIP.names if name in missing_columns]:
        raise SchemaError(
            f"{path} lacks the trip columns {', '.join(missing_required)}"
        )
    for change in drift:
        log.warning("%s: column %s is %s (declared %s, delivered %s)", path, *change)
    return trips


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
