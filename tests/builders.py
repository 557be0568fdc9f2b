"""Build synthetic trips, zones and messages, and write them as raw source files."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ShortType, StructField, StructType

from farehouse import schemas
from farehouse.dataset import ALL_MONTHS
from farehouse.models.staging import with_trip_times
from farehouse.models.star import build_trip_facts
from farehouse.sources.catalogue import month_table_name

Record = dict[str, object]

ZONES = (
    {
        "locationid": 1,
        "borough": "Centre",
        "zone_name": "Market",
        "service_zone": "Inner",
    },
    {
        "locationid": 2,
        "borough": "Centre",
        "zone_name": "Harbour",
        "service_zone": "Inner",
    },
    {
        "locationid": 3,
        "borough": "Hills",
        "zone_name": "Market",
        "service_zone": "Outer",
    },
)

_RAW_COLUMN_NAMES = dict(zip(schemas.TRIP_COLUMNS, schemas.RAW_TRIP.names, strict=True))
_TYPE_OVERRIDES = {"passenger_count": schemas.DOUBLE, "payment_type": ShortType()}

DRIFTED_SCHEMA = StructType(
    [
        StructField(field.name, _TYPE_OVERRIDES.get(field.name, field.dataType))
        for field in reversed(schemas.RAW_TRIP.fields)
    ]
).add("airport_fee", schemas.DOUBLE)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(
    pickup: str | datetime = "2024-01-10 10:00:00", minutes: float = 12, **overrides
) -> Record:
    """Build a valid trip with staging column names. ``overrides`` replace or add columns."""
    pickup_ts = parse_timestamp(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendor_id": 1,
        "pickup_ts": pickup_ts,
        "dropoff_ts": pickup_ts + timedelta(minutes=minutes),
        "pu_location_id": 1,
        "do_location_id": 2,
        "passenger_count": 1,
        "trip_distance": 2.5,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "payment_type": 1,
        "source_month": "2024-01",
    } | overrides


def message(message_id: int, received_at: str, trip_record: Record) -> Record:
    return trip_record | {
        "message_id": message_id,
        "received_at": parse_timestamp(received_at),
    }


def make_correction(
    correction_id: int, ingested_at: str, change_type: str | None, trip_record: Record
) -> Record:
    return trip_record | {
        "correction_id": correction_id,
        "ingested_at": parse_timestamp(ingested_at),
        "change_type": change_type,
    }


def create_df(
    spark: SparkSession, rows: Sequence, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_raw_df(
    spark: SparkSession, rows: Sequence[Record], schema: StructType
) -> DataFrame:
    """Create a DataFrame of trips, messages or corrections with raw source column names."""
    return create_df(spark, _to_raw_records(rows), schema)


def staged(spark: SparkSession, trips: Sequence[Record]) -> DataFrame:
    return create_df(spark, trips, schemas.STAGED_MONTH)


def fact(spark: SparkSession, trips: Sequence[Record]) -> DataFrame:
    """Convert trips to fact rows without cleaning them."""
    return build_trip_facts(with_trip_times(staged(spark, trips)))


def write_file(path: Path, rows: Sequence[Record], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(_to_raw_records(rows), to_arrow_schema(schema)), path
    )
    return str(path)


def write_tables(
    data_dir: Path,
    months: Mapping[str, Sequence[Record]] | None = None,
    *,
    zones: Sequence[Record] = ZONES,
    revisions: Sequence[Record] = (),
    feed: Sequence[Record] = (),
    corrections: Sequence[Record] = (),
    lines: Sequence[str | None] = (),
) -> str:
    """Write all source tables to ``data_dir``. All except ``zones`` are empty by default."""
    for month in ALL_MONTHS:
        schema = DRIFTED_SCHEMA if month == ALL_MONTHS[-1] else schemas.MONTHLY_FILE
        write_file(
            data_dir / f"{month_table_name(month)}.parquet",
            (months or {}).get(month, ()),
            schema,
        )
    line_records = [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(lines, 1)
    ]
    write_file(
        data_dir / "trip_archive_lines.parquet", line_records, schemas.ARCHIVE_LINES
    )
    write_file(data_dir / "trip_feed.parquet", feed, schemas.FEED)
    write_file(data_dir / "trip_corrections.parquet", corrections, schemas.CORRECTIONS)
    write_file(data_dir / "zone_lookup.parquet", zones, schemas.ZONE_LOOKUP)
    write_file(data_dir / "zone_revisions.parquet", revisions, schemas.ZONE_REVISIONS)
    return str(data_dir)


def _to_raw_records(rows: Sequence[Record]) -> list[Record]:
    return [
        {_RAW_COLUMN_NAMES.get(name, name): row[name] for name in row} for row in rows
    ]
