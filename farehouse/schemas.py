"""Schema definitions for the source files and each warehouse layer."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when data does not match its declared schema."""


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

_MEASURES = {
    "trip_distance": DOUBLE,
    **dict.fromkeys(CHARGES, DOUBLE),
    "total_amount": DOUBLE,
    "payment_type": INT,
}
_RAW_TRIP = {
    "vendorid": BIGINT,
    "tpep_pickup_datetime": TIME,
    "tpep_dropoff_datetime": TIME,
    "pulocationid": BIGINT,
    "dolocationid": BIGINT,
    "passenger_count": BIGINT,
    **_MEASURES,
}
_VENDOR_AND_TIMES = {"vendor_id": BIGINT, "pickup_ts": TIME, "dropoff_ts": TIME}
_CALENDAR = {"pickup_date": DATE, "pickup_hour": INT}
_LOCATIONS = {"pu_location_id": BIGINT, "do_location_id": BIGINT}
_ZONE_ATTRIBUTES = {"borough": TEXT, "zone_name": TEXT, "service_zone": TEXT}

RAW_TRIP = _struct(**_RAW_TRIP)
MONTHLY_FILE = _struct(**_RAW_TRIP, store_and_fwd_flag=TEXT)
FEED = _struct(message_id=BIGINT, received_at=TIME, **_RAW_TRIP)
CORRECTIONS = _struct(
    correction_id=BIGINT, ingested_at=TIME, change_type=TEXT, **_RAW_TRIP, note=TEXT
)
ARCHIVE_LINES = _struct(line_id=BIGINT, line_text=TEXT)
ZONE_LOOKUP = _struct(locationid=BIGINT, **_ZONE_ATTRIBUTES)
ZONE_LOOKUP_CSV = _struct(LocationID=TEXT, Borough=TEXT, Zone=TEXT, service_zone=TEXT)
ZONE_REVISIONS = _struct(
    revision_id=BIGINT, locationid=BIGINT, effective_at=TIME, **_ZONE_ATTRIBUTES
)

# The 15 staged trip columns, in the same order as RAW_TRIP.
STAGED_TRIP = _struct(
    **_VENDOR_AND_TIMES, **_LOCATIONS, passenger_count=DOUBLE, **_MEASURES
)
STAGED_MONTH = StructType([*STAGED_TRIP, StructField("source_month", TEXT)])
# Columns present in only some monthly files.
OPTIONAL_COLUMNS = _struct(store_and_fwd_flag=TEXT, airport_fee=DOUBLE)

SINGLE_MONTH_TRIP = _struct(
    **_VENDOR_AND_TIMES,
    **_CALENDAR,
    **_LOCATIONS,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    payment_type=INT,
    trip_duration_min=DOUBLE,
)
_CLEAN_TRIP = {
    **_VENDOR_AND_TIMES,
    **_CALENDAR,
    **_LOCATIONS,
    "passenger_count": DOUBLE,
    **_MEASURES,
    "trip_duration_min": BIGINT,
}
SILVER_TRIP = _struct(**_CLEAN_TRIP, source_month=TEXT)
SILVER_FEED_TRIP = _struct(**_CLEAN_TRIP, message_id=BIGINT, received_at=TIME)
FACT_TRIP = _struct(
    trip_sk=TEXT,
    **_VENDOR_AND_TIMES,
    **_CALENDAR,
    pu_zone_id=BIGINT,
    do_zone_id=BIGINT,
    passenger_count=DOUBLE,
    **_MEASURES,
    trip_duration_min=BIGINT,
    source_month=TEXT,
)

TRIP_COLUMNS = tuple(STAGED_TRIP.names)

# Trips have no source ID, so these columns identify a trip, using null-safe equality.
BUSINESS_KEY = (
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
    "total_amount",
)
# Non-key columns that can differ between duplicates of a trip, in tie-breaking order.
TRIP_DETAILS = tuple(name for name in TRIP_COLUMNS if name not in BUSINESS_KEY)

ROUTE = ("pu_zone_id", "do_zone_id")


def enforce_schema(df: DataFrame, schema: StructType, *extra_columns: str) -> DataFrame:
    """Select the schema's columns, followed by ``extra_columns``.

    Raise ``SchemaError`` if a schema column is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.to(
        StructType([*schema, *(df.schema[name] for name in extra_columns)]).toNullable()
    )
