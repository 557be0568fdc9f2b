import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from farehouse import schemas
from farehouse.models.staging import stage_months, stage_zones
from farehouse.sources.archive import parse_lines
from farehouse.sources.catalogue import Catalogue
from farehouse.sources.declared import read_with_schema
from farehouse.sources.trips import ColumnChange, detect_schema_drift
from farehouse.sources.zones import read_zone_lookup
from tests.builders import (
    DRIFTED_SCHEMA,
    parse_timestamp,
    create_raw_df,
    create_df,
    staged,
    trip,
    write_file,
)
from tests.comparing import assert_same_rows, collect_records, values

ZONE_HEADER = "LocationID,Borough,Zone,service_zone\n"


def drop_field(schema: StructType, name: str) -> StructType:
    return StructType([field for field in schema if field.name != name])


def test_schema_drift_reports_added_missing_and_retyped_columns():
    assert detect_schema_drift(schemas.MONTHLY_FILE) == []
    assert set(detect_schema_drift(DRIFTED_SCHEMA)) == {
        ColumnChange("passenger_count", "retyped", "bigint", "double"),
        ColumnChange("payment_type", "retyped", "int", "smallint"),
        ColumnChange("store_and_fwd_flag", "missing", "string", None),
        ColumnChange("airport_fee", "added", None, "double"),
    }


def test_staging_resolves_columns_by_name_and_logs_schema_drift(
    spark, tmp_path, caplog
):
    month_paths = {
        "2024-04": write_file(
            tmp_path / "april", [trip(airport_fee=1.75)], DRIFTED_SCHEMA
        ),
        "2024-01": write_file(
            tmp_path / "jan", [trip(store_and_fwd_flag="Y")], schemas.MONTHLY_FILE
        ),
    }
    staged_df = stage_months(spark, month_paths, keep_optional=True)
    assert collect_records(staged_df.orderBy("source_month")) == [
        trip(source_month="2024-01", store_and_fwd_flag="Y", airport_fee=None),
        trip(source_month="2024-04", store_and_fwd_flag=None, airport_fee=1.75),
    ]
    assert "column airport_fee is added" in caplog.text


def test_column_matching_is_case_insensitive(spark, tmp_path):
    raw_df = create_raw_df(spark, [trip()], schemas.RAW_TRIP)
    raw_df.toDF(*map(str.upper, raw_df.columns)).write.parquet(str(tmp_path / "month"))
    month_paths = {"2024-01": str(tmp_path / "month")}
    assert_same_rows(stage_months(spark, month_paths), staged(spark, [trip()]))


def test_staging_rejects_month_missing_required_column(spark, tmp_path):
    path = write_file(
        tmp_path / "month", [trip()], drop_field(schemas.MONTHLY_FILE, "tip_amount")
    )
    with pytest.raises(schemas.SchemaError, match="lacks the trip columns tip_amount"):
        stage_months(spark, {"2024-01": path})


def test_read_with_schema_rejects_missing_column(spark, tmp_path):
    path = write_file(
        tmp_path / "changes", [], drop_field(schemas.CORRECTIONS, "change_type")
    )
    with pytest.raises(schemas.SchemaError, match="lacks the columns change_type"):
        read_with_schema(spark, path, schemas.CORRECTIONS)


def test_enforce_schema_reports_all_mismatched_columns(spark):
    df = create_df(spark, [(1, "x")], "a int, b string")
    with pytest.raises(
        schemas.SchemaError, match="a should be bigint but is int; c .* missing"
    ):
        schemas.enforce_schema(df, StructType.fromDDL("a bigint, b string, c date"))


def stage_zone_csv(spark, tmp_path, text: str):
    path = tmp_path / "zones.csv"
    path.write_bytes(text.encode())
    return values(stage_zones(read_zone_lookup(spark, str(path))))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_zone_csv_text_is_preserved_exactly(spark, tmp_path, line_end):
    lines = [
        ZONE_HEADER.strip(),
        '1, Old Town ,"Mill, ""North""",C:\\yard',
        '2,N/A,"Zwölf\nEichen",',
        '"3",Unknown,"","a\r\nb\rc"',
    ]
    assert stage_zone_csv(spark, tmp_path, line_end.join(lines) + line_end) == [
        (1, " Old Town ", 'Mill, "North"', "C:\\yard"),
        (2, "N/A", "Zwölf\nEichen", None),
        (3, "Unknown", None, "a\r\nb\rc"),
    ]


@pytest.mark.parametrize("zone_id", ["x7", "1.5", "99999999999999999999"])
def test_non_integer_zone_id_is_reported_in_error(spark, tmp_path, zone_id):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match=f"'{zone_id}' is not an integer"
    ):
        stage_zone_csv(spark, tmp_path, f"{ZONE_HEADER}{zone_id},a,b,c\n")


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        stage_zone_csv(
            spark, tmp_path, "LocationID,Zone,Borough,service_zone\n1,a,b,c\n"
        )


def make_archive_line(**overrides: str) -> str:
    row = trip() | overrides
    return ",".join(str(row[name]) for name in schemas.TRIP_COLUMNS)


# Synthetic malformed and edge-case lines, with the expected status and first invalid column.
ARCHIVE_CASES = [
    (None, "blank", None),
    (" \t\r", "blank", None),
    (" VendorID ,x", "header", None),
    (",", "field_count", None),
    (make_archive_line(trip_distance="2,5"), "field_count", None),
    (make_archive_line() * 3, "field_count", None),
    (make_archive_line(vendor_id="１"), "bad_value", "vendor_id"),
    (make_archive_line(vendor_id="+1"), "bad_value", "vendor_id"),
    (make_archive_line(pu_location_id=str(2**63)), "bad_value", "pu_location_id"),
    (make_archive_line(payment_type=str(2**31)), "bad_value", "payment_type"),
    (make_archive_line(pickup_ts="2023-02-29 10:00:00"), "bad_value", "pickup_ts"),
    (make_archive_line(pickup_ts="2023-12-01 24:00:00"), "bad_value", "pickup_ts"),
    (make_archive_line(dropoff_ts="2023-12-01T10:00:00"), "bad_value", "dropoff_ts"),
    (make_archive_line(extra="NaN", fare_amount="$9"), "bad_value", "fare_amount"),
    (make_archive_line(extra="1e3"), "bad_value", "extra"),
    (make_archive_line(extra=".5"), "bad_value", "extra"),
    (make_archive_line(pu_location_id=str(-(2**63))), "ok", None),
    ("," * 14, "ok", None),
]


def test_parse_lines_assigns_first_matching_status(spark):
    lines = [(line_id, text) for line_id, (text, *_) in enumerate(ARCHIVE_CASES)]
    parsed_df = parse_lines(create_df(spark, lines, schemas.ARCHIVE_LINES))
    actual = values(parsed_df, "line_id", "line_text", "status", "bad_column")
    assert [row[1:] for row in actual] == ARCHIVE_CASES


def test_parse_lines_preserves_values_and_reads_blank_fields_as_null(spark):
    line = make_archive_line(
        pickup_ts="\t2024-03-10 02:30:00 ", tip_amount=" ", payment_type="-07\r"
    )
    [row] = collect_records(
        parse_lines(create_df(spark, [(1, line)], schemas.ARCHIVE_LINES))
    )
    expected = trip(
        pickup_ts=parse_timestamp("2024-03-10 02:30"), tip_amount=None, payment_type=-7
    )
    assert all(row[name] == expected[name] for name in schemas.TRIP_COLUMNS)


def test_catalogue_loads_from_json(spark, tmp_path):
    path = tmp_path / "sources.json"
    path.write_text(
        json.dumps({"months": {"2024-02": "b", "2024-01": "a"}, "zones": "z"})
    )
    paths_by_name = Catalogue.load(spark, str(path)).named_paths()
    assert paths_by_name == {
        "trips_2024_01": "a",
        "trips_2024_02": "b",
        "zone_lookup": "z",
    }


@pytest.mark.parametrize(
    "months", [{}, {"2024-1": "a"}, {"2024-13": "a"}, {"January": "a"}]
)
def test_catalogue_rejects_empty_or_invalid_months(months):
    with pytest.raises(ValueError, match="month"):
        Catalogue(months, "zones")
