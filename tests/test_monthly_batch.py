"""Tests for jobs that write plain directories: monthly batch, raw landing and archive ingestion."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farehouse import schemas
from farehouse.models.silver import Bounds
from farehouse.plans.landing import ingest_archive, land_sources
from farehouse.plans.monthly_batch import run_monthly_batch
from farehouse.quality.checks import QualityError, Severity
from farehouse.sources.catalogue import Catalogue
from tests.builders import DRIFTED_SCHEMA, create_df, trip, write_file
from tests.comparing import assert_same_rows, values

TRIPS = [
    trip("2024-01-10 10:00:00"),
    trip("2024-01-10 10:00:00"),
    trip("2024-01-11 10:00:00", payment_type=2),
    trip("2024-01-12 10:00:00", minutes=300.5),
]


@pytest.fixture
def sources(tmp_path) -> tuple[str, str]:
    """Write a monthly trip file with schema drift and a zone lookup CSV, and return their paths."""
    trips_path = write_file(tmp_path / "in" / "trips.parquet", TRIPS, DRIFTED_SCHEMA)
    zones_path = tmp_path / "in" / "zones.csv"
    zones_path.write_text(
        "LocationID,Borough,Zone,service_zone\n1,Centre,Market,Inner\n2,N/A,,\n"
    )
    return trips_path, str(zones_path)


def read_csv_lines(directory: Path) -> list[str]:
    (file,) = directory.glob("*.csv")
    return file.read_text().splitlines()


def test_failed_quality_check_aborts_batch_before_silver(spark, sources, tmp_path):
    root = tmp_path / "out"
    with pytest.raises(QualityError, match="stg_trips.trip_duration_min: 1 failures"):
        run_monthly_batch(spark, "2024-01", *sources, str(root))
    assert sorted(path.name for path in root.iterdir()) == ["audit", "raw"]


def test_rerun_overwrites_all_outputs(spark, sources, tmp_path):
    root = tmp_path / "out"
    lenient_outputs = run_monthly_batch(
        spark, "2024-01", *sources, str(root), Bounds(0, 400)
    )
    assert lenient_outputs.silver_trips.count() == 3

    outputs = run_monthly_batch(
        spark, "2024-01", *sources, str(root), severity=Severity.WARN
    )
    partitions = sorted(path.name for path in root.glob("silver/trips/pickup_date=*"))
    assert partitions == ["pickup_date=2024-01-10", "pickup_date=2024-01-11"]
    assert values(outputs.silver_zones) == [(1, "Centre", "Market"), (2, "N/A", None)]
    assert values(outputs.checks.where("stops_run"), "check_no") == [6]
    assert read_csv_lines(root / "output/csv/daily_metrics") == [
        "pickup_date,trip_count,revenue,avg_fare_per_mile",
        "2024-01-10,1,13.5,4.0",
        "2024-01-11,1,13.5,4.0",
    ]
    assert read_csv_lines(root / "output/csv/card_vs_cash_share")[1:] == [
        "2024-01,1,card,1,2,50.0",
        "2024-01,2,cash,1,2,50.0",
    ]


def test_incremental_load_overwrites_only_the_target_month(spark, sources, tmp_path):
    root, (_, zones_path) = tmp_path / "out", sources
    trips_by_month = {
        "2024-01": [trip(), trip("2024-04-02 10:00:00"), trip("2031-04-02 10:00:00")],
        "2024-04": [
            trip("2024-04-10 10:00:00", payment_type=3),
            trip("2024-01-11 10:00:00"),
        ],
    }
    for month in ("2024-01", "2024-04", "2024-04"):
        trips_path = write_file(
            tmp_path / "in" / f"{month}.parquet", trips_by_month[month], DRIFTED_SCHEMA
        )
        run_monthly_batch(
            spark,
            month,
            trips_path,
            zones_path,
            str(root),
            keep_other_months=month > "2024-01",
        )
    dates = ["2024-01-10", "2024-04-10", "2031-04-02"]
    silver = spark.read.parquet(str(root / "silver/trips"))
    assert list(map(str, values(silver, "pickup_date"))) == dates
    assert [
        line[:10] for line in read_csv_lines(root / "output/csv/daily_metrics")[1:]
    ] == dates
    shares = read_csv_lines(root / "output/csv/card_vs_cash_share")[1:]
    assert [line[:7] for line in shares] == ["2024-01", "2031-04"]
    assert len(list(root.glob("raw/trips_*"))) == 2


def test_landing_preserves_source_schema_and_rows(spark, sources, tmp_path):
    trips_path, zones_path = sources
    land_sources(
        spark, Catalogue({"2024-01": trips_path}, zones_path), str(tmp_path / "raw")
    )
    assert_same_rows(
        pq.read_table(tmp_path / "raw/trips_2024_01"), pq.read_table(trips_path)
    )


def test_sources_inside_raw_layer_are_rejected(spark, sources, tmp_path):
    trips_path, zones_path = sources
    with pytest.raises(ValueError, match="lies in the raw layer"):
        land_sources(
            spark, Catalogue({"2024-01": trips_path}, zones_path), str(tmp_path)
        )


def test_malformed_archive_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # The malformed lines are synthetic test data.
    valid_line = (
        "1,2023-12-01 10:00:00,2023-12-01 10:12:00,1,2,1,2.5,10,0,0.5,2,0,1,13.5,1"
    )
    lines = [valid_line, valid_line.replace("13.5", "$13.5"), valid_line[:20]]
    lines_df = create_df(spark, list(enumerate(lines)), schemas.ARCHIVE_LINES)
    staged_df, quarantine_df = ingest_archive(lines_df, "2023-12", str(tmp_path))
    assert values(staged_df, "line_id", "total_amount", "source_month") == [
        (0, 13.5, "2023-12")
    ]
    assert values(quarantine_df) == [
        (1, lines[1], "bad_value", "total_amount"),
        (2, lines[2], "field_count", None),
    ]
