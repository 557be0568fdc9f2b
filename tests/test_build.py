"""End-to-end tests for building, resuming, updating, auditing and exporting the warehouse."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from farehouse import schemas
from farehouse.dataset import ALL_MONTHS, Dataset
from farehouse.models.zone_history import build_zone_history
from farehouse.plans import audits, quarantine
from farehouse.plans.build import BuildStopped, build_warehouse
from farehouse.plans.corrections import merge_corrections
from farehouse.plans.fact_loads import backfill
from farehouse.plans.fact_store import FactStore
from farehouse.plans.layout import MODELS, STORED_TABLES, Warehouse
from farehouse.plans.refresh import SUMMARIES, refresh_marts
from farehouse.plans.update import update_warehouse, withdraw_month
from farehouse.quality.checks import QualityError
from farehouse.sources.catalogue import Catalogue
from tests.builders import (
    parse_timestamp,
    make_correction,
    create_raw_df,
    create_df,
    staged,
    trip,
    write_file,
    write_tables,
)
from tests.comparing import assert_same_rows, values
from tests.stopping import run_with_injected_crashes

JANUARY, FEBRUARY, MARCH = (trip(f"2024-0{month}-10 10:00:00") for month in (1, 2, 3))
TRIPS_BY_MONTH = {
    "2024-01": [JANUARY],
    "2024-02": [FEBRUARY],
    "2024-03": [MARCH],
    "2024-04": [
        JANUARY | {"tip_amount": 5.0},
        trip("2024-02-11 09:00:00", payment_type=2),
        MARCH | {"tip_amount": 6.0},
        trip("2024-04-10 10:00:00", pu_location_id=3),
    ],
}
STORED_MODELS = MODELS.keys() & STORED_TABLES.keys()


@pytest.fixture
def catalogues(spark, tmp_path) -> tuple[Catalogue, Catalogue]:
    """Return two source catalogues: one without April and one with it."""
    input_dir = write_tables(tmp_path / "in", TRIPS_BY_MONTH)
    return (
        Dataset(spark, input_dir).catalogue,
        Dataset(spark, input_dir, ALL_MONTHS).catalogue,
    )


def stop_at_fact(model: str) -> bool:
    return model == "fact_trip"


def test_interrupted_build_resumes_without_rebuilding_completed_tables(
    warehouse, catalogues
):
    with pytest.raises(BuildStopped):
        build_warehouse(warehouse, catalogues[0], should_stop=stop_at_fact)
    fact_table = warehouse.table("fact_trip")
    assert fact_table.superseded() and not fact_table.exists

    run = build_warehouse(warehouse, catalogues[0])
    assert set(run.kept) == {"silver_trips", "dim_zone", "dim_date"}
    assert sorted(run.kept + run.built) == sorted(STORED_MODELS | SUMMARIES.keys())
    assert values(warehouse.read("daily_metrics"), "trip_count") == [1, 1, 1]
    assert warehouse.spark.table("stg_trips").count() == 3


def test_interrupted_build_restarts_if_source_file_changed(warehouse, catalogues):
    with pytest.raises(BuildStopped):
        build_warehouse(warehouse, catalogues[0], should_stop=stop_at_fact)
    redelivered_trips = [JANUARY, trip("2024-01-10 11:00:00")]
    write_file(
        Path(catalogues[0].months["2024-01"]), redelivered_trips, schemas.MONTHLY_FILE
    )
    assert build_warehouse(warehouse, catalogues[0]).kept == []
    assert values(warehouse.read("daily_metrics"), "trip_count") == [1, 1, 2]


def test_incremental_build_loads_fact_only_from_high_water_mark(warehouse, catalogues):
    build_warehouse(warehouse, catalogues[0])
    version = warehouse.table("fact_trip").version
    build_warehouse(warehouse, catalogues[1])
    assert warehouse.table("fact_trip").changed_since(version) == [
        "2024-03-10",
        "2024-04-10",
    ]
    assert values(warehouse.read("fact_trip"), "tip_amount") == [2.0, 2.0, 2.0, 6.0]
    assert values(warehouse.read("silver_trips"), "tip_amount") == [
        2.0,
        2.0,
        2.0,
        5.0,
        6.0,
    ]


def test_update_matches_full_build_without_reading_old_files(
    warehouse, catalogues, tmp_path
):
    before, after = catalogues
    rebuilt = Warehouse(warehouse.spark, str(tmp_path / "rebuilt"))
    build_warehouse(rebuilt, after)
    build_warehouse(warehouse, before)
    without_old_files = Catalogue(
        after.months | dict.fromkeys(before.months, "nowhere"), after.zones
    )

    run_with_injected_crashes(partial(update_warehouse, warehouse, without_old_files))
    for name in STORED_MODELS:
        assert_same_rows(warehouse.read(name), rebuilt.read(name))
    assert warehouse.catalogue() == without_old_files


def test_first_update_does_not_read_trips_from_unchanged_months(
    spark, warehouse, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", TRIPS_BY_MONTH | {"2024-04": TRIPS_BY_MONTH["2024-04"][1:]}
    )
    build_warehouse(warehouse, Dataset(spark, input_dir).catalogue)
    january_files = list(
        Path(warehouse.root).glob("*/*/load=*/pickup_date=2024-01-10/*.parquet")
    )
    assert len(january_files) == 2
    for path in january_files:
        path.write_bytes(b"damaged for the test")
    update_warehouse(warehouse, Dataset(spark, input_dir, ALL_MONTHS).catalogue)
    assert values(warehouse.read("daily_metrics"), "trip_count") == [1] * 5
    assert values(warehouse.read("tip_rate_borough_hour"), "trip_count") == [1, 1, 3]


def test_withdrawn_month_is_fully_removed_and_can_be_reloaded(
    spark, warehouse, tmp_path
):
    february = [JANUARY | {"tip_amount": 5.0}, FEBRUARY, MARCH | {"tip_amount": 6.0}]
    months = TRIPS_BY_MONTH | {
        "2024-02": february,
        "2024-03": [MARCH, trip("2024-02-20 10:00:00")],
    }
    full_catalogue = Dataset(spark, write_tables(tmp_path / "in", months)).catalogue
    without_february = Warehouse(spark, str(tmp_path / "without"))
    build_warehouse(without_february, full_catalogue.without_month("2024-02"))
    build_warehouse(warehouse, full_catalogue)
    original_models = warehouse.models()

    with pytest.raises(ValueError, match="lacks 2024-02"):
        update_warehouse(warehouse, without_february.catalogue())
    run_with_injected_crashes(partial(withdraw_month, warehouse, "2024-02"))
    for name, expected_df in without_february.models().items():
        assert_same_rows(warehouse.read(name), expected_df)

    assert update_warehouse(warehouse, full_catalogue) == ["2024-02"]
    for name, expected_df in original_models.items():
        assert_same_rows(warehouse.read(name), expected_df)


def test_build_preserves_zones_and_dates_of_replayed_and_backfilled_trips(
    spark, warehouse, catalogues, zones, dim_zone
):
    build_warehouse(warehouse, catalogues[0])
    unknown_zone_df = staged(spark, [trip("2024-01-20 10:00:00", do_location_id=9)])
    warehouse.table("invalid_zones").overwrite(
        quarantine.find_unknown_zone_trips(unknown_zone_df, zones)
    )
    revision = {
        "revision_id": 1,
        "locationid": 9,
        "effective_at": parse_timestamp("2024-01-01"),
    }
    history_df = build_zone_history(
        dim_zone, create_df(spark, [revision], schemas.ZONE_REVISIONS)
    )
    quarantine.replay_quarantine(warehouse, history_df)
    december_df = staged(spark, [trip("2023-12-10 10:00:00", source_month="2023-12")])
    backfill(FactStore.of(warehouse), december_df, zones)

    build_warehouse(warehouse, catalogues[0])
    audits.run_tests(warehouse)
    assert values(audits.run_reconciliation(warehouse), "fact_trips") == [1, 1, 1, 2]


def test_void_correction_persists_across_builds_until_full_refresh(
    spark, warehouse, catalogues, zones
):
    void_df = create_raw_df(
        spark, [make_correction(1, "2024-04-02", "void", MARCH)], schemas.CORRECTIONS
    )
    remaining_dates = [date(2024, 1, 10), date(2024, 2, 10)]
    build_warehouse(warehouse, catalogues[0])
    merge_corrections(warehouse, void_df, zones)
    refresh_marts(warehouse)
    assert values(warehouse.read("dim_date"), "date_day") == remaining_dates
    assert values(warehouse.read("top_od_pairs_monthly"), "pickup_month") == [
        "2024-01",
        "2024-02",
    ]

    build_warehouse(warehouse, catalogues[0])
    assert values(warehouse.read("fact_trip"), "pickup_date") == remaining_dates
    build_warehouse(warehouse, catalogues[0], full_refresh=True)
    assert warehouse.read("fact_trip").count() == 3
    merge_corrections(warehouse, void_df, zones)
    assert values(warehouse.read("fact_trip"), "pickup_date") == remaining_dates


def test_audits_write_full_report_before_raising_on_invalid_data(warehouse, catalogues):
    build_warehouse(warehouse, catalogues[0])
    fact_table = warehouse.table("fact_trip")
    fact_table.append(
        fact_table.read(["2024-02-10"]).withColumn("do_zone_id", lit(99).cast("bigint"))
    )

    with pytest.raises(QualityError, match="fact_trip.trip_sk: 1 failures of unique"):
        audits.run_tests(warehouse)
    report_df = warehouse.read("test_results")
    assert report_df.count() == 21
    assert values(report_df.where(~col("passed")), "column_name") == [
        "do_zone_id",
        "trip_sk",
    ]

    with pytest.raises(QualityError, match="2024-02"):
        audits.run_reconciliation(warehouse)
    assert values(warehouse.read("mart_reconciliation"), "reconciled") == [
        False,
        True,
        True,
    ]
