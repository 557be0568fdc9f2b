"""Tests for jobs that modify stored tables, with a crash and retry at every commit."""

from datetime import date
from functools import partial

import pytest

from farehouse import schemas
from farehouse.models.marts import daily_metrics
from farehouse.models.silver import clean_trips
from farehouse.models.zone_history import build_zone_history
from farehouse.plans import (
    compaction,
    corrections,
    fact_loads,
    month_overwrite,
    quarantine,
)
from farehouse.plans.fact_store import FactStore
from farehouse.sources.catalogue import Catalogue
from tests.builders import (
    ZONES,
    parse_timestamp,
    make_correction,
    create_raw_df,
    create_df,
    staged,
    trip,
    write_file,
)
from tests.comparing import assert_same_rows, values
from tests.stopping import run_with_injected_crashes

OLD = trip("2024-01-10 10:00:00")
RECENT = trip("2024-01-31 10:00:00")
LATE = trip("2024-01-20 10:00:00")
NEW = trip("2024-02-05 10:00:00")
SECOND_FILE = [OLD | {"tip_amount": 1.0}, LATE, RECENT | {"tip_amount": 4.0}, NEW]


@pytest.fixture
def silver(spark, zones):
    return lambda trips: clean_trips(staged(spark, trips), zones)


@pytest.fixture
def loaded(warehouse, silver):
    """Return a warehouse with two January trips loaded into the fact table."""
    FactStore.of(warehouse).load(
        silver([OLD, RECENT]), {fact_loads.MONTH_WATERMARK: "2024-01"}
    )
    return warehouse


@pytest.fixture
def catalogue(tmp_path) -> Catalogue:
    """Return a catalogue with a readable February file and a nonexistent January path."""
    february_path = write_file(
        tmp_path / "february.parquet", SECOND_FILE, schemas.MONTHLY_FILE
    )
    zones_path = write_file(tmp_path / "zones.parquet", ZONES, schemas.ZONE_LOOKUP)
    return Catalogue({"2024-01": "nowhere", "2024-02": february_path}, zones_path)


def read_tips_by_day(
    warehouse, table_name: str = "fact_trip"
) -> list[tuple[str, float]]:
    rows = values(warehouse.read(table_name), "pickup_date", "tip_amount")
    return [(f"{day:%m-%d}", tip) for day, tip in rows]


def test_high_water_mark_load_reloads_latest_date_and_skips_earlier_dates(
    loaded, silver
):
    trips_df = silver(SECOND_FILE)
    original_folders = loaded.table("fact_trip").folders(["2024-01-10"])
    run_with_injected_crashes(
        lambda: fact_loads.load_by_high_water_mark(FactStore.of(loaded), trips_df)
    )
    assert read_tips_by_day(loaded) == [("01-10", 2.0), ("01-31", 4.0), ("02-05", 2.0)]
    assert loaded.table("fact_trip").folders(["2024-01-10"]) == original_folders


def test_merge_loads_late_arriving_and_updated_trips_once(loaded, catalogue):
    run_with_injected_crashes(
        lambda: fact_loads.merge_new_months(FactStore.of(loaded), catalogue)
    )
    assert read_tips_by_day(loaded) == [
        ("01-10", 1.0),
        ("01-20", 2.0),
        ("01-31", 4.0),
        ("02-05", 2.0),
    ]
    assert fact_loads.merge_new_months(FactStore.of(loaded), catalogue) == []


def test_backfill_does_not_overwrite_trips_from_later_files(spark, loaded, zones):
    december_df = staged(
        spark, [row | {"source_month": "2023-12"} for row in SECOND_FILE[:3]]
    )
    run_with_injected_crashes(
        lambda: fact_loads.backfill(FactStore.of(loaded), december_df, zones)
    )
    assert read_tips_by_day(loaded) == [("01-10", 2.0), ("01-20", 2.0), ("01-31", 2.0)]


@pytest.fixture
def changes(spark):
    rows = [
        make_correction(1, "2024-04-01", "upsert", OLD | {"tip_amount": 7.0}),
        make_correction(2, "2024-04-20", "void", OLD),
        make_correction(3, "2024-04-02", "upsert", LATE | {"tip_amount": None}),
        make_correction(4, "2024-04-03", "upsert", RECENT | {"trip_distance": -1.0}),
        make_correction(5, "2024-04-21", "VOID", RECENT),
    ]
    return create_raw_df(spark, rows + rows, schemas.CORRECTIONS)


def test_corrections_merge_incrementally_and_rejects_are_deduplicated(
    loaded, changes, zones
):
    run_merge = partial(corrections.merge_corrections, loaded, changes, zones)
    run_merge(before=parse_timestamp("2024-04-16"))
    assert read_tips_by_day(loaded) == [("01-10", 7.0), ("01-20", None), ("01-31", 2.0)]
    run_with_injected_crashes(run_merge)
    assert read_tips_by_day(loaded) == [("01-20", None), ("01-31", 2.0)]
    rejects = values(loaded.read("rejected_corrections"), "correction_id", "reason")
    assert rejects == [(4, "bad_distance"), (5, "bad_change_type")]

    version = loaded.table("fact_trip").version
    run_merge()
    assert loaded.table("fact_trip").version == version


@pytest.mark.parametrize(
    "order", [("month", "corrections"), ("corrections", "month")], ids=" then ".join
)
def test_corrections_override_monthly_file_regardless_of_load_order(
    loaded, catalogue, changes, zones, order
):
    jobs = {
        "month": lambda: fact_loads.merge_new_months(FactStore.of(loaded), catalogue),
        "corrections": lambda: corrections.merge_corrections(loaded, changes, zones),
    }
    for name in order:
        jobs[name]()
    assert read_tips_by_day(loaded) == [("01-20", None), ("01-31", 4.0), ("02-05", 2.0)]


def test_restatement_adds_and_removes_dates_in_daily_metrics(loaded, changes, zones):
    loaded.table("daily_metrics").overwrite(daily_metrics(loaded.read("fact_trip")))
    corrections.merge_corrections(loaded, changes, zones)
    report_df = corrections.restate_daily_metrics(
        loaded, corrections.get_affected_dates(changes, zones)
    )
    assert values(
        report_df, "pickup_date", "touched", "trip_count_before", "trip_count"
    ) == [
        (date(2024, 1, 10), True, 1, 0),
        (date(2024, 1, 20), True, 0, 1),
        (date(2024, 1, 31), False, 1, 1),
    ]
    assert_same_rows(
        loaded.read("daily_metrics"), daily_metrics(loaded.read("fact_trip"))
    )


def test_overwrite_month_leaves_other_months_unchanged(
    warehouse, silver, catalogue, zones
):
    february_trip = trip("2024-02-01 00:05:00")
    month_overwrite.store_silver_with_reports(
        warehouse, silver([OLD, RECENT, february_trip])
    )
    run_overwrite = partial(
        month_overwrite.overwrite_month,
        warehouse,
        "2024-02",
        catalogue.months["2024-02"],
        zones,
    )
    run_with_injected_crashes(run_overwrite)
    assert run_overwrite() == (1, 3)
    assert read_tips_by_day(warehouse, "silver_trips") == [
        ("01-10", 2),
        ("01-31", 2),
        ("02-05", 2),
    ]
    assert warehouse.table("silver_trips").changed_since(1) == [
        "2024-02-01",
        "2024-02-05",
    ]
    for report_name in ("daily_metrics", "card_vs_cash_share"):
        assert warehouse.table(report_name).changed_since(1) == ["2024-02"]
    assert_same_rows(
        warehouse.read("daily_metrics"), daily_metrics(warehouse.read("silver_trips"))
    )


def test_quarantine_replay_releases_only_trips_with_zone_valid_at_pickup(
    spark, loaded, zones, dim_zone
):
    unknown_zone_trips = [row | {"do_location_id": 9} for row in (LATE, NEW)]
    unknown_zone_trips.append(NEW | {"pu_location_id": None})
    quarantine.store_silver_and_quarantine(
        loaded, staged(spark, [OLD, RECENT, *unknown_zone_trips]), zones
    )
    loaded.table("dim_zone").overwrite(dim_zone)
    revision = {"revision_id": 1, "locationid": 9, "effective_at": NEW["pickup_ts"]}
    history_df = build_zone_history(
        dim_zone, create_df(spark, [revision], schemas.ZONE_REVISIONS)
    )

    run_with_injected_crashes(partial(quarantine.replay_quarantine, loaded, history_df))
    assert values(loaded.read("fact_trip"), "do_zone_id") == [2, 2, 9]
    assert values(loaded.read("dim_zone"), "zone_id") == [1, 2, 3, 9]
    assert values(loaded.read("invalid_zones"), "pickup_date", "reason") == [
        (date(2024, 1, 20), "dropoff_zone"),
        (date(2024, 2, 5), "pickup_zone"),
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    loaded, silver
):
    for hour in (11, 12):
        FactStore.of(loaded).add_missing(silver([trip(f"2024-01-31 {hour}:00:00")]))
    before = loaded.table("fact_trip")
    assert compaction.compact(before, target_bytes=100) == []

    run_with_injected_crashes(lambda: compaction.compact(loaded.table("fact_trip")))
    after = loaded.table("fact_trip")
    assert after.changed_since(before.version) == ["2024-01-31"]
    assert values(compaction.count_partition_files(after), "files") == [1, 1]
    assert after.properties == before.properties
    assert_same_rows(after.read(), before.read())
