"""Unit tests for the warehouse models, using small inputs with hand-computed results."""

import math
from datetime import date

import pytest

from farehouse import schemas
from farehouse.models import marts
from farehouse.models.corrections import (
    validate_corrections,
    build_version_history,
    get_latest_corrections,
)
from farehouse.models.silver import (
    Bounds,
    clean_single_month,
    clean_trips,
    with_rejection_reason,
)
from farehouse.models.staging import stage_single_month
from farehouse.models.star import build_date_dimension, format_dates_for_export
from farehouse.models.zone_history import build_zone_history
from tests.builders import (
    parse_timestamp,
    make_correction,
    create_raw_df,
    fact,
    create_df,
    staged,
    trip,
)
from tests.comparing import values

# Boundary cases for each cleaning rule, with the expected rejection reason (None if valid).
EDGE_CASES = [
    (trip(fare_amount=0.01), None),
    (trip(fare_amount=math.nan), None),
    (trip(fare_amount=0.0), "bad_fare"),
    (trip(fare_amount=None, trip_distance=-1.0), "bad_fare"),
    (trip(trip_distance=0.0), None),
    (trip(trip_distance=5000.0, payment_type=0), None),
    (trip(trip_distance=-0.1), "bad_distance"),
    (trip(trip_distance=None), "bad_distance"),
    (trip(minutes=0), None),
    (trip("2024-01-10 10:00:30", minutes=-0.1), "bad_times"),
    (trip(dropoff_ts=None), "bad_times"),
    (trip(minutes=300.9), None),
    (trip("2024-01-10 10:00:59", minutes=300.1), "too_long"),
    (trip("2002-12-31 23:00:00", vendor_id=None, total_amount=None), None),
    (trip(pu_location_id=99), "pickup_zone"),
    (trip(do_location_id=None), "dropoff_zone"),
    (trip(pu_location_id=None, do_location_id=99), "both_zones"),
]


def test_silver_keeps_exactly_the_trips_with_no_rejection_reason(spark, zones):
    df = staged(
        spark, [row | {"vendor_id": i} for i, (row, _) in enumerate(EDGE_CASES)]
    )
    reasons = [(i, reason) for i, (_, reason) in enumerate(EDGE_CASES)]
    assert values(with_rejection_reason(df, zones), "vendor_id", "reason") == reasons
    assert values(clean_trips(df, zones), "vendor_id") == [
        i for i, reason in reasons if not reason
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_prefers_latest_file_then_greatest_values(
    spark, zones, partitions
):
    null_key_trip = trip(vendor_id=None, total_amount=None, source_month="2024-02")
    duplicates = [
        null_key_trip | {"source_month": "2024-01", "passenger_count": 6},
        null_key_trip | {"passenger_count": None, "tip_amount": 9.0},
        null_key_trip | {"passenger_count": 0, "tip_amount": 1.0, "payment_type": 4},
        null_key_trip | {"passenger_count": 0, "tip_amount": 3.0, "payment_type": None},
        null_key_trip | {"source_month": "2024-03", "trip_distance": -1.0},
    ]
    silver = clean_trips(staged(spark, duplicates).repartition(partitions), zones)
    actual = values(
        silver, "source_month", "passenger_count", "tip_amount", "payment_type"
    )
    assert actual == [("2024-02", 0.0, 3.0, None)]


def test_duplicate_zones_do_not_fan_out_trips(spark, zones):
    df = staged(spark, [trip()])
    duplicated_zones = zones.union(zones)
    assert (
        clean_trips(df, duplicated_zones).count()
        == with_rejection_reason(df, duplicated_zones).count()
        == 1
    )


@pytest.mark.parametrize(
    ("bounds", "kept"),
    [
        (Bounds(0, 300), [0.0, 2.5, 10.5, 11.0, 300.0]),
        (Bounds(2.5, 10.5), [2.5, 10.5]),
        (Bounds(11, math.inf), [11.0, 300.0, 300.5]),
    ],
)
def test_clean_single_month_filters_by_elapsed_minutes(spark, zones, bounds, kept):
    trips = [
        trip(minutes=minutes) for minutes in (-1, 0, 2.5, 10.5, 11, 11, 300, 300.5)
    ]
    staged_df = stage_single_month(create_raw_df(spark, trips, schemas.MONTHLY_FILE))
    assert (
        values(clean_single_month(staged_df, zones, bounds), "trip_duration_min")
        == kept
    )


def test_daily_metrics_average_fare_per_mile_excludes_zero_distance_trips(spark):
    trips = [
        trip(fare_amount=10.0, trip_distance=1.0, total_amount=10.004),
        trip(fare_amount=10.0, trip_distance=3.0, total_amount=10.004),
        trip(trip_distance=0.0, total_amount=None),
        trip("2009-01-01 00:00:00", trip_distance=0.0, total_amount=None),
    ]
    assert values(marts.daily_metrics(fact(spark, trips))) == [
        (date(2009, 1, 1), 1, None, None),
        (date(2024, 1, 10), 3, 20.01, 6.6667),
    ]


def test_routes_rank_by_trips_then_revenue_then_zone_ids(spark):
    routes = [
        (3, 3, 1.0),
        (3, 3, 1.0),
        (2, 1, 9.0),
        (1, 2, 9.0),
        (3, 1, 50.0),
        (1, 1, None),
    ]
    trips = [
        trip(pu_location_id=pu, do_location_id=do, total_amount=total)
        for pu, do, total in routes
    ]
    top_routes = marts.top_routes(fact(spark, trips), top=4)
    assert values(top_routes, "rank_in_month", *schemas.ROUTE) == [
        (1, 3, 3),
        (2, 3, 1),
        (3, 1, 2),
        (4, 2, 1),
    ]


def test_tip_rates_are_unclipped_trip_means_per_borough(spark, dim_zone):
    trips = [
        trip(pu_location_id=1, tip_amount=1.0),
        trip(pu_location_id=1, tip_amount=2.0),
        trip(pu_location_id=2, fare_amount=0.01, tip_amount=3.0),
        trip(pu_location_id=2, tip_amount=None),
        trip(pu_location_id=3, tip_amount=None),
    ]
    assert values(marts.compute_tip_rates(fact(spark, trips), dim_zone)) == [
        ("Centre", 10, 4, 10010.0),
        ("Hills", 10, 1, None),
    ]


def test_payment_share_denominator_includes_all_payment_types(spark):
    trips = [trip(payment_type=code) for code in (1, 1, 2, 3, 0, None)]
    trips.append(trip("2024-02-01 00:00:00", payment_type=4))
    assert values(marts.payment_shares(fact(spark, trips))) == [
        ("2024-01", 1, "card", 2, 6, 33.33),
        ("2024-01", 2, "cash", 1, 6, 16.67),
    ]


def test_date_dimension_has_distinct_pickup_dates_in_warehouse_and_export_formats(
    spark,
):
    pickup_times = ["2023-01-01 23:59:00", "2023-01-01 08:00:00", "2024-12-31 12:00:00"]
    dim_date = build_date_dimension(fact(spark, list(map(trip, pickup_times))))
    assert values(dim_date) == [
        (date(2023, 1, 1), 2023, 1, 1, "00", True),
        (date(2024, 12, 31), 2024, 12, 31, "53", False),
    ]
    assert values(
        format_dates_for_export(dim_date), "day_of_week_num", "day_name", "is_weekend"
    ) == [
        (0, "Sunday", 1),
        (2, "Tuesday", 0),
    ]


def test_zone_history_skips_superseded_and_no_op_revisions(spark, dim_zone):
    january, february, march = (
        parse_timestamp(f"2024-0{month}-01") for month in (1, 2, 3)
    )
    revisions = [
        (4, 1, january, "Centre", "Market", "Inner"),
        (1, 1, february, "Overruled", "Market", "Inner"),
        (2, 1, february, None, "Market", "Inner"),
        (3, 1, march, None, "Market", "Inner"),
        (5, 9, march, "New", "Dock", None),
    ]
    history = build_zone_history(
        dim_zone, create_df(spark, revisions, schemas.ZONE_REVISIONS)
    )
    assert values(history.where("zone_id IN (1, 9)").drop("zone", "service_zone")) == [
        (1, 1, "Centre", None, february, False),
        (1, 2, None, february, None, True),
        (9, 1, "New", march, None, True),
    ]


@pytest.fixture(scope="module")
def judged(spark, zones):
    corrections = [
        make_correction(9, "2024-04-01", "upsert", trip(tip_amount=4.0)),
        make_correction(9, "2024-04-01", "upsert", trip(tip_amount=4.0)),
        make_correction(2, "2024-04-02", "upsert", trip(tip_amount=5.0)),
        make_correction(1, "2024-04-02", "void", trip(trip_distance=None)),
        make_correction(3, "2024-04-03", "upsert", trip(trip_distance=-1.0)),
        make_correction(4, "2024-04-03", "VOID", trip()),
    ]
    return validate_corrections(
        create_raw_df(spark, corrections, schemas.CORRECTIONS), zones
    )


def test_latest_valid_correction_is_selected(judged):
    rejected = values(judged.where("reason IS NOT NULL"), "correction_id", "reason")
    assert rejected == [(3, "bad_distance"), (4, "bad_change_type")]
    latest = values(
        get_latest_corrections(judged), "correction_id", "is_void", "source_month"
    )
    assert latest == [(2, False, "2024-04")]


def test_version_history_starts_with_the_original(spark, judged):
    history = build_version_history(fact(spark, [trip(), trip(vendor_id=2)]), judged)
    assert values(
        history, "version_no", "change_type", "tip_amount", "valid_to", "is_current"
    ) == [
        (1, "original", 2.0, parse_timestamp("2024-04-01"), False),
        (2, "upsert", 4.0, parse_timestamp("2024-04-02"), False),
        (3, "void", None, parse_timestamp("2024-04-02"), False),
        (4, "upsert", 5.0, None, True),
    ]
