"""Test queries on small synthetic boundary cases against hand-computed expected results.

The default ``trip()`` belongs to vendor 1 and runs on Wednesday 2024-01-10 from 10:00 to 10:12,
from zone 1 to zone 2. It covers 2.5 miles, with a fare of 10, a card tip of 2 and a total of 13.5.
"""

import hashlib
import math
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest

from farehouse.queries import QUERIES
from tests.builders import (
    ZONES,
    Record,
    parse_timestamp,
    make_correction,
    message,
    trip,
    write_tables,
)
from tests.comparing import values
from tests.conftest import MAX_CONCURRENT_QUERIES

JAN = "2024-01"
FEB = "2024-02"
MAR = "2024-03"
APR = "2024-04"
WEDNESDAY = date(2024, 1, 10)
ZONE_WITHOUT_BOROUGH = {
    "locationid": 4,
    "borough": None,
    "zone_name": "Marsh",
    "service_zone": None,
}


@dataclass(frozen=True)
class Example:
    """Input data and expected output for one query.

    Each trip is written to the file for its ``source_month``. ``expected`` is sorted, nulls last.
    """

    trips: Sequence[Record]
    columns: str
    expected: list
    where: str = "true"
    tables: dict = field(default_factory=dict)


def make_trips(
    count: int, pickup: str = "2024-01-10 10:00:00", **overrides
) -> list[Record]:
    """Build ``count`` trips with pickup times one second apart."""
    return [
        trip(parse_timestamp(pickup) + timedelta(seconds=n), **overrides)
        for n in range(count)
    ]


def make_trips_with_values(column: str, *column_values, **overrides) -> list[Record]:
    """Build one trip for each value of ``column``, with pickup times one second apart."""
    return [
        make_trips(n + 1, **{column: value}, **overrides)[n]
        for n, value in enumerate(column_values)
    ]


def make_refund(original_trip: Record, **overrides) -> Record:
    refund_total = original_trip["total_amount"] and -original_trip["total_amount"]
    return (
        original_trip
        | {"fare_amount": -original_trip["fare_amount"], "total_amount": refund_total}
        | overrides
    )


def key_of(row: Record) -> str:
    business_key = "{vendor_id}|{pickup_ts}|{dropoff_ts}|{pu_location_id}|{do_location_id}|10.0|13.5"
    return hashlib.md5(business_key.format(**row).encode()).hexdigest()


A, B, C, D, E = make_trips_with_values("total_amount", 1.0, 2.0, 4.0, 8.0, 16.0)

QUALITY_EXAMPLES = {
    "dq_distance_violations": Example(
        make_trips_with_values(
            "trip_distance", -0.01, 0.0, 100.0, 100.01, None, math.nan, fare_amount=0.0
        )
        + [trip(trip_distance=101.0)] * 2,
        "trip_distance",
        [-0.01, 100.01, 101, 101, math.nan],
    ),
    "dq_duration_violations": Example(
        [
            trip(vendor_id=1, dropoff_ts=parse_timestamp("2024-01-10 15:00:59")),
            trip(
                "2024-01-10 10:00:59",
                vendor_id=2,
                dropoff_ts=parse_timestamp("2024-01-10 15:01:00"),
            ),
            trip(
                "2024-01-10 10:00:59",
                vendor_id=3,
                dropoff_ts=parse_timestamp("2024-01-10 10:00:00"),
            ),
            trip(vendor_id=4, dropoff_ts=parse_timestamp("2024-01-10 09:59:59")),
            trip(vendor_id=5, dropoff_ts=None),
        ],
        "vendor_id",
        [2, 4],
    ),
    "dq_payment_type_violations": Example(
        make_trips_with_values("payment_type", 0, 0, 1, 6, None)
        + [trip(vendor_id=None, payment_type=7)],
        "vendor_id payment_type failed_rows vendor_rows failed_pct",
        [(1, 0, 2, 5, 40), (None, 7, 1, 1, 100)],
    ),
    "dq_duplicate_trip_keys": Example(
        [A, A, A | {"tip_amount": None, "source_month": MAR}, B]
        + [trip(total_amount=None, source_month=month) for month in (JAN, FEB)],
        "total_amount copies versions first_source_month last_source_month",
        [(1, 3, 2, JAN, MAR), (None, 2, 1, JAN, FEB)],
    ),
    "dq_orphan_zone_ids": Example(
        [
            trip(pu_location_id=9, do_location_id=9),
            trip("2024-01-11 08:00:00", pu_location_id=9, do_location_id=None),
            trip(do_location_id=8, pickup_ts=None),
        ],
        "zone_role location_id row_count last_pickup_ts",
        [
            ("dropoff", 8, 1, None),
            ("dropoff", 9, 1, parse_timestamp("2024-01-10 10:00")),
            ("pickup", 9, 2, parse_timestamp("2024-01-11 08:00")),
        ],
    ),
    "dq_column_profile": Example(
        make_trips_with_values(
            "extra", 0.0, -0.0, 3.0, math.nan, math.nan, math.inf, None
        ),
        "column_name row_count null_count distinct_count min_value max_value max_ts",
        [
            ("extra", 7, 1, 4, 0, 3, None),
            ("pickup_ts", 7, 0, 7, None, None, parse_timestamp("2024-01-10 10:00:06")),
        ],
        where="column_name IN ('extra', 'pickup_ts')",
    ),
    "source_freshness": Example(
        [
            trip("2024-01-31 22:59:59.5", vendor_id=1),
            trip("2024-01-31 22:59:59", vendor_id=2),
            trip("2024-01-31 00:00:00", vendor_id=3),
            trip("2023-12-31 23:59:59", vendor_id=3),
            trip("2024-01-30 23:59:59", vendor_id=4),
            trip("2024-02-01 00:00:00", vendor_id=None),
        ],
        "vendor_id rows_before rows_within rows_after lag_seconds status",
        [
            (1, 0, 1, 0, 3600, "pass"),
            (2, 0, 1, 0, 3601, "warn"),
            (3, 1, 1, 0, 86_400, "warn"),
            (4, 0, 1, 0, 86_401, "error"),
            (None, 0, 0, 1, None, "error"),
        ],
    ),
    "monthly_distribution_drift": Example(
        make_trips_with_values("vendor_id", 1, 1, 1, 2)
        + make_trips_with_values("vendor_id", 1, None, source_month=FEB),
        "source_month drift new_values lost_values",
        [(FEB, 0.5, 1, 1), (MAR, None, 0, 2), (APR, None, 0, 0)],
        where="feature = 'vendor_id'",
    ),
    "hourly_volume_anomalies": Example(
        make_trips(5, "2024-01-01 00:00:00")
        + make_trips(6, "2024-03-31 23:00:00")
        + [
            row
            for n in range(12)
            for row in make_trips(6, f"{WEDNESDAY + timedelta(weeks=n)} 09")
        ],
        "hour_start trip_count usual_count flag",
        [
            (parse_timestamp("2024-01-03 09:00"), 0, 6, "low"),
            (parse_timestamp("2024-03-31 23:00"), 6, 0, "high"),
        ],
        where="flag <> 'normal'",
    ),
    "silver_row_accounting": Example(
        [
            A | {"fare_amount": 0.0, "trip_distance": -1.0},
            B | {"trip_distance": None, "dropoff_ts": None},
            trip(minutes=-1, total_amount=None),
            trip(minutes=301),
            *[C | {"do_location_id": None}] * 2,
            trip(minutes=300, trip_distance=0.0, total_amount=8.0),
        ],
        "outcome row_count amount",
        [
            ("bad_distance", 1, 2),
            ("bad_fare", 1, 1),
            ("bad_times", 1, None),
            ("bad_zone", 1, 4),
            ("duplicate", 1, 4),
            ("kept", 1, 8),
            ("too_long", 1, 13.5),
        ],
    ),
    "duration_rule_differences": Example(
        [
            trip("2024-01-10 10:00:45", 0.25),
            *(trip(minutes=n) for n in (-1, 0, 300, 300.5, 301)),
        ],
        "kept_by row_count marks_minutes elapsed_minutes longer_by_marks",
        [
            ("both", 3, 301, 300.25, 1),
            ("marks_only", 1, 300, 300.5, 0),
            ("neither", 1, 301, 301, 0),
        ],
    ),
    "total_amount_audit": Example(
        make_trips_with_values(
            "total_amount", 13.504, 13.51, 13.47, None, math.nan, 2e9
        )
        + [trip(tip_amount=None)],
        "trip_count unchecked overcharged undercharged net_gap_cents",
        [(7, 3, 2, 1, 1 - 3 + 200)],
    ),
    "refunded_trips": Example(
        [
            A,
            make_refund(A, source_month=FEB),
            make_refund(A, source_month=MAR, tip_amount=9.0),
            B,
        ]
        + [make_refund(B, total_amount=2.0), make_refund(C), trip(total_amount=None)]
        + [make_refund(trip(total_amount=None))],
        "total_amount refund_rows first_refund_month",
        [(1, 2, FEB), (None, 1, JAN)],
    ),
    "feed_file_reconciliation": Example(
        [
            row | {"source_month": APR}
            for row in (A, B, C, C, trip(vendor_id=None, extra=None))
        ],
        "vendor_id feed_only file_only agreeing conflicting",
        [(1, 2, 1, 1, 1), (None, 0, 0, 1, 0)],
        tables={
            "feed": [
                message(1, "2024-04-01", row)
                for row in (A, A | {"extra": 1.0}, B | {"extra": None}, D, D, E)
                + (trip(vendor_id=None, extra=None),)
            ]
        },
    ),
    "late_arrival_profile": Example(
        [
            A,
            B,
            C,
            A | {"source_month": FEB},
            D | {"trip_distance": -1.0},
            D | {"source_month": APR},
        ]
        + [trip("2024-02-01 00:00:00")],
        "pickup_month first_source_month months_late trip_count revenue share_known",
        [(JAN, JAN, 0, 3, 7, 0.75), (JAN, APR, 3, 1, 8, 1), (FEB, JAN, -1, 1, 13.5, 1)],
    ),
    "feed_latency_percentiles": Example(
        [],
        "received_date messages p50_seconds p95_seconds p99_seconds max_seconds",
        [(WEDNESDAY, 20, 10, 19, 20, 20)],
        tables={
            "feed": [message(n, f"2024-01-10 10:12:{n:02}.9", A) for n in range(1, 21)]
            + [
                message(1, "2024-01-15", A),
                message(99, "2024-01-10", A | {"dropoff_ts": None}),
            ]
        },
    ),
    "revenue_bridge": Example(
        [A, B, C, D, make_refund(B), make_refund(C)],
        "reported_revenue withdrawn_revenue added_revenue refunded_revenue net_revenue net_trips",
        [(15, 2, 16, 4, 1 + 8 + 16, 3)],
        tables={
            "corrections": [
                make_correction(1, "2024-04-02", "void", B),
                make_correction(2, "2024-04-02", "upsert", E),
                make_correction(3, "2024-04-03", "upsert", D),
                make_correction(4, "2024-04-02", "void", D),
                make_correction(5, "2024-04-02", "VOID", A),
            ]
        },
    ),
    "incremental_skipped_trips": Example(
        [A, B, trip("2024-01-11 10:00:00")]
        + [row | {"source_month": APR} for row in (A, B | {"tip_amount": None}, C)]
        + [trip("2024-01-11 00:00:00", source_month=APR)],
        "total_amount kind mark_date days_behind",
        [(2, "changed", date(2024, 1, 11), 1), (4, "new", date(2024, 1, 11), 1)],
    ),
}

ANALYTICS_EXAMPLES = {
    "borough_flow_matrix": Example(
        [
            *make_trips_with_values("minutes", 10, 20, 60),
            trip(do_location_id=4, total_amount=None),
        ]
        + [trip(pu_location_id=4, do_location_id=3)],
        "pickup_borough dropoff_borough trip_count revenue avg_duration_min origin_share",
        [
            ("Centre", "Centre", 3, 40.5, 30, 0.75),
            ("Centre", None, 1, None, 12, 0.25),
            (None, "Hills", 1, 13.5, 12, 1),
        ],
    ),
    "revenue_rollup": Example(
        [
            A,
            B | {"pu_location_id": 2},
            trip("2024-01-11", pu_location_id=4, total_amount=None),
        ],
        "rollup_level pickup_borough pu_zone_id trip_count active_days revenue",
        [
            ("borough", "Centre", None, 2, 1, 3),
            ("borough", None, None, 1, 1, None),
            ("month", None, None, 3, 2, 3),
            ("total", None, None, 3, 2, 3),
            ("zone", "Centre", 1, 1, 1, 1),
            ("zone", "Centre", 2, 1, 1, 2),
            ("zone", None, 4, 1, 1, None),
        ],
    ),
    "borough_revenue_as_of_pickup": Example(
        [A, B, C, D | {"pu_location_id": 4}],
        "pickup_borough trip_count revenue moved_trips",
        [("Centre", 1, 1, 0), ("Hills", 1, 2, 1), (None, 2, 12, 1)],
        tables={
            "revisions": [
                ZONES[0]
                | {
                    "revision_id": 2,
                    "effective_at": B["pickup_ts"],
                    "borough": "Hills",
                },
                ZONES[0]
                | {"revision_id": 1, "effective_at": C["pickup_ts"], "borough": None},
            ]
        },
    ),
    "tip_rate_robust": Example(
        make_trips_with_values("tip_amount", 0.0, 1.0, 2.0, None, math.nan)
        + [trip(fare_amount=2.0, tip_amount=5.0), trip(vendor_id=2, payment_type=2)],
        "card_trips tipped_trips weighted_tip_pct median_tip_pct",
        [(4, 3, 25, 15)],
    ),
    "zone_demand_profile": Example(
        make_trips_with_values("passenger_count", 0, 3, None)
        + make_trips(3, "2024-01-10 11:00:00", passenger_count=None)
        + [trip("2024-01-12 23:00:00", pu_location_id=3), trip("2024-01-13 00:00:00")],
        "is_weekend pickup_hour trips_per_day avg_passengers is_peak",
        [
            (False, 10, 1.5, 1.5, True),
            (False, 11, 1.5, None, False),
            (True, 0, 1, 1, True),
        ],
        where="pu_zone_id = 1",
    ),
    "zone_daily_trend": Example(
        make_trips(2, "2024-01-25")
        + [trip("2024-01-31"), trip("2024-02-01", total_amount=None)],
        "pickup_date avg_trips_7d trips_week_before revenue_month_to_date",
        [
            (date(2024, 1, 25), 2 / 7, 0, 27),
            (date(2024, 1, 31), 3 / 7, 0, 40.5),
            (date(2024, 2, 1), 2 / 7, 2, None),
        ],
    ),
    "zone_hourly_balance": Example(
        [
            trip("2024-01-10 22:47:59"),
            trip("2024-01-10 22:48:00"),
            trip("2024-01-10 23:48:00"),
        ]
        + make_trips(3, "2024-01-10 23:30:00", pu_location_id=2, do_location_id=3),
        "hour_start pickups dropoffs net_inflow_today",
        [
            (parse_timestamp("2024-01-10 22"), 0, 1, 1),
            (parse_timestamp("2024-01-10 23"), 3, 1, -1),
            (parse_timestamp("2024-01-11"), 0, 1, 1),
        ],
        where="zone_id = 2",
    ),
    "borough_speed_profile": Example(
        make_trips_with_values(
            "trip_distance", 5.0, 40.0, 40.01, 0.0, math.nan, minutes=30
        )
        + [trip("2024-01-13 08:00:00", 120, trip_distance=15.0), trip(minutes=0)],
        "is_weekend trip_count speed_mph relative_speed",
        [(False, 2, 45, 45 / 20), (True, 1, 7.5, 7.5 / 20)],
    ),
    "od_rank_movement": Example(
        [
            trip(pu_location_id=pu_id, do_location_id=do_id)
            for pu_id in (1, 2, 3)
            for do_id in (1, 2, 3, 4)
        ]
        + [
            trip(f"2024-{month}-10", pu_location_id=3, do_location_id=4)
            for month in ("02", "04")
        ]
        + [trip("2024-02-10", pu_location_id=4)],
        "pickup_month rank_in_month previous_rank previous_trip_count places_gained",
        [(FEB, 1, 12, 1, 11), (FEB, 2, None, 0, None), (APR, 1, None, 0, None)],
        where="pickup_month > '2024-01'",
    ),
    "route_duration_percentiles": Example(
        make_trips_with_values("minutes", *range(10))
        + make_trips_with_values("trip_distance", math.nan, 1.0, 0.0, do_location_id=1),
        "do_zone_id trip_count p50_duration_min p90_duration_min p99_duration_min p50_distance",
        [(1, 3, 12, 12, 12, 1), (2, 10, 4, 8, 9, 2.5)],
    ),
    "route_fare_outliers": Example(
        make_trips_with_values("fare_amount", 9.0, 9.0, 10.0, 20.0, 20.5)
        + make_trips_with_values(
            "fare_amount", 9.0, 9.0, 9.0, 99.0, math.inf, do_location_id=3
        ),
        "fare_amount route_trips median_fare fare_ratio",
        [(20.5, 5, 10, 2.05)],
    ),
    "approx_heavy_routes": Example(
        make_trips(1496)
        + make_trips(3, do_location_id=1)
        + make_trips(1, do_location_id=3),
        "do_zone_id estimated_trips total_trips",
        [(1, 3, 1500), (2, 1496, 1500)],
    ),
    "stratified_trip_sample": Example(
        make_trips(25) + make_trips(2, pu_location_id=3),
        "pu_zone_id trip_sk stratum_trips sample_weight",
        [(1, key, 25, 1.25) for key in sorted(map(key_of, make_trips(25)))[:20]]
        + [
            (3, key, 2, 1)
            for key in sorted(map(key_of, make_trips(2, pu_location_id=3)))
        ],
    ),
}

EXAMPLES = QUALITY_EXAMPLES | ANALYTICS_EXAMPLES


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected examples concurrently and return their futures, keyed by query name."""
    root_dir = tmp_path_factory.mktemp("examples")

    def run_example(query_name: str) -> list:
        example = EXAMPLES[query_name]
        trips_by_month = {
            month: [row for row in example.trips if row["source_month"] == month]
            for month in (JAN, FEB, MAR, APR)
        }
        data_dir = write_tables(
            root_dir / query_name,
            trips_by_month,
            zones=[*ZONES, ZONE_WITHOUT_BOROUGH],
            **example.tables,
        )
        return values(
            QUERIES[query_name](spark, data_dir).where(example.where),
            *example.columns.split(),
        )

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            test.callspec.id: pool.submit(run_example, test.callspec.id)
            for test in selected_tests
        }


def nearly(expected: object) -> object:
    if isinstance(expected, tuple):
        return tuple(map(nearly, expected))
    return (
        pytest.approx(expected, nan_ok=True)
        if type(expected) in (int, float)
        else expected
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(answers, name):
    assert answers[name].result() == list(map(nearly, EXAMPLES[name].expected))
