"""Check reports with no SQL equivalent against brute-force results and documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import pytest

from farehouse.analytics.near_duplicates import find_near_duplicate_groups
from tests import brute_force
from tests.builders import parse_timestamp, fact, trip
from tests.comparing import run_sql_definition, collect_records, values

get_route_key = itemgetter("pu_zone_id", "do_zone_id")


@pytest.fixture(scope="module")
def trips(data_dir) -> list[dict]:
    return collect_records(run_sql_definition(data_dir, "described_trips"))


@pytest.mark.query("approx_fare_quantiles")
def test_fare_quantiles_are_observed_values_within_rank_error(result, trips):
    fares = defaultdict(list)
    for row in trips:
        if math.isfinite(row["fare_amount"]):
            fares[row["pickup_month"], row["pickup_borough"]].append(row["fare_amount"])
    for record in collect_records(result):
        group = sorted(fares.pop((record["pickup_month"], record["pickup_borough"])))
        assert record["trip_count"] == len(group)
        for percentile in (50, 90, 99):
            fare = record[f"fare_p{percentile}"]
            target_rank = percentile / 100 * len(group)
            min_rank = bisect_left(group, fare) + 1
            max_rank = bisect_right(group, fare)
            assert min_rank <= max_rank
            assert (
                max(min_rank - target_rank, target_rank - max_rank)
                <= 0.001 * len(group) + 1
            )
    assert not fares


@pytest.mark.query("approx_distinct_routes")
def test_merged_route_sketches_are_accurate_within_five_percent(result, trips):
    routes = defaultdict(list)
    for row in trips:
        labels = {
            "day": str(row["pickup_date"]),
            "month": row["pickup_month"],
            "all": "all",
        }
        for period in labels.items():
            routes[period].append(get_route_key(row))
    for grain, label, trip_count, estimate in values(result):
        period_routes = routes.pop((grain, label))
        assert trip_count == len(period_routes)
        assert estimate == pytest.approx(len(set(period_routes)), rel=0.05)
    assert not routes


@pytest.mark.query("zone_flow_rank")
def test_flow_rank_matches_exact_pagerank(result, data_dir, trips):
    zone_ids = run_sql_definition(data_dir, "dim_zone")["zone_id"].to_pylist()
    scores = brute_force.page_rank(zone_ids, Counter(map(get_route_key, trips)))
    outbound, inbound = (
        Counter(row[col] for row in trips) for col in ("pu_zone_id", "do_zone_id")
    )
    assert values(result) == [
        (zone, outbound[zone], inbound[zone], pytest.approx(scores[zone], rel=1e-7))
        for zone in sorted(zone_ids)
    ]


@pytest.mark.query("zone_fastest_paths")
def test_fastest_paths_match_brute_force(result, data_dir):
    edge_weights = {
        get_route_key(route): route["p50_duration_min"]
        for route in collect_records(
            run_sql_definition(data_dir, "route_duration_percentiles")
        )
        if route["trip_count"] >= 3
    }
    paths = sorted(brute_force.shortest_paths(edge_weights).items())
    expected = [(*pair, *cost, edge_weights.get(pair)) for pair, cost in paths]
    assert values(result) == expected


def group_trips_by_brute_force(trips: list[dict]) -> list[tuple]:
    def is_within_tolerance(left: tuple, right: tuple) -> bool:
        return all(abs(left[i] - right[i]) <= timedelta(seconds=60) for i in (0, 1))

    trips_by_key = defaultdict(list)
    for row in trips:
        # Compare amounts as strings so NaN equals NaN; adding zero normalizes -0.0 to 0.0.
        amounts = (row[name] for name in ("fare_amount", "total_amount"))
        amount_keys = (
            amount if amount is None else str(amount + 0) for amount in amounts
        )
        member = row["pickup_ts"], row["dropoff_ts"], row["trip_sk"]
        trips_by_key[(row["vendor_id"], *get_route_key(row), *amount_keys)].append(
            member
        )
    return sorted(
        (member[2], min(group)[2], len(group), member == min(group))
        for members in trips_by_key.values()
        for group in brute_force.find_connected_components(members, is_within_tolerance)
        for member in group
        if len(group) > 1
    )


@pytest.mark.query("near_duplicate_trip_groups")
def test_near_duplicates_match_brute_force(result, trips):
    actual = values(result)
    assert actual == group_trips_by_brute_force(trips)


def test_near_duplicates_are_grouped_transitively_and_at_any_time_offset(spark):
    rng = random.Random(3)
    midnight = parse_timestamp("2024-02-01 00:00:00")
    chain = [
        trip(midnight + timedelta(minutes=step), vendor_id=None)
        for step in range(-40, 40)
    ]
    pairs = [
        trip(midnight + timedelta(seconds=second + gap), vendor_id=second)
        for second in range(0, 3600, 20)
        for gap in (0, rng.choice([1, 59, 60, 60.000001]))
    ]
    trips_df = fact(spark, chain + pairs)
    actual = values(find_near_duplicate_groups(trips_df))
    assert actual == group_trips_by_brute_force(collect_records(trips_df))
    assert {size for _, _, size, _ in actual} == {2, 80}
