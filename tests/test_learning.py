"""Tests for the ML models, covering accuracy on held-out trips and data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median_low

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from farehouse.learning import anomalies, demand, queries, tips
from farehouse.learning.duration import DurationModel
from farehouse.learning.tariff import fit_tariffs
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Table
from tests.builders import parse_timestamp, fact, trip
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_records,
    values,
)


@pytest.fixture(scope="module")
def trips(data_dir) -> list[dict]:
    return collect_records(run_sql_definition(data_dir, "fact_trip"))


@pytest.fixture(scope="module")
def is_realistic(data_dir, sample_dir) -> bool:
    """Enable accuracy checks for the sample dataset only; completeness is always checked."""
    return data_dir == sample_dir


@pytest.mark.query("fare_model_fit")
def test_tariffs_match_numpy_least_squares(result, trips):
    samples_by_month = defaultdict(list)
    for row in trips:
        if 0 < row["trip_distance"] <= 100 and math.isfinite(row["fare_amount"]):
            features = 1, row["trip_distance"], row["trip_duration_min"]
            samples_by_month[row["source_month"]].append(
                (*features, row["fare_amount"])
            )
    for month, trip_count, *fit_stats in values(result):
        samples = np.array(samples_by_month.pop(month))
        coefficients, (sse,), *_ = np.linalg.lstsq(
            samples[:, :3], samples[:, 3], rcond=None
        )
        assert trip_count == len(samples)
        assert fit_stats == pytest.approx(
            [*coefficients, math.sqrt(sse / len(samples))], rel=1e-8
        )
    assert not samples_by_month


def test_tariff_is_null_without_unique_solution(spark):
    samples_by_month = {
        "collinear": [(1.1, 11), (2.2, 22), (3.3, 33), (0.7, 7)],
        "determined": [(1, 5), (2, 20), (4, 10)],
        "too few": [(1, 5), (2, 20)],
    }
    rows = [
        trip(
            minutes=minutes,
            trip_distance=miles,
            fare_amount=3 + 2 * miles + minutes / 2,
            source_month=month,
        )
        for month in samples_by_month
        for miles, minutes in samples_by_month[month]
    ]
    fits = values(
        fit_tariffs(fact(spark, rows)), "source_month", "base_fare", "per_mile"
    )
    assert fits == [
        ("collinear", None, None),
        ("determined", pytest.approx(3), pytest.approx(2)),
        ("too few", None, None),
    ]


@pytest.mark.query("duration_prediction")
def test_duration_model_outperforms_training_median_baseline(
    result, trips, is_realistic
):
    scores = result.to_pandas()
    durations = {row["trip_sk"]: row["trip_duration_min"] for row in trips}
    holdout_keys = {
        row["trip_sk"]
        for row in trips
        if row["pickup_date"] >= queries.SCORING_START_DATE
    }
    assert sorted(scores.trip_sk) == sorted(holdout_keys)
    assert scores.predicted_minutes.between(0, 300).all()
    if holdout_keys:
        baseline = median_low(durations[key] for key in durations.keys() - holdout_keys)
        assert set(scores.baseline_minutes) == {baseline}
        assert list(scores.actual_minutes) == [durations[key] for key in scores.trip_sk]
    if is_realistic:
        mae = (scores.predicted_minutes - scores.actual_minutes).abs().mean()
        assert (
            mae <= 0.85 * (scores.baseline_minutes - scores.actual_minutes).abs().mean()
        )


def test_saved_duration_model_uses_only_features_known_at_pickup(
    spark, dim_zone, tmp_path
):
    train_rows = [
        trip(minutes=minutes, do_location_id=zone)
        for zone, minutes in ((2, 10), (3, 40))
    ] * 50
    DurationModel.fit(fact(spark, train_rows), dim_zone).save(
        Table(spark, str(tmp_path))
    )
    test_rows = [
        trip(vendor_id=1),
        trip(vendor_id=2, minutes=250, trip_distance=90.0, fare_amount=400.0),
        trip(vendor_id=3, do_location_id=3),
        trip(
            "2031-06-01 03:00:00", vendor_id=None, pu_location_id=77, do_location_id=78
        ),
    ]
    model = DurationModel.load(Table(spark, str(tmp_path)))
    predictions = values(
        model.predict(fact(spark, test_rows), dim_zone),
        "vendor_id",
        "predicted_minutes",
    )
    near, near_but_slow, far, unseen = (minutes for _, minutes in predictions)
    assert near == near_but_slow == pytest.approx(10, abs=0.5)
    assert near < unseen < far == pytest.approx(40, abs=0.5)


@pytest.mark.query("generous_tip_prediction")
def test_tip_model_ranks_generous_tips_higher(result, trips, is_realistic):
    scores = result.to_pandas()
    assert sorted(zip(scores.trip_sk, scores.generous, strict=True)) == sorted(
        (row["trip_sk"], row["tip_amount"] / row["fare_amount"] >= 0.2)
        for row in trips
        if row["pickup_date"] >= queries.SCORING_START_DATE
        and row["payment_type"] == 1
        and row["tip_amount"] is not None
        and math.isfinite(row["tip_amount"] + row["fare_amount"])
    )
    assert scores.probability.between(0, 1).all()
    if is_realistic:
        ranks = scores.probability.rank()[scores.generous]
        area_under_roc = (ranks.mean() - (len(ranks) + 1) / 2) / (
            len(scores) - len(ranks)
        )
        assert area_under_roc >= 0.62


@pytest.mark.parametrize("other_tip", [0.0, 3.0], ids=["both outcomes", "all generous"])
def test_tip_probability_has_no_target_leakage(spark, dim_zone, other_tip):
    train_rows = [
        trip(tip_amount=3.0),
        trip(tip_amount=other_tip, pu_location_id=3),
    ] * 50
    model = tips.fit_tip_model(fact(spark, train_rows), dim_zone)
    test_rows = [
        trip(tip_amount=tip, total_amount=11 + tip, vendor_id=None)
        for tip in (0.0, 9.0)
    ]
    predictions_df = tips.with_tip_probability(fact(spark, test_rows), dim_zone, model)
    low_tip_prob, high_tip_prob = values(predictions_df, "probability")
    assert 0.5 < low_tip_prob == high_tip_prob <= 1


@pytest.mark.query("zone_demand_forecast")
def test_forecast_outperforms_previous_week_and_zero_baselines(
    result, data_dir, trips, is_realistic
):
    forecast = result.to_pandas()
    zone_hours = list(zip(forecast.zone_id, forecast.hour_start, strict=True))
    assert (
        len(set(zone_hours))
        == len(zone_hours)
        == 168 * run_sql_definition(data_dir, "dim_zone").num_rows
    )
    counts = Counter(
        (row["pu_zone_id"], pd.Timestamp(row["pickup_ts"]).floor("h")) for row in trips
    )
    for column, lag_days in (("actual_trips", 0), ("week_before_trips", 7)):
        assert list(forecast[column]) == [
            counts[zone, hour - timedelta(lag_days)] for zone, hour in zone_hours
        ]
    assert forecast.forecast_trips.between(0, math.inf, inclusive="left").all()
    if is_realistic:
        forecast_sse, last_week_sse, zero_sse = (
            ((predicted - forecast.actual_trips) ** 2).sum()
            for predicted in (forecast.forecast_trips, forecast.week_before_trips, 0)
        )
        assert forecast_sse <= 0.9 * last_week_sse and forecast_sse < zero_sse


def test_forecast_ignores_trips_in_forecast_week(spark, dim_zone):
    history = [
        trip(parse_timestamp("2024-03-24 23:59:59") - timedelta(hours=7 * step))
        for step in range(100)
    ]
    forecasts = [
        demand.forecast_week(fact(spark, rows), dim_zone, date(2024, 3, 25)).drop(
            "actual_trips"
        )
        for rows in (
            history,
            history + [trip("2024-03-25 00:00:00", pu_location_id=3)] * 50,
        )
    ]
    assert_same_rows(*forecasts)


def test_forecast_uses_old_history_and_ignores_sparse_dates(spark, dim_zone):
    history = [
        trip(parse_timestamp("2023-01-02 10:00:00") + timedelta(days))
        for days in range(14)
    ] * 100
    sparse_trips = [
        trip(parse_timestamp("2024-03-24 10:00:00") - timedelta(days))
        for days in range(70)
    ]
    forecast_df = demand.forecast_week(
        fact(spark, history + sparse_trips), dim_zone, date(2024, 3, 25)
    )
    peak_hour_df = forecast_df.where("zone_id = 1 AND hour(hour_start) = 10")
    assert values(peak_hour_df, "forecast_trips") == pytest.approx([100] * 7)


@pytest.mark.query("zone_profile_clusters")
def test_zones_are_assigned_to_nearest_centroid(result, trips):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in trips:
        hourly_counts[row["pu_zone_id"]][row["pickup_hour"]] += 1
    profiles = {
        zone: counts / counts.sum()
        for zone, counts in hourly_counts.items()
        if counts.sum() >= 20
    }
    assignments = values(result)
    assert [(zone, trip_count) for zone, trip_count, *_ in assignments] == [
        (zone, hourly_counts[zone].sum()) for zone in sorted(profiles)
    ]

    members = defaultdict(list)
    for zone, _, cluster, _ in assignments:
        members[cluster].append(profiles[zone])
    assert list(members) == [1, 2, 3, 4][: len(set(map(tuple, profiles.values())))]
    for zone, _, cluster, distance in assignments:
        distances = {
            label: np.linalg.norm(profiles[zone] - np.mean(members[label], axis=0))
            for label in members
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assert distance <= min(distances.values()) + 1e-9


@pytest.mark.query("trip_anomaly_scores")
def test_every_trip_has_finite_anomaly_score(result, trips, is_realistic):
    scores = result.to_pandas()
    assert sorted(scores.trip_sk) == sorted(row["trip_sk"] for row in trips)
    assert np.isfinite(scores.anomaly_score).all()
    if is_realistic:
        assert 0 < scores.is_suspect.mean() < 0.05


def test_only_injected_anomalies_are_flagged(spark, dim_zone):
    rng = random.Random(5)

    def make_random_trip(**overrides: float) -> dict:
        miles = rng.uniform(2.2, 2.8)
        defaults = {
            "minutes": rng.uniform(12, 16),
            "trip_distance": miles,
            "fare_amount": 3 + 3 * miles,
            "tip_amount": rng.uniform(0, 3),
        }
        return trip(**defaults | overrides)

    outliers = [
        make_random_trip(vendor_id=11, fare_amount=95.0),
        make_random_trip(vendor_id=12, minutes=280),
        make_random_trip(vendor_id=13, trip_distance=math.nan),
        make_random_trip(vendor_id=14, tip_amount=60.0),
    ]
    fact_df = fact(
        spark,
        [make_random_trip() for _ in range(500)]
        + outliers
        + [make_random_trip(tip_amount=None)],
    )
    baselines_df = materialize(anomalies.fit_baselines(fact_df, dim_zone), "norms")
    flagged_df = anomalies.score_trips(fact_df, dim_zone, baselines_df).where(
        col("is_suspect")
    )
    assert values(flagged_df, "vendor_id", "main_signal") == [
        (11, "fare"),
        (12, "duration"),
        (13, "distance"),
        (14, "tip"),
    ]


def test_more_extreme_outlier_scores_higher(spark, dim_zone):
    outliers = [trip(vendor_id=2, fare_amount=1e6), trip(vendor_id=3, fare_amount=1e9)]
    fact_df = fact(spark, [trip()] * 100 + outliers)
    baselines_df = materialize(anomalies.fit_baselines(fact_df, dim_zone), "norms")
    scores_df = anomalies.score_trips(fact_df, dim_zone, baselines_df)
    (_, high), (_, higher) = values(
        scores_df.where("is_suspect"), "vendor_id", "fare_deviation"
    )
    assert anomalies.NON_FINITE_DEVIATION < high < higher
