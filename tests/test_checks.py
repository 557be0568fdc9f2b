import math

import pytest

from farehouse import schemas
from farehouse.models.staging import stage_single_month
from farehouse.quality import checks
from farehouse.quality.checks import QualityError, Severity
from farehouse.quality.gate import run_gate
from farehouse.quality.rules import staging_checks
from farehouse.storage.table import Table
from tests.builders import create_raw_df, create_df, trip
from tests.comparing import values


def column(spark, *numbers):
    return create_df(spark, [(number,) for number in numbers], "x double")


@pytest.mark.parametrize("numbers", [(), (0.0, 100.0)])
def test_assertions_accept_boundary_values_and_empty_tables(spark, numbers):
    df = column(spark, *numbers)
    checks.assert_not_null(df, ["x"], "t")
    checks.assert_accepted_values(df, "x", [0, 100], "t")
    checks.assert_range(df, "x", 0, 100, "t")


def test_null_fails_only_not_null_check(spark):
    df = column(spark, 1.0, None, None)
    checks.assert_accepted_values(df, "x", [1], "t")
    checks.assert_range(df, "x", 0, 1, "t")
    with pytest.raises(QualityError, match="t.x: 2 failures of not_null"):
        checks.assert_not_null(df, ["x"], "t")


def test_accepted_values_counts_one_failure_per_invalid_row(spark):
    with pytest.raises(
        QualityError, match="t.x: 2 failures of accepted_values .* one of 1, 2"
    ):
        checks.assert_accepted_values(column(spark, 1.0, 7.0, 7.0), "x", [1, 2], "t")


@pytest.mark.parametrize("number", [-0.01, 100.01, math.inf, math.nan])
def test_out_of_range_value_fails_range_check(spark, number):
    with pytest.raises(QualityError, match="t.x: 1 failures of range .* from 0 to 100"):
        checks.assert_range(column(spark, 50.0, number), "x", 0, 100, "t")


def test_evaluate_checks_counts_failures_for_each_check_type(spark):
    df = column(spark, 1.0, 7.0, 7.0, 7.0, 8.0, None, None)
    quality_checks = [
        checks.Unique("x"),
        checks.NotNull("x"),
        checks.AcceptedCodes("x", [1]),
        checks.AcceptedValues("x", [1]),
        checks.Relationship("x", "parent", "x"),
    ]
    report_df = checks.evaluate_checks(
        df, quality_checks, {"parent": column(spark, 1.0, 8.0, 8.0, None)}
    )
    assert values(report_df, "check_no", "failures") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 3),
    ]


@pytest.fixture
def record(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "checks"))


def month(spark, *trips):
    return stage_single_month(create_raw_df(spark, trips, schemas.MONTHLY_FILE))


def test_valid_month_passes_quality_gate(spark, record):
    run_gate(month(spark, trip(), trip(minutes=300)), staging_checks(), "stg", record)
    assert values(record.read(), "failed_rows", "stops_run") == [(0, False)] * 7


def test_quality_gate_stores_all_results_and_raises_first_failure(spark, record):
    staged_df = month(spark, trip(payment_type=0, minutes=-480), trip(payment_type=7))
    with pytest.raises(QualityError, match="stg.payment_type: 2 failures"):
        run_gate(staged_df, staging_checks(), "stg", record)
    failed_df = record.read().where("failed_rows > 0 OR stops_run")
    assert values(failed_df, "check_no", "failed_rows", "stops_run") == [
        (5, 2, True),
        (6, 1, False),
    ]


def test_quality_gate_logs_every_failure_at_warn_severity(spark, record, caplog):
    staged_df = month(spark, trip(pickup_ts=None, trip_distance=101.0))
    run_gate(staged_df, staging_checks(), "stg", record, Severity.WARN)
    assert caplog.messages == [
        "stg.pickup_ts: 1 failures of not_null (no value may be null)",
        "stg.trip_distance: 1 failures of range (values must lie from 0 to 100)",
    ]
