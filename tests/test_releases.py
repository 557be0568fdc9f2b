"""Tests for quality-gated releases, withdrawn months, retention and the data dictionary."""

import os
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from farehouse.dataset import ALL_MONTHS, Dataset
from farehouse.definitions import with_dependencies
from farehouse.plans.build import build_warehouse
from farehouse.plans.layout import MODELS, STORED_TABLES, ReleasePendingError
from farehouse.plans.refresh import refresh_marts
from farehouse.plans.release import release_months
from farehouse.plans.retention import free_space, rows_on_disk
from farehouse.quality.checks import QualityError, Severity
from farehouse.storage import files
from farehouse.storage.table import Partitioning, Table
from tests.builders import create_df, trip, write_tables
from tests.comparing import connect, run_sql_definition, collect_records, values


def count_rows_across_months(data_dir: str, model: str) -> int:
    statement = f"-- months: {', '.join(ALL_MONTHS)}\n-- uses: {model}\nSELECT count() FROM {model}"
    return connect(data_dir).sql(with_dependencies(statement)).fetchall()[0][0]


def test_readers_see_previous_snapshot_until_release_passes(spark, warehouse, tmp_path):
    april_trips = [trip(tip_amount=5.0), trip("2024-04-10 10:00:00", payment_type=9)]
    input_dir = write_tables(
        tmp_path / "in", {"2024-01": [trip()], "2024-04": april_trips}
    )
    build_warehouse(warehouse, Dataset(spark, input_dir).catalogue)
    release = partial(
        release_months, warehouse, Dataset(spark, input_dir, ALL_MONTHS).catalogue
    )
    old_metrics = (1, 2, 2, 1)
    new_metrics = (3, 7, 7, 2)

    def read_visible_metrics() -> tuple:
        aggregates = {"stg_trips": "count(*)", "silver_trips": "sum(tip_amount)"}
        aggregates |= {"fact_trip": "sum(tip_amount)", "daily_metrics": "count(*)"}
        subqueries = (
            f"(SELECT {agg} FROM {model})" for model, agg in aggregates.items()
        )
        return tuple(warehouse.sql(f"SELECT {', '.join(subqueries)}").first())

    with pytest.raises(
        QualityError, match="payment_type: 1 failures .* one of 1, 2, 3, 4, 5, 6"
    ):
        release()
    assert read_visible_metrics() == old_metrics

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("farehouse.plans.release.suite_report", lambda models: 1 / 0)
        release()
    assert read_visible_metrics() == old_metrics
    with pytest.raises(ReleasePendingError):
        refresh_marts(warehouse)

    report = release({"silver_trips.accepted_values.payment_type": Severity.WARN})
    assert values(report.where("status <> 'pass'"), "attempt", "status") == [
        (3, "warn")
    ]
    assert read_visible_metrics() == new_metrics
    with pytest.raises(ValueError, match="there is no test rnage"):
        release({"rnage": Severity.WARN})


@pytest.mark.query("warehouse_gated_release")
def test_any_failure_blocks_strict_release_but_not_lenient_release(result, data_dir):
    count_before = run_sql_definition(data_dir, "fact_trip").num_rows
    count_after = count_rows_across_months(data_dir, "fact_trip")
    rows = collect_records(result)
    has_failures = any(row["failures"] for row in rows)
    assert values(result, "attempt") == [1] * 21 + [2] * 21
    for row in rows:
        is_strict = row["attempt"] == 1
        assert row["status"] == (
            ("error" if is_strict else "warn") if row["failures"] else "pass"
        )
        assert row["released"] == (not (is_strict and has_failures))
        assert row["visible_trips"] == (
            count_after if row["released"] else count_before
        )
        assert row["visible_daily_trips"] == row["visible_trips"]
        if row["failures"]:
            assert row["message"].startswith(
                "{model}.{column_name}: {failures} ".format(**row)
            )
        else:
            assert row["message"] is None


def create_daily_df(spark, *rows):
    return create_df(spark, rows, "day string, n int")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Return a table with current rows 2, 3 and 5, superseded 1 and 4, and uncommitted 6."""

    def interrupt():
        raise InterruptedError

    table = Table(spark, str(tmp_path / "table"), Partitioning("day"))
    table.overwrite(create_daily_df(spark, ("mon", 1)))
    table.overwrite(create_daily_df(spark, ("mon", 2), ("tue", 3), ("wed", 4)))
    table.replace(["wed"], create_daily_df(spark, ("wed", 5)))
    with pytest.raises(InterruptedError):
        Table(spark, table.path, table.partitioning, interrupt).append(
            create_daily_df(spark, ("thu", 6))
        )
    return table


def read_values_from_disk(table: Table) -> list[int]:
    return values(table.spark.read.parquet(table.path), "n")


def test_interrupted_retention_keeps_each_current_row_exactly_once(table, monkeypatch):
    original_remove = files.Location.remove

    def remove_and_interrupt(location):
        original_remove(location)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files.Location, "remove", remove_and_interrupt)
        free_space(table, timedelta(0))
    assert values(table.read(), "n") == [2, 3, 5]
    assert free_space(table, timedelta(0)).files_removed == 2
    assert read_values_from_disk(table) == [2, 3, 5] and table.changed_since(2) == [
        "wed"
    ]
    assert free_space(table, timedelta(0)) == (0, 0, [])


def test_grace_period_starts_when_data_is_superseded(table):
    root = Path(table.path)
    two_hours_ago = (time.time() - 7200,) * 2
    for path in [
        *root.glob("load=[12]-*/*/*.parquet"),
        *sorted(root.glob("_commits/*.json"))[:2],
    ]:
        os.utime(path, two_hours_ago)
    free_space(table, timedelta(hours=1))
    assert read_values_from_disk(table) == [2, 3, 4, 5, 6]


def test_files_from_another_run_are_reported_but_not_removed(table, monkeypatch):
    monkeypatch.setattr(files, "_own_folders", set())
    cleanup_result = free_space(table, timedelta(0))
    assert (cleanup_result.files_removed, len(cleanup_result.left)) == (0, 3)
    with pytest.raises(PermissionError):
        files.Location(table.spark, cleanup_result.left[0]).remove()
    assert read_values_from_disk(table) == [1, 2, 3, 4, 5, 6]


def test_count_rows_on_disk_includes_superseded_and_orphaned_files(spark, tmp_path):
    df = spark.range(80).selectExpr("id", "nullif(id % 40, 0) AS part")
    table = Table(spark, str(tmp_path / "a b+100%"), Partitioning("part")).overwrite(df)
    assert values(rows_on_disk(table)) == [(80, 80)]
    table.replace(["1"], df.where("id = 1"))
    df.limit(5).write.parquet(f"{table.path}/load=3-stopped")
    assert values(rows_on_disk(table)) == [(79, 86)]
    assert values(rows_on_disk(table.overwrite(df.limit(0)))) == [(0, 86)]


@pytest.mark.query("warehouse_retention")
def test_warehouse_contains_only_current_rows_after_retention(result, data_dir):
    materialized_models = sorted(MODELS.keys() & STORED_TABLES.keys())
    expected = [
        (model, *[count_rows_across_months(data_dir, model)] * 2)
        for model in materialized_models
    ]
    assert values(result, "model", "row_count", "rows_on_disk") == expected


@pytest.mark.query("warehouse_data_dictionary")
def test_data_dictionary_lists_row_counts_tests_and_dependencies(result, data_dir):
    relations = {
        name: metadata
        for name, *metadata in values(result, "relation", "row_count", "depends_on")
    }
    model_counts = dict(
        values(
            run_sql_definition(data_dir, "warehouse_full_build"), "model", "row_count"
        )
    )
    sources = "trips_2024_01", "trips_2024_02", "trips_2024_03", "zone_lookup"
    source_counts = {name: len(connect(data_dir).table(name)) for name in sources}
    assert {
        name: count for name, (count, _) in relations.items()
    } == model_counts | source_counts
    assert (
        relations["stg_trips"][1] == ",".join(sources[:3])
        and relations["zone_lookup"][1] == ""
    )
    assert relations["tip_rate_borough_hour"][1] == "dim_zone,fact_trip"
    columns = values(
        result, "relation", "column_name", "layer", "data_type", "test_count"
    )
    assert ("fact_trip", "trip_sk", "marts", "string", 2) in columns
    assert (
        "trips_2024_01",
        "tpep_pickup_datetime",
        "raw",
        "timestamp_ntz",
        0,
    ) in columns
    # One of the 21 tests checks a derived duration that is not a column of the staging model.
    assert sum(values(result, "test_count")) == 20 and all(
        values(result, "description")
    )
