"""Tests for the CLI, running commands in the order a warehouse operator would."""

import json
from pathlib import Path

import pytest

from farehouse.cli import FAILED_CHECK, UNUSABLE_INPUT, main
from farehouse.dataset import ALL_MONTHS, INITIAL_MONTHS, Dataset
from farehouse.queries import QUERIES
from tests.builders import make_correction, trip, write_tables
from tests.comparing import values

JANUARY = trip("2024-01-10 10:00:00")
APRIL = trip("2024-04-10 10:00:00", payment_type=9)


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    months = {"2024-01": [JANUARY], "2024-04": [APRIL]}
    void_args = ("2024-04-02", "void", JANUARY)
    return Dataset(
        spark,
        write_tables(
            tmp_path / "in", months, corrections=[make_correction(1, *void_args)]
        ),
    )


def test_list_prints_every_query_with_its_docstring(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert lines == [[name, query.__doc__] for name, query in QUERIES.items()]


def test_warehouse_lifecycle_from_build_to_export(
    spark, warehouse, data, tmp_path, capsys
):
    def run_cli(*args: object) -> int:
        return main([*map(str, args), "--warehouse", warehouse.root])

    def write_catalogue(months) -> Path:
        path = tmp_path / f"through {max(months)}.json"
        path.write_text(
            json.dumps(Dataset(spark, data.folder, months).catalogue.as_json())
        )
        return path

    assert run_cli("build", "--catalogue", write_catalogue(INITIAL_MONTHS)) == 0
    assert (
        run_cli(
            "release",
            "--catalogue",
            write_catalogue(ALL_MONTHS),
            "--warn",
            "accepted_values",
        )
        == 0
    )
    assert run_cli("withdraw-month", "--month", "2024-04") == 0
    assert run_cli("update", "--catalogue", write_catalogue(ALL_MONTHS)) == 0
    assert (
        run_cli("merge-corrections", "--corrections", data.path("trip_corrections"))
        == 0
    )
    assert run_cli("reconcile") == FAILED_CHECK
    assert run_cli("refresh") == 0
    assert run_cli("reconcile") == 0
    assert run_cli("test") == FAILED_CHECK

    assert run_cli("export", "--output", tmp_path / "csv") == 0
    (csv_path,) = tmp_path.glob("csv/dim_date_named/*.csv")
    assert csv_path.read_text().splitlines()[1:] == [
        "2024-04-10,2024,4,10,3,Wednesday,0"
    ]
    assert (
        run_cli(
            "sql", "SELECT zone FROM fact_trip JOIN dim_zone ON do_zone_id = zone_id"
        )
        == 0
    )
    assert "Harbour" in capsys.readouterr().out
    assert run_cli("sql", "SELECT column_name FROM test_results WHERE NOT passed") == 0
    assert "payment_type" in capsys.readouterr().out
    assert (
        run_cli("superseded", "--grace-hours", 1) == 0 and not capsys.readouterr().out
    )
    assert run_cli("superseded") == 0 and "fact_trip/load=1-" in capsys.readouterr().out


def test_overwrite_month_works_without_build_but_fails_if_fact_table_exists(
    warehouse, data
):
    def overwrite_month(month: str) -> int:
        source_args = "--trips", data.month_path(month), "--zones", data.catalogue.zones
        return main(
            [
                "overwrite-month",
                "--month",
                month,
                *source_args,
                "--warehouse",
                warehouse.root,
            ]
        )

    assert overwrite_month("2024-01") == overwrite_month("2024-04") == 0
    assert values(warehouse.read("daily_metrics"), "trip_count") == [1, 1]
    warehouse.table("fact_trip").overwrite(data.fact)
    assert overwrite_month("2024-04") == UNUSABLE_INPUT


def test_query_save_does_not_overwrite_existing_directory(spark, data, tmp_path):
    command = ["query", "dim_zone", "--data", data.folder, "--save"]
    assert main([*command, data.folder]) == UNUSABLE_INPUT
    assert main([*command, str(tmp_path / "saved")]) == 0
    assert values(spark.read.parquet(str(tmp_path / "saved")), "zone_id") == [1, 2, 3]


@pytest.mark.parametrize(
    "command", [["test"], ["compact", "--table", "fact_trip"]], ids=" ".join
)
def test_missing_warehouse_is_reported_as_unusable_input(warehouse, command):
    assert main([*command, "--warehouse", warehouse.root]) == UNUSABLE_INPUT
