"""Helpers for comparing query results, ignoring row order."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from farehouse.definitions import load_definition

# Rounded ratio columns. Only values within epsilon of a rounding tie may round either way.
ROUNDED_RATIOS = {"avg_fare_per_mile", "tip_rate_pct", "share_pct"}
ROUNDING_TIE_EPSILON = 1e-10


@cache
def connect(data_dir: str, rounding_offset: float = 0) -> duckdb.DuckDBPyConnection:
    """Load the trip and zone tables into an in-process DuckDB, optionally offsetting ``round``."""
    connection = duckdb.connect()
    if rounding_offset:
        connection.execute(
            f"CREATE MACRO round(x, n := 0) AS system.main.round(x + {rounding_offset}, n)"
        )
    for path in [
        *Path(data_dir).glob("trip*.parquet"),
        *Path(data_dir).glob("zone*.parquet"),
    ]:
        connection.from_arrow(pq.read_table(path)).create(path.stem)
    return connection


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(data).to_pylist()


def values(data: DataFrame | pa.Table, *columns: str) -> list:
    """Collect one column as values, or several (default all) as tuples, sorted with nulls last."""
    table = _to_arrow(data.select(list(columns)) if columns else data)
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    tuples = [tuple(row.values()) for row in sorted_table.to_pylist()]
    return [value for (value,) in tuples] if len(columns) == 1 else tuples


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    return connect(data_dir).sql(load_definition(name)).to_arrow_table()


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that ``actual`` matches the SQL result, letting ratios at a tie round either way."""
    actual = _to_arrow(actual)
    rounding_offsets = (
        (-ROUNDING_TIE_EPSILON, ROUNDING_TIE_EPSILON)
        if ROUNDED_RATIOS & set(actual.column_names)
        else (0,)
    )
    expected_tables = (
        connect(data_dir, offset).sql(statement).to_arrow_table()
        for offset in rounding_offsets
    )
    assert_same_rows(actual, *expected_tables)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    alt_expected: pa.Table | None = None,
) -> None:
    """Assert equal column names, order and types, and equal rows within a float tolerance."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    alt_expected = expected if alt_expected is None else _sort_table(alt_expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        columns = (
            table[name].to_pylist() for table in (actual, expected, alt_expected)
        )
        for i, (actual_value, *expected_values) in enumerate(
            zip(*columns, strict=True)
        ):
            assert any(
                _is_close(actual_value, value) for value in expected_values
            ), f"{name} differs:\n{collect_records(actual.slice(i, 1))}\n{collect_records(expected.slice(i, 1))}"


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_close(actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
