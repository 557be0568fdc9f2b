"""Declarative data quality checks. They share one scan, but uniqueness checks may add their own."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    unhex,
    when,
    zeroifnull,
)

from farehouse.functions.numbers import is_out_of_range
from farehouse.operators.frames import explode_variants, union_all

log = logging.getLogger(__name__)


class Severity(str, Enum):
    """How to handle a failed check: WARN logs it and continues, ERROR stops the run."""

    WARN = "warn"
    ERROR = "error"


class QualityError(ValueError):
    """Raised when data fails a quality check."""


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a constraint on a single column."""

    name: ClassVar[str]
    column: str

    @property
    @abstractmethod
    def rule(self) -> str:
        """Human-readable description of the constraint."""

    def message(self, table_name: str, failures: int) -> str:
        return f"{table_name}.{self.column}: {failures} failures of {self.name} ({self.rule})"


class RowCheck(Check):
    """A check evaluated on each row independently. Each failing row counts as one failure."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.where(self.fails())


class ValueCheck(Check):
    """A check on the column's distinct non-null values, so skewed values add no extra cost."""

    @abstractmethod
    def offends(self, tables: Mapping[str, DataFrame]) -> Column:
        """Return a predicate on ``_value`` and its ``row_count`` that is true for violations."""

    def failures(self, is_violation: Column) -> Column:
        """Return the aggregate expression that counts failures for the violating values."""
        return count_if(is_violation)

    def compared(self, df: DataFrame) -> Column:
        """Return the column's grouping key. Distinct values must map to distinct keys."""
        return col(self.column)


@dataclass(frozen=True)
class NotNull(RowCheck):
    name = "not_null"
    rule = "no value may be null"

    def fails(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that each value is one of ``values``. Nulls pass."""

    name = "accepted_values"
    values: Sequence[object]

    @property
    def rule(self) -> str:
        return f"values must be one of {', '.join(map(str, self.values))}"

    def fails(self) -> Column:
        return isnotnull(self.column) & ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class InRange(RowCheck):
    """Check that each value is between ``low`` and ``high`` inclusive. Nulls pass; NaN fails."""

    name = "range"
    low: float
    high: float

    @property
    def rule(self) -> str:
        return f"values must lie from {self.low} to {self.high}"

    def fails(self) -> Column:
        return is_out_of_range(self.column, self.low, self.high)


@dataclass(frozen=True)
class AcceptedCodes(ValueCheck):
    """Like ``AcceptedValues``, but each distinct invalid value counts as one failure."""

    name = "accepted_values"
    rule = AcceptedValues.rule
    values: Sequence[object]

    def offends(self, tables: Mapping[str, DataFrame]) -> Column:
        return ~col("_value").isin(*self.values)

    def failures(self, is_violation: Column) -> Column:
        return count_distinct(when(is_violation, col(self.column)))


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Check that non-null values are unique. Each duplicated value counts as one failure."""

    name = "unique"
    rule = "no value may occur twice"

    def offends(self, tables: Mapping[str, DataFrame]) -> Column:
        return col("row_count") > 1

    def compared(self, df: DataFrame) -> Column:
        """Pack MD5 hex digests into 16 bytes, since every value is shuffled.

        Other strings never encode to exactly 16 bytes, so they cannot collide with a digest.
        """
        value = col(self.column)
        if dict(df.dtypes).get(self.column) != "string":
            return value
        padded = when(octet_length(value) < 16, value).otherwise(
            concat(value, lit("."))
        )
        is_digest = value.rlike(r"\A[0-9a-f]{32}\z")
        return (
            when(is_digest, unhex(value))
            .otherwise(padded.cast("binary"))
            .alias(self.column)
        )


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """Check referential integrity against table ``parent``. Each orphan row is one failure."""

    name = "relationships"
    parent: str
    parent_column: str

    @property
    def rule(self) -> str:
        return f"values must occur in {self.parent}.{self.parent_column}"

    def offends(self, tables: Mapping[str, DataFrame]) -> Column:
        parent_keys_df = tables[self.parent].select(
            col(self.parent_column).alias("_listed")
        )
        return ~parent_keys_df.where(col("_listed") == col("_value").outer()).exists()

    def failures(self, is_violation: Column) -> Column:
        return F.sum(when(is_violation, col("row_count")))


def evaluate_checks(
    df: DataFrame,
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Evaluate the checks and return a report with one row per check.

    The columns are ``check_no`` (1-based), ``check_name``, ``column_name`` and ``failures``.
    ``tables`` holds the parent tables referenced by relationship checks.
    """
    if not checks:
        raise ValueError("there are no checks to evaluate")
    row_checks = {}
    value_checks = {}
    unique_checks = []
    for check_no, check in enumerate(checks, 1):
        if isinstance(check, Unique):
            unique_checks.append({check_no: check})
        else:
            (row_checks if isinstance(check, RowCheck) else value_checks)[
                check_no
            ] = check
    first, *rest = (
        [value_checks, *unique_checks]
        if value_checks or not unique_checks
        else unique_checks
    )
    scans = [(row_checks, first), *(({}, check_group) for check_group in rest)]
    return union_all(_count_failures(df, *scan, tables or {}) for scan in scans)


def _count_failures(
    df: DataFrame,
    row_checks: Mapping[int, RowCheck],
    value_checks: Mapping[int, ValueCheck],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Count each check's failures in one scan, grouping by the value checks' columns first."""
    row_aggs = [
        count_if(check.fails()).alias(f"check_{i}") for i, check in row_checks.items()
    ]
    if not value_checks:
        return _build_report(df.agg(*row_aggs), row_checks)
    group_keys = {check.column: check.compared(df) for check in value_checks.values()}
    values_df = df.groupBy(*group_keys.values()).agg(
        count("*").alias("row_count"), *row_aggs
    )
    totals = {f"check_{i}": F.sum(f"check_{i}") for i in row_checks}
    for i, check in value_checks.items():
        values_df = values_df.withColumn("_value", col(check.column))
        values_df = values_df.withColumn(
            f"check_{i}", isnotnull("_value") & check.offends(tables)
        )
        totals[f"check_{i}"] = check.failures(col(f"check_{i}"))
    counts_df = values_df.agg(
        *(zeroifnull(total).alias(name) for name, total in totals.items())
    )
    return _build_report(counts_df, {**row_checks, **value_checks})


def _build_report(counts_df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    report_rows = (
        {
            "check_no": lit(check_no),
            "check_name": lit(check.name),
            "column_name": lit(check.column),
            "failures": col(f"check_{check_no}"),
        }
        for check_no, check in checks.items()
    )
    return counts_df.select(explode_variants(*report_rows))


def enforce_checks(
    report_df: DataFrame,
    checks: Sequence[Check],
    table_name: str,
    severity: Severity = Severity.ERROR,
) -> None:
    """Raise on the first failed check in an ``evaluate_checks`` report, or log each with WARN."""
    should_raise = Severity(severity) is Severity.ERROR
    failed_checks = (
        report_df.where(col("failures") > 0).select("check_no", "failures").collect()
    )
    for check_no, failures in sorted(failed_checks):
        message = checks[check_no - 1].message(table_name, failures)
        if should_raise:
            raise QualityError(message)
        log.warning(message)


def assert_not_null(df: DataFrame, columns: Sequence[str], table_name: str) -> None:
    """Raise ``QualityError`` if any of the columns contains a null."""
    _assert_all(df, [NotNull(column) for column in columns], table_name)


def assert_accepted_values(
    df: DataFrame, column: str, values: Sequence[object], table_name: str
) -> None:
    """Raise ``QualityError`` if the column contains a non-null value that is not in ``values``."""
    _assert_all(df, [AcceptedValues(column, values)], table_name)


def assert_range(
    df: DataFrame, column: str, low: float, high: float, table_name: str
) -> None:
    """Raise ``QualityError`` if the column contains a value outside the inclusive range."""
    _assert_all(df, [InRange(column, low, high)], table_name)


def _assert_all(df: DataFrame, checks: Sequence[Check], table_name: str) -> None:
    enforce_checks(evaluate_checks(df, checks), checks, table_name)
