"""Data quality gate between the staging and silver layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct, when

from farehouse.quality.checks import Check, Severity, enforce_checks, evaluate_checks
from farehouse.storage.table import Table


def build_gate_report(staged_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``failed_rows`` per check, with ``stops_run`` flagging the first failed check."""
    results_df = evaluate_checks(staged_df, checks).withColumnRenamed(
        "failures", "failed_rows"
    )
    first_failed = F.min(when(col("failed_rows") > 0, col("check_no")))
    agg_df = results_df.agg(
        collect_list(struct("*")).alias("lines"), first_failed.alias("first")
    )
    return (
        agg_df.select(inline("lines"), "first")
        .withColumn("stops_run", col("check_no").eqNullSafe(col("first")))
        .drop("first")
    )


def run_gate(
    staged_df: DataFrame,
    checks: Sequence[Check],
    table_name: str,
    report_table: Table,
    severity: Severity = Severity.ERROR,
) -> None:
    """Validate staged rows in one scan, write the report to ``report_table``, then enforce it.

    Call this before writing anything downstream. With severity ERROR it raises ``QualityError``
    naming the table, column, failure count and rule of the first failed check.
    """
    report_df = report_table.overwrite(build_gate_report(staged_df, checks)).read()
    enforce_checks(
        report_df.withColumnRenamed("failed_rows", "failures"),
        checks,
        table_name,
        severity,
    )
