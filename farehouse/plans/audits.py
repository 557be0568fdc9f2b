"""Data quality audits for a built warehouse. Each writes its full report before it raises."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.plans.layout import Warehouse
from farehouse.quality.checks import QualityError, Severity
from farehouse.quality.reconciliation import RECONCILED_TABLES, reconcile_marts
from farehouse.quality.suite import build_failure_messages, suite_report

log = logging.getLogger(__name__)


def read_models_for_tests(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all models. Trips use small tasks, as their uniqueness test holds keys in memory."""
    return warehouse.models(in_small_tasks=["fact_trip"])


def run_tests(warehouse: Warehouse, severity: Severity = Severity.ERROR) -> DataFrame:
    """Run all declared tests. With severity ERROR, raise ``QualityError`` if any fails."""
    results = suite_report(read_models_for_tests(warehouse))
    report = warehouse.table("test_results").overwrite(results).read()
    report_failures(list(build_failure_messages(report).values()), severity)
    return report


def run_reconciliation(
    warehouse: Warehouse, severity: Severity = Severity.ERROR
) -> DataFrame:
    """Reconcile the marts with the fact table by month. With severity ERROR, raise on mismatch."""
    monthly_results = reconcile_marts(
        {name: warehouse.read(name) for name in RECONCILED_TABLES}
    )
    report = warehouse.table("mart_reconciliation").overwrite(monthly_results).read()
    failures = [
        f"the marts disagree with the fact table in {row.pickup_month}"
        for row in report.where(~col("reconciled")).collect()
    ]
    report_failures(failures, severity)
    return report


def report_failures(failures: Sequence[str], severity: Severity) -> None:
    """Raise one ``QualityError`` for all failures at severity ERROR; otherwise log each one."""
    if failures and Severity(severity) is Severity.ERROR:
        raise QualityError("; ".join(sorted(failures)))
    for failure in sorted(failures):
        log.warning(failure)
