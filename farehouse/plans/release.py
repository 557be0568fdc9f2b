"""Write-audit-publish for new months: readers see them only after they pass their tests.

One journal entry pins readers to the current table versions. The months are then merged as in a
regular update, so a release copies no data and its cost scales with the changes. A second entry
unpins all tables atomically. A blocked release restores the previous versions before that entry.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from farehouse.plans.audits import read_models_for_tests, report_failures
from farehouse.plans.layout import MODELS, STORED_TABLES, Warehouse
from farehouse.plans.refresh import SUMMARIES
from farehouse.plans.update import update_warehouse
from farehouse.quality.checks import Severity
from farehouse.quality.rules import WAREHOUSE_TESTS
from farehouse.quality.suite import TEST_KEY, build_failure_messages, suite_report
from farehouse.sources.catalogue import Catalogue
from farehouse.storage.scratch import held

_CHANGED_TABLES = sorted((MODELS.keys() | SUMMARIES.keys()) & STORED_TABLES.keys())


def release_months(
    warehouse: Warehouse,
    catalogue: Catalogue,
    severities: Mapping[str, Severity] | None = None,
) -> DataFrame:
    """Load the catalogue's new months, test all models, and release them or raise ``QualityError``.

    Every test is blocking unless ``severities`` overrides it by test type, such as 'range', or by
    test id, such as 'stg_trips.range.trip_distance'. Each attempt's report is appended to
    ``release_reports`` and returned on success. After an interruption, the next release starts from
    the versions visible to readers.
    """
    blocking_tests = _get_blocking_tests(severities or {})
    candidate = Warehouse(warehouse.spark, warehouse.root, candidate=True)
    journal = warehouse.releases()
    if "versions" in journal.latest:
        _roll_back(candidate, journal.latest)
    attempt = journal.latest.get("attempt", 0) + 1
    versions = {name: candidate.table(name).version for name in _CHANGED_TABLES}
    snapshot = {"versions": versions, "catalogue": candidate.catalogue().as_json()}
    journal.add({"attempt": attempt, **snapshot})

    update_warehouse(candidate, catalogue)
    with held(suite_report(read_models_for_tests(candidate))) as results:
        messages = build_failure_messages(results)
        errors = {
            test_id: message
            for test_id, message in messages.items()
            if test_id in blocking_tests
        }
        reports = candidate.table("release_reports")
        reports.append(_build_test_report(results, attempt, messages, errors))
    if errors:
        _roll_back(candidate, snapshot)
    journal.add({"attempt": attempt, "released": not errors})

    report_failures(
        [messages[test_id] for test_id in messages.keys() - errors.keys()],
        Severity.WARN,
    )
    report_failures(list(errors.values()), Severity.ERROR)
    return reports.read().where(col("attempt") == attempt)


def _get_blocking_tests(severities: Mapping[str, Severity]) -> set[str]:
    test_types = {
        f"{model}.{test.name}.{test.column}": test.name
        for model, tests in WAREHOUSE_TESTS.items()
        for test in tests
    }
    if unknown := severities.keys() - {*test_types, *test_types.values()}:
        raise ValueError(f"there is no test {', '.join(sorted(unknown))}")
    resolved = {
        test_id: severities.get(test_id, severities.get(test_type))
        for test_id, test_type in test_types.items()
    }
    return {
        test_id for test_id, severity in resolved.items() if severity != Severity.WARN
    }


def _build_test_report(
    results: DataFrame,
    attempt: int,
    messages: Mapping[str, str],
    errors: Mapping[str, str],
) -> DataFrame:
    test_id = concat_ws(".", *TEST_KEY)
    status = (
        when(col("passed"), "pass")
        .when(test_id.isin(*errors), "error")
        .otherwise("warn")
    )
    message_exprs = (
        when(test_id == name, message) for name, message in messages.items()
    )
    return results.select(
        lit(attempt).alias("attempt"),
        *TEST_KEY,
        "failures",
        status.alias("status"),
        coalesce(*message_exprs, lit(None).cast("string")).alias("message"),
        lit(not errors).alias("released"),
    )


def _roll_back(candidate: Warehouse, snapshot: Mapping) -> None:
    for name, version in snapshot["versions"].items():
        if version:
            candidate.table(name).restore(version)
    candidate.runs().add({"catalogue": snapshot["catalogue"], "finished": True})
