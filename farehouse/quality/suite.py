"""Run the data quality test suite against built models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from farehouse.models.staging import with_trip_times
from farehouse.operators.frames import union_all
from farehouse.quality.checks import Check, evaluate_checks
from farehouse.quality.rules import WAREHOUSE_TESTS

TEST_KEY = ("model", "test_name", "column_name")


def suite_report(
    models: Mapping[str, DataFrame],
    tests: Mapping[str, Sequence[Check]] = WAREHOUSE_TESTS,
) -> DataFrame:
    """Evaluate all tests in a single query. A failing test does not block the others."""

    def evaluate_model(model: str) -> DataFrame:
        # Staging does not store trip duration, so derive it for the tests that need it.
        df = with_trip_times(models[model]) if model == "stg_trips" else models[model]
        return evaluate_checks(df, tests[model], models).select(
            lit(model).alias("model"),
            col("check_name").alias("test_name"),
            "column_name",
            "failures",
            (col("failures") == 0).alias("passed"),
        )

    return union_all(map(evaluate_model, tests))


def build_failure_messages(
    report_df: DataFrame, tests: Mapping[str, Sequence[Check]] = WAREHOUSE_TESTS
) -> dict[str, str]:
    """Return a message for each failed test, keyed by 'model.test_name.column_name'."""
    failed_df = report_df.where(~col("passed")).select(
        concat_ws(".", *TEST_KEY), "failures"
    )
    failure_counts = dict(failed_df.collect())
    return {
        test_key: test.message(model, failure_counts[test_key])
        for model, model_tests in tests.items()
        for test in model_tests
        if (test_key := f"{model}.{test.name}.{test.column}") in failure_counts
    }
