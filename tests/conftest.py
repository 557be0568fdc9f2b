import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from farehouse.models.staging import stage_zones
from farehouse.models.star import build_zone_dimension
from farehouse.plans.layout import Warehouse
from farehouse.queries import QUERIES
from farehouse.schemas import ZONE_LOOKUP
from farehouse.session import build_session
from tests.awkward import write_edge_case_tables
from tests.builders import ZONES, create_df, write_tables

# On tables this small, running queries sequentially leaves most cores idle.
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        # A time zone with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("farehouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def session(spark) -> SparkSession:
    """Return an isolated session whose configuration a test can safely change."""
    return spark.newSession()


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize over three source datasets: realistic, edge-case, and empty (no trips)."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_outcomes(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected tests' marked queries and return a future with each result or error."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    query_names = {
        mark.args[0]
        for test in request.session.items
        for mark in test.iter_markers("query")
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.fixture
def result(request, query_outcomes) -> pa.Table:
    """Return the result of the query named in the test's ``query`` marker, run on ``data_dir``."""
    return query_outcomes[request.node.get_closest_marker("query").args[0]].result()


@pytest.fixture(scope="session")
def zones(spark) -> DataFrame:
    return stage_zones(create_df(spark, ZONES, ZONE_LOOKUP))


@pytest.fixture(scope="session")
def dim_zone(zones) -> DataFrame:
    return build_zone_dimension(zones)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
