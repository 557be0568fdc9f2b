"""Spark session setup and concurrent execution of independent jobs in one session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 6

_SETTINGS = {
    "spark.ui.enabled": "false",
    # A build or micro-batch generates more classes than the default codegen cache holds (100). With
    # artifact isolation enabled, every stream and cached DataFrame also compiles its own copies.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

T = TypeVar("T")


def build_session(
    app_name: str = "farehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a Spark session, or reuse the active one.

    The library's results do not depend on the session's time zone or ANSI mode, so any other
    session also works. On a cluster, all resource sizing is left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
    if runs_locally(spark):
        _apply_local_defaults(spark)
    return spark


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def _apply_local_defaults(spark: SparkSession) -> None:
    defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        # Listing a local directory on the driver is faster than launching a job to list it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 4096,
    }
    spark_conf = spark.sparkContext.getConf()
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    If a job fails, the others still run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
