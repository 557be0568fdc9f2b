"""Intermediate results that outlive any executor, kept under ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.frames import scan_in_small_tasks
from farehouse.session import runs_locally
from farehouse.storage.files import Location
from farehouse.storage.table import COMPRESSION, Partitioning, Table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return Location(spark, _get_shared_root(spark)).add_temporary_folder(label).path


def create_scratch_table(
    spark: SparkSession, label: str, partitioning: Partitioning | None = None
) -> Table:
    """Create an empty table in a scratch folder."""
    return Table(spark, create_scratch_folder(spark, label), partitioning)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to temporary Parquet files and return a DataFrame over them.

    This truncates the lineage and lets Spark plan joins from the actual data size: it broadcasts
    the rows if they are below the broadcast threshold and shuffles them otherwise.
    """
    return _written(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def held(rows: DataFrame, *, small_tasks: bool = True) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on context exit so streams do not accumulate files.

    Caching instead would keep one task per configured shuffle partition, even for very few rows.
    ``small_tasks`` costs a count and is only needed if downstream tasks hold their rows in memory.
    """
    spark = rows.sparkSession
    with Location(spark, _get_shared_root(spark)).passing_folder("held") as folder:
        stored = _written(rows, folder.path)
        yield _read_in_small_tasks(stored, folder / "rows") if small_tasks else stored


def _read_in_small_tasks(stored: DataFrame, folder: Location) -> DataFrame:
    spark = stored.sparkSession
    if len(stored.inputFiles()) <= spark.sparkContext.defaultParallelism:
        return stored

    def read_files(paths: list[str]) -> DataFrame:
        return spark.read.schema(stored.schema).parquet(*paths)

    files = [
        (folder / name).path
        for name in folder.names()
        if not name.startswith(("_", "."))
    ]
    return scan_in_small_tasks(spark, read_files, files, stored.count())


def _written(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not runs_locally(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farehouse-"))
    return sc.getCheckpointDir()
