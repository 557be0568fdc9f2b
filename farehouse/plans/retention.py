"""Vacuum the data files left behind by rebuilds, merges and interrupted loads.

Superseded data is deleted after a grace period, once no reader can need it. A process deletes only
files it wrote itself, which suits streams and long-lived sessions. Paths left by earlier processes
are reported for the storage owner to delete. Commit entries are always retained so later refreshes
can still detect changes. The grace period must exceed the longest read or load.
"""

from datetime import timedelta
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import StructType

from farehouse.plans.layout import STORED_TABLES, Warehouse
from farehouse.session import run_concurrently
from farehouse.storage.table import Table


class RetentionResult(NamedTuple):
    """Vacuum statistics. ``left`` lists expired paths skipped because other processes wrote them."""

    files_removed: int
    bytes_freed: int
    left: list[str]


def apply_retention(
    warehouse: Warehouse, grace: timedelta
) -> dict[str, RetentionResult]:
    """Vacuum every table. Current rows are never modified, so this is safe to interrupt."""
    jobs = [partial(free_space, warehouse.table(name), grace) for name in STORED_TABLES]
    return dict(
        zip(STORED_TABLES, run_concurrently(warehouse.spark, jobs), strict=True)
    )


def free_space(table: Table, grace: timedelta) -> RetentionResult:
    """Delete this process's data files that were superseded or orphaned at least ``grace`` ago."""
    file_sizes, skipped_paths = [], []
    for location in table.superseded(grace):
        if location.is_own():
            file_sizes += [file.size for file in location.data_files()]
            location.remove()
        else:
            skipped_paths.append(location.path)
    return RetentionResult(len(file_sizes), sum(file_sizes), skipped_paths)


def rows_on_disk(table: Table) -> DataFrame:
    """Return a table's current ``row_count`` and its ``rows_on_disk`` across all data files.

    The directory is listed on each call. Active files are scanned once for both counts.
    """
    reader = table.spark.read.schema(StructType()).option("recursiveFileLookup", True)
    current = table.read()
    active_files = set(map(_get_path_suffix, current.inputFiles()))
    all_files = reader.parquet(table.path).inputFiles()
    row_flags = current.select(lit(True).alias("in_force"))
    if inactive_files := [
        unquote(file)
        for file in all_files
        if _get_path_suffix(file) not in active_files
    ]:
        row_flags = row_flags.union(reader.parquet(*inactive_files).select(lit(False)))
    return row_flags.agg(
        count_if("in_force").alias("row_count"), count("*").alias("rows_on_disk")
    )


def _get_path_suffix(file: str) -> str:
    """Return the path after ``/load=``, since listings can format the same prefix differently."""
    return file.rpartition("/load=")[2]
