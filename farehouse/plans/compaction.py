"""Compact the small files that repeated loads leave in a partitioned table."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, regexp_extract, xxhash64

from farehouse.models.marts import revenue_agg, trip_count
from farehouse.storage.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def count_partition_files(
    table: Table, partitions: Sequence[str] | None = None
) -> DataFrame:
    """Count the data ``files`` and total ``bytes`` per ``partition``, using only file metadata."""
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    partition = regexp_extract("path", r"=([^/=]*)/[^/]*$", 1).alias("partition")
    return (
        reader.load(table.folders(partitions))
        .groupBy(partition)
        .agg(count("*").cast("int").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    among: Sequence[str] | None = None,
) -> list[str]:
    """Rewrite the partitions that have more files than their size requires, and return them.

    Each output file is written by its own task, so large partitions do not cause skew. All files
    are replaced in a single commit. ``among`` restricts compaction to the given partitions.
    """
    if not (table.exists and table.partitioning):
        raise ValueError(f"there is no partitioned table at {table.path}")
    target_count = ceil(col("bytes") / target_bytes)
    fragmented = (
        count_partition_files(table, among)
        .where(col("files") > target_count)
        .select("partition", target_count)
    )
    target_file_counts = dict(fragmented.collect())
    if not target_file_counts:
        return []
    file_offsets = accumulate(target_file_counts.values(), initial=0)
    file_layout = table.spark.createDataFrame(
        pa.table(
            {
                "_partition": list(target_file_counts),
                "_files": list(target_file_counts.values()),
                "_first_file": list(file_offsets)[:-1],
            }
        )
    )
    df = table.read(target_file_counts)
    file_id = col("_first_file") + pmod(xxhash64(*df.columns), col("_files"))
    repartitioned = (
        df.join(file_layout, table.partitioning.label() == col("_partition"))
        .repartitionById(sum(target_file_counts.values()), file_id.cast("int"))
        .select(*df.columns)
    )
    table.replace(target_file_counts, repartitioned, arranged=True)
    return sorted(target_file_counts)


def compact_if_fragmented(table: Table, max_loads: int) -> None:
    """Compact the partitions that contain files from more than ``max_loads`` loads.

    Load counts come from table metadata, so no Spark job runs unless a partition exceeds the limit.
    """
    fragmented = [
        partition
        for partition in table.partitions
        if table.loads_in(partition) > max_loads
    ]
    if fragmented:
        compact(table, among=fragmented)


def compact_trips(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a trip table and report the trip count, revenue and file counts per pickup date."""

    def count_files_by_date(alias: str) -> DataFrame:
        pickup_date = col("partition").cast("date").alias("pickup_date")
        return count_partition_files(table).select(
            pickup_date, col("files").alias(alias)
        )

    files_before = count_files_by_date("files_before")
    compact(table, target_bytes)
    daily_totals = table.read().groupBy("pickup_date").agg(trip_count(), revenue_agg())
    return daily_totals.join(files_before, "pickup_date").join(
        count_files_by_date("files_after"), "pickup_date"
    )
