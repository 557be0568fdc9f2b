"""Plain Parquet and CSV writers for outputs that can always be rebuilt from their inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from farehouse.storage.files import Location

# Standard CSV that round-trips any text: quotes are escaped by doubling, and backslashes and
# leading or trailing whitespace are preserved.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    arranged: bool = False,
) -> DataFrame:
    """Overwrite ``path`` with the rows and return a DataFrame over the written files.

    Unless ``arranged`` is set, rows are rebalanced first to limit the files per partition.
    """
    if partition_by and not arranged:
        rows = rows.hint("rebalance", *partition_by)
    _overwrite(rows, path, partition_by, "static")
    return _read_back(rows, path)


def replace_partitions(
    rows: DataFrame, path: str, column: str, prefix: str
) -> DataFrame:
    """Overwrite all partitions whose value starts with ``prefix`` and return the full dataset.

    Dynamic overwrite only replaces partitions that receive rows, so the other matches are emptied.
    """
    root = Location(rows.sparkSession, path)
    matching_folders = [
        root / name for name in root.names() if name.startswith(f"{column}={prefix}")
    ]
    previous_listings = [(folder, folder.names()) for folder in matching_folders]
    _overwrite(rows.hint("rebalance", column), path, [column], "dynamic")
    for folder, files in previous_listings:
        if folder.names() == files:
            _overwrite(rows.drop(column).limit(0), folder.path, (), "static")
    return _read_back(rows, path)


def write_sorted_csv(rows: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Overwrite ``path`` with a single sorted CSV file, including a header.

    This runs in one task, which suits reports bounded in size by the number of dates and zones.
    """
    sorted_df = rows.repartition(1).sortWithinPartitions(
        *map(asc_nulls_last, sort_columns)
    )
    sorted_df.write.mode("overwrite").options(header=True, **CSV_DIALECT).csv(path)


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(*partition_by).parquet(path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
