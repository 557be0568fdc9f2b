"""Versioned Parquet tables with atomic commits.

An in-place overwrite deletes before it renames, so a job that fails in between loses data
permanently. Here every change is a regular Spark write to a new folder, followed by a single
commit log entry listing the active folders, or the individual files in them that remain active::

    fact_trip/_commits/0000000002.json
    fact_trip/load=1-9f2c61d0/pickup_date=2024-03-31/part-....parquet
    fact_trip/load=2-07be44a1/pickup_date=2024-04-01/part-....parquet

The same entry stores the job's properties, such as a watermark, so they commit atomically with
the data. Commits never delete files; ``Table.superseded`` lists what retention may remove.
"""

import math
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index, to_date
from pyspark.sql.types import StructType

from farehouse.functions.dates import month_label
from farehouse.operators.frames import ROWS_PER_TASK, empty_frame, scan_in_small_tasks
from farehouse.schemas import enforce_schema
from farehouse.storage.files import Location
from farehouse.storage.journal import Journal

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Unlike Snappy, zstd also compresses hexadecimal keys, which make up most of a fact row's bytes.
COMPRESSION = "zstd"

Properties = Mapping[str, str]


@dataclass(frozen=True)
class Partitioning:
    """A partition spec with one folder per date or month, which bounds the partition count.

    ``column`` is an existing column, unless ``derive`` computes it from the ``source`` column.
    A derived column appears only in folder names and is hidden from readers.
    """

    column: str
    source: str | None = None
    derive: Callable[[str], Column] | None = None

    def value(self) -> Column:
        return self.derive(self.source) if self.derive else col(self.column)

    def label(self) -> Column:
        """Return a row's partition value as it appears in folder names."""
        return coalesce(self.value().cast("string"), lit(NULL_PARTITION))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so each small partition goes to one task and large ones are split."""
        # The hint only accepts a column, so a derived value needs a temporary one for the shuffle.
        if not self.derive:
            return df.hint("rebalance", self.column)
        keyed_df = df.withColumn(self.column, self.value())
        return keyed_df.hint("rebalance", self.column).drop(self.column)


def by_date_of(column: str) -> Partitioning:
    return Partitioning("partition_date", column, to_date)


def by_month_of(column: str) -> Partitioning:
    return Partitioning("partition_month", column, month_label)


BY_PICKUP_DATE = Partitioning("pickup_date")


def relative_file_path() -> Column:
    """Return each row's source file path, relative to the root of its partitioned table."""
    return substring_index("_metadata.file_path", "/", -3)


class Table:
    """A versioned table, reflecting its state when opened plus this instance's own commits.

    A commit raises ``ConcurrentChangeError`` if another job has committed in the meantime.
    ``before_commit`` runs after the files are written but before they are committed, and can
    abort the commit by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        before_commit: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.partitioning = partitioning
        self._root = Location(spark, path)
        self._commits = Journal(self._root / "_commits")
        self._before_commit = before_commit

    @property
    def path(self) -> str:
        return self._root.path

    @property
    def version(self) -> int:
        """The number of commits to the table."""
        return self._commits.length

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def properties(self) -> Properties:
        return self._commits.latest.get("properties", {})

    @property
    def partitions(self) -> list[str]:
        """Labels of the non-empty partitions."""
        return sorted(self._folders_in_force)

    def refresh(self) -> "Table":
        """Load any new commits made by other jobs."""
        self._commits.catch_up()
        return self

    def changed_since(self, version: int) -> list[str]:
        """Return the labels of partitions added, modified or emptied after ``version``."""
        old = self._commits.entry(version)["folders"]
        new = self._folders_in_force
        return sorted(
            label for label in {*old, *new} if old.get(label) != new.get(label)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        labels = df.select(self.partitioning.label()).distinct()
        return sorted(label for (label,) in labels.collect())

    def count_by_partition(self, df: DataFrame) -> dict[str, int]:
        """Count the rows in ``df`` by partition label."""
        return dict(df.groupBy(self.partitioning.label()).count().collect())

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the active folder and file paths for the given partitions (default: all)."""
        labels = self.partitions if partitions is None else sorted(set(partitions))
        active = self._folders_in_force
        return [
            f"{self.path}/{folder}"
            for label in labels
            for folder in active.get(label, [])
        ]

    def loads_in(self, partition: str) -> int:
        """Count the loads that have active files in a partition."""
        return len(
            {folder.partition("/")[0] for folder in self._folders_in_force[partition]}
        )

    def read(
        self, partitions: Iterable[str] | None = None, *, small_tasks: bool = False
    ) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later commits.

        Use ``small_tasks`` for operations that hold a task's rows in memory, such as sorting or
        hashing. It keeps tasks small regardless of table or partition size.
        """
        if not self.exists:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._read(self.folders(partitions), self._commits.latest, small_tasks)

    def read_files(self, files: Iterable[str], row_count: int = 0) -> DataFrame:
        """Read files by their ``relative_file_path``, using ``row_count`` to keep tasks small."""
        paths = [f"{self.path}/{file}" for file in files]
        return self._read_in_small_tasks(paths, self._commits.latest, row_count)

    def read_version(self, version: int, *, small_tasks: bool = False) -> DataFrame:
        """Read the table as of an earlier ``version``."""
        entry = self._commits.entry(version)
        paths = [f"{self.path}/{folder}" for folder in _list_active_folders(entry)]
        return self._read(paths, entry, small_tasks)

    def overwrite(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        *,
        arranged: bool = False,
    ) -> "Table":
        """Replace all rows and all properties."""
        return self._commit(df, {}, properties or {}, arranged)

    def append(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        *,
        arranged: bool = False,
    ) -> "Table":
        """Append rows and set the given properties."""
        return self.replace([], df, properties, arranged=arranged)

    def replace(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        properties: Properties | None = None,
        *,
        arranged: bool = False,
        spared: Mapping[str, list[str]] | None = None,
    ) -> "Table":
        """Atomically truncate the given partitions, append ``df`` and set the given properties.

        Rows are rebalanced first so each partition gets a few evenly sized files. Set ``arranged``
        to skip this if they are already clustered by partition. ``spared`` maps partition labels
        to files that remain active despite the truncation.
        """
        if self.exists:
            df = enforce_schema(df, StructType.fromJson(self._commits.latest["schema"]))
        truncated = set(partitions)
        retained = {
            label: paths
            for label, paths in self._folders_in_force.items()
            if label not in truncated
        }
        retained |= {label: files for label, files in (spared or {}).items() if files}
        return self._commit(
            df, retained, {**self.properties, **(properties or {})}, arranged
        )

    @contextmanager
    def draft(self, df: DataFrame, *, arranged: bool = False) -> Iterator["Draft"]:
        """Stage rows as uncommitted files of an existing table, so a commit can reuse the folders.

        Staged files that overlap existing partitions are never committed and are deleted on exit.
        """
        entry = self._commits.latest
        existing = self._folders_in_force
        load = self._write(
            enforce_schema(df, StructType.fromJson(entry["schema"])), arranged
        )
        staged = self._folders_of(load).items()
        overlap = [self._root / folder for label, folder in staged if label in existing]
        new_partitions = {
            label: [folder] for label, folder in staged if label not in existing
        }
        try:
            yield Draft(
                self,
                new_partitions,
                self._read([folder.path for folder in overlap], entry),
            )
        finally:
            for folder in overlap if new_partitions else [self._root / load]:
                folder.remove()

    def set_properties(self, properties: Properties) -> None:
        """Set the given properties on an existing table in a metadata-only commit."""
        self._commits.add(
            {**self._commits.latest, "properties": {**self.properties, **properties}}
        )

    def restore(self, version: int) -> None:
        """Restore the data and properties of an earlier ``version``."""
        if version != self.version:
            self._commits.add(self._commits.entry(version))

    def superseded(self, grace_period: timedelta = timedelta(0)) -> list[Location]:
        """List the folders and files replaced or orphaned at least ``grace_period`` ago."""
        cutoff = time.time() - grace_period.total_seconds()
        referenced = set()
        for version in range(self.refresh().version, 0, -1):
            referenced.update(_list_active_folders(self._commits.entry(version)))
            if self._commits.added_at(version) <= cutoff:
                break
        ancestors = {
            str(parent) for path in referenced for parent in PurePosixPath(path).parents
        }

        def find_unreferenced(path: str) -> Iterator[Location]:
            if path in ancestors:
                for name in (self._root / path).names():
                    if not name.startswith(("_", ".")):
                        yield from find_unreferenced(f"{path}/{name}")
            elif path not in referenced:
                yield self._root / path

        loads = (name for name in self._root.names() if name.startswith("load="))
        return [
            location
            for load in loads
            for location in find_unreferenced(load)
            if max(
                (file.modified_at for file in location.data_files()), default=math.inf
            )
            <= cutoff
        ]

    @property
    def _folders_in_force(self) -> Mapping[str, list[str]]:
        return self._commits.latest.get("folders", {})

    def _read(
        self, paths: list[str], entry: Mapping, small_tasks: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*paths).to(schema)
        if not small_tasks or (row_count := df.count()) <= ROWS_PER_TASK:
            return df
        return self._read_in_small_tasks(
            sorted(map(unquote, df.inputFiles())), entry, row_count
        )

    def _read_in_small_tasks(
        self, files: list[str], entry: Mapping, row_count: int
    ) -> DataFrame:
        return scan_in_small_tasks(
            self.spark, partial(self._read, entry=entry), files, row_count
        )

    def _commit(
        self,
        df: DataFrame,
        retained: dict[str, list[str]],
        properties: Properties,
        arranged: bool,
    ) -> "Table":
        load = self._write(df, arranged)
        folders = dict(retained)
        for label, folder in self._folders_of(load).items():
            folders[label] = [*retained.get(label, []), folder]
        if self._before_commit:
            self._before_commit()
        schema = df.schema.toNullable().jsonValue()
        self._commits.add(
            {"schema": schema, "folders": folders, "properties": dict(properties)}
        )
        return self

    def _write(self, df: DataFrame, arranged: bool) -> str:
        load = self._root.new_folder(f"load={self.version + 1}").path.rpartition("/")[2]
        if spec := self.partitioning:
            df = df if arranged else spec.arrange(df)
            writer = df.withColumn(spec.column, spec.value()).write.partitionBy(
                spec.column
            )
        else:
            writer = df.write
        writer.parquet(f"{self.path}/{load}", compression=COMPRESSION)
        return load

    def _folders_of(self, load: str) -> dict[str, str]:
        if not self.partitioning:
            return {"all": load}
        prefix = f"{self.partitioning.column}="
        names = (
            name for name in (self._root / load).names() if name.startswith(prefix)
        )
        return {name.removeprefix(prefix): f"{load}/{name}" for name in names}


class Draft(Table):
    """A table with drafted rows in new partitions. Its next change of rows commits those too.

    ``overlap`` are the drafted rows that fall into stored partitions, and are yet to be merged.
    """

    def __init__(
        self, table: Table, folders: Mapping[str, list[str]], overlap: DataFrame
    ):
        super().__init__(
            table.spark, table.path, table.partitioning, table._before_commit
        )
        self.overlap = overlap
        self._commits = table._commits
        self._drafted = folders
        self._drafted_at = table.version

    @property
    def _folders_in_force(self) -> Mapping[str, list[str]]:
        pending = self._drafted if self.version == self._drafted_at else {}
        return {**super()._folders_in_force, **pending}


def _list_active_folders(entry: Mapping) -> list[str]:
    return [folder for folders in entry["folders"].values() for folder in folders]
