"""Folder listing and small-file I/O on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import SparkSession

# Folders created by this process. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


class DataFile(NamedTuple):
    size: int
    modified_at: float


class Location:
    """A file or folder accessed through the Hadoop FileSystem API (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other._qualified()}/".startswith(f"{self._qualified()}/")

    def fingerprint(self) -> str:
        """Return the size and modification time, used to detect a redelivered file or folder."""
        size = self._fs.getContentSummary(self._path).getLength()
        return f"{size}@{self._fs.getFileStatus(self._path).getModificationTime()}"

    def modified_at(self) -> float:
        """Return the mtime in epoch seconds. A folder's changes as entries are added or removed."""
        return self._fs.getFileStatus(self._path).getModificationTime() / 1000

    def data_files(self) -> list[DataFile]:
        """Recursively list the Parquet files at this location."""
        files = []
        pending = list(self._fs.listStatus(self._path))
        while pending:
            entry = pending.pop()
            if entry.isDirectory():
                pending += self._fs.listStatus(entry.getPath())
            elif entry.getPath().getName().endswith(".parquet"):
                files.append(
                    DataFile(entry.getLen(), entry.getModificationTime() / 1000)
                )
        return files

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a new file in this folder, so readers never see a partial write."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if target.exists() or not self._fs.rename(temp_file._path, target._path):
            raise FileExistsError(target.path)

    def new_folder(self, prefix: str) -> "Location":
        """Register a unique subfolder path that this process can write to and later delete."""
        folder = self / f"{prefix}-{uuid.uuid4().hex[:12]}"
        _own_folders.add(folder.path)
        return folder

    def is_own(self) -> bool:
        """Return whether this location is at or under a ``new_folder`` path of this process."""
        parts = self.path.split("/")
        ancestors = accumulate(parts, lambda parent, name: f"{parent}/{name}")
        return any(
            path in _own_folders and ".." not in parts[i:]
            for i, path in enumerate(ancestors)
        )

    def remove(self) -> None:
        """Delete this file or folder. Raise ``PermissionError`` unless this process owns it."""
        if not self.is_own():
            raise PermissionError(f"{self.path} was not made by this run")
        self._fs.delete(self._path, True)

    def add_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self.new_folder(prefix)
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator["Location"]:
        """Like ``add_temporary_folder``, but delete the folder when the context exits."""
        folder = self.add_temporary_folder(prefix)
        try:
            yield folder
        finally:
            folder.remove()
            self._fs.cancelDeleteOnExit(folder._path)

    def _qualified(self) -> str:
        return self._fs.makeQualified(self._path).toString()
