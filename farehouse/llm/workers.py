"""Helpers for running this package's vectorized code in the executors' Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from farehouse.storage.files import Location
from farehouse.storage.scratch import create_scratch_folder

BATCH_BYTES = 8 << 20
SLICE_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_worker_setup_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    zip_name = f"{_PACKAGE_DIR.name}.zip"
    with _worker_setup_lock:
        is_shipped = any(
            path.endswith(f"/{zip_name}") for path in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it was imported from an already shipped archive.
        if not is_shipped and _PACKAGE_DIR.is_dir():
            scratch_dir = Location(spark, create_scratch_folder(spark, "library"))
            scratch_dir.add_file(zip_name, _zip_library())
            spark.sparkContext.addPyFile((scratch_dir / zip_name).path)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on about ``slice_bytes`` of input at a time."""
    prepare_workers(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*arrays) for arrays in slice_columns(slice_bytes, *columns)]
        )

    return arrow_udf(apply_in_slices, return_type)


def slice_columns(slice_bytes: int, *columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices of the columns, each exceeding ``slice_bytes`` by at most one row.

    Arrow's memory pool retains freed memory, so it is released to the executor after each slice.
    """
    row_bytes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (pa.string(), pa.large_string()):
            row_bytes += pc.binary_length(column).to_numpy()
        elif pa.types.is_list(column.type):
            lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            row_bytes += lengths * column.type.value_type.byte_width
    splits = (
        np.flatnonzero(np.diff((np.cumsum(row_bytes) - row_bytes) // slice_bytes)) + 1
    )
    for start, end in zip([0, *splits], [*splits, len(row_bytes)]):
        yield [column[start:end] for column in columns]
        pa.default_memory_pool().release_unused()


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
