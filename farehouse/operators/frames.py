"""Small DataFrame helpers."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

# Target rows per sort task, used where Spark's sizing by compressed bytes would assign more.
ROWS_PER_TASK = 500_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def scan_in_small_tasks(
    spark: SparkSession,
    read: Callable[[list[str]], DataFrame],
    paths: list[str],
    row_count: int,
) -> DataFrame:
    """Read paths totalling ``row_count`` rows in tasks of about ``ROWS_PER_TASK`` rows or one file.

    Spark distributes a scan's files across the cores, up to a partition size that can hold millions
    of compressed rows, and a partitioned write sorts all rows in a task. Splitting the read into
    several scans keeps the tasks smaller.
    """
    rows_per_scan = ROWS_PER_TASK * spark.sparkContext.defaultParallelism
    num_scans = max(1, min(len(paths), math.ceil(row_count / rows_per_scan)))
    return union_all(read(paths[i::num_scans]) for i in range(num_scans))


def explode_variants(*variants: dict[str, Column]) -> Column:
    """Return an expression that explodes each row into one row per variant, in a single scan."""
    structs = (
        struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def order_key_for_sort(rows: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the key columns with timestamps first, as their high cardinality speeds up sorting."""
    dtypes = dict(rows.dtypes)
    return sorted(key, key=lambda name: not dtypes[name].startswith("timestamp"))


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping the left side's key columns.

    ``where`` is an additional join condition on non-key columns.
    """
    aliases = {name: f"_right_{name}" for name in order_key_for_sort(left, key)}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions within the context. Lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
