"""Skew-tolerant window operations that avoid shuffling all rows of a key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from farehouse.operators.frames import join_null_safe
from farehouse.storage.scratch import materialize


def with_position_and_next(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], slices: int | None = None
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the ``next`` row's order columns.

    Equivalent to ``row_number`` and ``lead``, but scales to keys of any size. Rows are partitioned
    by ranges of key and order, so a hot key spans many slices. Each slice is numbered separately,
    and one summary row per key and slice supplies the offset and next row across slice boundaries.
    ``order`` must be unique within a key. ``slices`` defaults to Spark's shuffle partition count.
    """
    sliced = _sliced(rows, [*key, *order], slices)
    slice_key = [*key, "_slice"]
    key_window = Window.partitionBy(*key).orderBy("_slice")
    boundaries = (
        sliced.groupBy(*slice_key)
        .agg(count("*").alias("size"), F.min(struct(*order)).alias("head"))
        .select(
            *slice_key,
            (F.sum("size").over(key_window) - col("size")).alias("_before"),
            lead("head").over(key_window).alias("_after"),
        )
        .where((col("_before") > 0) | isnotnull("_after"))
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    # Only keys that span a slice boundary remain in the summary: at most two rows per slice.
    return join_null_safe(
        sliced, materialize(boundaries, "cuts"), slice_key, "left"
    ).select(
        *rows.columns,
        (coalesce("_before", lit(0)) + row_number().over(slice_window)).alias(
            "position"
        ),
        coalesce(lead(struct(*order)).over(slice_window), "_after").alias("next"),
    )


def with_following_min(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    value: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``least_later``, the minimum non-null ``value`` over the following rows of the same key.

    This is an as-of join for keys of any size, range-partitioned like
    ``with_position_and_next``. ``order`` must be unique within a key.
    """

    def compute_following_min(window: WindowSpec, order_col: str) -> Column:
        following = window.orderBy(desc(order_col)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.min(value).over(following)

    sliced = _sliced(rows, [*key, order], slices)
    slice_key = [*key, "_slice"]
    boundaries = (
        sliced.groupBy(*slice_key)
        .agg(F.min(value).alias(value))
        .select(
            *slice_key,
            compute_following_min(Window.partitionBy(*key), "_slice").alias("_after"),
        )
        .where(isnotnull("_after"))
    )
    min_within_slice = compute_following_min(Window.partitionBy(*slice_key), order)
    return join_null_safe(
        sliced, materialize(boundaries, "cuts"), slice_key, "left"
    ).select(*rows.columns, least(min_within_slice, "_after").alias("least_later"))


def _sliced(
    rows: DataFrame, range_cols: Sequence[str], slices: int | None
) -> DataFrame:
    partitioned = rows.repartitionByRange(*([slices] if slices else []), *range_cols)
    # Range bounds are sampled, so materialize the slices to keep them consistent across both reads.
    return materialize(partitioned.withColumn("_slice", spark_partition_id()), "slices")
