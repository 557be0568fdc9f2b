"""Exact order statistics per group, without buffering or sorting a whole group in one task."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    rint,
    shiftright,
    signum,
    when,
)

from farehouse.operators.frames import join_null_safe

# Maps a group's value count to a 1-based position in ascending order.
Position = Callable[[Column], Column]

# Log-scale resolution: each bucket spans about 0.006% of the magnitude of its values.
_BUCKETS_PER_LOG_UNIT = 2**14


def percentile(percent: int) -> Position:
    """Return the nearest-rank position, ceil(percent * n / 100), without interpolation."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def upper_median(size: Column) -> Column:
    """Return the position of the upper median. ``percentile(50)`` gives the lower median."""
    return shiftright(size, 1) + 1


def compute_order_statistics(
    rows: DataFrame,
    key: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Compute each key's non-null value count (``size``) and the value at each named position.

    Spark's built-in ``percentile`` collects all of a group's values in one buffer. This instead
    counts each distinct value and sums the counts into narrow buckets. A cumulative count finds
    the few buckets that contain a requested position, and only those are sorted, each separately.
    NaN sorts last.
    """
    as_double = col(value_col).cast("double")
    bucket = rint(signum(as_double) * log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        rows.where(isnotnull(value_col))
        .groupBy(*key, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", bucket)
    )

    key_window = Window.partitionBy(*key)
    ranks = {name: position(col("size")) for name, position in positions.items()}
    buckets = (
        value_counts.groupBy(*key, "_band")
        .agg(F.sum("_rows").alias("_band_rows"))
        .withColumn("_through", F.sum("_band_rows").over(key_window.orderBy("_band")))
        .withColumn("size", F.sum("_band_rows").over(key_window))
        .withColumn("_below", col("_through") - col("_band_rows"))
    )
    has_rank = (
        rank.between(col("_below") + 1, col("_through")) for rank in ranks.values()
    )
    target_buckets = buckets.where(reduce(operator.or_, has_rank))

    bucket_window = Window.partitionBy(*key, "_band").orderBy(value_col)
    cumulative_counts = join_null_safe(
        value_counts, target_buckets, [*key, "_band"]
    ).withColumn("_reached", col("_below") + F.sum("_rows").over(bucket_window))
    return cumulative_counts.groupBy(*key, "size").agg(
        *(
            F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
            for name, rank in ranks.items()
        )
    )
