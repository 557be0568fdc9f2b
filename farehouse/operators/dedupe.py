"""Deduplication by key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, zeroifnull

from farehouse.operators.frames import ROWS_PER_TASK, order_key_for_sort

# Sampled row counts that correspond to a full task and to the smallest worthwhile task.
_FULL_TASK, _SMALL_TASK = 100, 5


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the highest row per key by ``order``. Nulls sort lowest and null keys compare equal.

    The remaining columns break ties, so a retried task picks the same row. Using an aggregate
    instead of a window combines the duplicates of a hot key before the shuffle, and lets Spark
    optimize it to a plain ``distinct`` when only key columns are used downstream.
    """
    value_cols = [
        *order,
        *(name for name in rows.columns if name not in (*key, *order)),
    ]
    max_struct = F.max(struct(*value_cols))
    # Spark computes the maximum once. Unpacking it in a later step would prevent joins on the key
    # from being pushed below the shuffle.
    agg_exprs = (max_struct[name].alias(name) for name in value_cols)
    return (
        rows.groupBy(*order_key_for_sort(rows, key))
        .agg(*agg_exprs)
        .to(rows.schema.toNullable())
    )


def deduplicate_range_partitioned(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], range_cols: Sequence[str]
) -> DataFrame:
    """Like ``deduplicate_by_key``, but also range-partition by the key columns in ``range_cols``.

    Both steps share one shuffle. An eagerly evaluated sample sets the number of partitions. If it
    shows that one value would fill a task, the rows are deduplicated first, in a separate shuffle.
    """
    sample = rows.select(*range_cols).sample(
        min(1.0, _FULL_TASK / ROWS_PER_TASK), seed=0
    )
    count_aggs = (zeroifnull(agg_fn("count")) for agg_fn in (F.sum, F.max))
    sample_size, max_frequency = (
        sample.groupBy(*range_cols).count().agg(*count_aggs).first()
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        math.ceil(sample_size / _FULL_TASK), min(cores, sample_size // _SMALL_TASK), 1
    )
    if max_frequency > _FULL_TASK:
        full_key = dict.fromkeys([*range_cols, *key])
        return deduplicate_by_key(rows, key, order).repartitionByRange(
            num_ranges, *full_key
        )
    return deduplicate_by_key(
        rows.repartitionByRange(num_ranges, *range_cols), key, order
    )
