"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard is scored against a record's key, and the record goes to the highest-scoring shard.
Adding a shard therefore only moves records into it, and removing one only moves that shard's
records. Computing a record's shard needs no shuffle and is independent of other records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from farehouse.llm.columns import let, columns_except
from farehouse.operators.sequence import with_position_and_next

# A count of equal shards, or per-shard weights. Weight 0 disables a shard without renumbering.
ShardSpec = int | Sequence[float]


def shard_for_key(key_col: str, shards: ShardSpec) -> Column:
    """Return each key's zero-based shard. A shard's expected share is proportional to its weight.

    Keys are hashed as strings, so widening their type does not change assignments. Null is treated
    as a regular key.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            f"weights must be finite, not negative, and not all 0: {shards}"
        )

    def compute_scores(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2**52
            return when(weight > 0, log(uniform) / weight)

        return transform(lit(weights), score_shard)

    shard_scores = let(_key_hash(key_col), compute_scores)
    return let(
        shard_scores, lambda scores: array_position(scores, array_max(scores)) - 1
    ).cast("int")


def assign_shards(
    df: DataFrame, shards: ShardSpec, key_col: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Slots follow a deterministic pseudorandom order. Rows with equal or null keys share a shard and
    are ordered by content hash. Slots are numbered over range partitions, so no single task has to
    process an entire shard.
    """
    keyed_df = _with_shard_and_sort_keys(
        df, shards, key_col, replaced=["shard", "slot"]
    )
    numbered_df = with_position_and_next(keyed_df, ["shard"], ["order", "content"])
    return numbered_df.select("row.*", "shard", (col("position") - 1).alias("slot"))


def write_shards(
    df: DataFrame, path: str, shards: ShardSpec, key_col: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order."""
    sort_cols = "shard", "order", "content"
    keyed_df = _with_shard_and_sort_keys(df, shards, key_col, replaced=["shard"])
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def find_moved_rows(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``."""
    assignments_df = df.withColumns(
        {
            "shard": shard_for_key(key_col, old_shards),
            "new_shard": shard_for_key(key_col, new_shards),
        }
    )
    return assignments_df.where(col("shard") != col("new_shard"))


def _with_shard_and_sort_keys(
    df: DataFrame, shards: ShardSpec, key_col: str, replaced: Sequence[str]
) -> DataFrame:
    row = struct(*columns_except(df, replaced))
    return df.select(
        row.alias("row"),
        shard_for_key(key_col, shards).alias("shard"),
        _key_hash(key_col).alias("order"),
        xxhash64(row.cast("string")).alias("content"),
    )


def _key_hash(key_col: str) -> Column:
    return xxhash64(col(key_col).cast("string"))
