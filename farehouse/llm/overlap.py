"""Exact similarity verification of candidate groups, without materializing all their pairs.

Each text is a node, and each group is identified by its minimum node, the hub. A task compares all
texts in one cell with a matrix product and emits only enough edges to connect the similar ones. A
small group is a single cell. A large group is first split into blocks that each include the hub,
which connects a cluster of near duplicates in linear time. If the group still contains multiple
clusters, as when unrelated texts share a passage, its texts are regrouped by their rarest shingles.
This prefix filtering misses no similar pair (Bayardo, Ma and Srikant, 2007) and leaves few
candidates, which are then compared in pairs of blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from farehouse.llm.arrays import (
    flatten_list_array,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
    positions_in_row,
    to_list_array,
)
from farehouse.llm.components import connected_components, find_component_roots
from farehouse.llm.key_counts import (
    PACKED_COUNTS_SCHEMA,
    pack_counts,
    shard_width,
    sum_counts,
)
from farehouse.llm.workers import prepare_workers, make_arrow_udf
from farehouse.storage.scratch import materialize

# Target shingles per block. Each text also adds 1/512 of this as overhead, limiting texts per block.
SHINGLES_PER_BLOCK = 1 << 18

# Narrow id tables are broadcast up to this row count (about 30 MB) and shuffled above it.
MAX_BROADCAST_ROWS = 500_000

# Limits the broadcast frequency table used to select rare shingles. Does not affect results.
MAX_RANKED_SHINGLES = 1_000_000

_TEXTS_PER_BLOCK = 512
_COLUMN_BATCH_SIZE = 4096


def materialize_for_join(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame for a join, with a broadcast hint if it is small enough.

    For larger inputs, this lets Spark split skewed join keys, which it cannot do directly after an
    aggregation.
    """
    materialized = materialize(rows, label)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def build_candidate_groups(node_keys: DataFrame, label: str = "node") -> DataFrame:
    """Assign each ``node`` to the ``hub`` of every ``key`` that it shares with another label.

    Keys with the same hub form one group, which avoids repeatedly comparing nodes that share many
    keys.
    """
    hubs = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("hub"), _has_multiple_labels(label).alias("mixed"))
        .where("mixed")
    )
    return (
        node_keys.join(materialize_for_join(hubs.drop("mixed"), "hubs"), "key")
        .drop("key")
        .distinct()
    )


def verify_clusters(
    groups: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return a ``label`` per ``node`` identifying its connected component of similar pairs.

    ``groups`` has ``hub``, ``node`` and ``size``, and ``shingle_sets`` has each node's ``shingles``.
    Both are read several times and should be materialized. No similar pair within a group is missed.
    """
    prepare_workers(groups.sparkSession)
    block_counts = groups.groupBy("hub").agg(
        _count_blocks(lit(True), block_shingles).alias("blocks")
    )
    members = groups.join(materialize_for_join(block_counts, "blocks"), "hub")
    cell_ids = when(col("node") == col("hub"), _below("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    cells = members.select("hub", "node", col("node").alias("label"), explode(cell_ids))
    labels = shingle_sets.select("node", col("node").alias("label"))
    labels = _merge_labels(
        labels, _find_similarity_edges(cells, shingle_sets, threshold)
    )

    large_groups = members.where("blocks > 1").join(labels, "node")
    mixed_groups = (
        large_groups.groupBy("hub")
        .agg(_has_multiple_labels("label").alias("mixed"))
        .where("mixed")
    )
    unresolved_hubs = materialize_for_join(mixed_groups, "unsettled")
    if unresolved_hubs.isEmpty():
        return labels
    unresolved_nodes = (
        large_groups.join(unresolved_hubs, "hub").select("node", "label").distinct()
    )
    unresolved_sets = materialize(
        shingle_sets.join(materialize_for_join(unresolved_nodes, "doubted"), "node"),
        "doubtful",
    )
    prefix_groups = materialize(
        build_candidate_groups(
            _build_prefix_index(unresolved_sets, threshold), "label"
        ),
        "regrouped",
    )
    cells = _build_block_pairs(prefix_groups, block_shingles)
    return _merge_labels(
        labels, _find_similarity_edges(cells, unresolved_sets.drop("label"), threshold)
    )


def _has_multiple_labels(label: str) -> Column:
    return F.min(label) < F.max(label)


def _count_blocks(among: Column, block_shingles: int) -> Column:
    block_fraction = (
        least(col("size") / block_shingles, lit(0.49)) + 1 / _TEXTS_PER_BLOCK
    )
    # Decimal sums are order-independent, so a retried task produces the same blocks.
    return ceil(F.sum(when(among, block_fraction.cast("decimal(8, 6)")))).cast("long")


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(num_blocks_col))


def _below(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _build_block_pairs(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Build cells covering all pairs in each group, except pairs within its largest cluster."""
    cluster_sizes = groups.groupBy("hub", "label").count()
    largest_clusters = cluster_sizes.groupBy("hub").agg(
        F.max(struct("count", "label"))["label"].alias("main")
    )
    members = groups.join(materialize_for_join(largest_clusters, "largest"), "hub")
    is_minority = col("label") != col("main")
    block_counts = members.groupBy("hub").agg(
        _count_blocks(is_minority, block_shingles).alias("strays"),
        _count_blocks(~is_minority, block_shingles).alias("mains"),
    )
    block = when(is_minority, _assign_block("strays")).otherwise(
        col("strays") + _assign_block("mains")
    )
    assignments = members.join(
        materialize_for_join(block_counts, "blocks"), "hub"
    ).withColumns(
        {
            "block": block,
            "reach": col("strays") + when(is_minority, col("mains")).otherwise(0),
        }
    )
    cell_ids = transform(
        array_remove(_below("reach"), col("block")),
        lambda other: shiftleft(least("block", other), 32) + greatest("block", other),
    )
    return assignments.select("hub", "node", "label", explode(cell_ids))


def _build_prefix_index(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each node by enough of its rarest shingles that any similar node shares at least one."""
    spark = shingle_sets.sparkSession
    shingle_counts, is_complete = _count_shared_shingles(shingle_sets)
    broadcast_counts = spark.sparkContext.broadcast(
        [column.to_numpy() for column in shingle_counts.columns]
    )

    def select_prefixes(shingle_lists: pa.Array) -> pa.Array:
        shingles, offsets = flatten_list_array(shingle_lists)
        shingles = shingles.to_numpy()
        row_indices = parent_indices(offsets)
        sizes = np.diff(offsets)
        counts = lookup_sorted(*broadcast_counts.value, shingles, 1)
        order = np.lexsort([shingles, counts, row_indices])
        in_prefix = (
            positions_in_row(offsets)
            <= (sizes - np.floor(threshold * sizes))[row_indices]
        )
        if is_complete:
            in_prefix &= counts[order] > 1
        return to_list_array(
            shingles[order][in_prefix], lengths_to_offsets(in_prefix)[offsets]
        )

    keys = make_arrow_udf(spark, select_prefixes, "array<long>")("shingles").alias(
        "keys"
    )
    prefixes = shingle_sets.select(
        "node", "label", size("shingles").alias("size"), keys
    )
    return (
        materialize(prefixes, "rarest").withColumn("key", explode("keys")).drop("keys")
    )


def _count_shared_shingles(shingle_sets: DataFrame) -> tuple[pa.Table, bool]:
    """Return counts of the most frequent shingles and whether they cover every shared shingle."""
    (total,) = shingle_sets.agg(F.sum(size("shingles"))).first()
    width = shard_width(total / SHINGLES_PER_BLOCK)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pack_counts(batch[0].flatten().to_numpy(), width) for batch in batches)

    def sum_shared_counts(partial_counts: pa.Table) -> pa.Table:
        keys, counts = sum_counts(partial_counts)
        return pa.table({"key": keys[counts > 1], "count": counts[counts > 1]})

    counts_by_shard = (
        shingle_sets.select("shingles")
        .mapInArrow(count_batches, PACKED_COUNTS_SCHEMA)
        .groupBy("shard")
    )
    shared_counts = materialize(
        counts_by_shard.applyInArrow(sum_shared_counts, "key long, count long"),
        "shared",
    )
    is_complete = shared_counts.count() <= MAX_RANKED_SHINGLES
    min_count = 2 if is_complete else math.ceil(total / MAX_RANKED_SHINGLES)
    return (
        shared_counts.where(col("count") >= min_count).toArrow().sort_by("key"),
        is_complete,
    )


def _find_similarity_edges(
    cells: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    def find_cell_edges(cell: pa.Table) -> pa.Table:
        intersections = compute_intersection_sizes(cell["shingles"].combine_chunks())
        sizes = intersections.diagonal()
        is_similar = (
            intersections / (sizes[:, None] + sizes - intersections) >= threshold
        )
        roots = find_component_roots(len(cell), *np.nonzero(np.triu(is_similar, 1)))
        labels = cell["label"].to_numpy()
        needs_merge = labels != labels[roots]
        return pa.table({"src": labels[needs_merge], "dst": labels[roots][needs_merge]})

    cell_shingles = shingle_sets.join(
        materialize_for_join(cells.toDF("hub", "node", "label", "cell"), "cells"),
        "node",
    )
    return cell_shingles.groupBy("hub", "cell").applyInArrow(
        find_cell_edges, "src long, dst long"
    )


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    merged = labels.join(
        connected_components(edges).toDF("label", "component"), "label", "left"
    )
    return materialize(
        merged.select("node", coalesce("component", "label").alias("label")), "labels"
    )


def compute_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return pairwise intersection sizes. The matrix product uses only elements in multiple sets."""
    elements, offsets = flatten_list_array(sets)
    _, inverse, counts = np.unique(
        elements.to_numpy(), return_inverse=True, return_counts=True
    )
    column_offsets = lengths_to_offsets(counts > 1)
    is_shared = counts[inverse] > 1
    rows = parent_indices(offsets)[is_shared]
    columns = column_offsets[inverse[is_shared]]
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, column_offsets[-1], _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, column_offsets[-1] - start)
        in_batch = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, np.diff(offsets))
    return intersections
