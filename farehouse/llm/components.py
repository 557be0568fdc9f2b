"""Compute connected components of a graph of linked texts by partition-local contraction.

Nodes are randomly assigned to partitions of bounded size. Each task finds the connected components
of all edges incident to its partition's nodes, and merges each of those nodes into the lowest-ranked
node of its local component. This contracts at least as much as merging with the lowest-ranked
neighbour, which shrinks any graph by a constant factor (Bögeholz, Brand and Todor, 2020), and far
more once there are few partitions.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from farehouse.llm.workers import prepare_workers
from farehouse.storage.scratch import materialize

EDGES_PER_PARTITION = 500_000


def connected_components(
    edges: DataFrame, links_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Map each ``node`` in ``src`` or ``dst`` to a ``component``, identified by a member node."""
    prepare_workers(edges.sparkSession)
    mappings = []
    for seed in itertools.count():
        edges = materialize(edges, "links")
        num_partitions = max(1, math.ceil(edges.count() / links_per_part))
        mappings.append(
            materialize(
                _find_merge_targets(edges, num_partitions, seed, links_per_part),
                "merges",
            )
        )
        if num_partitions == 1:
            break
        for endpoint in ("src", "dst"):
            edges = edges.join(mappings[-1].toDF(endpoint, "target"), endpoint).drop(
                endpoint
            )
            edges = edges.withColumnRenamed("target", endpoint)
        sorted_endpoints = least("src", "dst").alias("src"), greatest(
            "src", "dst"
        ).alias("dst")
        edges = edges.where("src <> dst").select(*sorted_endpoints).distinct()

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] < roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _find_merge_targets(
    edges: DataFrame, num_partitions: int, seed: int, links_per_part: int
) -> DataFrame:
    def contract_partition(local_edges: pa.Table) -> pa.Table:
        nodes = np.concatenate([local_edges["src"], local_edges["dst"]])
        ranks = np.concatenate([local_edges["src_rank"], local_edges["dst_rank"]])
        ranks, first_idx, inverse_idx = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        src, dst = np.split(inverse_idx, 2)
        unique_src = np.unique(src)
        roots = find_component_roots(len(ranks), src, dst)[unique_src]
        nodes = nodes[first_idx]
        return pa.table(
            {"node": nodes[unique_src], "rank": ranks[roots], "to": nodes[roots]}
        )

    symmetric_edges = edges.select("src", "dst").union(edges.select("dst", "src"))
    ranked_edges = symmetric_edges.withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    # To avoid skew, partition a node's edges by destination if they exceed the partition size.
    skewed_nodes = (
        symmetric_edges.groupBy("src").count().where(col("count") > links_per_part)
    )
    skewed_nodes = (
        materialize(skewed_nodes, "crowded")
        if num_partitions > 1
        else skewed_nodes.limit(0)
    )
    partition_key = when(isnull("count"), col("src_rank")).otherwise(col("dst_rank"))
    return (
        ranked_edges.join(skewed_nodes, "src", "left")
        .groupBy(pmod(partition_key, lit(num_partitions)))
        .applyInArrow(contract_partition, "node long, rank long, to long")
        .groupBy("node")
        .agg(min_by("to", "rank").alias("component"))
    )
