"""Graph algorithms as joins and aggregates over an edge list with ``src`` and ``dst`` columns.

Each iteration is materialized to shared storage. This truncates lineage, lets a job survive
executor loss, and gives Spark accurate sizes for choosing between broadcast and shuffle joins.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from farehouse.operators.frames import join_null_safe, union_all
from farehouse.storage.scratch import materialize

_STEPS_PER_ITERATION = 10

# A path's length and hop count are packed into one integer that orders by length, then by hops.
_HOP_BITS = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, the ID of one member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every
    node into the minimum of itself and its neighbours under a new hash order. The graph shrinks by
    a constant factor each time regardless of shape, so even a long chain takes O(log n) iterations.
    """
    contractions: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not contractions or not edges.isEmpty():
        targets = materialize(
            _find_contraction_targets(edges, seed=len(contractions)), "merges"
        )
        contractions.append(targets)
        for endpoint in ("src", "dst"):
            edges = edges.join(targets, col(endpoint) == col("node")).drop(
                endpoint, "node"
            )
            edges = edges.withColumnRenamed("component", endpoint)
        edges = _normalize_edges(edges)

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        labels = contraction.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return materialize(
        edges.where(col("src") != col("dst")).select(*endpoints).distinct(), "edges"
    )


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    )
    return (
        edges.select(
            explode(array("src", "dst")).alias("node"), least(*ranked).alias("low")
        )
        .groupBy("node")
        .agg(F.min("low")["node"].alias("component"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` using the edge ``weight``. Scores sum to 1.

    Random jumps and the scores of dangling nodes are routed through a virtual hub node (null) that
    redistributes them evenly. Each step is then one join and one sum, with no global total to
    collect. Stops when an iteration changes the scores by less than ``tolerance`` in L1 norm.
    """
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))
    transitions = materialize(
        _build_transitions(nodes, edges, damping, node_count), "moves"
    )
    scores = nodes.select("node", lit(1 / node_count).alias("score"))

    # The error shrinks by at least the damping factor per step, which bounds the iteration count.
    max_steps = math.log(tolerance) / math.log(max(damping, 0.5))
    for _ in range(math.ceil(max_steps / _STEPS_PER_ITERATION)):
        previous_scores = scores
        for _ in range(_STEPS_PER_ITERATION):
            scores = (
                join_null_safe(scores, transitions, ["node"])
                .groupBy(col("dst").alias("node"))
                .agg(F.sum(col("score") * col("share")).alias("score"))
            )
        scores = materialize(scores, "scores")
        if _compute_score_delta(previous_scores, scores) < tolerance:
            break

    scores = scores.where(isnotnull("node"))
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).first()[0]
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    hub = lit(None).cast(nodes.schema["node"].dataType)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = edges.join(out_weights, "src").select(
        "src", "dst", damping * col("weight") / col("outgoing")
    )
    to_hub = nodes.join(out_weights, col("node") == col("src"), "left").select(
        "node", hub, when(isnull("outgoing"), 1.0).otherwise(1 - damping)
    )
    # The hub retains half of its score; otherwise a graph without edges would oscillate forever.
    from_hub = nodes.select(hub, "node", lit(0.5 / node_count))
    hub_self_loop = nodes.sparkSession.range(1).select(hub, hub, lit(0.5))
    transition_dfs = (edge_transitions, to_hub, from_hub, hub_self_loop)
    return union_all(df.toDF("node", "dst", "share") for df in transition_dfs)


def _compute_score_delta(previous: DataFrame, current: DataFrame) -> float:
    signed_scores = current.unionByName(previous.withColumn("score", -col("score")))
    deltas = signed_scores.groupBy("node").agg(F.abs(F.sum("score")).alias("change"))
    return deltas.agg(F.sum("change")).first()[0]


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` and hop count (``legs``) for all reachable node pairs.

    Self-pairs are excluded, and ties go to the path with the fewest hops. Edges must be directed
    and unique per pair, with non-negative integer lengths. A shortest path of more than k hops
    starts with one of exactly k, so each iteration extends only those, by all known shortest paths.
    This doubles k, so the iteration count is logarithmic in the longest path's hop count.
    """
    cost = col("cost")
    hops = cost % 2**_HOP_BITS
    direct_paths = edges.where(col("src") != col("dst")).select(
        "src", "dst", (col("length").cast("bigint") * 2**_HOP_BITS + 1).alias("cost")
    )
    paths = materialize(direct_paths, "paths")
    max_hops = 1
    while not (frontier := paths.where(hops == max_hops)).isEmpty():
        # The join fans out, so it needs more tasks than its input size suggests.
        prefixes = frontier.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "src"
        )
        extended = (
            prefixes.toDF("src", "via", "head_cost")
            .join(paths.toDF("via", "dst", "tail_cost"), "via")
            .where(col("src") != col("dst"))
            .select("src", "dst", (col("head_cost") + col("tail_cost")).alias("cost"))
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("src", "dst")
            .agg(F.min(cost).alias("cost"))
        )
        paths = materialize(shortest, "paths")
        max_hops = max_hops * 2
    return paths.select(
        "src",
        "dst",
        shiftright(cost, _HOP_BITS).alias("length"),
        hops.cast("int").alias("legs"),
    )
