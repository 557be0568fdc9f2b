"""Brute-force reference implementations of the graph algorithms, used as test oracles."""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import combinations

import numpy as np

Pair = tuple[int, int]


def find_connected_components(
    nodes: Sequence[Hashable], has_edge: Callable[..., bool]
) -> set[frozenset]:
    """Find connected components by checking every pair of nodes for an edge."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(nodes, 2):
        if b not in component_by_node[a] and has_edge(a, b):
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def group_by_label(
    labelled_items: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Group ``(item, label)`` pairs into sets of items that share a label."""
    items_by_label: dict[Hashable, set] = {}
    for item, label in labelled_items:
        items_by_label.setdefault(label, set()).add(item)
    return set(map(frozenset, items_by_label.values()))


def page_rank(nodes: Sequence[int], weights: Mapping[Pair, float]) -> dict[int, float]:
    """Compute PageRank with a damping factor of 0.85 by solving the linear system directly."""
    num_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes)),
            strict=True,
        )
    )


def shortest_paths(edge_lengths: Mapping[Pair, int]) -> dict[Pair, tuple[int, int]]:
    """Return the minimum ``(distance, hops)`` between distinct nodes, using Floyd-Warshall."""
    min_costs = {
        (a, b): (length, 1) for (a, b), length in edge_lengths.items() if a != b
    }
    for via in {node for pair in min_costs for node in pair}:
        incoming = [(a, cost) for (a, b), cost in min_costs.items() if b == via]
        outgoing = [(b, cost) for (a, b), cost in min_costs.items() if a == via]
        for source, in_cost in incoming:
            for target, out_cost in outgoing:
                cost = in_cost[0] + out_cost[0], in_cost[1] + out_cost[1]
                if source != target:
                    min_costs[source, target] = min(
                        cost, min_costs.get((source, target), cost)
                    )
    return min_costs
