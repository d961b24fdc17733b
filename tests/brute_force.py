"""Brute-force, single-machine reference implementations of the distributed algorithms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

Edge = tuple[int, int, int]


def _adjacency_matrix(edges: Sequence[Edge]) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    return nodes, weights


def pagerank(edges: Sequence[Edge], damping: float = 0.85) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system."""
    nodes, weights = _adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def shortest_paths(edges: Sequence[Edge]) -> set[tuple[int, int, int, int]]:
    """Return (source, destination, cost, hops) using Floyd-Warshall. Requires under 1,000 nodes."""
    nodes, distances = _adjacency_matrix(
        [(src, dst, cost * 1000 + 1) for src, dst, cost in edges]
    )
    distances[distances == 0] = np.inf
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    pairs = np.argwhere(np.isfinite(distances))
    return {
        (nodes[i], nodes[j], *divmod(int(distances[i, j]), 1000))
        for i, j in pairs
        if i != j
    }


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_by_node: dict[int, frozenset[int]] = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def modularity_and_best_gain(
    edges: Sequence[Edge], labels: dict[int, int]
) -> tuple[float, float]:
    """Return modularity and the maximum gain from moving one node or merging two communities."""
    nodes, weights = _adjacency_matrix([edge for edge in edges if edge[0] != edge[1]])
    normalized = (weights + weights.T) / (2 * weights.sum())
    modularity_matrix = normalized - np.outer(
        normalized.sum(axis=1), normalized.sum(axis=1)
    )
    membership = np.array([labels[node] for node in nodes])

    def modularity(partition: np.ndarray) -> float:
        return modularity_matrix[partition[:, None] == partition[None, :]].sum()

    communities = set(membership)
    indices = np.arange(len(nodes))
    moves = (
        np.where(indices == i, dst, membership)
        for i in indices
        for dst in communities | {max(communities) + 1}
    )
    merges = (
        np.where(membership == src, dst, membership)
        for src in communities
        for dst in communities
    )
    current = modularity(membership)
    return current, max(map(modularity, [*moves, *merges])) - current


def is_point_in_polygon(
    x: float, y: float, ring: Sequence[tuple[float, float]]
) -> bool:
    """Test containment using the even-odd rule, casting a ray in the positive y direction."""
    crossings = sum(
        (x1 <= x) != (x2 <= x) and y < y1 + (x - x1) * (y2 - y1) / (x2 - x1)
        for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]])
    )
    return crossings % 2 == 1


def assert_good_clustering(
    points: Sequence[tuple], clusters: Sequence[tuple], x_scale: float
):
    """Assert counts and costs match the centroids and another k-means step gains under 2%."""
    scaled = np.array(points) * [x_scale, 1]
    centroids = [tuple(cluster[1:3]) for cluster in clusters]
    assert centroids == sorted(set(centroids))
    assert [cluster[0] for cluster in clusters] == list(range(1, len(centroids) + 1))
    distances = ((scaled[:, None] - np.array(centroids) * [x_scale, 1]) ** 2).sum(
        axis=2
    )
    nearest = distances.argmin(axis=1)
    updated_cost = 0.0
    for index, (*_, count, cost) in enumerate(clusters):
        members = nearest == index
        assert count == members.sum() > 0
        assert np.isclose(cost, distances[members, index].sum(), rtol=1e-6, atol=1e-18)
        updated_cost += ((scaled[members] - scaled[members].mean(axis=0)) ** 2).sum()
    assert updated_cost >= 0.98 * distances.min(axis=1).sum() - 1e-18
