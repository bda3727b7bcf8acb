"""Brute-force reference implementations of the graph algorithms."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping

import numpy as np


def connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def stationary_distribution(weights: Mapping[tuple, int], damping: float) -> dict:
    """Compute the random walk's stationary distribution as a transition matrix eigenvector."""
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        adjacency[node_index[source], node_index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(node_index)
    eigenvalues, eigenvectors = np.linalg.eig(transition.T)
    principal_vector = eigenvectors[:, np.argmax(eigenvalues.real)].real
    return dict(zip(node_index, principal_vector / principal_vector.sum()))


def all_pairs_shortest_paths(
    costs: Mapping[tuple, int],
) -> dict[tuple, tuple[int, int]]:
    """Return the minimum (cost, hops) for each reachable node pair, using Floyd-Warshall."""
    shortest = {edge: (cost, 1) for edge, cost in costs.items()}
    for via in {node for edge in costs for node in edge}:
        incoming = [
            (source, path)
            for (source, target), path in shortest.items()
            if target == via
        ]
        outgoing = [
            (target, path)
            for (source, target), path in shortest.items()
            if source == via
        ]
        for (source, first_leg), (target, second_leg) in itertools.product(
            incoming, outgoing
        ):
            path = (first_leg[0] + second_leg[0], first_leg[1] + second_leg[1])
            if source != target:
                shortest[source, target] = min(
                    path, shortest.get((source, target), path)
                )
    return shortest
