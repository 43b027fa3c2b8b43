"""Minimum-cost flow from sources with supplies to targets with capacities."""

from collections.abc import Sequence

import numpy as np


def min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the source-to-target flow matrix that allocates all supplies at minimum cost.

    ``costs[source, target]`` is the unit cost, a non-negative integer. Flow is augmented along
    successive shortest paths, which may cancel earlier flow.
    """
    supply = np.array(supplies, np.int64)
    capacity = np.array(capacities, np.int64)
    if costs.shape != (len(supply), len(capacity)) or costs.dtype.kind not in "iu":
        raise ValueError("costs must be whole numbers, one per source and target")
    if (costs < 0).any() or (supply < 0).any() or (capacity < 0).any():
        raise ValueError("supplies, capacities and costs cannot be negative")
    if supply.sum() > capacity.sum():
        raise ValueError(f"capacities of {capacity.sum()} cannot hold {supply.sum()}")

    flow = np.zeros(costs.shape, np.int64)
    free_paths = [[tuple(edge)] for edge in np.argwhere(costs == 0)]
    while supply.any():
        path = (
            free_paths.pop()
            if free_paths
            else _shortest_path(flow, supply, capacity, costs)
        )
        forward, backward = path[0::2], path[1::2]
        source, target = path[-1][0], path[0][1]
        bottleneck = min(
            supply[source], capacity[target], *(flow[edge] for edge in backward)
        )
        for edge in forward:
            flow[edge] += bottleneck
        for edge in backward:
            flow[edge] -= bottleneck
        supply[source] -= bottleneck
        capacity[target] -= bottleneck
    return flow


def _shortest_path(
    flow: np.ndarray, supply: np.ndarray, capacity: np.ndarray, costs: np.ndarray
) -> list[tuple[int, int]]:
    """Find the shortest augmenting path with Bellman-Ford from all sources with remaining supply.

    Edges are returned in reverse order, alternating between forward and backward edges.
    """
    source_dist = np.where(supply > 0, 0, np.inf)
    target_dist = np.full(len(capacity), np.inf)
    source_pred = np.full(len(supply), -1)
    target_pred = np.full(len(capacity), -1)
    while True:
        forward = source_dist[:, None] + costs
        is_closer = forward.min(axis=0) < target_dist
        target_pred[is_closer] = forward.argmin(axis=0)[is_closer]
        target_dist = np.minimum(target_dist, forward.min(axis=0))

        backward = np.where(flow > 0, target_dist - costs, np.inf)
        is_closer = backward.min(axis=1) < source_dist
        if not is_closer.any():
            break
        source_pred[is_closer] = backward.argmin(axis=1)[is_closer]
        source_dist = np.minimum(source_dist, backward.min(axis=1))

    path = []
    target = np.where(capacity > 0, target_dist, np.inf).argmin()
    while target >= 0:
        source = target_pred[target]
        path += [(source, target), (source, source_pred[source])]
        target = source_pred[source]
    return path[:-1]
