"""Minimum-cost flow between shards. The problem size depends on the number of shards, not on the data volume."""

from collections.abc import Sequence

import numpy as np


def min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the source-to-target flow matrix that assigns all supplies at minimum total cost.

    ``costs[source, target]`` is the cost per unit, a non-negative integer. Zero-cost edges are filled first, and
    the rest is routed by successive shortest paths. Raises ``ValueError`` if total supply exceeds total capacity.
    """
    excess = np.array(supplies, np.int64)
    spare_capacity = np.array(capacities, np.int64)
    if excess.sum() > spare_capacity.sum():
        raise ValueError(
            f"{excess.sum()} bytes do not fit into capacities of {spare_capacity.sum()}."
        )
    flow = np.zeros(costs.shape, np.int64)
    zero_cost_paths = ([(source, target)] for source, target in np.argwhere(costs == 0))
    while excess.any():
        path = next(zero_cost_paths, None) or _shortest_path(
            costs, flow, excess, spare_capacity
        )
        # Consecutive forward edges are connected by a reverse edge, which cancels existing flow.
        reverse_edges = [
            (source, target)
            for (_, target), (source, _) in zip(path, path[1:], strict=False)
        ]
        path_source, path_target = path[0][0], path[-1][1]
        bottleneck = min(
            excess[path_source],
            spare_capacity[path_target],
            *(flow[edge] for edge in reverse_edges),
        )
        for edge in path:
            flow[edge] += bottleneck
        for edge in reverse_edges:
            flow[edge] -= bottleneck
        excess[path_source] -= bottleneck
        spare_capacity[path_target] -= bottleneck
    return flow


def _shortest_path(
    costs: np.ndarray, flow: np.ndarray, excess: np.ndarray, spare_capacity: np.ndarray
) -> list[tuple[int, int]]:
    """Run Bellman-Ford on the residual graph, from any source with excess supply to any target with spare capacity."""
    source_dist = np.where(excess > 0, 0.0, np.inf)
    target_dist = np.full(len(spare_capacity), np.inf)
    source_pred = np.full(len(excess), -1)
    target_pred = np.full(len(spare_capacity), -1)
    reverse_costs = np.where(flow > 0, -costs, np.inf)
    while _relax(target_dist, target_pred, source_dist[:, None] + costs):
        _relax(source_dist, source_pred, (target_dist + reverse_costs).T)

    path = []
    target = np.where(spare_capacity > 0, target_dist, np.inf).argmin()
    while target >= 0:
        path.insert(0, (target_pred[target], target))
        target = source_pred[target_pred[target]]
    return path


def _relax(
    distances: np.ndarray, predecessors: np.ndarray, candidates: np.ndarray
) -> bool:
    is_shorter = candidates.min(axis=0) < distances
    distances[is_shorter], predecessors[is_shorter] = (
        candidates.min(axis=0)[is_shorter],
        candidates.argmin(axis=0)[is_shorter],
    )
    return is_shorter.any()
