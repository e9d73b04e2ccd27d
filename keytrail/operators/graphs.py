"""Connected components and shortest paths. Each iteration is checkpointed to keep query plans small."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.functions.aggregates import count_as
from keytrail.operators.sequences import with_salt, with_group_totals
from keytrail.session import checkpoint, materialize

# Frontiers up to this size use a broadcast join. Larger ones use a shuffle join.
_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected ``edges`` (a, b) to the smallest node in its component.

    Returns (node, component), omitting the smallest node of each component. Uses the large-star and
    small-star steps from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
    halve the length of a chain in each iteration.
    """
    current_edges = checkpoint(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        larger_neighbours = _with_min_neighbour(
            _symmetrize_edges(current_edges)
        ).filter("other > node")
        large_star = larger_neighbours.selectExpr(
            "other AS node", "least(node, smallest) AS other"
        ).distinct()
        small_star = _with_min_neighbour(large_star).selectExpr(
            "if(other = smallest, node, other) AS node", "smallest AS other"
        )
        current_edges = checkpoint(small_star.distinct())
    return current_edges.toDF("node", "component")


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over directed ``edges`` (node, target) from ``sources`` (node).

    Returns each reachable ``node`` with its ``depth`` and the smallest ``source`` at that distance. Most
    nodes are reached early, so each time the depth doubles, visited nodes and their incoming edges are
    pruned from the working set. This keeps the long tail of iterations cheap.
    """
    edges = materialize(edges, "links")
    settled_batches = []
    candidates = sources.selectExpr(
        "node", "struct(0 AS depth, node AS source) AS path"
    )
    for depth in count():
        visited = checkpoint(
            candidates.groupBy("node").agg(F.min("path").alias("path"))
        )
        frontier = _broadcast_if_small(visited.filter(F.col("path.depth") == depth))
        if frontier is None:
            break
        if depth > 1 and depth.bit_count() == 1:
            edges = materialize(
                edges.join(visited.selectExpr("node AS target"), "target", "left_anti"),
                "links",
            )
            settled_batches.append(visited)
            visited = visited.limit(0)
        next_path = f"struct({depth + 1} AS depth, path.source) AS path"
        candidates = visited.unionByName(
            edges.join(frontier, "node").selectExpr("target AS node", next_path)
        )
    return reduce(DataFrame.unionByName, settled_batches, visited).select(
        "node", "path.depth", "path.source"
    )


def _broadcast_if_small(frontier: DataFrame) -> DataFrame | None:
    """Return the frontier, with a broadcast hint if it is small enough, or None if it is empty."""
    row_bytes = (
        F.octet_length("node") + F.octet_length("path.source") + _ROW_OVERHEAD_BYTES
    )
    (total_bytes,) = frontier.agg(F.sum(row_bytes)).first()
    if total_bytes is None:
        return None
    return F.broadcast(frontier) if total_bytes <= _BROADCAST_BYTES else frontier


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        with_salt(edges, "other"), ("node",), smallest=(F.min, F.col("other"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count_as("degree"))
    )
    return nodes.filter("smallest < node AND degree > 1").isEmpty()
