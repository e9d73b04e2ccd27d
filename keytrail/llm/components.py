"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytrail.llm.groups import salted_join_groups, summarize_groups
from keytrail.session import materialize, get_max_task_rows


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to a smaller one; the component is the smallest reachable id.

    ``node_pairs`` has two columns of node ids. Edge direction, duplicates, self-loops and edges with a null are
    ignored. No step increases the edge count, each iteration is materialized to shared storage, and a path of
    n nodes takes about log n iterations.
    """
    edges = (
        node_pairs.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other)", "least(one, other)")
    )
    while True:
        edges = materialize(edges.toDF("high", "low"), "edges")
        nodes = summarize_groups(
            edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)"),
            "node",
            F.expr("min(least(node, neighbour)) AS lowest"),
            F.expr("max(neighbour) AS highest"),
            F.expr("count_if(neighbour < node) AS n_smaller"),
        )
        # Converged when the graph is a star forest: a node with a smaller neighbour has no other neighbour.
        (max_n_smaller,) = (
            nodes.filter("lowest < node AND highest > lowest")
            .agg(F.max("n_smaller"))
            .first()
        )
        if max_n_smaller is None:
            return nodes.filter("lowest < node").selectExpr(
                "node", "lowest AS component"
            )
        edges = _small_star(
            _large_star(edges, nodes),
            salts=-(-max_n_smaller // get_max_task_rows(node_pairs.sparkSession)),
        )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    return salted_join_groups(
        edges.toDF("high", "node"), nodes, "node", ["high"]
    ).selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame, salts: int) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, with a salted pass first if ``salts`` > 1."""

    def link_to_lowest(df: DataFrame, *salt_cols: Column) -> DataFrame:
        lowest = F.min("low").over(Window.partitionBy("high", *salt_cols))
        return df.withColumn("lowest", lowest).selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )

    return link_to_lowest(
        link_to_lowest(edges, F.pmod(F.xxhash64("low"), F.lit(salts)))
        if salts > 1
        else edges
    )
