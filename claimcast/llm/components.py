"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from claimcast.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given edges with ``node`` and ``other`` columns.

    The component id is the smallest reachable node, and that root node is omitted from the result.
    This is algorithm A of Liu and Tarjan, "Simple Concurrent Connected Components Algorithms": hook
    each node to its smallest neighbour, shortcut to the grandparent, and replace edge endpoints
    with their parents. It converges in O(log^2 n) iterations and never builds adjacency lists, so a
    high-degree node is just a skewed join key that Spark can split.
    """
    edges = materialize(_orient_edges(edges))
    parents = edges.limit(0).toDF("node", "component")
    n_pending = edges.count()
    while n_pending:
        hooked = materialize(
            parents.select("node", "component")
            .union(edges)
            .groupBy("node")
            .agg(F.min("component").alias("component"))
        )
        parents = materialize(
            with_component(hooked.toDF("node", "parent"), hooked, "parent")
        )
        for endpoint in ("node", "other"):
            edges = with_component(edges, parents, endpoint, name=endpoint)
        edges = materialize(_orient_edges(edges))
        n_pending = edges.count() or parents.where("component != parent").count()
    return parents.select("node", "component")


def with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "node",
    name: str = "component",
) -> DataFrame:
    """Add column ``name`` with the component of ``node_col``, defaulting to the node itself."""
    lookup = components.select(
        col("node").alias("_node"), col("component").alias("_found")
    )
    joined = df.join(lookup, col(node_col) == col("_node"), "left")
    return joined.withColumn(name, coalesce("_found", node_col)).drop("_node", "_found")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.where("node != other").select(*endpoints)
