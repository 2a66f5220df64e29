"""Connected components using alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converges in
few iterations even on long chains. Each step is a per-node minimum followed by a join, so adjacency
lists are never collected, and joins on high-degree nodes are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starloom.operators.joins import HotKeys, balanced_join, hot_keys, salted_join
from starloom.sources.scratch import materialize


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", node_column)
    )


def _large_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = salted_join(
        edges, _min_neighbours(edges, "low"), "low", "left", hot=hot_nodes
    )
    return joined.selectExpr("high", "coalesce(least, low) as low").distinct()


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    joined = salted_join(edges, _min_neighbours(edges, "high"), "high", hot=hot_nodes)
    return joined.selectExpr(
        "if(low = least, high, low) as high", "least as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) and count(*) > 1 as open"))
        .filter("open")
        .count()
        == 0
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, identified by its minimum node.

    The minimum node of each component is omitted from the result.
    """
    pairs = links.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) as high", "least(a, b) as low").distinct()
    )
    while not _is_star_forest(edges):
        hot_nodes = hot_keys(edges.selectExpr("stack(2, high, low) as node"), "node")
        edges = materialize(_small_star(_large_star(edges, hot_nodes), hot_nodes))
    return edges.toDF("node", "component")


def with_connected_component(
    rows: DataFrame, node_column: str, links: DataFrame, output_column: str
) -> DataFrame:
    """Add the minimum node of each row's connected component. An isolated node maps to itself."""
    labelled = balanced_join(
        rows,
        connected_components(links).toDF(node_column, output_column),
        node_column,
        "left",
    )
    return labelled.withColumn(output_column, coalesce(output_column, node_column))
