"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from lotfolio.operators.relational import lookup_join
from lotfolio.runtime import release, written_out


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with the minimum node ID of its ``component``.

    ``edges`` has columns ``node_a`` and ``node_b``. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., "Connected components in MapReduce and beyond"). The edge count never
    grows, each iteration halves path lengths, and edges of high-degree nodes are aggregated, never collected.
    """
    endpoint_cols = greatest("node_a", "node_b").alias("node"), least(
        "node_a", "node_b"
    ).alias("component")
    edges = written_out(
        edges.filter("node_a != node_b").select(*endpoint_cols).distinct()
    )
    while not (inner_nodes := written_out(_inner_nodes(edges))).isEmpty():
        previous_edges = edges
        edges = written_out(_small_star(_large_star(edges, inner_nodes)))
        release(previous_edges, inner_nodes)
    release(inner_nodes)
    return edges.union(
        edges.select("component").distinct().select("component", "component")
    )


def _inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star, with their minimum neighbour as ``lowest``."""
    endpoints = edges.selectExpr(
        "stack(2, node, component, component, NULL) AS (component, lower)"
    )
    degrees = endpoints.groupBy("component").agg(
        F.min("lower").alias("lowest"), count("*").alias("degree")
    )
    return degrees.filter("lowest IS NOT NULL AND degree > 1").drop("degree")


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return lookup_join(edges, inner_nodes, "component").selectExpr(
        "node", "coalesce(lowest, component) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    edge_exprs = (
        "if(component = lowest, node, component) AS node",
        "lowest AS component",
    )
    return lookup_join(edges, min_neighbours, "node").selectExpr(*edge_exprs).distinct()
