"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.operators.groups import with_group_summary
from filingpulse.sources.table import materialize


def _large_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    neighbours = with_group_summary(
        symmetric_edges, "node", "other", max_nodes, lowest=F.min("other")
    )
    return neighbours.where("other > node").selectExpr(
        "other AS high", "least(lowest, node) AS low"
    )


def _small_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_summary(
        edges, "high", "low", max_nodes, lowest=F.min("low")
    )
    return neighbours.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _count_nodes(edges: DataFrame) -> tuple[int, int]:
    """Count all nodes and unconverged nodes (those with a smaller neighbour and degree > 1)."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("some(is_high) AND count(*) > 1 AS is_unsettled")
    )
    return tuple(nodes.agg(F.count("*"), F.count_if("is_unsettled")).first())


def find_connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Rewrite ``(high, low)`` edges until each node points to its component's minimum node.

    Alternating large-star and small-star (Kiveris et al., "Connected Components in MapReduce and
    Beyond") shortens paths by a factor in each iteration and never adds edges. Every iteration is
    materialized in the shared directory. Returns the final edges and the node count.
    """
    while True:
        edges, _ = materialize(edges.distinct())
        node_count, unconverged_count = _count_nodes(edges)
        if not unconverged_count:
            return edges, node_count
        edges = _small_star(_large_star(edges, node_count).distinct(), node_count)
