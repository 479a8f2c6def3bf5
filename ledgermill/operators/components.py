"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and a path
converges in a logarithmic number of steps. Every per-node minimum is salted to avoid skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.joins import with_group_aggregates
from ledgermill.workspace import checkpointed


def _distinct_edges(df: DataFrame, high: Column, low: Column) -> DataFrame:
    return checkpointed(
        df.select(high.alias("high"), low.alias("low")).where("high <> low").distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "other", lowest=(F.min, "other")
    )
    return _distinct_edges(
        neighbours.where("other > node"), F.col("other"), F.least("node", "lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    smaller_neighbours = with_group_aggregates(
        edges, ["high"], "low", lowest=(F.min, "low")
    )
    return _distinct_edges(
        smaller_neighbours, F.expr("if(low = lowest, high, low)"), F.col("lowest")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND any(other < node) AS unsettled"))
    )
    return nodes.where("unsettled").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the minimum reachable node. That root node has no row."""
    current_edges = _distinct_edges(
        edges, F.greatest(src_col, dst_col), F.least(src_col, dst_col)
    )
    while not _has_converged(current_edges):
        current_edges = _large_star(_small_star(current_edges))
    return current_edges.selectExpr("high AS node", "low AS component")
