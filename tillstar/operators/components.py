"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, the edge
count never increases, and no node's adjacency list is collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from tillstar.operators.joins import lookup_join
from tillstar.session import materialize


def _with_min_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    """Add `lowest`, the minimum neighbour of the node in `node_column`, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")
    return lookup_join(edges, min_neighbours, [node_column])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    return _with_min_neighbour(edges, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def with_component(
    nodes: DataFrame, node_column: str, input_edges: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column`, the minimum node ID in each node's component, given the two-column `input_edges`."""
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges).distinct()).distinct())
    return lookup_join(
        nodes, edges.toDF(node_column, output_column), [node_column]
    ).withColumn(output_column, coalesce(output_column, node_column))
