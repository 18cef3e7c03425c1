"""Tests that connected components match a union-find reference implementation."""

import random

import pytest

from tests.support import assert_same_rows
from tillstar.operators.components import with_component

_rng = random.Random(4)
NODES = _rng.sample(range(-50, 150), 200)
GRAPHS = {
    "no links": [],
    "long chain": list(zip(NODES, NODES[1:150])),
    "hub with repeats and loops": [(149, node) for node in NODES[:120]] * 2
    + [(7, 7), (8, None)],
    "scattered": [tuple(_rng.sample(NODES, 2)) for _ in range(110)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_component_id_is_minimum_reachable_node(spark, graph):
    parents = {node: node for node in NODES}

    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    for edge in GRAPHS[graph]:
        if None not in edge:
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root

    nodes_df = spark.createDataFrame([(node,) for node in NODES], "node int")
    edges_df = spark.createDataFrame(GRAPHS[graph], "one int, other int")
    assert_same_rows(
        with_component(nodes_df, "node", edges_df, "component"),
        [(node, find_root(node)) for node in NODES],
    )
