"""Balanced label propagation (Ugander and Backstrom, 2013): partition a graph into even shards with few cut edges.

Nodes with edges are initially assigned to shards by hash. Each pass joins them to their neighbours' shards
and accepts moves with a positive gain, best first, up to the quota of the target shard.
Finally, shards still over capacity evict their least connected nodes, and the evicted and isolated
nodes fill the remaining capacity. Only a few aggregates per shard are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.joins import salt
from tillstar.operators.ordering import with_running_totals
from tillstar.session import stage

# Stop after this many passes, or once a pass would reduce the edge cut by no more than this fraction of all edges.
MAX_PASSES = 20
MIN_GAIN_SHARE = 0.0005

_ASSIGNMENT_COLUMNS = ("node", "weight", "salts", "shard")


def _lookup_by_shard(values: Sequence[int], shard_col: str) -> Column:
    return lit(list(values)).cast("array<long>")[col(shard_col)]


def _build_salted_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions. The salt spreads a high-degree node's incoming edges across tasks."""
    edges = links.toDF("one", "other").filter("one != other")
    bidirectional = edges.selectExpr(
        "stack(2, one, other, other, one) AS (node, neighbour)"
    )
    return bidirectional.distinct().withColumn("salt", salt("node"))


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `at_home` (same-shard neighbour count), `target` (the shard with most neighbours) and the `gain` in edges.

    `anchor` is the smallest neighbour id in the target. `follows` is true if the anchor is below the node's id,
    or if the target holds several neighbours and the node's id is not the smallest in its neighbourhood.
    """
    neighbour_shards = assignments.selectExpr(
        "node AS neighbour", "explode(salts) AS salt", "shard AS target"
    )
    votes = (
        edges.join(neighbour_shards, ["neighbour", "salt"])
        .groupBy("node", "target")
        .agg(count("*").alias("votes"), F.min("neighbour").alias("anchor"))
    )
    return (
        assignments.join(votes, "node", "left")
        .groupBy(*_ASSIGNMENT_COLUMNS)
        .agg(
            expr("sum(if(target = shard, votes, 0)) AS at_home"),
            F.min(struct(-col("votes"), "anchor", "target", "votes")).alias("best"),
            F.min("anchor").alias("lowest"),
        )
        .selectExpr(
            *_ASSIGNMENT_COLUMNS,
            "at_home",
            "lowest",
            "best.target",
            "best.anchor",
            "best.votes",
        )
        .withColumn("gain", expr("coalesce(votes - at_home, 0)"))
        .withColumn(
            "follows",
            when(col("gain") > 0, expr("if(votes > 1, lowest, anchor) < node")),
        )
    )


def _aggregate_demand(proposals: DataFrame) -> list[Row]:
    """Collect the current weight, and the proposed incoming weight and its gain, per shard and `follows` value."""
    return (
        proposals.selectExpr(
            "follows",
            "weight",
            "gain",
            "stack(2, shard, false, target, true) AS (shard, arriving)",
        )
        .filter("NOT arriving OR gain > 0")
        .groupBy("shard", "follows", "arriving")
        .agg(F.sum("weight").alias("weight"), F.sum("gain").alias("gain"))
        .collect()
    )


def _compute_quotas(
    demand: list[Row], capacities: Sequence[int], follows: bool
) -> list[int]:
    """Return each shard's available capacity after subtracting the weight of the nodes that stay in it."""
    quotas = list(capacities)
    for row in demand:
        if not row.arriving and row.follows != follows:
            quotas[row.shard] -= row.weight
    return [max(quota, 0) for quota in quotas]


def _apply_moves(
    proposals: DataFrame, demand: list[Row], capacities: Sequence[int], min_gain: float
) -> DataFrame | None:
    """Return the assignments after one pass, or None if the estimated gain under the quotas is at most `min_gain`.

    Neighbours that moved simultaneously would only swap shards. Each pass therefore moves either the nodes
    that follow a neighbour with a smaller id or the others, whichever group has the higher estimated gain.
    """

    def get_incoming(follows: bool) -> list[Row]:
        return [row for row in demand if row.arriving and row.follows == follows]

    def estimate_gain(follows: bool) -> int:
        quotas = _compute_quotas(demand, capacities, follows)
        return sum(
            min(row.gain, row.gain * quotas[row.shard] // row.weight)
            for row in get_incoming(follows)
        )

    follows = max((True, False), key=estimate_gain)
    if estimate_gain(follows) <= min_gain:
        return None
    quotas = _compute_quotas(demand, capacities, follows)
    oversubscribed = [
        row.shard for row in get_incoming(follows) if row.weight > quotas[row.shard]
    ]
    is_candidate = col("follows").eqNullSafe(follows)
    needs_ranking = is_candidate & col("target").isin(oversubscribed)

    def reassign(df: DataFrame, is_accepted: Column) -> DataFrame:
        return df.withColumn(
            "shard", when(is_accepted, col("target")).otherwise(col("shard"))
        ).select(*_ASSIGNMENT_COLUMNS)

    if not oversubscribed:
        return reassign(proposals, is_candidate)
    order = [(col("gain") / col("weight")).desc(), "anchor", "node"]
    ranked = with_running_totals(
        proposals.filter(needs_ranking), ["target"], order, ["weight"]
    )
    within_quota = col("running_weight") <= _lookup_by_shard(quotas, "target")
    return stage(
        reassign(proposals.filter(~needs_ranking), is_candidate).union(
            reassign(ranked, within_quota)
        )
    )


def _evict_overflow(
    proposals: DataFrame, demand: list[Row], capacities: Sequence[int]
) -> DataFrame:
    """Return the nodes left after overloaded shards evict those with the fewest intra-shard edges per unit weight."""
    free_capacities = list(capacities)
    for row in demand:
        free_capacities[row.shard] -= 0 if row.arriving else row.weight
    overloaded = [
        shard
        for shard, free_capacity in enumerate(free_capacities)
        if free_capacity < 0
    ]
    if not overloaded:
        return proposals.select("node", "weight", "shard")
    is_overloaded = col("shard").isin(overloaded)
    order = [(col("at_home") / col("weight")).desc(), "node"]
    ranked = with_running_totals(
        proposals.filter(is_overloaded), ["shard"], order, ["weight"]
    )
    retained = ranked.filter(
        col("running_weight") <= _lookup_by_shard(capacities, "shard")
    ).select(*proposals.columns)
    return stage(
        proposals.filter(~is_overloaded)
        .union(retained)
        .select("node", "weight", "shard")
    )


def _assign_remaining_nodes(
    nodes: DataFrame, assignments: DataFrame, capacities: Sequence[int]
) -> DataFrame:
    """Fill the remaining capacity with unassigned nodes, placing each by the midpoint of its running-weight range."""
    loads = dict(assignments.groupBy("shard").sum("weight").collect())
    bounds = accumulate(
        capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)
    )
    unassigned = with_running_totals(
        nodes.join(assignments, "node", "left_anti"),
        [],
        [xxhash64("node"), "node"],
        ["weight"],
    )
    twice_midpoint = 2 * col("running_weight") - col("weight")
    shard = size(
        F.filter(
            lit([2 * bound for bound in bounds]),
            lambda twice_bound: twice_bound <= twice_midpoint,
        )
    )
    newly_assigned = unassigned.select(*nodes.columns, shard.alias("shard"))
    return newly_assigned.unionByName(
        nodes.join(assignments.select("node", "shard"), "node")
    )


def balance_shards(
    nodes: DataFrame, links: DataFrame, num_shards: int, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Add a zero-based `shard` to `nodes`, which must have a unique `node` and a positive bigint `weight`.

    `links` has two columns of node ids; duplicates, self-loops and dangling edges are ignored. Every shard ends
    within the heaviest node's weight of an equal share, even if that splits a connected component.
    With unit weights, shard sizes differ by at most one node. `nodes` is read several times.
    """
    total = nodes.agg(F.sum("weight")).first()[0] or 0
    capacities = [
        stop - start
        for start, stop in pairwise(
            total * shard // num_shards for shard in range(num_shards + 1)
        )
    ]
    edges = stage(_build_salted_edges(links))
    min_gain = MIN_GAIN_SHARE * edges.count() / 2
    salts = edges.groupBy(col("neighbour").alias("node")).agg(
        collect_set("salt").alias("salts")
    )
    initial_shard = pmod(F.hash("node"), lit(num_shards))
    assignments = (
        nodes.select("node", "weight")
        .join(salts, "node")
        .withColumn("shard", initial_shard)
    )
    for passes_left in range(max_passes, -1, -1):
        proposals = stage(_propose_moves(assignments, edges))
        demand = _aggregate_demand(proposals)
        if (
            passes_left == 0
            or (assignments := _apply_moves(proposals, demand, capacities, min_gain))
            is None
        ):
            break
    return _assign_remaining_nodes(
        nodes, _evict_overflow(proposals, demand, capacities), capacities
    )
