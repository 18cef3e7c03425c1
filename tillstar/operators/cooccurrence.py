"""Frequent itemset mining and PageRank over items that co-occur in baskets.

The input is a materialized `members` table with one row per `basket` and `item`, plus `basket_size`.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from tillstar.operators.edge_sums import (
    EDGE_COLUMNS,
    MESSAGE_SCHEMA,
    GraphPartition,
    packed,
)
from tillstar.operators.joins import lookup_join, tiled_join, union_all
from tillstar.operators.pair_counts import MAX_SMALL_BASKET_SIZE, find_frequent_pairs
from tillstar.session import materialize, stage

# A basket with at most this many item-to-item links is aggregated by a single task.
FEW_LINKS = 250_000

# Target number of member rows per PageRank task; uses tens of megabytes of memory.
MEMBERS_PER_PARTITION = 1_000_000

_ITERATIONS_PER_CHECKPOINT = 4


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate candidate itemsets that are one item longer than `itemsets`.

    A candidate must remain frequent when its first item, or either of its last two, is removed.
    """
    left = itemsets.selectExpr("prefix AS stem", "array_append(prefix, item) AS whole")
    left = left.withColumn("prefix", F.slice("whole", 2, F.size("stem")))
    joined = tiled_join(left, itemsets.select("prefix", "item"), ["prefix"])
    pruned = joined.join(
        itemsets.selectExpr("prefix AS stem", "item"), ["stem", "item"], "semi"
    )
    return pruned.selectExpr("whole AS prefix", "item")


def _extend_prefixes(
    prefixes: DataFrame, members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Extend each basket's `prefixes` by one item, returning a row per basket and candidate it contains.

    Small baskets extend prefixes with their own items. Large baskets use a tiled join to `candidates`
    followed by a membership check, which avoids skew by never joining on the basket key alone.
    """
    is_small = col("basket_size") <= MAX_SMALL_BASKET_SIZE
    small = prefixes.filter(is_small).join(
        members.filter(is_small).select("basket", "item").hint("merge"), "basket"
    )
    large = tiled_join(prefixes.filter(~is_small), candidates, ["prefix"])
    return union_all(
        [
            lookup_join(
                small.filter("item > element_at(prefix, -1)"),
                candidates,
                ["prefix", "item"],
                "semi",
            ),
            large.join(members.filter(~is_small), ["basket", "item"], "semi"),
        ]
    )


def find_frequent_itemsets(
    members: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return all sorted itemsets of two to `max_size` `items` that occur in at least `min_baskets` `baskets`.

    Itemsets are grown level by level, as rows of a basket, a frequent `prefix` and one additional `item`.
    """
    pairs = find_frequent_pairs(members, min_baskets)
    levels = [
        stage(pairs.selectExpr("array(item_a) AS prefix", "item_b AS item", "baskets"))
    ]
    singletons = members.filter("basket_size > 2").selectExpr(
        "basket", "basket_size", "array(item) AS prefix"
    )
    occurrences = stage(
        _extend_prefixes(singletons, members, levels[0].drop("baskets"))
    )
    for size in range(3, max_size + 1):
        prefixes = occurrences.filter(col("basket_size") >= size)
        prefixes = prefixes.selectExpr(
            "basket", "basket_size", "array_append(prefix, item) AS prefix"
        )
        occurrences = _extend_prefixes(
            prefixes, members, stage(_generate_candidates(levels[-1]))
        )
        occurrences = stage(occurrences) if size < max_size else occurrences
        support_counts = occurrences.groupBy("prefix", "item").agg(
            count("*").alias("baskets")
        )
        levels.append(stage(support_counts.filter(col("baskets") >= min_baskets)))
    return union_all(levels).selectExpr(
        "array_append(prefix, item) AS items", "baskets"
    )


def _build_edges(
    members: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Build the item-side edges, with their `baskets` and `links` counts, and the basket-side edges.

    An item has one slot for all regular baskets in a partition. A basket with more than `FEW_LINKS` links
    is flagged `is_pool` and has one slot for all its items in a partition. This keeps hot items and very
    large baskets from overloading a single task.
    """
    is_pool = col("basket_size") * (col("basket_size") - 1) > FEW_LINKS
    edges = members.withColumns(
        {
            **{
                f"{side}_part": pmod(xxhash64(side), lit(num_partitions)).cast("int")
                for side in ("item", "basket")
            },
            "is_pool": is_pool,
            "slot": when(is_pool, col("basket")).otherwise(col("item")),
        }
    )
    item_edges = edges.groupBy(
        "item_part", "basket_part", "is_pool", "slot", "item"
    ).agg(count("*"), F.sum(col("basket_size") - 1))
    basket_edges = edges.select(
        "basket_part", "item_part", "is_pool", "slot", "basket"
    ).toDF(*EDGE_COLUMNS)
    return (
        item_edges.toDF(*EDGE_COLUMNS, "baskets", "links"),
        basket_edges.filter("NOT is_pool").union(
            basket_edges.filter("is_pool").distinct()
        ),
    )


def page_rank(members: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of each `item`, linking two items once for every basket they share.

    Baskets must contain at least two items. Links are never enumerated: an item sends its score per link
    to each of its baskets and receives their totals minus its own contributions, so the cost is linear
    in basket size. `members` is shuffled once; each iteration shuffles only arrays of partial sums.
    """
    spark = members.sparkSession
    num_partitions = max(
        math.ceil(members.count() / MEMBERS_PER_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
    item_edges, basket_edges = _build_edges(members, num_partitions)
    with packed(item_edges, num_partitions) as items, packed(
        basket_edges, num_partitions
    ) as baskets:
        uniform_score = 1 / (items.rows.agg(F.sum(F.size("ids"))).first()[0] or 1)

        def compute_scores(part: GraphPartition) -> np.ndarray:
            if part.note is None:
                return np.full(len(part["ids"]), uniform_score)
            return (1 - damping) * uniform_score + damping * (
                part.received() - part["baskets"] * part.note
            )

        def send_contributions(part: GraphPartition) -> pa.Table:
            score_per_link = compute_scores(part) / part["links"]
            return part.send(score_per_link, note=score_per_link)

        totals = spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)
        for iteration in range(1, iterations + 1):
            totals = baskets.step(
                items.step(totals, send_contributions), GraphPartition.answer
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                totals = materialize(totals)
        scores = items.step(
            totals,
            lambda part: pa.table({"item": part["ids"], "score": compute_scores(part)}),
            "item bigint, score double",
        )
        return materialize(scores)
