"""Tests that co-occurrence counts match brute force on both the default and large-basket code paths."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, measure_shuffle_write, collect_tuples
from tillstar.operators import cooccurrence, pair_counts
from tillstar.operators.cooccurrence import find_frequent_itemsets, page_rank
from tillstar.operators.pair_counts import find_frequent_pairs, count_neighbours
from tillstar.session import stage

_rng = random.Random(5)
ITEMS = [-65, -64, -1, 2**40, *range(55, 85)]
BASKETS = [
    sorted(_rng.sample(ITEMS, size))
    for size in [1] * 5 + [2, 3, 4] * 25 + [9, 12, 15, 20, 20, 22]
]
BASKETS += [BASKETS[7]] * 3 + [[500, 501]]
LARGE_BASKET = list(range(65, 110))


@pytest.fixture(params=["listed", "in tiles", "with a giant"])
def baskets(request, monkeypatch, configure):
    if request.param != "listed":
        monkeypatch.setattr(pair_counts, "TILE_PAIRS", 60)
        monkeypatch.setattr(cooccurrence, "FEW_LINKS", 60)
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    return [*BASKETS, LARGE_BASKET] if request.param == "with a giant" else BASKETS


@pytest.fixture
def members(spark, baskets):
    rows = [
        (basket_id, item, len(basket))
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return stage(
        spark.createDataFrame(rows, "basket bigint, item bigint, basket_size bigint")
    )


def count_itemsets(baskets, size, min_support):
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def count_ordered_pairs(baskets):
    return Counter(pair for basket in baskets for pair in permutations(basket, 2))


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs(baskets, members, min_baskets):
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(baskets, 2, min_baskets).items()
    ]
    assert_same_rows(find_frequent_pairs(members, min_baskets), expected)


def test_frequent_itemsets(baskets, members):
    expected = [
        (list(itemset), count)
        for size in (2, 3, 4)
        for itemset, count in count_itemsets(baskets, size, 4).items()
    ]
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4}
    assert_same_rows(find_frequent_itemsets(members, 4, 4), expected)


def test_neighbour_counts(baskets, members):
    expected = Counter(item for item, _ in count_ordered_pairs(baskets))
    assert_same_rows(count_neighbours(members), list(expected.items()))


def test_page_rank(baskets, members):
    edge_weights = count_ordered_pairs(baskets)
    out_weights = Counter(src for src, _ in edge_weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(5):
        contributions = Counter()
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            item: 0.15 / len(out_weights) + 0.85 * contribution
            for item, contribution in contributions.items()
        }
    assert_same_rows(
        page_rank(members.filter("basket_size > 1"), 5, 0.85), list(scores.items())
    )


def test_extra_page_rank_iterations_shuffle_arrays_instead_of_per_item_rows(spark):
    num_partitions = spark.sparkContext.defaultParallelism
    ids_df = spark.range(400 * num_partitions**2)
    basket_items_df = stage(
        ids_df.selectExpr(
            "id DIV 4 AS basket",
            f"id % {100 * num_partitions**2 + 1} AS item",
            "4L AS basket_size",
        )
    )
    one_iter_records, _ = measure_shuffle_write(
        spark, lambda: page_rank(basket_items_df, 1, 0.85)
    )
    three_iter_records, _ = measure_shuffle_write(
        spark, lambda: page_rank(basket_items_df, 3, 0.85)
    )
    assert three_iter_records - one_iter_records <= 4 * num_partitions * (
        num_partitions + 1
    )


def test_large_basket_avoids_quadratic_self_join(spark):
    size = 100_000
    large_basket_df = spark.range(size).selectExpr(
        "-1L AS basket", "id AS item", f"{size}L AS basket_size"
    )
    small_baskets_df = spark.range(4).selectExpr(
        "id DIV 2 AS basket", "id % 2 AS item", "2L AS basket_size"
    )
    basket_items_df = stage(large_basket_df.union(small_baskets_df))
    assert collect_tuples(find_frequent_pairs(basket_items_df, 3)) == [(0, 1, 3)]
    assert collect_tuples(
        count_neighbours(basket_items_df).groupBy("neighbours").count()
    ) == [(size - 1, size)]
    assert page_rank(basket_items_df, 2, 0.85).agg(F.sum("score")).first()[
        0
    ] == pytest.approx(1)
