"""Market basket analysis. A basket contains one customer's purchases in one store on one day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, size

from tillstar.jobs import job
from tillstar.operators.cooccurrence import find_frequent_itemsets, page_rank
from tillstar.operators.joins import lookup_join
from tillstar.operators.pair_counts import find_frequent_pairs, count_neighbours
from tillstar.session import run_concurrently, stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location

BASKET_KEY_COLUMNS = ["sale_customer_id", "store_key", "date_key"]

PAIR_MIN_BASKETS = 3

# Minimum support: a frequent itemset must meet both an absolute basket count and a 1-in-N share of all baskets.
ITEMSET_MIN_BASKETS = 5
ITEMSET_SUPPORT_DIVISOR = 5_000
MAX_ITEMSET_SIZE = 4

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Return one row per basket and product, using the basket's minimum `sale_key` as its ID."""
    line_items = sales.withColumn("item", col("sale_product_id").cast("bigint")).dropna(
        subset=[*BASKET_KEY_COLUMNS, "item"]
    )
    basket_items = line_items.groupBy(*BASKET_KEY_COLUMNS, "item").agg(
        F.min("sale_key").alias("sale_key")
    )
    baskets = basket_items.groupBy(*BASKET_KEY_COLUMNS).agg(
        F.min("sale_key").alias("basket"), count("*").alias("basket_size")
    )
    return stage(
        lookup_join(basket_items, baskets, BASKET_KEY_COLUMNS).selectExpr(
            "basket", "item", "basket_size", "sale_key = basket AS is_first"
        )
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.filter("is_first").count()


@job
def basket_product_pairs(spark: SparkSession, source: Location) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with confidence and lift."""
    basket_items = get_basket_items(Star(spark, source).sales)
    pairs, total_baskets = run_concurrently(
        spark,
        lambda: find_frequent_pairs(basket_items, PAIR_MIN_BASKETS),
        lambda: _count_baskets(basket_items),
    )
    pairs = pairs.toDF("product_a", "product_b", "baskets_together")
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
        )
    confidence = col("baskets_together") / col("baskets_a")
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * total_baskets / col("baskets_b"),
        }
    )


@job
def frequent_product_sets(spark: SparkSession, source: Location) -> DataFrame:
    """Return all frequent itemsets of two to four products as bundle candidates."""
    basket_items = get_basket_items(Star(spark, source).sales)
    total_baskets = _count_baskets(basket_items)
    min_baskets = max(
        ITEMSET_MIN_BASKETS, math.ceil(total_baskets / ITEMSET_SUPPORT_DIVISOR)
    )
    return find_frequent_itemsets(basket_items, min_baskets, MAX_ITEMSET_SIZE).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("baskets_count"),
        (col("baskets") / total_baskets).alias("support"),
    )


@job
def product_copurchase_rank(spark: SparkSession, source: Location) -> DataFrame:
    """Return each product's degree (neighbour count) and PageRank in the co-purchase graph."""
    basket_items = get_basket_items(Star(spark, source).sales).filter("basket_size > 1")
    neighbour_counts, scores = run_concurrently(
        spark,
        lambda: stage(count_neighbours(basket_items)),
        lambda: page_rank(basket_items, PAGERANK_ITERATIONS, PAGERANK_DAMPING),
    )
    return neighbour_counts.join(scores, "item").withColumnRenamed(
        "item", "sale_product_id"
    )
