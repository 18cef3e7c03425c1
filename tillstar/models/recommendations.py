"""Recommend products using association rules, with a popularity-based fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, some, unix_date

from tillstar.analytics.baskets import PAIR_MIN_BASKETS, get_basket_items
from tillstar.analytics.customers import CUSTOMER_ID_COLUMN, get_customer_sales
from tillstar.jobs import job
from tillstar.operators.joins import lookup_join, union_all
from tillstar.operators.ordering import top_n_per_group, number_rows
from tillstar.operators.pair_counts import find_frequent_pairs
from tillstar.session import run_concurrently, materialize, stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location

NUM_RECOMMENDATIONS = 10
TEST_DAYS = 90

# Smooth each rule's confidence by adding this many baskets containing the antecedent but not the
# consequent. Rules below the minimum confidence are treated as chance co-occurrences.
PRIOR_BASKETS = 10
MIN_CONFIDENCE = 0.04

_PRODUCT_ID_COLUMN = "sale_product_id"
_RANKS_PER_CHUNK = 1_000


def mine_association_rules(history: DataFrame) -> DataFrame:
    """Return rules from each product to the `companion` products bought with it, with their `confidence`."""
    basket_items = get_basket_items(history)
    directed_pairs = find_frequent_pairs(basket_items, PAIR_MIN_BASKETS).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, companion)", "baskets"
    )
    return (
        lookup_join(directed_pairs, basket_items.groupBy("item").count(), ["item"])
        .selectExpr(
            f"item AS {_PRODUCT_ID_COLUMN}",
            "companion",
            f"baskets / (count + {PRIOR_BASKETS}) AS confidence",
        )
        .filter(col("confidence") >= MIN_CONFIDENCE)
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's rank by buyer count (`place`) and its `share` of all customer-product pairs."""
    ranked = number_rows(
        purchases.groupBy(_PRODUCT_ID_COLUMN).count(),
        "place",
        [desc("count"), _PRODUCT_ID_COLUMN],
    )
    return ranked.select(
        _PRODUCT_ID_COLUMN,
        "place",
        (col("count") / ranked.agg(F.sum("count")).scalar()).alias("share"),
    )


def _generate_candidate_ranks(customers: DataFrame) -> DataFrame:
    """Generate ranks (`place`) from 1 to `products` + 10 per customer, splitting long ranges across tasks."""
    max_rank = f"products + {NUM_RECOMMENDATIONS}"
    chunks = customers.selectExpr(
        "*", f"explode(sequence(1L, {max_rank}, {_RANKS_PER_CHUNK}L)) AS first_place"
    )
    ranks = f"sequence(first_place, least(first_place + {_RANKS_PER_CHUNK - 1}, {max_rank}))"
    return chunks.repartition(CUSTOMER_ID_COLUMN, "first_place").selectExpr(
        CUSTOMER_ID_COLUMN, f"explode({ranks}) AS place"
    )


def recommend(
    purchases: DataFrame, rules: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return the top-scoring products that each customer has not yet purchased.

    The score is a product's popularity plus its rule confidence averaged over the customer's sale
    lines. For a customer with k purchased products, the best candidates without a rule are among the
    k + 10 most popular, so no other product needs to be scored.
    """
    customers = purchases.groupBy(CUSTOMER_ID_COLUMN).agg(
        count("*").alias("products"), F.sum("lines").alias("all_lines")
    )
    rule_candidates = (
        lookup_join(purchases, customers, [CUSTOMER_ID_COLUMN])
        .join(rules, _PRODUCT_ID_COLUMN)
        .selectExpr(
            CUSTOMER_ID_COLUMN,
            f"companion AS {_PRODUCT_ID_COLUMN}",
            "confidence * lines / all_lines AS pull",
        )
    )
    popular_candidates = lookup_join(
        _generate_candidate_ranks(customers), popularity, ["place"], "inner"
    ).selectExpr(CUSTOMER_ID_COLUMN, _PRODUCT_ID_COLUMN, "0D AS pull")
    unpurchased = (
        union_all([rule_candidates, popular_candidates, purchases])
        .groupBy(CUSTOMER_ID_COLUMN, _PRODUCT_ID_COLUMN)
        .agg(F.sum("pull").alias("pull"), count("lines").alias("owned"))
        .filter("owned = 0")
    )
    scored = lookup_join(unpurchased, popularity, [_PRODUCT_ID_COLUMN]).selectExpr(
        CUSTOMER_ID_COLUMN, _PRODUCT_ID_COLUMN, "pull + share AS score"
    )
    return top_n_per_group(
        scored,
        [CUSTOMER_ID_COLUMN],
        [desc("score"), _PRODUCT_ID_COLUMN],
        NUM_RECOMMENDATIONS,
    )


@job
def product_recommendations(spark: SparkSession, source: Location) -> DataFrame:
    """Recommend ten new products per customer and evaluate them on a holdout of the latest 90 days."""
    sales = get_customer_sales(Star(spark, source)).filter(
        isnotnull(_PRODUCT_ID_COLUMN)
    )
    latest_day = sales.agg(F.max(unix_date("sale_date"))).first()[0] or 0
    is_training = unix_date("sale_date") <= latest_day - TEST_DAYS

    def compute_purchases_and_popularity() -> tuple[DataFrame, DataFrame]:
        aggregations = [
            count_if(is_training).alias("lines"),
            some(~is_training).alias("bought_later"),
        ]
        purchases = materialize(
            sales.groupBy(CUSTOMER_ID_COLUMN, _PRODUCT_ID_COLUMN).agg(*aggregations)
        )
        return purchases, _rank_by_popularity(purchases.filter("lines > 0"))

    rules, (purchases, popularity) = run_concurrently(
        spark,
        lambda: stage(mine_association_rules(sales.filter(is_training))),
        compute_purchases_and_popularity,
    )
    recommendations = recommend(
        purchases.filter("lines > 0").drop("bought_later"), rules, popularity
    )
    return recommendations.join(
        purchases.filter("lines = 0"), [CUSTOMER_ID_COLUMN, _PRODUCT_ID_COLUMN], "left"
    ).selectExpr(
        CUSTOMER_ID_COLUMN,
        "position",
        _PRODUCT_ID_COLUMN,
        "score",
        "coalesce(bought_later, false) AS bought_later",
    )
