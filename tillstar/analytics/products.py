"""Product analytics: top sellers, ABC classification, rating correlations and return rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from tillstar.functions import money
from tillstar.jobs import job
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import (
    top_n_per_group,
    with_running_totals,
    compute_value_ranks,
)
from tillstar.operators.totals import sum_sales
from tillstar.schema import DATES, PRODUCTS
from tillstar.session import run_concurrently, materialize
from tillstar.sources.star import Star
from tillstar.sources.stores import Location

TOP_PER_CATEGORY = 3

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


@job
def top_products_per_category(spark: SparkSession, source: Location) -> DataFrame:
    """Return the top three products by units sold per category and year, breaking ties by lowest product key."""
    star = Star(spark, source)
    units_sold = (
        star.describe(star.sales.filter("sale_quantity IS NOT NULL"), DATES, "year")
        .groupBy("year", PRODUCTS.key)
        .agg(F.sum("sale_quantity").alias("total_quantity_sold"))
    )
    enriched = star.describe(units_sold, PRODUCTS, "product_category", "product_name")
    group_cols = ["year", "product_category"]
    top_products = top_n_per_group(
        enriched,
        group_cols,
        [desc("total_quantity_sold"), PRODUCTS.key],
        TOP_PER_CATEGORY,
    )
    return top_products.select(
        *group_cols, "position", PRODUCTS.key, "product_name", "total_quantity_sold"
    )


@job
def product_abc_classes(spark: SparkSession, source: Location) -> DataFrame:
    """Classify each product with positive revenue as A, B or C by cumulative revenue share."""
    products = (
        sum_sales(Star(spark, source).sales, [PRODUCTS.key])
        .select(
            PRODUCTS.key,
            money.round_to_cents(col("amount")).alias("revenue"),
            expr("1L AS products"),
        )
        .filter("revenue > 0")
    )
    ranked = with_running_totals(
        products, [], [desc("revenue"), PRODUCTS.key], ["products", "revenue"]
    )
    running_revenue = col("running_revenue")
    total_revenue = col("overall_revenue")

    def is_prior_share_below(percent: int) -> Column:
        return (running_revenue - col("revenue")) * 100 < total_revenue * percent

    abc_class = (
        when(is_prior_share_below(CLASS_A_PERCENT), "A")
        .when(is_prior_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return ranked.select(
        PRODUCTS.key,
        col("revenue").cast("double").alias("total_sales_amount"),
        col("running_products").alias("position"),
        money.safe_divide(running_revenue, total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation, returning null instead of failing if either column is constant."""
    return expr(f"""
        if(min({x}) < max({x}) AND min({y}) < max({y}),
           try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)""")


def _average_ranks(products: DataFrame, value_col: str) -> DataFrame:
    ranks = compute_value_ranks(products, ["product_category"], value_col)
    return ranks.selectExpr(
        "product_category",
        value_col,
        f"rows_below + (rows_equal + 1) / 2 AS {value_col}_rank",
    )


@job
def rating_sales_correlation(spark: SparkSession, source: Location) -> DataFrame:
    """Correlate units sold with rating (Pearson and Spearman) and review count (Pearson) per category."""
    star = Star(spark, source)
    units_sold = star.sales.groupBy(PRODUCTS.key).agg(
        F.sum("sale_quantity").alias("units")
    )
    products = materialize(
        star.dimension(PRODUCTS)
        .filter((F.abs("product_rating") < float("inf")) & isnotnull("product_reviews"))
        .join(units_sold, PRODUCTS.key, "left")
        .selectExpr(
            "product_category",
            "product_rating AS rating",
            "product_reviews",
            "coalesce(units, 0) AS units",
        )
    )
    rating_ranks, units_ranks = run_concurrently(
        spark,
        lambda: _average_ranks(products, "rating"),
        lambda: _average_ranks(products, "units"),
    )
    ranked = lookup_join(products, rating_ranks, ["product_category", "rating"])
    ranked = lookup_join(ranked, units_ranks, ["product_category", "units"])
    return ranked.groupBy("product_category").agg(
        count("*").alias("products_count"),
        _correlation("rating", "units").alias("rating_pearson"),
        _correlation("product_reviews", "units").alias("reviews_pearson"),
        _correlation("rating_rank", "units_rank").alias("rating_spearman"),
    )


@job
def product_return_rates(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each product's return rate, a quality metric that, unlike ratings, comes from point-of-sale data.

    Groups by business id because a price or stock change between sale and return changes the surrogate key.
    """
    quantity = col("sale_quantity")
    per_product = (
        Star(spark, source)
        .sales.filter("sale_product_id IS NOT NULL AND sale_quantity != 0")
        .groupBy("sale_product_id")
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("units_sold"),
            (-F.sum(least(quantity, lit(0)))).alias("units_returned"),
            money.to_report_amount(
                money.or_zero(
                    money.exact_sum(when(quantity < 0, -money.valid_amount_or_null()))
                )
            ).alias("refunded"),
        )
    )
    return per_product.withColumn(
        "return_rate", try_divide("units_returned", "units_sold")
    )
