"""Revenue breakdowns by seller, category, geography and supplier, with ranks, subtotals and shares."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    grouping_id,
    lit,
    struct,
    when,
)

from tillstar.functions import bitmaps, money
from tillstar.functions.text import full_name
from tillstar.jobs import job
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import compute_value_ranks
from tillstar.operators.totals import (
    mean_amount,
    roll_up,
    sum_sales,
    rollup_aggregates,
    total_amount,
)
from tillstar.schema import CUSTOMERS, DATES, PRODUCTS, SELLERS, STORES, SUPPLIERS
from tillstar.session import materialize
from tillstar.sources.star import Star
from tillstar.sources.stores import Location


@job
def report_seller_sales(spark: SparkSession, source: Location) -> DataFrame:
    """Compute sales, distinct customers and revenue rank per seller; ties share a rank."""
    star = Star(spark, source)
    per_customer = sum_sales(star.sales, [SELLERS.key, "sale_customer_id"])
    per_seller = roll_up(
        per_customer, [SELLERS.key], count("sale_customer_id").alias("customers_count")
    )
    sellers = materialize(per_seller.withColumn("total_sales_amount", total_amount()))
    ranked = lookup_join(
        sellers,
        compute_value_ranks(sellers, [], "total_sales_amount"),
        ["total_sales_amount"],
    )
    return star.describe(
        ranked, SELLERS, "seller_first_name", "seller_last_name", "seller_country"
    ).select(
        SELLERS.key,
        full_name("seller").alias("seller_name"),
        "seller_country",
        "orders_count",
        "customers_count",
        "total_sales_amount",
        mean_amount().alias("avg_check"),
        F.expr("group_rows - rows_below - rows_equal + 1 AS sales_rank"),
    )


@job
def category_sales_cube(spark: SparkSession, source: Location) -> DataFrame:
    """Build a cube of sales and distinct customers by year, pet category and product category.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively.
    """
    star = Star(spark, source)
    cube_cols = ["year", "pet_category", "product_category"]
    sales = star.describe(
        star.describe(star.sales, DATES, cube_cols[0]), PRODUCTS, *cube_cols[1:]
    )
    # Count distinct customers exactly with bitmaps of 64 ids per word. Bitmaps can be pre-aggregated like
    # the totals, so the cube, which expands its input 8x, reads one row per cell and word rather than per sale.
    word_index = bitmaps.word_index("sale_customer_id").alias("word")
    per_word = sum_sales(
        sales,
        [*cube_cols, word_index],
        bitmaps.bitmap_agg("sale_customer_id").alias("bits"),
    )
    grouping_sets = [
        [*cols, "word"]
        for size in range(len(cube_cols) + 1)
        for cols in combinations(cube_cols, size)
    ]
    cube = per_word.groupingSets(grouping_sets, "word", *cube_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        bit_or("bits").alias("bits"),
        *rollup_aggregates(),
    )
    customer_count = F.expr("sum(bit_count(coalesce(bits, 0))) AS customers_count")
    return roll_up(cube, ["rolled_up", *cube_cols], customer_count).select(
        "rolled_up",
        *cube_cols,
        "orders_count",
        "customers_count",
        "total_quantity",
        total_amount().alias("total_sales_amount"),
    )


@job
def store_geography_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Compute revenue, average sale amount and share of parent revenue per store, city, country and overall."""
    star = Star(spark, source)
    geo_cols = ["store_country", "store_city", STORES.key]
    stores = star.describe(sum_sales(star.sales, [STORES.key]), STORES, *geo_cols[:2])
    depth = col("depth")
    nodes = materialize(
        stores.rollup(*geo_cols).agg(
            (len(geo_cols) - bit_count(grouping_id())).alias("depth"),
            *rollup_aggregates(),
        )
    )
    parents = nodes.select(
        struct(depth + 1, *geo_cols[:2]).alias("parent"),
        total_amount().alias("parent_amount"),
    ).filter(depth < len(geo_cols))
    parent_key = struct(
        depth, when(depth > 1, col(geo_cols[0])), when(depth > 2, col(geo_cols[1]))
    )
    return lookup_join(
        nodes.withColumn("parent", parent_key), parents, ["parent"]
    ).select(
        lit(["all", "country", "city", "store"])[depth].alias("level"),
        *geo_cols,
        "orders_count",
        total_amount().alias("total_sales_amount"),
        mean_amount().alias("avg_check"),
        money.safe_divide(total_amount(), col("parent_amount")).alias(
            "share_of_parent"
        ),
    )


@job
def customer_country_distribution(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate purchasing customers, spend and cross-border orders by customer country."""
    star = Star(spark, source)
    per_store_country = sum_sales(
        star.describe(star.sales, STORES, "store_country"),
        [CUSTOMERS.key, "store_country"],
    )
    per_customer = roll_up(
        star.describe(per_store_country, CUSTOMERS, "customer_country"),
        ["customer_country", CUSTOMERS.key],
        F.expr(
            "sum(if(customer_country != store_country, orders_count, 0)) AS abroad_orders"
        ),
    )
    count_aggs = [
        count("*").alias("customers_count"),
        F.sum("abroad_orders").alias("abroad_orders"),
    ]
    countries = materialize(roll_up(per_customer, ["customer_country"], *count_aggs))
    total_customers = countries.agg(F.sum("customers_count")).scalar()
    return countries.select(
        "customer_country",
        "customers_count",
        (col("customers_count") / total_customers).alias("customer_share"),
        "orders_count",
        "abroad_orders",
        total_amount().alias("total_spent"),
        mean_amount().alias("avg_check"),
    )


@job
def supplier_price_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each supplier's list price statistics, revenue and share of its country's revenue."""
    star = Star(spark, source)
    products = star.describe(
        sum_sales(star.sales, [SUPPLIERS.key, PRODUCTS.key]), PRODUCTS, "product_price"
    )
    price = money.valid_amount_or_null("product_price")
    price_aggs = {
        "products_count": count(PRODUCTS.key),
        "min_price": F.min(price),
        "avg_price": avg(price),
        "max_price": F.max(price),
    }
    per_supplier = roll_up(
        products,
        [SUPPLIERS.key],
        *(expr.alias(name) for name, expr in price_aggs.items()),
    )
    suppliers = materialize(star.describe(per_supplier, SUPPLIERS, "supplier_country"))
    countries = suppliers.groupBy("supplier_country").agg(
        F.sum(money.round_to_cents(col("amount"))).alias("country_amount")
    )
    return lookup_join(suppliers, countries, ["supplier_country"]).select(
        SUPPLIERS.key,
        "supplier_country",
        *price_aggs,
        total_amount().alias("total_sales_amount"),
        money.safe_divide(total_amount(), col("country_amount")).alias("country_share"),
    )
