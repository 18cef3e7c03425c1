"""Transformations and output schemas for the six standard reports.

Every report aggregates sales by key before joining dimension attributes, so the fact table is
never joined directly and hot keys cause no join skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc_nulls_last

from tillstar.functions.calendar import MONTH_COLUMNS
from tillstar.functions.text import full_name
from tillstar.operators.totals import mean_amount, roll_up, total_amount
from tillstar.schema import CUSTOMERS, DATES, PRODUCTS, STORES, SUPPLIERS, Dimension
from tillstar.sources.star import Star

_PRODUCT_LABELS = ("product_name", "product_category", "product_brand")
_CUSTOMER_LABELS = (
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_country",
)
_STORE_LABELS = ("store_name", "store_city", "store_country")
_SUPPLIER_LABELS = ("supplier_name", "supplier_city", "supplier_country")


@dataclass(frozen=True)
class Report:
    """A report table definition. `build` takes sales totals grouped by at least the keys in `grain`."""

    table: str
    grain: tuple[str, ...]
    build: Callable[[Star, DataFrame], DataFrame]
    schema: str
    highest_first: tuple[str, ...]
    lowest_first: tuple[str, ...]

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort `df` in the report's display order."""
        return df.orderBy(*map(desc_nulls_last, self.highest_first), *self.lowest_first)


def _get_top_by_amount(
    star: Star,
    totals: DataFrame,
    dimension: Dimension,
    label_cols: tuple[str, ...],
    n: int,
) -> DataFrame:
    """Return the top `n` keys by rounded amount with their label columns, breaking ties by lowest key.

    Collecting these few keys to the driver lets the filter be pushed down to the dimension's source.
    """
    top_rows = (
        totals.orderBy(total_amount().desc_nulls_last(), dimension.key)
        .limit(n)
        .toArrow()
    )
    dimension_df = star.dimension(dimension).filter(
        col(dimension.key).isin(top_rows[dimension.key].to_pylist())
    )
    top_df = totals.sparkSession.createDataFrame(top_rows).coalesce(1)
    return top_df.join(
        broadcast(dimension_df.select(dimension.key, *label_cols)),
        dimension.key,
        "left",
    )


def top_products(star: Star, totals: DataFrame) -> DataFrame:
    """Return the top ten products by revenue."""
    return _get_top_by_amount(
        star, roll_up(totals, [PRODUCTS.key]), PRODUCTS, _PRODUCT_LABELS, 10
    ).select(
        PRODUCTS.key,
        *_PRODUCT_LABELS,
        "orders_count",
        col("total_quantity").alias("total_quantity_sold"),
        total_amount().alias("total_sales_amount"),
        mean_amount().alias("avg_sale_amount"),
    )


def _format_customer_report(customer_totals: DataFrame) -> DataFrame:
    return customer_totals.select(
        CUSTOMERS.key,
        full_name("customer").alias("customer_name"),
        "customer_email",
        "customer_country",
        "orders_count",
        "total_quantity",
        total_amount().alias("total_spent"),
        mean_amount().alias("avg_check"),
    )


def top_customers(star: Star, totals: DataFrame) -> DataFrame:
    """Return the top ten customers by total spend."""
    return _format_customer_report(
        _get_top_by_amount(
            star, roll_up(totals, [CUSTOMERS.key]), CUSTOMERS, _CUSTOMER_LABELS, 10
        )
    )


def all_customers(star: Star, totals: DataFrame) -> DataFrame:
    """Return the customer report without the top-N limit."""
    return _format_customer_report(
        star.describe(roll_up(totals, [CUSTOMERS.key]), CUSTOMERS, *_CUSTOMER_LABELS)
    )


def roll_up_by_month(star: Star, totals: DataFrame) -> DataFrame:
    """Roll up daily totals to months; sales without a known date form one group."""
    return roll_up(star.describe(totals, DATES, *MONTH_COLUMNS), MONTH_COLUMNS)


def format_monthly_report(monthly_totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the time report's columns and any `extra_cols` from the monthly totals."""
    return monthly_totals.select(
        *MONTH_COLUMNS,
        "orders_count",
        "total_quantity",
        total_amount().alias("total_sales_amount"),
        mean_amount().alias("avg_check"),
        *extra_cols,
    )


def sales_by_month(star: Star, totals: DataFrame) -> DataFrame:
    """Return order count, units sold, revenue and average order value by month."""
    return format_monthly_report(roll_up_by_month(star, totals))


def top_stores(star: Star, totals: DataFrame) -> DataFrame:
    """Return the top five stores by revenue."""
    return _get_top_by_amount(
        star, roll_up(totals, [STORES.key]), STORES, _STORE_LABELS, 5
    ).select(
        STORES.key,
        *_STORE_LABELS,
        "orders_count",
        "total_quantity",
        total_amount().alias("total_sales_amount"),
        mean_amount().alias("avg_check"),
    )


def top_suppliers(star: Star, totals: DataFrame) -> DataFrame:
    """Return the top five suppliers by revenue, with their distinct product count."""
    product_totals = roll_up(totals, [SUPPLIERS.key, PRODUCTS.key])
    supplier_totals = roll_up(
        product_totals, [SUPPLIERS.key], count(PRODUCTS.key).alias("products_count")
    )
    return _get_top_by_amount(
        star, supplier_totals, SUPPLIERS, _SUPPLIER_LABELS, 5
    ).select(
        SUPPLIERS.key,
        *_SUPPLIER_LABELS,
        "products_count",
        "orders_count",
        "total_quantity",
        total_amount().alias("total_sales_amount"),
    )


def product_quality(star: Star, totals: DataFrame) -> DataFrame:
    """Return rating, reviews and sales per product sold. Each key has one rating, so no averaging is needed."""
    product_totals = roll_up(totals, [PRODUCTS.key])
    return star.describe(
        product_totals, PRODUCTS, *_PRODUCT_LABELS, "product_rating", "product_reviews"
    ).select(
        PRODUCTS.key,
        *_PRODUCT_LABELS,
        F.round("product_rating", 2).alias("avg_rating"),
        col("product_reviews").cast("double").alias("avg_reviews"),
        "orders_count",
        col("total_quantity").alias("total_quantity_sold"),
        total_amount().alias("total_sales_amount"),
    )


# Downstream consumers of the report tables depend on these schemas.
PRODUCT_SALES = Report(
    table="report_product_sales",
    grain=(PRODUCTS.key,),
    build=top_products,
    schema="""
        product_key bigint NOT NULL, product_name string, product_category string, product_brand string,
        orders_count bigint NOT NULL, total_quantity_sold bigint NOT NULL,
        total_sales_amount double NOT NULL, avg_sale_amount double NOT NULL""",
    highest_first=("total_sales_amount",),
    lowest_first=(PRODUCTS.key,),
)
CUSTOMER_SALES = Report(
    table="report_customer_sales",
    grain=(CUSTOMERS.key,),
    build=top_customers,
    schema="""
        customer_key bigint NOT NULL, customer_name string, customer_email string, customer_country string,
        orders_count bigint NOT NULL, total_quantity bigint NOT NULL,
        total_spent double NOT NULL, avg_check double NOT NULL""",
    highest_first=("total_spent",),
    lowest_first=(CUSTOMERS.key,),
)
TIME_SALES = Report(
    table="report_time_sales",
    grain=(DATES.key,),
    build=sales_by_month,
    schema="""
        year int NOT NULL, quarter int NOT NULL, month int NOT NULL,
        orders_count bigint NOT NULL, total_quantity bigint NOT NULL,
        total_sales_amount double NOT NULL, avg_check double NOT NULL""",
    highest_first=(),
    lowest_first=MONTH_COLUMNS,
)
STORE_SALES = Report(
    table="report_store_sales",
    grain=(STORES.key,),
    build=top_stores,
    schema="""
        store_key bigint NOT NULL, store_name string, store_city string, store_country string,
        orders_count bigint NOT NULL, total_quantity bigint NOT NULL,
        total_sales_amount double NOT NULL, avg_check double NOT NULL""",
    highest_first=("total_sales_amount",),
    lowest_first=(STORES.key,),
)
SUPPLIER_SALES = Report(
    table="report_supplier_sales",
    grain=(SUPPLIERS.key, PRODUCTS.key),
    build=top_suppliers,
    schema="""
        supplier_key bigint NOT NULL, supplier_name string, supplier_city string, supplier_country string,
        products_count bigint NOT NULL, orders_count bigint NOT NULL, total_quantity bigint NOT NULL,
        total_sales_amount double NOT NULL""",
    highest_first=("total_sales_amount",),
    lowest_first=(SUPPLIERS.key,),
)
PRODUCT_QUALITY = Report(
    table="report_product_quality",
    grain=(PRODUCTS.key,),
    build=product_quality,
    schema="""
        product_key bigint NOT NULL, product_name string, product_category string, product_brand string,
        avg_rating double, avg_reviews double, orders_count bigint NOT NULL,
        total_quantity_sold bigint NOT NULL, total_sales_amount double NOT NULL""",
    highest_first=("avg_rating", "avg_reviews"),
    lowest_first=(PRODUCTS.key,),
)
REPORTS = (
    PRODUCT_SALES,
    CUSTOMER_SALES,
    TIME_SALES,
    STORE_SALES,
    SUPPLIER_SALES,
    PRODUCT_QUALITY,
)
