"""Replenishment planning based on the stock levels reported with each point-of-sale record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date

from tillstar.jobs import job
from tillstar.operators.cleansing import typed
from tillstar.schema import RAW_TABLE
from tillstar.session import stage
from tillstar.sources.stores import Location, read_table

COVER_DAYS = 28


@job
def product_stock_cover(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each product's days of cover and reorder quantity from its latest stock level and trailing 28-day sales.

    The stock level is the minimum on the latest day with a valid value; negative values are invalid and ignored.
    """
    day_keys = ["sale_product_id", "sale_date"]
    sales = typed(
        read_table(spark, source, RAW_TABLE),
        *day_keys,
        "product_quantity",
        "sale_quantity",
    )
    daily_aggs = (
        "min(product_quantity) FILTER (WHERE product_quantity >= 0) AS stock",
        "sum(sale_quantity) AS units",
    )
    daily_stats = stage(sales.groupBy(*day_keys).agg(*map(expr, daily_aggs))).dropna(
        subset=day_keys
    )
    latest_day = daily_stats.agg(F.max(unix_date("sale_date"))).first()[0] or 0
    products = daily_stats.groupBy("sale_product_id").agg(
        expr("max(sale_date) FILTER (WHERE stock IS NOT NULL) AS stock_date"),
        expr(
            "max_by(stock, sale_date) FILTER (WHERE stock IS NOT NULL) AS stock_units"
        ),
        expr(
            f"coalesce(sum(units) FILTER (WHERE unix_date(sale_date) > {latest_day - COVER_DAYS}), 0) AS units_28d"
        ),
    )
    return products.selectExpr(
        "*",
        f"if(units_28d > 0, {COVER_DAYS}L * stock_units / units_28d, NULL) AS days_of_cover",
        "if(stock_units IS NULL, NULL, greatest(units_28d - stock_units, 0)) AS reorder_units",
    )
