"""Reorganize a stored star schema: renumber surrogate keys to remove gaps, or partition sales by month."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from tillstar.errors import ConfigurationError
from tillstar.functions.calendar import UNDATED, month_label
from tillstar.jobs import job
from tillstar.operators.dimensions import build_dimension
from tillstar.operators.joins import lookup_join
from tillstar.operators.totals import sum_sales, total_amount
from tillstar.schema import DATES, FACT_COLUMNS, FACT_TABLE, PRODUCTS
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse

KEY_MAP_TABLE = "product_key_map"
BY_MONTH_TABLE = "sales_by_month"


@job
def renumber_product_keys(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Reassign consecutive product keys in attribute order and return each sale's old and new key.

    The dimension, key mapping and fact table are replaced atomically, using the source table names so
    the job can run in place. The fact table retains `old_product_key` because a sale with no matching
    product row gets no new key.
    """
    warehouse = open_warehouse(spark, target)
    star = Star(spark, source)
    old_key = "old_product_key"
    new_key = "new_product_key"
    products = star.dimension(PRODUCTS).withColumnRenamed(PRODUCTS.key, old_key)
    sales = star.sales.select(*FACT_COLUMNS).withColumnRenamed(PRODUCTS.key, old_key)
    with warehouse.load() as load:
        renumbered = load.replace(
            star.stored_name(PRODUCTS.table), build_dimension(products, PRODUCTS)
        )
        matched = lookup_join(products, renumbered, PRODUCTS.attributes)
        key_map = load.replace(
            KEY_MAP_TABLE, matched.select(old_key, col(PRODUCTS.key).alias(new_key))
        )
        remapped_sales = lookup_join(sales, key_map, [old_key]).withColumnRenamed(
            new_key, PRODUCTS.key
        )
        load.replace(
            star.stored_name(FACT_TABLE), remapped_sales.select(*FACT_COLUMNS, old_key)
        )
    fact = warehouse.read(star.stored_name(FACT_TABLE))
    return fact.select("sale_key", old_key, col(PRODUCTS.key).alias(new_key))


def overwrite_month_partition(
    warehouse: Warehouse, month: str, sales: DataFrame
) -> None:
    """Overwrite one month partition (yyyy-MM) of `sales_by_month` with `sales`, leaving the others unchanged."""
    if not re.fullmatch(rf"-?\d+-\d\d|{UNDATED}", month):
        raise ConfigurationError(f"{month!r} is not a month")
    with warehouse.load() as load:
        load.replace_partitions(
            BY_MONTH_TABLE,
            sales.withColumn("sale_month", lit(month)),
            "sale_month",
            [month],
        )


@job
def write_sales_by_month(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write sales partitioned by month, overwrite the latest month, and summarize each partition."""
    star = Star(spark, source)
    warehouse = open_warehouse(spark, target)
    month = month_label(year("sale_date"), F.month("sale_date")).alias("sale_month")
    months = star.dimension(DATES).select(DATES.key, month)
    sales_with_month = star.sales.join(months, DATES.key, "left").fillna(
        {"sale_month": UNDATED}
    )
    with warehouse.load() as load:
        load.replace(
            BY_MONTH_TABLE,
            sales_with_month.select(*star.sales.columns, "sale_month"),
            "sale_month",
        )

    stored_sales = warehouse.read(BY_MONTH_TABLE)
    partition_column = col("sale_month")
    if (
        latest_month := stored_sales.filter(partition_column != UNDATED)
        .agg(F.max(partition_column))
        .first()[0]
    ):
        overwrite_month_partition(
            warehouse,
            latest_month,
            stored_sales.filter(partition_column == latest_month),
        )

    key_range = [
        F.min("sale_key").alias("min_sale_key"),
        F.max("sale_key").alias("max_sale_key"),
    ]
    return sum_sales(warehouse.read(BY_MONTH_TABLE), ["sale_month"], *key_range).select(
        "sale_month",
        "orders_count",
        "min_sale_key",
        "max_sale_key",
        total_amount().alias("total_sales_amount"),
    )
