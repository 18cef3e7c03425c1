"""Row-level anomaly checks that flag sales for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, datediff, isnotnull, when

from tillstar.functions import money
from tillstar.jobs import job
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import compute_order_statistics
from tillstar.schema import PRODUCTS
from tillstar.session import stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location

OUTLIER_MIN_SALES = 20
OUTLIER_SPREAD_MULTIPLIER = 3


@job
def price_mismatch_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Return sales whose paid amount differs from list price times quantity, compared in cents."""
    star = Star(spark, source)
    amounts = star.describe(star.sales, PRODUCTS, "product_price").withColumns(
        {
            "listed": money.extended_cents(col("product_price"), col("sale_quantity")),
            "paid": money.to_cents(money.valid_amount_or_null()),
        }
    )
    list_cents = col("listed")
    paid_cents = col("paid")
    return amounts.filter(paid_cents != list_cents).select(
        "sale_key",
        "product_key",
        "store_key",
        money.cents_to_report_amount(list_cents).alias("list_amount"),
        money.cents_to_report_amount(paid_cents).alias("paid_amount"),
        money.cents_to_report_amount(paid_cents - list_cents).alias("difference"),
    )


@job
def expired_product_sales(spark: SparkSession, source: Location) -> DataFrame:
    """Return purchases made after the product's expiry date or before its release date. Expiry takes precedence."""
    star = Star(spark, source)
    purchases = star.dated(star.sales.filter("sale_quantity > 0"))
    days_after_expiry = datediff("sale_date", "product_expiry_date")
    days_before_release = datediff("product_release_date", "sale_date")
    return (
        star.describe(
            purchases, PRODUCTS, "product_release_date", "product_expiry_date"
        )
        .filter((days_after_expiry > 0) | (days_before_release > 0))
        .select(
            "sale_key",
            "store_key",
            "supplier_key",
            "product_key",
            "sale_date",
            when(days_after_expiry > 0, "expired")
            .otherwise("unreleased")
            .alias("problem"),
            when(days_after_expiry > 0, days_after_expiry)
            .otherwise(days_before_release)
            .alias("days_off"),
        )
    )


@job
def sale_amount_outliers(spark: SparkSession, source: Location) -> DataFrame:
    """Return sales with amounts more than three interquartile ranges outside their product's exact quartiles."""
    group_keys = ["sale_product_id"]
    amounts = (
        Star(spark, source)
        .sales.filter(
            isnotnull("sale_product_id")
            & money.is_valid_amount(col("sale_total_price"))
        )
        .select(
            "sale_key",
            *group_keys,
            money.to_cents(col("sale_total_price")).alias("cents"),
        )
    )
    quartile_ranks = {
        "q1": lambda row_count: ceil(row_count / 4),
        "q3": lambda row_count: ceil(row_count * 3 / 4),
    }
    quartiles = compute_order_statistics(amounts, group_keys, "cents", quartile_ranks)
    quartiles = stage(quartiles.filter(col("group_rows") >= OUTLIER_MIN_SALES))

    cents = col("cents")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * OUTLIER_SPREAD_MULTIPLIER
    return (
        lookup_join(amounts, quartiles, group_keys, "inner")
        .filter(~cents.between(q1 - margin, q3 + margin))
        .select(
            "sale_key",
            *group_keys,
            money.cents_to_report_amount(cents).alias("amount"),
            money.cents_to_report_amount(q1).alias("q1"),
            money.cents_to_report_amount(q3).alias("q3"),
            when(cents > q3, "high").otherwise("low").alias("side"),
        )
    )
