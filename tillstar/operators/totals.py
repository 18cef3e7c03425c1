"""Additive sales totals used for aggregation, rollups and reporting.

Totals store the exact sum and count of amounts rather than a rounded sum and a mean, so they can
be rolled up or merged with a later batch and still match a full recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tillstar.functions import money

TOTAL_COLUMNS = ("orders_count", "total_quantity", "amount", "amounts_count")


def sum_sales(
    sales: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate typed sale lines into totals grouped by `keys`. Hot keys are combined map-side."""
    amount = money.valid_amount_or_null()
    return sales.groupBy(*keys).agg(
        count("*").alias("orders_count"),
        F.sum("sale_quantity").alias("total_quantity"),
        money.exact_sum(amount).alias("amount"),
        count(amount).alias("amounts_count"),
        *extra_aggs,
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that combine rows of totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def roll_up(
    totals: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Combine totals into one row per value of `keys`."""
    return totals.groupBy(*keys).agg(*rollup_aggregates(), *extra_aggs)


def total_amount() -> Column:
    """Return the sum for a row of totals as a report amount, or null if it has no amounts."""
    return money.to_report_amount(col("amount"))


def mean_amount() -> Column:
    """Return the mean for a row of totals as a report amount, or null if it has no amounts."""
    return money.to_report_amount(try_divide("amount", "amounts_count"))
