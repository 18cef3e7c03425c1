"""Revenue trends. Window functions run over daily or monthly aggregates, never over individual sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    lower,
    month,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from tillstar.functions import money
from tillstar.functions.calendar import UNDATED, WEEKDAYS
from tillstar.jobs import job
from tillstar.operators.totals import roll_up, sum_sales
from tillstar.schema import DATES, PRODUCTS, STORES
from tillstar.sources.star import Star
from tillstar.sources.stores import Location


@job
def monthly_sales_growth(spark: SparkSession, source: Location) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with month-over-month and year-over-year growth."""
    star = Star(spark, source)
    sales = star.describe(star.dated(star.sales), PRODUCTS, "product_category")
    monthly_sales = sum_sales(
        sales, ["product_category", trunc("sale_date", "month").alias("month_start")]
    )
    total = money.round_to_cents(money.or_zero(col("amount")))

    month_window = Window.partitionBy("product_category").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    ytd_window = Window.partitionBy("product_category", year("month_start")).orderBy(
        "month_start"
    )
    prev_month_total = F.max(total).over(month_window.rangeBetween(-1, -1))
    prev_year_total = F.max(total).over(month_window.rangeBetween(-12, -12))
    return monthly_sales.select(
        "product_category",
        "month_start",
        total.cast("double").alias("total_sales_amount"),
        prev_month_total.cast("double").alias("previous_month_amount"),
        prev_year_total.cast("double").alias("previous_year_amount"),
        money.safe_divide(total - prev_month_total, prev_month_total).alias(
            "month_growth"
        ),
        money.safe_divide(total - prev_year_total, prev_year_total).alias(
            "year_growth"
        ),
        F.sum(total).over(ytd_window).cast("double").alias("year_to_date"),
    )


@job
def store_moving_sales(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each store's daily revenue from its first sale to its last, with rolling 7- and 28-day totals."""
    star = Star(spark, source)
    daily_sales = roll_up(
        star.dated(sum_sales(star.sales, [STORES.key, DATES.key])),
        [STORES.key, "sale_date"],
    )
    day_window = Window.partitionBy(STORES.key).orderBy(unix_date("sale_date"))

    # Fill date gaps by expanding each sale date up to the day before the next one.
    is_sale_day = col("day") == col("sale_date")
    gap_filled = (
        daily_sales.withColumn(
            "until",
            coalesce(date_sub(lead("sale_date").over(day_window), 1), "sale_date"),
        )
        .withColumn("day", explode(sequence("sale_date", "until")))
        .select(
            STORES.key,
            *(
                when(is_sale_day, col(name)).alias(name)
                for name in ("orders_count", "amount")
            ),
            col("day").alias("sale_date"),
        )
    )

    def rolling_total(days: int) -> Column:
        return money.to_report_amount(
            money.or_zero(F.sum("amount").over(day_window.rowsBetween(1 - days, 0)))
        )

    return gap_filled.select(
        STORES.key,
        "sale_date",
        money.or_zero(col("orders_count")).alias("orders_count"),
        money.to_report_amount(money.or_zero(col("amount"))).alias("day_amount"),
        rolling_total(7).alias("amount_7d"),
        rolling_total(28).alias("amount_28d"),
    )


@job
def weekday_sales_pivot(spark: SparkSession, source: Location) -> DataFrame:
    """Pivot each store's revenue into one column per weekday, plus one for sales with an unknown weekday."""
    star = Star(spark, source)
    weekday = when(col("day_of_week").isin(*WEEKDAYS), lower("day_of_week")).otherwise(
        UNDATED
    )
    per_weekday = sum_sales(
        star.describe(star.sales, DATES, "day_of_week"), [STORES.key, "day_of_week"]
    )
    return (
        per_weekday.withColumn("weekday", weekday)
        .groupBy(STORES.key)
        .agg(
            *(
                money.to_report_amount(
                    money.or_zero(
                        expr(f"sum(amount) FILTER (WHERE weekday = '{name}')")
                    )
                ).alias(name)
                for name in (*map(str.lower, WEEKDAYS), UNDATED)
            )
        )
    )
