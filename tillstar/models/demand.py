"""Least-squares demand models, one per product category."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    regr_intercept,
    regr_slope,
    var_pop,
    when,
)

from tillstar.jobs import job
from tillstar.schema import PRODUCTS
from tillstar.session import materialize
from tillstar.sources.star import Star
from tillstar.sources.stores import Location

FORECAST_DAYS = 28
MIN_HISTORY_DAYS = 365
DAYS_PER_YEAR = 365.25

# Larger values of |ln(paid price / list price)| are treated as data entry errors rather than discounts.
MAX_LOG_DISCOUNT = 1.0
MIN_DISCOUNT_VARIANCE = 1e-9


def forecast_series(
    day_indices: np.ndarray, units: np.ndarray, history_days: int
) -> np.ndarray:
    """Forecast a daily series by fitting day-of-week effects, a linear trend and annual seasonality.

    `day_indices` are zero-based; days missing from the history are treated as having no sales.
    """
    series = np.zeros(history_days)
    series[day_indices] = units
    t = np.arange(history_days + FORECAST_DAYS)
    angle = 2 * np.pi * t / DAYS_PER_YEAR
    design_matrix = np.column_stack(
        [np.eye(7)[t % 7], t / history_days, np.sin(angle), np.cos(angle)]
    )
    return (
        design_matrix[history_days:]
        @ np.linalg.lstsq(design_matrix[:history_days], series)[0]
    )


def _forecast_category(sales: pa.Table) -> pa.Table:
    days_ago = sales["days_ago"].to_numpy()
    history_days = int(days_ago.max()) + 1
    forecast = forecast_series(
        history_days - 1 - days_ago, sales["units"].to_numpy(), history_days
    )
    return pa.table(
        {
            "product_category": sales["product_category"][:1],
            "history_days": pa.array([history_days], pa.int32()),
            "forecast": [forecast],
        }
    )


@job
def category_demand_forecast(spark: SparkSession, source: Location) -> DataFrame:
    """Forecast daily units over the next four weeks for each category with at least a year of history.

    Sales are first aggregated by category and day in Spark, so each fit only processes one short series.
    """
    star = Star(spark, source)
    daily_units = materialize(
        star.describe(
            star.dated(star.sales.filter("sale_quantity > 0")),
            PRODUCTS,
            "product_category",
        )
        .filter("product_category IS NOT NULL")
        .groupBy("product_category", "sale_date")
        .agg(F.sum("sale_quantity").alias("units"))
    )
    latest_day = daily_units.agg(F.max("sale_date")).scalar()
    return (
        daily_units.select(
            "product_category",
            datediff(latest_day, "sale_date").alias("days_ago"),
            "units",
        )
        .groupBy("product_category")
        .applyInArrow(
            _forecast_category,
            "product_category string, history_days int, forecast array<double>",
        )
        .filter(col("history_days") >= MIN_HISTORY_DAYS)
        .selectExpr("*", "posexplode(forecast) AS (day, forecast_units)")
        .withColumn("forecast_date", date_add(latest_day, col("day") + 1))
        .select("product_category", "forecast_date", "history_days", "forecast_units")
    )


@job
def price_elasticity(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate price elasticity per category by regressing ln(line quantity) on ln(paid price / list price)."""
    star = Star(spark, source)
    input_columns = ("sale_quantity", "sale_total_price", "product_price")
    sale_lines = (
        star.describe(star.sales, PRODUCTS, "product_category", "product_price")
        .filter(
            " AND ".join(
                f"{name} > 0 AND {name} < double('inf')" for name in input_columns
            )
        )
        .selectExpr(
            "product_category",
            "ln(sale_quantity) AS y",
            "ln(try_divide(sale_total_price, sale_quantity * product_price)) AS x",
        )
        .filter(F.abs("x") <= MAX_LOG_DISCOUNT)
    )
    has_discount_variance = var_pop("x") >= MIN_DISCOUNT_VARIANCE
    return sale_lines.groupBy("product_category").agg(
        count("*").alias("lines_count"),
        when(has_discount_variance, regr_slope("y", "x")).alias("elasticity"),
        when(has_discount_variance, regr_intercept("y", "x")).alias("intercept"),
    )
