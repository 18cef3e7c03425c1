"""Customer analytics: recency, frequency and monetary (RFM) scores, cohort retention and running spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    lit,
    months_between,
    nullif,
    trunc,
)

from tillstar.functions import money
from tillstar.jobs import job
from tillstar.operators.joins import lookup_join, union_all
from tillstar.operators.ordering import with_running_totals, compute_value_ranks
from tillstar.operators.totals import sum_sales
from tillstar.session import materialize
from tillstar.sources.star import Star
from tillstar.sources.stores import Location

CUSTOMER_ID_COLUMN = "sale_customer_id"
SCORE_LEVELS = 5


def get_customer_sales(star: Star) -> DataFrame:
    """Return the sales that have both a customer id and a known `sale_date`."""
    return star.dated(star.sales.filter(isnotnull(CUSTOMER_ID_COLUMN)))


def compute_rfm_metrics(star: Star) -> DataFrame:
    """Compute each customer's recency in days (as of the latest customer sale), purchase day count and total spend."""
    customers = materialize(
        sum_sales(get_customer_sales(star), [CUSTOMER_ID_COLUMN, "sale_date"])
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(
            F.max("sale_date").alias("last_day"),
            count("*").alias("sale_days"),
            money.to_report_amount(money.or_zero(F.sum("amount"))).alias("total_spent"),
        )
    )
    as_of_date = customers.agg(F.max("last_day")).scalar()
    return customers.select(
        CUSTOMER_ID_COLUMN,
        datediff(as_of_date, "last_day").alias("recency_days"),
        "sale_days",
        "total_spent",
    )


@job
def customer_rfm_scores(spark: SparkSession, source: Location) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend by exact percentile rank."""
    customers = compute_rfm_metrics(Star(spark, source))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("sale_days"),
        "m_score": col("total_spent"),
    }
    scored = customers.withColumns(
        {name: metric.cast("double") for name, metric in metrics.items()}
    )
    ranks = compute_value_ranks(
        scored.unpivot([], list(metrics), "scale", "merit"), ["scale"], "merit"
    )
    scores = materialize(
        ranks.selectExpr(
            "scale", "merit", f"int(1 + {SCORE_LEVELS} * rows_below DIV group_rows)"
        )
    )
    for name in metrics:
        score_lookup = (
            scores.filter(col("scale") == name).drop("scale").toDF("merit", name)
        )
        scored = lookup_join(
            scored.withColumnRenamed(name, "merit"), score_lookup, ["merit"]
        ).drop("merit")
    return scored


@job
def customer_cohort_retention(spark: SparkSession, source: Location) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    # collect_set is safe here: it holds at most one entry per calendar month for each customer.
    active_months = collect_set(trunc("sale_date", "month")).alias("months")
    activity = (
        get_customer_sales(Star(spark, source))
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(active_months)
        .withColumn("cohort_month", array_min("months"))
        .select("cohort_month", explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return activity.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
    )


@job
def customer_running_spend(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the customer's purchase number, running spend and days since the previous visit for each sale.

    Running totals use range partitioning, so even one customer's sales on one day can span many tasks.
    The day gap is also a running total: a delta row sorted before each day adds the change from the previous gap.
    """
    star = Star(spark, source)
    day_keys = [CUSTOMER_ID_COLUMN, "sale_date"]
    sales = star.dated(star.sales.filter(isnotnull(CUSTOMER_ID_COLUMN)))
    day_window = Window.partitionBy(CUSTOMER_ID_COLUMN).orderBy("sale_date")
    gap_days = money.or_zero(datediff("sale_date", lag("sale_date").over(day_window)))
    customer_days = sales.select(*day_keys).distinct().withColumn("gap", gap_days)
    gap_deltas = customer_days.withColumn(
        "gap", col("gap") - lag("gap", default=0).over(day_window)
    )
    purchases = sales.select(
        "sale_key",
        *day_keys,
        expr("1L AS purchases"),
        money.to_decimal(money.valid_amount_or_null()).alias("spent"),
    )
    measures = ["purchases", "spent", "gap"]
    increments = union_all([purchases, gap_deltas]).fillna(0, measures)
    return (
        with_running_totals(
            increments, [CUSTOMER_ID_COLUMN], ["sale_date", "sale_key"], measures
        )
        .filter("purchases = 1")
        .select(
            "sale_key",
            *day_keys,
            col("running_purchases").alias("purchase_no"),
            money.to_report_amount(col("running_spent")).alias("running_spent"),
            nullif("running_gap", lit(0)).alias("days_since_previous"),
        )
    )
