"""Erase the personal data (PII) of inactive customers without changing any sales metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, when

from tillstar.jobs import job
from tillstar.operators.joins import lookup_join
from tillstar.schema import CUSTOMERS, DATES, FACT_TABLE
from tillstar.session import run_concurrently, stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_warehouse

RETENTION_DAYS = 365

# Non-identifying customer attributes that the reports depend on.
RETAINED_ATTRIBUTES = ("customer_country", "customer_pet_type")

_ACCOUNT_ID_COLUMN = "sale_customer_id"


def _find_active_keys(star: Star) -> DataFrame:
    """Return customer keys with a recent sale on the key or its account. If no sale has a date, all are active."""
    sales_df = star.describe(star.sales, DATES, "sale_date")
    last_sale_df = stage(
        sales_df.groupBy(CUSTOMERS.key, _ACCOUNT_ID_COLUMN).agg(
            F.max(unix_date("sale_date")).alias("last_day")
        )
    )
    latest_day = last_sale_df.agg(F.max("last_day")).first()[0]
    if latest_day is None:
        return (
            last_sale_df.select(CUSTOMERS.key)
            .union(star.dimension(CUSTOMERS).select(CUSTOMERS.key))
            .distinct()
        )
    recent_df = last_sale_df.filter(col("last_day") > latest_day - RETENTION_DAYS)
    active_accounts_df = lookup_join(
        last_sale_df,
        recent_df.select(_ACCOUNT_ID_COLUMN).dropna().distinct(),
        [_ACCOUNT_ID_COLUMN],
        "semi",
    )
    return recent_df.union(active_accounts_df).select(CUSTOMERS.key).distinct()


@job
def erase_lapsed_customers(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write the customer, sales and date tables, nulling the PII of customers with no purchases for a year.

    The tables keep their names, so the job can run in place. Erased values are never written, and the
    files that held them are replaced. Returns each customer row as stored, with its order counts.
    """
    warehouse = open_warehouse(spark, target)
    star = Star(spark, source)
    active_keys_df = stage(_find_active_keys(star)).withColumn("erased", lit(False))

    def with_erased_flag(df: DataFrame) -> DataFrame:
        return lookup_join(df, active_keys_df, [CUSTOMERS.key]).fillna({"erased": True})

    def erase_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        masked_columns = {name: when(~col("erased"), col(name)) for name in columns}
        return with_erased_flag(df).withColumns(masked_columns).select(*df.columns)

    pii_columns = [
        name for name in CUSTOMERS.attributes if name not in RETAINED_ATTRIBUTES
    ]
    tables = {
        CUSTOMERS.table: erase_columns(star.dimension(CUSTOMERS), pii_columns),
        FACT_TABLE: erase_columns(star.sales, [_ACCOUNT_ID_COLUMN]),
        DATES.table: star.dimension(DATES),
    }
    with warehouse.load() as load:
        run_concurrently(
            spark,
            *(
                partial(load.replace, star.stored_name(table), df)
                for table, df in tables.items()
            ),
        )

    customers_df, sales_df = (
        warehouse.read(star.stored_name(table))
        for table in (CUSTOMERS.table, FACT_TABLE)
    )
    counts = {
        "orders_count": F.count("*"),
        "identified_orders": F.count(_ACCOUNT_ID_COLUMN),
    }
    order_counts_df = sales_df.groupBy(CUSTOMERS.key).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        with_erased_flag(customers_df)
        .join(order_counts_df, CUSTOMERS.key, "left")
        .fillna(0, list(counts))
    )
