"""Attribute history: current products (SCD Type 1), customer history (SCD Type 2) and as-of price lookups.

Each job first reduces its input to at most one row per id and day. This bounds each window partition
by the number of days, regardless of how many sales an id has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillstar.jobs import job
from tillstar.operators.cleansing import typed
from tillstar.operators.dimensions import attribute_order
from tillstar.operators.joins import lookup_join, union_all
from tillstar.operators.ordering import top_n_per_group
from tillstar.schema import CUSTOMERS, FEED_TABLE, RAW_TABLE
from tillstar.session import materialize
from tillstar.sources.stores import (
    Location,
    open_store,
    open_warehouse,
    read_table,
    replace_table,
)

CURRENT_PRODUCTS_TABLE = "current_products"
CUSTOMER_HISTORY_TABLE = "customer_history"

_PRODUCT_ID_COLUMN = "sale_product_id"
_PRODUCT_STATE_COLUMNS = ("product_price", "product_quantity", "product_name")

# Sort key for the latest record. Landing rows have no message id, so feed rows from the same day take precedence.
_PRECEDENCE_COLUMNS = ("as_of", "message_id", *_PRODUCT_STATE_COLUMNS)


def _extract_product_updates(df: DataFrame) -> DataFrame:
    updates_df = typed(
        df, _PRODUCT_ID_COLUMN, "sale_date", "message_id", *_PRODUCT_STATE_COLUMNS
    ).withColumnRenamed("sale_date", "as_of")
    return updates_df.dropna(subset=[_PRODUCT_ID_COLUMN, "as_of"]).withColumn(
        "landed", isnull("message_id")
    )


def _get_latest_per_product(updates_df: DataFrame) -> DataFrame:
    """Return the latest record per product. The max aggregate is unaffected by duplicates and arrival order."""
    latest_df = updates_df.groupBy(_PRODUCT_ID_COLUMN).agg(
        F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
        F.max("landed").alias("landed"),
    )
    return latest_df.select(_PRODUCT_ID_COLUMN, "winner.*", "landed")


@job
def upsert_current_products(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Upsert the point-of-sale feed into `current_products`. Late-arriving messages never overwrite newer values.

    On the first run, the table is initialized from the landing rows.
    """
    store = open_store(spark, source)
    warehouse = open_warehouse(spark, target)
    if not warehouse.exists(CURRENT_PRODUCTS_TABLE):
        raw_df = store.read(RAW_TABLE).withColumn(
            "message_id", lit(None).cast("bigint")
        )
        replace_table(
            _get_latest_per_product(_extract_product_updates(raw_df)),
            warehouse,
            CURRENT_PRODUCTS_TABLE,
        )
    combined_df = union_all(
        [
            warehouse.read(CURRENT_PRODUCTS_TABLE),
            _extract_product_updates(store.read(FEED_TABLE)),
        ]
    )
    action = (
        when(~col("landed"), "inserted")
        .when(isnotnull("message_id"), "updated")
        .otherwise("kept")
    )
    return replace_table(
        _get_latest_per_product(combined_df), warehouse, CURRENT_PRODUCTS_TABLE
    ).select(
        _PRODUCT_ID_COLUMN,
        "product_name",
        "product_price",
        "product_quantity",
        "as_of",
        action.alias("action"),
    )


def build_customer_history(raw_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, adding a version whenever a customer's most frequent daily attribute tuple changes."""
    keys = ["sale_customer_id", "sale_date"]
    grouped = (
        typed(raw_df, *keys, *CUSTOMERS.attributes)
        .dropna(subset=keys)
        .groupBy(*keys, *CUSTOMERS.attributes)
    )
    daily_df = top_n_per_group(
        grouped.count(), keys, [desc("count"), *attribute_order(CUSTOMERS)], 1
    )

    window = Window.partitionBy("sale_customer_id").orderBy("sale_date")
    state = struct(*CUSTOMERS.attributes)
    changes_df = daily_df.withColumn(
        "unchanged", state.eqNullSafe(lag(state).over(window))
    ).filter("NOT unchanged")
    return changes_df.select(
        "sale_customer_id",
        row_number().over(window).alias("version"),
        col("sale_date").alias("valid_from"),
        lead("sale_date").over(window).alias("valid_to"),
        *CUSTOMERS.attributes,
    )


@job
def customer_history(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `customer_history` with one version per attribute change, each with its validity period."""
    return replace_table(
        build_customer_history(read_table(spark, source, RAW_TABLE)),
        target,
        CUSTOMER_HISTORY_TABLE,
    )


@job
def price_as_of_sale(spark: SparkSession, source: Location) -> DataFrame:
    """As-of join each feed message to its product's lowest list price on the latest prior day with a valid price."""
    store = open_store(spark, source)
    keys = [_PRODUCT_ID_COLUMN, "sale_date"]
    messages_df = materialize(
        typed(store.read(FEED_TABLE), "message_id", *keys, "product_price").distinct()
    )
    prices_df = union_all(
        [
            messages_df.drop("message_id"),
            typed(store.read(RAW_TABLE), *keys, "product_price"),
        ]
    )

    price = col("product_price")
    daily_df = prices_df.groupBy(*keys).agg(
        F.min(when(F.abs(price) < float("inf"), price)).alias("lowest")
    )
    observation = when(
        isnotnull(_PRODUCT_ID_COLUMN) & isnotnull("sale_date") & isnotnull("lowest"),
        struct(
            col("sale_date").alias("prior_date"), col("lowest").alias("prior_price")
        ),
    )
    window = (
        Window.partitionBy(_PRODUCT_ID_COLUMN)
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_prices_df = daily_df.select(
        *keys, last(observation, ignorenulls=True).over(window).alias("prior")
    )
    return lookup_join(messages_df, prior_prices_df, keys).select(
        *messages_df.columns, "prior.*"
    )
