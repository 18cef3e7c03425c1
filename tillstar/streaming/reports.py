"""Streaming reports. Totals are kept in the state store, so a late sale updates the period it belongs to."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    window,
)

from tillstar.functions.calendar import MONTH_COLUMNS, month_label, month_parts
from tillstar.jobs import job
from tillstar.operators.joins import union_all
from tillstar.operators.ordering import top_n_per_group
from tillstar.operators.totals import sum_sales, total_amount
from tillstar.plans.reports import format_monthly_report
from tillstar.schema import MEASURES
from tillstar.session import run_concurrently
from tillstar.sources.stores import Location, open_warehouse
from tillstar.sources.warehouse import WarehouseLoad
from tillstar.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    read_messages,
    run_stream,
    upsert,
    utc_day,
)

MONTHLY_SALES_TABLE = "live_time_sales"
TOP_PRODUCTS_TABLE = "live_top_products"
PRODUCT_LOG_TABLE = "product_totals_log"
CANDIDATES_TABLE = "top_product_contenders"
HOURLY_SALES_TABLE = "hourly_store_sales"

NUM_TOP_PRODUCTS = 10
MAX_CANDIDATES = 1_000

_PRODUCT_ID_COLUMN = "sale_product_id"


@job
def stream_time_report(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally update the monthly report from the till feed, writing only the months that changed."""
    warehouse = open_warehouse(spark, target)
    sales = read_messages(spark, source, pace, "sale_date", *MEASURES).withColumns(
        month_parts(col("sale_date"))
    )
    monthly_sales = format_monthly_report(sum_sales(sales, MONTH_COLUMNS))
    report = monthly_sales.withColumn(
        "sale_month", month_label(col("year"), col("month"))
    )

    def upsert_batch(load: WarehouseLoad, changed: DataFrame) -> None:
        upsert(load, MONTHLY_SALES_TABLE, changed, MONTH_COLUMNS, "sale_month")

    run_stream(report, warehouse, "months", upsert_batch, pace, "update")
    return warehouse.read(MONTHLY_SALES_TABLE).drop("sale_month")


def _select_top_candidates(product_totals: DataFrame) -> pa.Table:
    """Return the top rows through the existing or new cutoff row (`is_floor`), an upper bound on all omitted rows."""
    sort_order = [desc_nulls_last("total_sales_amount"), _PRODUCT_ID_COLUMN, "is_floor"]
    candidates = (
        product_totals.fillna({"is_floor": False})
        .orderBy(*sort_order)
        .limit(MAX_CANDIDATES + 1)
        .toArrow()
    )
    cutoff_index = [*candidates["is_floor"].to_pylist()[:MAX_CANDIDATES], True].index(
        True
    )
    candidates = candidates[: cutoff_index + 1].drop_columns("is_floor")
    return candidates.append_column(
        "is_floor",
        pa.array([i == cutoff_index for i in range(len(candidates))], pa.bool_()),
    )


def _update_top_products(load: WarehouseLoad, changed: DataFrame) -> None:
    """Update the top products from the `changed` totals and a bounded candidates table.

    No product outside that table ranks above its cutoff row. The full log of totals is rescanned only
    if returns push nearly all candidates below the cutoff.
    """
    spark, product_totals = changed.sparkSession, changed.withColumn(
        "is_floor", lit(False)
    )
    if load.exists(CANDIDATES_TABLE):
        existing = load.read(CANDIDATES_TABLE)
        stale_keys = changed.join(
            broadcast(existing), _PRODUCT_ID_COLUMN, "semi"
        ).select(_PRODUCT_ID_COLUMN, lit(False).alias("is_floor"))
        product_totals = union_all(
            [changed, existing.join(broadcast(stale_keys), stale_keys.columns, "anti")]
        )
    _, candidates = run_concurrently(
        spark,
        lambda: load.append(PRODUCT_LOG_TABLE, changed),
        lambda: _select_top_candidates(product_totals),
    )
    if any(candidates["is_floor"][:NUM_TOP_PRODUCTS].to_pylist()):
        latest_totals = top_n_per_group(
            load.read(PRODUCT_LOG_TABLE),
            [_PRODUCT_ID_COLUMN],
            [desc("orders_count")],
            1,
        )
        candidates = _select_top_candidates(
            latest_totals.select(*changed.columns, lit(False).alias("is_floor"))
        )
    top_products = candidates[:NUM_TOP_PRODUCTS].drop_columns("is_floor")
    top_products = top_products.add_column(
        0, "position", pa.array(range(1, len(top_products) + 1), pa.int32())
    )
    for table, arrow_table in (
        (CANDIDATES_TABLE, candidates),
        (TOP_PRODUCTS_TABLE, top_products),
    ):
        load.replace(table, spark.createDataFrame(arrow_table).coalesce(1))


@job
def stream_top_products(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the top ten products by revenue. Totals are retained for products that drop out."""
    warehouse = open_warehouse(spark, target)
    sales = read_messages(spark, source, pace, _PRODUCT_ID_COLUMN, *MEASURES).filter(
        isnotnull(_PRODUCT_ID_COLUMN)
    )
    product_totals = sum_sales(sales, [_PRODUCT_ID_COLUMN]).select(
        _PRODUCT_ID_COLUMN,
        "orders_count",
        col("total_quantity").alias("total_quantity_sold"),
        total_amount().alias("total_sales_amount"),
    )
    run_stream(
        product_totals, warehouse, "top_products", _update_top_products, pace, "update"
    )
    return warehouse.read(TOP_PRODUCTS_TABLE)


@job
def stream_hourly_store_sales(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain sales totals per store over one-hour windows that slide every 15 minutes."""
    warehouse = open_warehouse(spark, target)
    store_columns = ["store_name", "store_city"]
    sales = read_messages(spark, source, pace, *store_columns, *MEASURES)
    hourly_sales = sum_sales(
        sales, [window("sent_at", "1 hour", "15 minutes"), *store_columns]
    ).select(
        col("window.start").alias("period_start"),
        *store_columns,
        "orders_count",
        total_amount().alias("total_sales_amount"),
        utc_day("window.start").alias("period_day"),
    )

    def upsert_batch(load: WarehouseLoad, changed: DataFrame) -> None:
        upsert(
            load,
            HOURLY_SALES_TABLE,
            changed,
            ["period_start", *store_columns],
            "period_day",
        )

    run_stream(hourly_sales, warehouse, "hours", upsert_batch, pace, "update")
    return warehouse.read(HOURLY_SALES_TABLE).drop("period_day")
