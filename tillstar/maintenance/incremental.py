"""Incrementally load a new landing batch into existing warehouse tables.

Each job stores its tables in a target warehouse and initializes them from the source star schema on
first use. A batch marker is committed atomically with the batch's rows, so loads are idempotent:
rerunning a batch or restarting after a failure neither loses nor duplicates data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, every, isnotnull, lit, some, when

from tillstar.errors import require_equal_counts
from tillstar.functions.calendar import MONTH_COLUMNS, date_key, month_parts
from tillstar.functions.text import fingerprint
from tillstar.jobs import job
from tillstar.operators import dimensions
from tillstar.operators.cleansing import typed
from tillstar.operators.joins import union_all, prefilter_by_batch_keys
from tillstar.operators.totals import TOTAL_COLUMNS, roll_up, sum_sales
from tillstar.plans.landing import read_landing
from tillstar.plans.reports import format_monthly_report, roll_up_by_month
from tillstar.plans.star import select_dimension_attributes, numbered_sales
from tillstar.schema import (
    ATTRIBUTE_DIMENSIONS,
    CUSTOMERS,
    DATES,
    FACT_COLUMNS,
    FACT_TABLE,
    MEASURES,
    RAW_COLUMNS,
    STAR_TABLES,
    Dimension,
)
from tillstar.session import run_concurrently, stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_warehouse
from tillstar.sources.warehouse import WarehouseLoad, Warehouse

log = logging.getLogger(__name__)

MONTHLY_TABLE = "monthly_sales"

# Stored alongside the report columns so that later batches are added to unrounded sums.
_STATE_COLUMNS = ("amount", "amounts_count")


def compute_batch_fingerprint(raw: DataFrame) -> str:
    """Return a content-based identifier for a batch. Requires one scan."""
    return raw.agg(fingerprint(RAW_COLUMNS)).first()[0]


def copy_missing_tables(
    star: Star, warehouse: Warehouse, tables: Sequence[str]
) -> None:
    """Copy `tables` from the star schema to the warehouse, skipping any that already exist."""
    with warehouse.load() as load:

        def copy_table(table: str) -> None:
            load.replace(table, star.read(table))

        run_concurrently(
            warehouse.spark,
            *(
                partial(copy_table, table)
                for table in tables
                if not warehouse.exists(table)
            ),
        )


def extend_dimension(
    load: WarehouseLoad, sales: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append new members from typed `sales` to a dimension and return the batch's distinct members with their keys.

    Existing members are prefiltered so that only potential matches are shuffled.
    """
    existing = load.read(dimension.table)

    def match_batch_members() -> DataFrame:
        batch_members = stage(sales.select(*dimension.attributes).distinct())
        return stage(
            dimensions.match_members(
                batch_members,
                prefilter_by_batch_keys(existing, batch_members, dimension.attributes),
                dimension,
            )
        )

    matched, max_key = run_concurrently(
        existing.sparkSession,
        match_batch_members,
        lambda: dimensions.get_max_key(existing, dimension.key),
    )
    new_members = load.append(
        dimension.table, dimensions.build_new_members(matched, dimension, max_key)
    )
    return matched.filter(isnotnull(dimension.key)).unionByName(new_members)


@job
def merge_dim_customers(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Insert new customers from the landing table into the dimension, preserving existing keys."""
    warehouse = open_warehouse(spark, target)
    copy_missing_tables(Star(spark, source), warehouse, [CUSTOMERS.table])
    existing = warehouse.read(CUSTOMERS.table)
    max_key = dimensions.get_max_key(existing, CUSTOMERS.key)
    matched = dimensions.match_members(
        select_dimension_attributes(read_landing(spark, source), CUSTOMERS),
        existing,
        CUSTOMERS,
    )
    with warehouse.load() as load:
        load.append(
            CUSTOMERS.table, dimensions.build_new_members(matched, CUSTOMERS, max_key)
        )
    return warehouse.read(CUSTOMERS.table).withColumn(
        "is_new", col(CUSTOMERS.key) > max_key
    )


def _append_batch(load: WarehouseLoad, raw: DataFrame) -> list[int]:
    """Extend the dimensions, append the sales, and return their first and last `sale_key`."""
    max_key = dimensions.get_max_key(load.read(FACT_TABLE), "sale_key")

    def extend_from_batch(dimension: Dimension) -> DataFrame:
        return extend_dimension(
            load, select_dimension_attributes(raw, dimension), dimension
        )

    def extend_dates() -> DataFrame:
        load.append(
            DATES.table,
            dimensions.build_missing_dates(
                select_dimension_attributes(raw, DATES), load.read(DATES.table)
            ),
        )
        return load.read(DATES.table)

    row_count, numbered, dates, *members = run_concurrently(
        raw.sparkSession,
        raw.count,
        partial(numbered_sales, raw, max_key),
        extend_dates,
        *(partial(extend_from_batch, dimension) for dimension in ATTRIBUTE_DIMENSIONS),
    )
    keyed_sales = dimensions.replace_digests_with_keys(
        numbered, dict(zip(ATTRIBUTE_DIMENSIONS, members))
    )
    keyed_sales = dimensions.with_date_key(keyed_sales, dates)
    facts = keyed_sales.withColumn(
        DATES.key, coalesce(DATES.key, date_key(col("sale_date")))
    )
    require_equal_counts(
        "the appended sales",
        load.append(FACT_TABLE, facts.select(*FACT_COLUMNS)).count(),
        row_count,
    )
    log.info("%s: %d rows appended", FACT_TABLE, row_count)
    return [max_key + 1, max_key + row_count]


@job
def append_sales_to_star(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Append the landing batch to the star schema and return the fact table with the batch's rows flagged `is_new`.

    Each batch is loaded only once, identified by `batch_id` or, if omitted, by its content fingerprint.
    """
    warehouse = open_warehouse(spark, target)
    raw = read_landing(spark, source)
    resolved_batch_id, _ = run_concurrently(
        spark,
        lambda: batch_id or compute_batch_fingerprint(raw),
        lambda: copy_missing_tables(Star(spark, source), warehouse, STAR_TABLES),
    )
    batch_marker = f"{FACT_TABLE} batch {resolved_batch_id}"
    if warehouse.mark(batch_marker) is None:
        with warehouse.load() as load:
            load.mark(batch_marker, _append_batch(load, raw))
    return warehouse.read(FACT_TABLE).withColumn(
        "is_new", col("sale_key").between(*warehouse.mark(batch_marker))
    )


def merge_months(report: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge a landing batch into the monthly report, recording the `action` taken for each month."""
    sales = typed(raw, "sale_date", *MEASURES).withColumns(
        month_parts(col("sale_date"))
    )
    existing_totals = report.select(
        *MONTH_COLUMNS, *TOTAL_COLUMNS, lit(False).alias("in_batch")
    )
    batch_totals = sum_sales(sales, MONTH_COLUMNS, lit(True).alias("in_batch"))
    action = (
        when(every("in_batch"), "inserted")
        .when(some("in_batch"), "updated")
        .otherwise("kept")
    )
    return format_monthly_report(
        roll_up(
            union_all([existing_totals, batch_totals]),
            MONTH_COLUMNS,
            action.alias("action"),
        ),
        "action",
        *_STATE_COLUMNS,
    )


@job
def refresh_time_report(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Update the stored monthly report from the landing table without rescanning historical sales.

    Each batch is applied only once, identified by `batch_id` or, if omitted, by its content fingerprint.
    """
    warehouse = open_warehouse(spark, target)
    raw = read_landing(spark, source)

    def ensure_report() -> None:
        if not warehouse.exists(MONTHLY_TABLE):
            star = Star(spark, source)
            historical_totals = roll_up_by_month(
                star, sum_sales(star.sales, [DATES.key])
            )
            with warehouse.load() as load:
                load.replace(
                    MONTHLY_TABLE,
                    format_monthly_report(historical_totals, *_STATE_COLUMNS),
                )

    resolved_batch_id, _ = run_concurrently(
        spark, lambda: batch_id or compute_batch_fingerprint(raw), ensure_report
    )
    batch_marker = f"{MONTHLY_TABLE} batch {resolved_batch_id}"
    if warehouse.mark(batch_marker) is None:
        with warehouse.load() as load:
            load.replace(
                MONTHLY_TABLE, merge_months(warehouse.read(MONTHLY_TABLE), raw)
            )
            load.mark(batch_marker, True)
    return warehouse.read(MONTHLY_TABLE).drop(*_STATE_COLUMNS)
