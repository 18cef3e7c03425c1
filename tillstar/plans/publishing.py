"""Third job: compute the reports from the stored star schema and overwrite their tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillstar.jobs import job
from tillstar.operators.conform import conform_to_schema
from tillstar.operators.joins import union_all
from tillstar.operators.totals import sum_sales
from tillstar.plans import reports
from tillstar.plans.reports import Report
from tillstar.session import run_concurrently, materialize
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_store, open_target
from tillstar.sources.tables import TableStoreLoad
from tillstar.sources.warehouse import WarehouseLoad

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# Reports whose combined grouping keys have low cardinality share one scan of the fact table.
_SHARED_SCANS = (
    (reports.PRODUCT_SALES, reports.SUPPLIER_SALES, reports.PRODUCT_QUALITY),
    (reports.TIME_SALES, reports.STORE_SALES),
    (reports.CUSTOMER_SALES,),
)


def compute_report(star: Star, report: Report) -> DataFrame:
    """Compute a single report, preserving nulls."""
    return report.build(star, sum_sales(star.sales, report.grain))


def store_report(
    load: WarehouseLoad | TableStoreLoad, report: Report, rows: DataFrame
) -> DataFrame:
    """Conform `rows` to the report's schema, overwrite its table and log the row count."""
    stored_df = load.replace(
        report.table, conform_to_schema(rows, report.schema, report.table)
    )
    log.info("%s: %d rows", report.table, stored_df.count())
    return stored_df


def for_each_report(
    star: Star, publish: Callable[[Report, DataFrame], Any]
) -> list[Any]:
    """Build all six reports concurrently, call `publish` on each and return the results."""
    sales = star.sales

    def build_and_publish(report: Report, totals: DataFrame) -> Any:
        return publish(report, report.build(star, totals))

    def publish_group(group: tuple[Report, ...]) -> list[Any]:
        totals = sum_sales(
            sales, sorted({key for report in group for key in report.grain})
        )
        if len(group) > 1:
            totals = materialize(totals)
        return run_concurrently(
            sales.sparkSession,
            *(partial(build_and_publish, report, totals) for report in group),
        )

    group_results = run_concurrently(
        sales.sparkSession, *(partial(publish_group, group) for group in _SHARED_SCANS)
    )
    return list(chain.from_iterable(group_results))


def write_reports(
    spark: SparkSession, source: Location, target: Location | None
) -> None:
    """Overwrite all six report tables in a single load."""
    with open_target(spark, target).load() as load:
        for_each_report(Star(spark, source), partial(store_report, load))


def _select_common_metrics(report: Report, report_df: DataFrame) -> DataFrame:
    """Select the metrics shared by all reports, using standardized column names."""
    group_key = (
        expr("year * 100 + month")
        if report is reports.TIME_SALES
        else col(report.grain[0])
    )
    column_mapping = {
        "total_quantity_sold": "total_quantity",
        "total_sales_amount": "total_amount",
        "total_spent": "total_amount",
    }
    return report_df.withColumnsRenamed(column_mapping).select(
        lit(report.table).alias("report_name"),
        group_key.cast("bigint").alias("group_key"),
        "orders_count",
        "total_quantity",
        "total_amount",
    )


@job
def publish_reports(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite the six report tables and return the key and totals of every row written."""
    store = open_target(spark, target)
    write_reports(spark, source, store)
    return union_all(
        _select_common_metrics(report, store.read(report.table))
        for report in reports.REPORTS
    )


def _publish_report(
    spark: SparkSession, source: Location, target: Location | None, report: Report
) -> DataFrame:
    report_df = materialize(
        report.in_order(compute_report(Star(spark, source), report))
    )
    with open_target(spark, target).load() as load:
        store_report(load, report, report_df)
    return report_df


@job
def report_product_sales(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Publish and return the top ten products by revenue."""
    return _publish_report(spark, source, target, reports.PRODUCT_SALES)


@job
def report_customer_sales(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Publish and return the top ten customers by total spend, with their average order value."""
    return _publish_report(spark, source, target, reports.CUSTOMER_SALES)


@job
def report_time_sales(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Publish and return order count, units sold, revenue and average order value by month."""
    return _publish_report(spark, source, target, reports.TIME_SALES)


@job
def report_store_sales(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Publish and return the top five stores by revenue, with their average order value."""
    return _publish_report(spark, source, target, reports.STORE_SALES)


@job
def report_supplier_sales(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Publish and return the top five suppliers by revenue, with their distinct product count."""
    return _publish_report(spark, source, target, reports.SUPPLIER_SALES)


@job
def report_product_quality(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Publish and return the rating, reviews and sales of every product sold, highest rated first."""
    return _publish_report(spark, source, target, reports.PRODUCT_QUALITY)


def _store_report(
    spark: SparkSession, source: Location, target: Location | None, report: Report
) -> DataFrame:
    store = open_target(spark, target)
    with store.load() as load:
        store_report(load, report, compute_report(Star(spark, source), report))
    return store.read(report.table)


@job
def conform_report_to_sink(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Publish the customer report for all customers and return the stored table, which has no numeric nulls."""
    full_report = replace(
        reports.CUSTOMER_SALES,
        table="report_all_customers",
        build=reports.all_customers,
    )
    return _store_report(spark, source, target, full_report)


@job
def preview_report(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Return five rows of the product report, publishing it first if its table does not exist."""
    report = reports.PRODUCT_SALES
    store = open_store(spark, target or source)
    stored_df = (
        store.read(report.table)
        if store.exists(report.table)
        else _store_report(spark, source, target, report)
    )
    return stored_df.limit(PREVIEW_ROWS)
