"""Expose the star schema and its reports to other tools as catalog tables at stable locations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from tillstar.errors import ConfigurationError
from tillstar.jobs import job
from tillstar.operators.joins import union_all
from tillstar.plans.publishing import for_each_report, store_report
from tillstar.plans.reports import REPORTS
from tillstar.schema import STAR_TABLES
from tillstar.session import run_concurrently
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse

PUBLISHED_TABLES = (*STAR_TABLES, *(report.table for report in REPORTS))


def register_table(warehouse: Warehouse, table: str, name: str) -> None:
    """Register `name` as an external table in the session catalog, using the location and schema of `table`."""
    spark = warehouse.spark
    # Dropping an external table removes only its metadata; dropping a managed table or view would destroy it.
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ConfigurationError(
            f"the catalog already has a table or view {name} of its own"
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(
        name, warehouse.address(table), "parquet", warehouse.read(table).schema
    )


def _describe_columns(df: DataFrame, table: str, location: str) -> DataFrame:
    column_exprs = (
        f"""named_struct('column_name', '{name}', 'position', {position}, 'data_type', '{data_type}',
            'row_count', count(*), 'null_count', count(*) - count(`{name}`))"""
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    column_stats = df.selectExpr(f"array({', '.join(column_exprs)}) AS columns")
    return column_stats.select(
        lit(table).alias("table_name"),
        inline("columns"),
        lit(location).alias("address"),
    )


@job
def register_mart_catalog(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the star schema and its six reports to `target`, register them, and return their column metadata.

    Tables are registered in `namespace`, which defaults to the session's current namespace.
    Table names and locations are stable across reruns.
    """
    warehouse = open_warehouse(spark, target)
    star = Star(spark, source)
    with warehouse.load() as load:
        copy_tasks = (
            partial(load.replace, table, star.read(table)) for table in STAR_TABLES
        )
        run_concurrently(
            spark,
            partial(for_each_report, star, partial(store_report, load)),
            *copy_tasks,
        )
    if namespace:
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
        )

    def register_and_describe(table: str) -> DataFrame:
        name = f"{namespace}.{table}" if namespace else table
        register_table(warehouse, table, name)
        return _describe_columns(spark.table(name), table, warehouse.address(table))

    return union_all(map(register_and_describe, PUBLISHED_TABLES))
