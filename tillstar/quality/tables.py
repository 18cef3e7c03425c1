"""Post-load checks for table existence and the referential integrity of the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillstar.jobs import job
from tillstar.operators.joins import union_all
from tillstar.operators.key_usage import count_key_usage
from tillstar.schema import DIMENSIONS, RAW_TABLE, STAR_TABLES
from tillstar.session import run_concurrently
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, Store


def get_table_stats(store: Store, tables: Sequence[str]) -> DataFrame:
    """Return whether each table exists, with its row and column counts (null for missing tables)."""

    def get_stats(table: str) -> DataFrame:
        table_name = lit(table).alias("table_name")
        if not store.exists(table):
            missing_table_sql = "SELECT false AS present, bigint(NULL) AS row_count, int(NULL) AS column_count"
            return store.spark.sql(missing_table_sql).select(table_name, "*")
        df = store.read(table)
        return df.agg(
            table_name,
            lit(True).alias("present"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return union_all(
        run_concurrently(store.spark, *(partial(get_stats, table) for table in tables))
    )


@job
def audit_table_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Check that the landing table and the seven star schema tables exist, and count their rows."""
    star = Star(spark, source)
    return get_table_stats(star.store, [RAW_TABLE, *map(star.stored_name, STAR_TABLES)])


@job
def star_integrity_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Count null and dangling foreign keys, unreferenced rows and duplicate attribute tuples per dimension."""
    star = Star(spark, source)
    dimensions = {dimension: star.dimension(dimension) for dimension in DIMENSIONS}
    key_stats = (
        count_key_usage(star.sales, dimensions)
        .groupBy("table_name")
        .agg(
            expr("sum(members) AS dimension_rows"),
            expr("sum(if(key IS NULL, sales, 0)) AS null_key_sales"),
            expr(
                "sum(if(key IS NOT NULL AND members = 0, sales, 0)) AS dangling_sales"
            ),
            expr("count_if(key IS NOT NULL AND members = 0) AS dangling_keys"),
            expr("sum(if(key IS NULL OR sales = 0, members, 0)) AS unused_rows"),
        )
    )
    distinct_counts = union_all(
        dimension_df.select(*dimension.attributes)
        .distinct()
        .agg(
            lit(dimension.table).alias("table_name"),
            lit(star.stored_name(dimension.table)).alias("dimension"),
            count("*").alias("distinct_tuples"),
        )
        for dimension, dimension_df in dimensions.items()
    )
    return key_stats.join(distinct_counts, "table_name").selectExpr(
        "dimension",
        *key_stats.columns[1:],
        "dimension_rows - distinct_tuples AS repeated_tuples",
    )
