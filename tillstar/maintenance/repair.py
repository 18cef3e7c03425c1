"""Restore referential integrity after star schema tables were replaced separately, and compact small files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    regexp_extract,
    try_to_date,
    when,
)

from tillstar.functions.calendar import date_parts
from tillstar.jobs import job
from tillstar.operators.joins import union_all
from tillstar.operators.key_usage import count_key_usage
from tillstar.schema import DATES, DIMENSIONS, Dimension
from tillstar.session import run_concurrently, materialize
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_warehouse

SMALL_FILE_BYTES = 8 << 20


def _parse_date_key(key: Column) -> Column:
    return when(
        key.between(1000_01_01, 9999_12_31), try_to_date(key.cast("string"), "yyyyMMdd")
    )


@job
def repair_dangling_keys(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Add a placeholder dimension row for each dangling foreign key so that inner joins do not drop sales.

    Placeholders have null attributes, except that a date key encoding a valid date gets its calendar
    values. All six dimensions are replaced atomically, using the source table names so the job can run
    in place. Returns the added keys and the number of sales referencing each.
    """
    warehouse = open_warehouse(spark, target)
    star = Star(spark, source)
    existing = {dimension: star.dimension(dimension) for dimension in DIMENSIONS}
    dangling_keys = materialize(
        count_key_usage(star.sales, existing)
        .filter("key IS NOT NULL AND members = 0")
        .select(
            "table_name",
            col("key").alias("added_key"),
            when(col("table_name") == DATES.table, _parse_date_key(col("key"))).alias(
                "sale_date"
            ),
            col("sales").alias("orders_count"),
        )
    )

    def add_placeholders(dimension: Dimension) -> DataFrame:
        key = col("added_key").cast(existing[dimension].schema[dimension.key].dataType)
        placeholders = dangling_keys.filter(col("table_name") == dimension.table)
        placeholders = placeholders.withColumns(
            {**date_parts(col("sale_date")), dimension.key: key}
        )
        return union_all([existing[dimension], placeholders]).select(
            *existing[dimension].columns
        )

    with warehouse.load() as load:
        run_concurrently(
            spark,
            *(
                partial(
                    load.replace, star.stored_name(dim.table), add_placeholders(dim)
                )
                for dim in DIMENSIONS
            ),
        )
    return dangling_keys


@job
def compact_warehouse(spark: SparkSession, source: Location) -> DataFrame:
    """Compact tables fragmented into small files by appends, and return their file counts before compaction."""
    warehouse = open_warehouse(spark, source)
    compacted = []
    for table in warehouse.tables():
        df = warehouse.read(table)
        directory = regexp_extract("file_path", "(.*)/", 1)
        files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
        file_count, directory_count, avg_file_size = files.agg(
            count("*"), count_distinct(directory), avg("file_size")
        ).first()
        if file_count > directory_count and avg_file_size < SMALL_FILE_BYTES:
            last_column = df.columns[-1]
            partition_by = (
                last_column
                if warehouse.root.find_last(
                    f"{warehouse.folder(table)}/{last_column}=*"
                )
                else None
            )
            with warehouse.load() as load:
                load.replace(
                    table, df if partition_by else df.hint("rebalance"), partition_by
                )
            compacted.append((table, file_count))
    return spark.createDataFrame(compacted, "table_name string, files_before bigint")
