"""Compare the foreign keys in sales with the keys in dimension tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillstar.operators.joins import union_all
from tillstar.schema import Dimension


def count_key_usage(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count the `sales` and dimension `members` for each `table_name` and `key`.

    A single scan of the sales covers all dimensions, with no joins. Every table gets a row for the
    null key, so even empty tables appear in summaries.
    """
    tables_sql = ", ".join(f"'{dimension.table}'" for dimension in dimensions)
    keys_sql = ", ".join(
        f"'{dimension.table}', bigint({dimension.key})" for dimension in dimensions
    )
    fact_keys = sales.selectExpr(
        f"stack({len(dimensions)}, {keys_sql}) AS (table_name, key)", "1 AS sale"
    )
    dimension_keys = [
        members.selectExpr(
            f"'{dimension.table}' AS table_name",
            f"bigint({dimension.key}) AS key",
            "1 AS member",
        )
        for dimension, members in dimensions.items()
    ]
    all_tables = sales.sparkSession.sql(
        f"SELECT explode(array({tables_sql})) AS table_name"
    )
    return (
        union_all([fact_keys, *dimension_keys, all_tables])
        .groupBy("table_name", "key")
        .agg(count("sale").alias("sales"), count("member").alias("members"))
    )
