"""Tests that published tables resolve by name and location, and that the snowflake schema denormalizes to the star."""

import pytest

from tests.support import assert_same_rows, read_plain_parquet, collect_tuples
from tillstar.errors import ConfigurationError
from tillstar.plans import snowflake
from tillstar.plans.catalog import (
    PUBLISHED_TABLES,
    register_mart_catalog,
    register_table,
)
from tillstar.schema import FACT_TABLE
from tillstar.sources.star import Star
from tillstar.sources.stores import read_table, replace_table
from tillstar.sources.warehouse import Warehouse

TYPE_NAMES = {
    "int64": "bigint",
    "int32": "int",
    "double": "double",
    "string": "string",
    "date32[day]": "date",
}


def test_table_names_and_locations_resolve_to_latest_run(
    spark, sample, awkward, tmp_path
):
    register_mart_catalog(spark, sample, tmp_path, "published")
    catalog_df = register_mart_catalog(spark, awkward, tmp_path, "published")
    expected = []
    for table in PUBLISHED_TABLES:
        arrow_table = read_plain_parquet(tmp_path / table)
        location = f"file:{tmp_path / table}"
        for position, (name, values) in enumerate(
            zip(arrow_table.column_names, arrow_table.columns), start=1
        ):
            data_type = TYPE_NAMES[str(values.type)]
            expected.append(
                (
                    table,
                    name,
                    position,
                    data_type,
                    len(values),
                    values.null_count,
                    location,
                )
            )
    assert_same_rows(catalog_df, expected)
    assert_same_rows(
        spark.sql(f"SELECT * FROM published.{FACT_TABLE}"), Star(spark, awkward).sales
    )


def test_empty_tables_preserve_schema(spark, empty):
    catalog_df = register_mart_catalog(spark, empty, namespace="nothing_sold")
    assert set(
        collect_tuples(catalog_df.select("table_name", "row_count", "null_count"))
    ) == {(t, 0, 0) for t in PUBLISHED_TABLES}


def test_register_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    replace_table(spark.range(1), tmp_path, "precious")
    with pytest.raises(ConfigurationError, match="of its own"):
        register_table(Warehouse(spark, tmp_path), "precious", "precious")
    assert spark.table("precious").count() == 3


def test_joining_snowflake_lookups_reconstructs_star_dimensions(
    spark, awkward, tmp_path
):
    snowflake.build_snowflake_schema(spark, awkward, tmp_path)
    lookup_dfs = {
        lookup: read_table(spark, tmp_path, table)
        for lookup, table in snowflake.LOOKUP_TABLES.items()
    }
    lookup_dfs[snowflake.CITIES] = lookup_dfs[snowflake.CITIES].join(
        lookup_dfs[snowflake.COUNTRIES], "country_key"
    )
    for dimension, columns_by_lookup in snowflake.NORMALIZED_ATTRIBUTES.items():
        df = read_table(spark, tmp_path, snowflake.snowflake_table_name(dimension))
        for lookup, columns in columns_by_lookup.items():
            df = df.join(
                lookup_dfs[lookup].select(*lookup.columns).toDF(lookup.key, *columns),
                lookup.key,
            )
        assert_same_rows(
            df.select(*dimension.columns), Star(spark, awkward).dimension(dimension)
        )
