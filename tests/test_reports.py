"""Tests for report sort order, schema enforcement and atomic table replacement."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import (
    make_date_rows,
    column,
    executed_plan,
    facts,
    stop_before_writing,
    collect_tuples,
    write_tables,
)
from tillstar.errors import MissingColumnsError
from tillstar.operators.conform import conform_to_schema
from tillstar.plans import publishing
from tillstar.plans.reports import PRODUCT_QUALITY, PRODUCT_SALES, REPORTS, TIME_SALES
from tillstar.sources.star import Star
from tillstar.sources.stores import read_table, replace_table
from tillstar.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write sales for seven products. The first three tie after rounding, and one has only null measures."""
    amounts = {3: 5.004, 1: 4.996, 2: 5.0, 4: None, 5: -1.0, 6: 9.0, 7: 0.5}
    date_keys = {1: 20240131, 2: 20231231}
    ratings = {
        1: (4.005, 1),
        2: (4.01, 7),
        3: (math.nan, None),
        4: (None, None),
        5: (None, 3),
        6: (4.01, None),
    }
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        mart_sales=facts(
            {
                "product_key": key,
                "sale_total_price": amount,
                "date_key": date_keys.get(key),
            }
            for key, amount in amounts.items()
        ),
        mart_products=[
            {"product_key": key, "product_rating": rating, "product_reviews": reviews}
            for key, (rating, reviews) in ratings.items()
        ],
        mart_dates=make_date_rows(date(2023, 12, 31), 32),
    )


def test_product_sales_breaks_ties_by_lowest_key_and_fills_nulls_after_ranking(
    spark, shop, tmp_path
):
    result = publishing.report_product_sales(spark, shop, tmp_path).collect()
    assert [row.product_key for row in result] == [6, 1, 2, 3, 7, 5, 4]
    assert tuple(result[-1]) == (4, None, None, None, 1, None, None, None)
    stored = read_table(spark, tmp_path, PRODUCT_SALES.table)
    assert collect_tuples(stored.filter("product_key = 4")) == [
        (4, None, None, None, 1, 0, 0.0, 0.0)
    ]


def test_time_sales_sorts_by_month_with_nulls_first(spark, shop, tmp_path):
    result = publishing.report_time_sales(spark, shop, tmp_path).collect()
    assert [row[:4] for row in result] == [
        (None, None, None, 5),
        (2023, 4, 12, 1),
        (2024, 1, 1, 1),
    ]
    assert column(read_table(spark, tmp_path, TIME_SALES.table), "year") == [
        0,
        2023,
        2024,
    ]


def test_product_quality_sorts_by_rating_desc_and_preserves_null_ratings(
    spark, shop, tmp_path, many_partitions
):
    result = publishing.report_product_quality(spark, shop, tmp_path).collect()
    assert [row.product_key for row in result] == [3, 2, 1, 6, 5, 4, 7]
    stored = read_table(spark, tmp_path, PRODUCT_QUALITY.table)
    assert collect_tuples(stored.filter("product_key = 4")) == [
        (4, None, None, None, None, None, 1, 0, 0.0)
    ]


def test_reports_are_replaced_atomically_with_declared_schemas(
    spark, shop, tmp_path, job_log
):
    replace_table(spark.range(99), tmp_path, PRODUCT_SALES.table)
    with stop_before_writing(TIME_SALES.table):
        publishing.write_reports(spark, shop, tmp_path)
    assert Warehouse(spark, tmp_path).tables() == [PRODUCT_SALES.table]
    assert read_table(spark, tmp_path, PRODUCT_SALES.table).count() == 99

    publishing.write_reports(spark, shop, tmp_path)
    for report, row_count in zip(REPORTS, (7, 1, 3, 1, 1, 7)):
        stored = pq.read_table(tmp_path / report.table)
        assert spark.createDataFrame(stored).schema == StructType.fromDDL(report.schema)
        assert stored.num_rows == row_count
        assert f"{report.table}: {row_count} rows" in job_log.text


def test_conform_to_schema_reorders_casts_fills_nulls_and_rejects_missing_columns(
    spark,
):
    df = spark.createDataFrame(
        [("extra", None, None, 3)], "d string, c int, b double, a int"
    )
    assert collect_tuples(
        conform_to_schema(df, "a double, b bigint NOT NULL, c string")
    ) == [(3.0, 0, None)]
    with pytest.raises(MissingColumnsError, match="top lacks columns: e"):
        conform_to_schema(df, "a int, e int", "top")


def test_preview_returns_five_rows_from_published_table(spark, shop, empty, tmp_path):
    first = collect_tuples(publishing.preview_report(spark, shop, tmp_path))
    second = collect_tuples(publishing.preview_report(spark, empty, tmp_path))
    stored = set(collect_tuples(read_table(spark, tmp_path, PRODUCT_SALES.table)))
    assert (
        len(stored.intersection(first))
        == len(stored.intersection(second))
        == len(first)
        == len(second)
        == 5
    )


def test_top_n_report_pushes_key_filter_down_to_dimension_scan(spark, shop, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "In(product_key" in executed_plan(
        publishing.compute_report(Star(spark, shop), PRODUCT_SALES)
    )


def test_sales_are_column_pruned_and_aggregated_before_join(spark, shop):
    plan = executed_plan(publishing.compute_report(Star(spark, shop), PRODUCT_QUALITY))
    assert (
        "struct<product_key:bigint,sale_quantity:int,sale_total_price:double>" in plan
    )
    assert plan.index("Join") < plan.index("HashAggregate")
