"""The star schema has one fact row per landing row, with surrogate keys that resolve to its attributes."""

import random

import pytest
from pyspark.sql.functions import length, xxhash64

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    measure_shuffle_write,
    stop_before_writing,
    write_tables,
)
from tillstar.errors import RowCountMismatchError
from tillstar.operators import dimensions
from tillstar.plans.crosscheck import FACT_ROWS, STAR_SUMMARY
from tillstar.plans.landing import type_raw_sales
from tillstar.plans.star import (
    ATTRIBUTES,
    build_fact_sales,
    flatten_star,
    lookup_dimension_keys,
    summarize_star,
    write_star,
)
from tillstar.schema import FACT_TABLE, MEASURES, STAR_TABLES
from tillstar.sources.star import Star
from tillstar.sources.warehouse import Warehouse


def test_fact_rows_have_consecutive_sale_keys_and_expected_dimension_keys(
    on_all_tables,
):
    def check(spark, tables):
        fact = build_fact_sales(spark, tables)
        assert_matches_sql(fact.drop("sale_key"), tables, FACT_ROWS)
        assert column(fact, "sale_key") == list(range(1, fact.count() + 1))

    on_all_tables(check)


def test_failed_rebuild_preserves_existing_star_and_rerun_loads_all_rows(
    spark, awkward, tmp_path, job_log
):
    old_source = write_tables(
        tmp_path / "earlier", raw_sales=[{"sale_date": "1/2/2024"}]
    )
    mart = tmp_path / "mart"
    write_star(spark, old_source, mart)
    with stop_before_writing(FACT_TABLE):
        write_star(spark, awkward, mart)
    assert_matches_sql(summarize_star(Star(spark, mart)), old_source, STAR_SUMMARY)

    write_star(spark, awkward, mart)
    assert Warehouse(spark, mart).tables() == sorted(STAR_TABLES)
    assert "raw_sales: 422 rows, fact_sales: 422 rows" in job_log.text
    columns = ["sale_date", *MEASURES, *ATTRIBUTES]
    assert_same_rows(
        flatten_star(spark, mart).select(columns),
        type_raw_sales(spark, awkward).select(columns),
    )


def test_same_text_split_differently_across_columns_gets_distinct_keys(spark, tmp_path):
    names = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    write_tables(
        tmp_path,
        raw_sales=[
            {"seller_first_name": first, "seller_last_name": last}
            for first, last in names
        ],
    )
    assert column(build_fact_sales(spark, tmp_path), "seller_key") == [1, 2, 3, 4, 5, 6]


def test_hash_collision_fails_load_instead_of_assigning_wrong_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        dimensions, "digest", lambda columns, seed: xxhash64(length(columns[0]))
    )
    write_tables(tmp_path, raw_sales=[{"store_name": "a"}, {"store_name": "b"}])
    with pytest.raises(RowCountMismatchError):
        build_fact_sales(spark, tmp_path, tmp_path)
    assert not Warehouse(spark, tmp_path).exists(FACT_TABLE)
    with pytest.raises(RowCountMismatchError):
        lookup_dimension_keys(spark, tmp_path)


def test_key_lookup_shuffles_only_deduplicated_attributes(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    descriptions = [random.Random(seed).randbytes(40_000).hex() for seed in range(3)]
    write_tables(
        tmp_path,
        raw_sales=[{"product_description": text} for text in descriptions] * 100,
    )
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: lookup_dimension_keys(spark, tmp_path).collect()
    )
    assert shuffle_bytes < 2 * sum(map(len, descriptions))
