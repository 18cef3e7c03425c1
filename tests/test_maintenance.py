"""Incremental loads can be rerun or interrupted without losing, duplicating or re-keying rows."""

import shutil
from datetime import UTC, date, datetime

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_date_rows,
    column,
    list_data_files,
    facts,
    stop_before_writing,
    collect_tuples,
    write_tables,
)
from tillstar.maintenance import (
    crosscheck,
    erasure,
    history,
    incremental,
    layout,
    repair,
)
from tillstar.plans.publishing import publish_reports
from tillstar.quality.tables import star_integrity_audit
from tillstar.schema import DATES, DIMENSIONS, FACT_TABLE, PRODUCTS, STAR_TABLES
from tillstar.sources.star import Star
from tillstar.sources.stores import read_table
from tillstar.sources.warehouse import Warehouse


def test_append_reuses_dimension_keys_and_continues_sale_key_sequence(on_all_tables):
    def check(spark, tables):
        fact_df = incremental.append_sales_to_star(spark, tables)
        assert_matches_sql(
            fact_df.drop("sale_key"), tables, crosscheck.FACT_ROWS_AFTER_APPEND
        )
        existing_df = Star(spark, tables).sales
        assert_same_rows(fact_df.filter("NOT is_new").drop("is_new"), existing_df)
        next_key = max(column(existing_df, "sale_key"), default=0) + 1
        new_keys = column(fact_df.filter("is_new"), "sale_key")
        assert new_keys == list(range(next_key, next_key + len(new_keys)))

    on_all_tables(check)


def test_batch_is_appended_exactly_once_despite_failures_and_reruns(spark, tmp_path):
    sales = [
        {"customer_first_name": name, "sale_date": "1/2/2024"}
        for name in ("Bo", "Bo", "Cy")
    ]
    first_batch = write_tables(tmp_path / "first", raw_sales=sales)
    reordered_batch = write_tables(tmp_path / "reordered", raw_sales=sales[::-1])
    second_batch = write_tables(
        tmp_path / "second", raw_sales=[sales[2], {"customer_first_name": "Al"}]
    )
    mart = tmp_path / "mart"

    incremental.copy_missing_tables(
        Star(spark, first_batch), Warehouse(spark, mart), STAR_TABLES
    )
    with stop_before_writing(FACT_TABLE):
        incremental.append_sales_to_star(spark, first_batch, mart)
    loaded_df = incremental.append_sales_to_star(spark, first_batch, mart)
    assert column(loaded_df, "customer_key") == [1, 1, 2]
    assert_same_rows(
        incremental.append_sales_to_star(spark, reordered_batch, mart), loaded_df
    )

    fact_df = incremental.append_sales_to_star(spark, second_batch, mart)
    assert column(fact_df, "sale_key") == [1, 2, 3, 4, 5]
    assert column(fact_df.filter("is_new"), "customer_key") == [2, 3]
    assert set(
        collect_tuples(
            star_integrity_audit(spark, mart).select(
                "dangling_sales", "repeated_tuples"
            )
        )
    ) == {(0, 0)}


def test_customer_merge_is_idempotent(spark, awkward, tmp_path):
    merged_df = incremental.merge_dim_customers(spark, awkward, tmp_path)
    rerun_df = incremental.merge_dim_customers(spark, awkward, tmp_path)
    assert_same_rows(rerun_df.drop("is_new"), merged_df.drop("is_new"))
    assert (
        rerun_df.filter("is_new").isEmpty() and not merged_df.filter("is_new").isEmpty()
    )


def test_monthly_report_applies_each_batch_once_and_rounds_only_final_totals(
    spark, tmp_path
):
    def write_batch(name, **tables):
        sale = {"sale_date": "1/9/2024", "sale_total_price": ".004"}
        return write_tables(tmp_path / name, raw_sales=[sale], **tables)

    existing_sales = facts([{"date_key": 20240101, "sale_total_price": 0.004}])
    first_batch = write_batch(
        "first",
        mart_sales=existing_sales,
        mart_dates=make_date_rows(date(2024, 1, 1), 1),
    )
    for _ in range(2):
        report_df = incremental.refresh_time_report(spark, first_batch, tmp_path)
        assert collect_tuples(report_df) == [
            (2024, 1, 1, 2, None, 0.01, 0.0, "updated")
        ]
    report_df = incremental.refresh_time_report(
        spark, write_batch("without the star"), tmp_path, batch_id="second"
    )
    assert collect_tuples(report_df) == [(2024, 1, 1, 3, None, 0.01, 0.0, "updated")]


def test_late_or_duplicate_message_does_not_overwrite_newer_values(spark, tmp_path):
    def upsert(message_id, sale_date, price):
        message = {
            "message_id": message_id,
            "sale_date": sale_date,
            "product_price": price,
            "sale_product_id": "1",
        }
        feed = write_tables(
            tmp_path / price,
            sales_feed=[message | {"sent_at": datetime(2025, 2, 1, tzinfo=UTC)}],
        )
        return column(
            history.upsert_current_products(spark, feed, tmp_path), "product_price"
        )

    assert upsert(1, "1/5/2025", "5") == upsert(2, "1/4/2025", "4") == [5.0]
    assert upsert(3, "1/5/2025", "3") == upsert(1, "1/5/2025", "5") == [3.0]


def test_renumbering_product_keys_preserves_sale_to_product_mapping(
    spark, awkward, tmp_path
):
    def read_sale_products(location):
        star = Star(spark, location)
        return star.describe(star.sales, PRODUCTS, *PRODUCTS.attributes).select(
            "sale_key", *PRODUCTS.attributes
        )

    layout.renumber_product_keys(spark, awkward, tmp_path)
    assert_same_rows(read_sale_products(tmp_path), read_sale_products(awkward))
    old_keys = column(
        read_table(spark, tmp_path, layout.KEY_MAP_TABLE), "old_product_key"
    )
    assert old_keys == column(Star(spark, awkward).dimension(PRODUCTS), PRODUCTS.key)


def test_overwriting_month_leaves_other_partitions_untouched(spark, tmp_path):
    sales = facts({"date_key": key} for key in (20240131, 20240201, 20240201, None))
    write_tables(
        tmp_path, mart_sales=sales, mart_dates=make_date_rows(date(2024, 1, 31), 2)
    )
    layout.write_sales_by_month(spark, tmp_path, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    old_files = list_data_files(tmp_path / layout.BY_MONTH_TABLE)
    assert {path.parent.name.removeprefix("sale_month=") for path in old_files} == {
        "2024-01",
        "2024-02",
        "undated",
    }

    layout.overwrite_month_partition(
        warehouse, "2024-02", warehouse.read("mart_sales").filter("sale_key = 3")
    )
    assert {path.parent.name for path in old_files if not path.exists()} == {
        "sale_month=2024-02"
    }
    assert column(warehouse.read(layout.BY_MONTH_TABLE), "sale_key") == [1, 3, 4]


@pytest.fixture
def own_star(awkward, tmp_path):
    return shutil.copytree(awkward, tmp_path / "star")


def test_all_reports_run_after_renumbering_in_place(spark, awkward, own_star):
    layout.renumber_product_keys(spark, own_star, own_star)
    keys = column(Star(spark, own_star).dimension(PRODUCTS), PRODUCTS.key)
    assert keys == list(range(1, len(keys) + 1))
    non_product_filter = "report_name NOT LIKE '%product%'"
    assert_same_rows(
        *(
            publish_reports(spark, star).filter(non_product_filter)
            for star in (own_star, awkward)
        )
    )


def test_in_place_erasure_purges_personal_data_and_is_idempotent(spark, tmp_path):
    # Synthetic customer data.
    names = {1: "Recent", 2: "Same account", 3: "Lapsed", 4: "Never bought"}
    sales = [
        (1, 10, 20240101),
        (2, 10, 20230101),
        (3, 30, 20230101),
        (3, None, None),
        (5, 50, 20230102),
        (6, 60, None),
    ]
    write_tables(
        tmp_path,
        mart_customers=[
            {"customer_key": key, "customer_first_name": name}
            for key, name in names.items()
        ],
        mart_sales=facts(
            dict(zip(["customer_key", "sale_customer_id", "date_key"], sale))
            for sale in sales
        ),
        mart_dates=make_date_rows(date(2023, 1, 1), 366),
    )
    with stop_before_writing("mart_sales"):
        erasure.erase_lapsed_customers(spark, tmp_path, tmp_path)
    for _ in range(2):
        customers_df = erasure.erase_lapsed_customers(spark, tmp_path, tmp_path)
        assert_same_rows(
            customers_df.select(
                "customer_first_name", "erased", "orders_count", "identified_orders"
            ),
            [
                ("Recent", False, 1, 1),
                ("Same account", False, 1, 1),
                (None, True, 2, 0),
                (None, True, 0, 0),
            ],
        )
    assert column(
        Star(spark, tmp_path).sales.dropna(subset="sale_customer_id"),
        "sale_customer_id",
    ) == [10, 10, 50]
    contents = b"".join(
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert b"Recent" in contents and b"Lapsed" not in contents


def test_in_place_repair_preserves_dimension_rows_and_resolves_dangling_keys(
    spark, awkward, own_star
):
    original = Star(spark, awkward)
    assert not repair.repair_dangling_keys(spark, own_star, own_star).isEmpty()
    assert set(column(star_integrity_audit(spark, own_star), "dangling_sales")) == {0}

    repaired = Star(spark, own_star)
    assert all(
        original.dimension(dim).exceptAll(repaired.dimension(dim)).isEmpty()
        for dim in DIMENSIONS
    )
    added_date_df = repaired.dimension(DATES).filter("date_key = 19990101")
    assert collect_tuples(added_date_df) == [
        (19990101, date(1999, 1, 1), 1999, 1, 1, 1, "Fri")
    ]
