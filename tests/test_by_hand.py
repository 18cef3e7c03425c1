"""Tests against hand-computed results for a small synthetic shop, independent of the reference SQL queries."""

import math
from datetime import UTC, date, datetime

import pytest

from tests.support import assert_same_rows, make_date_rows, column, facts, write_tables
from tillstar.analytics import customers
from tillstar.jobs import all_jobs
from tillstar.operators import ordering

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
NEXT_JAN = date(2024, 1, 1)
JAN_30 = date(2023, 1, 30)
MAY = {day: date(2024, 5, day) for day in range(1, 32)}

# (customer, product, store, date key, quantity, amount). Each surrogate key is also the business ID,
# and the store key is reused as the seller and supplier key.
SALES = [
    (1, 1, 1, 20230130, 2, 20.0),
    (1, 2, 1, 20230130, 1, 30.0),
    (2, 2, 1, 20230201, 2, 50.0),
    (1, 1, 2, 20240105, -1, -5.0),
    (3, 3, 2, None, 1, 5.0),
]

# (customer ID, email, product ID, sale date, list price, stock quantity, sale quantity).
LANDING_ROWS = [
    ("1", "a@shop.example", "1", "5/1/2024", "10", "9", "4"),
    ("1", "b@shop.example", "1", "5/2/2024", "12", "6", "6"),
    ("1", "a@shop.example", "1", "5/29/2024", "11", "-1", "2"),
    ("2", " B@shop.example", "1", "5/2/2024", "9", "2", "-1"),
    ("3", "", "2", "5/29/2024", "cheap", None, None),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    def make_sale(customer_key, product_key, store_key, date_key, quantity, amount):
        return {
            **dict.fromkeys(["customer_key", "sale_customer_id"], customer_key),
            **dict.fromkeys(["product_key", "sale_product_id"], product_key),
            **dict.fromkeys(["store_key", "seller_key", "supplier_key"], store_key),
            **{
                "date_key": date_key,
                "sale_quantity": quantity,
                "sale_total_price": amount,
            },
        }

    def to_records(columns, rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    sent_at = datetime(2024, 6, 1, tzinfo=UTC)
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        mart_sales=facts(make_sale(*row) for row in SALES),
        mart_dates=make_date_rows(JAN_30, 341),
        mart_customers=to_records(
            "customer_key customer_country customer_postal_code customer_first_name",
            [
                (1, "Peru", "1", "Anna"),
                (2, "Peru", "1", " HANNAH"),
                (3, "Chile", "1", "Anna"),
            ],
        ),
        mart_stores=to_records(
            "store_key store_country store_city",
            [(1, "Peru", "Lima"), (2, "Peru", "Cusco")],
        ),
        mart_products=to_records(
            "product_key product_category product_price product_rating product_reviews product_expiry_date",
            [
                (1, "toy", 10.0, 1.0, 7, JAN_30),
                (2, "toy", 30.0, 5.0, 1, JAN_30),
                (3, "toy", 5.0, 1.0, 7),
            ],
        ),
        raw_sales=to_records(
            "sale_customer_id customer_email sale_product_id sale_date product_price product_quantity sale_quantity",
            LANDING_ROWS,
        ),
        sales_feed=to_records(
            "message_id sent_at sale_product_id sale_date",
            [(1, sent_at, "1", "5/1/2024"), (2, sent_at, "1", "5/29/2024")],
        ),
    )


# Job name -> (filter condition, columns to select, expected rows).
CASES = {
    "product_return_rates": (
        "true",
        "*",
        [(1, 2, 1, 5.0, 0.5), (2, 3, 0, 0.0, 0.0), (3, 1, 0, 0.0, 0.0)],
    ),
    "product_abc_classes": (
        "true",
        "*",
        [(2, 80.0, 1, 0.8, "A"), (1, 15.0, 2, 0.95, "B"), (3, 5.0, 3, 1.0, "C")],
    ),
    "top_products_per_category": (
        "year = 2023",
        "position product_key total_quantity_sold",
        [(1, 2, 3), (2, 1, 2)],
    ),
    "rating_sales_correlation": ("true", "*", [("toy", 3, 1.0, -1.0, 1.0)]),
    "report_seller_sales": (
        "true",
        "*",
        [(1, "", None, 3, 2, 100.0, 33.33, 1), (2, "", None, 2, 2, 0.0, 0.0, 2)],
    ),
    "category_sales_cube": (
        "rolled_up IN (3, 7)",
        "rolled_up year orders_count customers_count total_quantity total_sales_amount",
        [
            (3, 2023, 3, 2, 5, 100.0),
            (3, 2024, 1, 1, -1, -5.0),
            (3, None, 1, 1, 1, 5.0),
            (7, None, 5, 3, 5, 100.0),
        ],
    ),
    "store_geography_rollup": (
        "level != 'country'",
        "level store_city avg_check share_of_parent",
        [
            ("all", None, 20.0, None),
            ("city", "Lima", 33.33, 1.0),
            ("city", "Cusco", 0.0, 0.0),
            ("store", "Lima", 33.33, 1.0),
            ("store", "Cusco", 0.0, None),
        ],
    ),
    "customer_country_distribution": (
        "true",
        "*",
        [("Peru", 2, 2 / 3, 4, 0, 95.0, 23.75), ("Chile", 1, 1 / 3, 1, 1, 5.0, 5.0)],
    ),
    "supplier_price_profile": (
        "true",
        "*",
        [
            (1, None, 2, 10.0, 20.0, 30.0, 100.0, 1.0),
            (2, None, 2, 5.0, 7.5, 10.0, 0.0, 0.0),
        ],
    ),
    "monthly_sales_growth": (
        "true",
        "*",
        [
            ("toy", JAN, 50.0, None, None, None, None, 50.0),
            ("toy", FEB, 50.0, 50.0, None, 0.0, None, 100.0),
            ("toy", NEXT_JAN, -5.0, None, 50.0, None, -1.1, -5.0),
        ],
    ),
    "store_moving_sales": (
        "store_key = 1",
        "sale_date orders_count day_amount amount_7d",
        [
            (JAN_30, 2, 50.0, 50.0),
            (date(2023, 1, 31), 0, 0.0, 50.0),
            (FEB, 1, 50.0, 100.0),
        ],
    ),
    "weekday_sales_pivot": (
        "true",
        "mon wed fri undated",
        [(50.0, 50.0, 0.0, 0.0), (0.0, 0.0, -5.0, 5.0)],
    ),
    "customer_rfm_scores": (
        "true",
        "*",
        [(1, 0, 2, 45.0, 3, 3, 1), (2, 338, 1, 50.0, 1, 1, 3)],
    ),
    "customer_cohort_retention": (
        "true",
        "*",
        [(JAN, 0, 1, 1, 1.0), (JAN, 12, 1, 1, 1.0), (FEB, 0, 1, 1, 1.0)],
    ),
    "customer_running_spend": (
        "sale_customer_id = 1",
        "sale_key purchase_no running_spent days_since_previous",
        [(1, 1, 20.0, None), (2, 2, 50.0, None), (4, 3, 45.0, 340)],
    ),
    "store_check_percentiles": (
        "true",
        "*",
        [(1, 3, 25.0, 30.0, 40.0, 49.6), (2, 2, -2.5, 0.0, 2.5, 4.9)],
    ),
    "price_mismatch_audit": (
        "true",
        "*",
        [(3, 2, 1, 60.0, 50.0, -10.0), (4, 1, 2, -10.0, -5.0, 5.0)],
    ),
    "expired_product_sales": (
        "true",
        "sale_key sale_date problem days_off",
        [(3, FEB, "expired", 2)],
    ),
    "price_elasticity": (
        "true",
        "*",
        [("toy", 4, 2 / 3 * math.log(2) / math.log(5 / 6), math.log(2) / 3)],
    ),
    "star_integrity_audit": (
        "dimension IN ('mart_sellers', 'mart_dates')",
        "*",
        [("mart_sellers", 0, 0, 5, 2, 0, 0), ("mart_dates", 341, 1, 0, 0, 338, 0)],
    ),
    "customer_near_duplicates": ("true", "*", [(1, 2, 2)]),
    "customer_identity_clusters": ("true", "*", [(1, 1, 2), (2, 1, 2), (3, 3, 1)]),
    "customer_history": (
        "sale_customer_id = 1",
        "version valid_from valid_to customer_email",
        [
            (1, MAY[1], MAY[2], "a@shop.example"),
            (2, MAY[2], MAY[29], "b@shop.example"),
            (3, MAY[29], None, "a@shop.example"),
        ],
    ),
    "price_as_of_sale": (
        "true",
        "message_id prior_date prior_price",
        [(1, None, None), (2, MAY[2], 9.0)],
    ),
    "business_id_conflicts": (
        "true",
        "*",
        [
            ("customer", 1, 2, 3, "customer_email"),
            ("product", 1, 4, 4, "product_price,product_quantity"),
        ],
    ),
    "raw_column_profile": (
        "column_name IN ('customer_email', 'product_price')",
        "*",
        [("customer_email", 0, 1, 4, 15, 0), ("product_price", 0, 0, 5, 5, 1)],
    ),
    "quarantine_bad_sales": (
        "true",
        "sale_customer_id bad_columns",
        [("3", "product_price")],
    ),
    "product_stock_cover": (
        "true",
        "*",
        [(1, MAY[2], 2, 7, 8.0, 5), (2, None, None, 0, None, None)],
    ),
    "landing_drift_check": (
        "column_name IN ('product_price', 'customer_country')",
        "*",
        [
            ("product_price", 0.0, 0.2, 0.75, 0.4),
            ("customer_country", 0.0, 1.0, None, None),
        ],
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_results(spark, shop, job):
    condition, columns, expected = CASES[job]
    assert_same_rows(
        all_jobs()[job](spark, shop).filter(condition).select(*columns.split()),
        expected,
    )


def test_outliers_lie_strictly_beyond_three_iqrs(spark, tmp_path):
    amounts = [3.99, 4.0, *[10.0] * 8, *[12.0] * 8, 18.0, 18.005]
    write_tables(
        tmp_path,
        mart_sales=facts(
            {"sale_product_id": 1, "sale_total_price": amount} for amount in amounts
        ),
    )
    actual_df = all_jobs()["sale_amount_outliers"](spark, tmp_path)
    assert_same_rows(
        actual_df, [(1, 1, 3.99, 10.0, 12.0, "low"), (20, 1, 18.01, 10.0, 12.0, "high")]
    )


def test_product_pair_confidence_and_lift(spark, tmp_path):
    baskets = [[1, 2], [1, 2, 2], [1, 2, 3], [1], [3], [3]]
    line_items = [
        (customer_id, product_id)
        for customer_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    sales = (
        {"sale_customer_id": customer_id, "sale_product_id": product_id, "date_key": 1}
        for customer_id, product_id in line_items
    )
    actual_df = all_jobs()["basket_product_pairs"](
        spark, write_tables(tmp_path, mart_sales=facts(sales))
    )
    assert_same_rows(actual_df, [(1, 2, 3, 4, 3, 0.75, 1.5)])


def test_running_spend_splits_skewed_customer_day_across_partitions(
    spark, tmp_path, many_partitions, monkeypatch
):
    sales = facts(
        {"sale_customer_id": 1, "date_key": 20230130, "sale_total_price": 0.5}
        for _ in range(4_000)
    )
    write_tables(tmp_path, mart_sales=sales, mart_dates=make_date_rows(JAN_30, 1))
    materialized_dfs = []
    original_materialize = ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    actual_df = customers.customer_running_spend(spark, tmp_path).select(
        "sale_key", "purchase_no", "running_spent"
    )
    assert_same_rows(actual_df, [(key, key, key / 2) for key in range(1, 4_001)])
    assert (
        max(column(materialized_dfs[0].groupBy("_range").count(), "count")) < 4_000 / 4
    )
