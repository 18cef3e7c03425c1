"""Sketch estimates stay within their error bounds, and the stratified audit sample is unbiased and reproducible."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    make_date_rows,
    column,
    facts,
    open_duckdb,
    collect_tuples,
    write_tables,
)
from tillstar.analytics import distributions
from tillstar.schema import FACT_TABLE
from tillstar.sources.star import Star
from tillstar.sources.stores import read_table, replace_table


@pytest.fixture(scope="module")
def varied(tmp_path_factory):
    """Write a dataset whose cardinality far exceeds the capacity of every sketch."""
    rng = random.Random(7)
    sales = (
        {
            "date_key": 20240101,
            "sale_customer_id": rng.randrange(50_000),
            "sale_total_price": rng.expovariate(0.1),
        }
        for _ in range(60_000)
    )
    ids = (
        ["hot"] * 20_000
        + ["just enough"] * 600
        + ["too rare"] * 299
        + [None] * 900
        + list(map(str, range(38_201)))
    )
    return write_tables(
        tmp_path_factory.mktemp("varied"),
        mart_sales=facts(sales),
        mart_dates=make_date_rows(date(2024, 1, 1), 1),
        raw_sales=[
            {"sale_customer_id": customer_id}
            for customer_id in rng.sample(ids, len(ids))
        ],
    )


@pytest.fixture(params=["sample", "varied", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def query_duckdb(source, sql):
    return open_duckdb(source).sql(sql).fetchall()


def test_approx_distinct_customers_is_within_tolerance_at_every_cube_level(
    spark, source, tmp_path
):
    exact_counts = query_duckdb(
        source,
        """SELECT store_key, year, count(*), count(DISTINCT sale_customer_id)
        FROM mart_sales JOIN mart_dates USING (date_key) WHERE sale_customer_id IS NOT NULL AND year IS NOT NULL
        GROUP BY CUBE (store_key, year) HAVING count(*) > 0""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_tuples(
            distributions.approx_distinct_customers(spark, source, tmp_path)
        )
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.03, abs=1
    )
    sketches = column(
        read_table(spark, tmp_path, distributions.SKETCH_TABLE), "customers"
    )
    assert all(len(sketch) < 20_000 for sketch in sketches)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, source):
    monthly_amounts = query_duckdb(
        source,
        """SELECT year, month, list_sort(list(sale_total_price))
        FROM mart_sales LEFT JOIN mart_dates USING (date_key) WHERE abs(sale_total_price) <= 1e15 GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in distributions.approx_check_quantiles(spark, source).collect()
    }
    assert len(estimates) == len(monthly_amounts)
    for year, month, amounts in monthly_amounts:
        row, tolerance = estimates[year, month], 0.002 * len(amounts) + 1
        assert row.amounts_count == len(amounts) and row.p50 <= row.p90 <= row.p99
        for name, quantile in distributions.ESTIMATED_QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_approx_frequent_values_includes_all_heavy_hitters_and_no_rare_values(
    spark, source
):
    rows = query_duckdb(
        source, f"SELECT {', '.join(distributions.PROFILED_COLUMNS)} FROM raw_sales"
    )
    counts = Counter(
        item
        for row in rows
        for item in zip(distributions.PROFILED_COLUMNS, row)
        if item[1] is not None
    )
    estimates = {
        row[:2]: row
        for row in distributions.approx_frequent_values(spark, source).collect()
    }
    assert {item for item, count in counts.items() if count >= len(rows) / 100} <= set(
        estimates
    )
    for item, row in estimates.items():
        assert counts[item] >= len(rows) / 200 and row.total_rows == len(rows)
        assert abs(row.estimated_rows - counts[item]) <= 0.002 * len(rows)


def test_stratified_sample_meets_store_quotas_without_bias(spark, source):
    store_by_sale = dict(
        query_duckdb(source, "SELECT sale_key, store_key FROM mart_sales")
    )
    sizes = Counter(store_by_sale.values())
    sampled = distributions.stratified_sales_sample(spark, source).collect()
    assert Counter(row.store_key for row in sampled) == {
        store: math.ceil(size / 20) for store, size in sizes.items()
    }
    assert len({row.sale_key for row in sampled}) == len(sampled)
    for row in sampled:
        assert store_by_sale[row.sale_key] == row.store_key
        assert row.weight == pytest.approx(
            sizes[row.store_key] / math.ceil(sizes[row.store_key] / 20)
        )
    if sampled:
        median_key = statistics.median(store_by_sale)
        lower_fraction = sum(
            row.weight for row in sampled if row.sale_key <= median_key
        ) / len(store_by_sale)
        assert abs(lower_fraction - 0.5) <= 3 / math.sqrt(len(sampled))


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, awkward, tmp_path):
    replace_table(Star(spark, awkward).sales.repartition(5), tmp_path, FACT_TABLE)
    sample_df = distributions.stratified_sales_sample(spark, awkward)
    assert_same_rows(distributions.stratified_sales_sample(spark, tmp_path), sample_df)
    reseeded_df = distributions.stratified_sales_sample(spark, awkward, seed=1)
    assert column(reseeded_df, "sale_key") != column(sample_df, "sale_key")
