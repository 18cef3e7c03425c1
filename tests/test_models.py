"""Models outperform simple baselines on held-out data, with no test data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    open_duckdb,
    collect_tuples,
    write_tables,
)
from tillstar.analytics.crosscheck import RFM_SCORES
from tillstar.models.categories import fill_product_category
from tillstar.models.customers import customer_segments, repeat_purchase_model
from tillstar.models.demand import category_demand_forecast
from tillstar.models.matching import MASTERS_TABLE, customer_record_matching
from tillstar.models.recommendations import (
    mine_association_rules,
    product_recommendations,
)
from tillstar.schema import CUSTOMERS, DATES, FACT_TABLE, PRODUCTS
from tillstar.sources.star import Star
from tillstar.sources.stores import read_table, replace_table

MODELS = [
    customer_segments,
    repeat_purchase_model,
    category_demand_forecast,
    fill_product_category,
    product_recommendations,
    customer_record_matching,
]

CUSTOMER_SALES = """
FROM mart_sales JOIN mart_dates USING (date_key) WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL"""

OUTCOMES = f"""
SELECT sale_customer_id, min(age) FILTER (age >= 0)::INT AS recency_days, min(age) < 0 AS bought_again
FROM (SELECT *, max(sale_date) OVER () - 90 - sale_date AS age {CUSTOMER_SALES})
GROUP BY ALL HAVING max(age) >= 0"""

PURCHASES = f"""
SELECT sale_customer_id, sale_product_id, sale_date > max(sale_date) OVER () - 90
{CUSTOMER_SALES} AND sale_product_id IS NOT NULL"""

DAILY_UNITS = """
SELECT product_category, sale_date, sum(sale_quantity)
FROM mart_sales JOIN mart_dates USING (date_key) JOIN mart_products USING (product_key)
WHERE sale_quantity > 0 AND sale_date IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL"""


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.fixture(params=["large_sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def other_future(spark, sample, tmp_path_factory):
    """Copy the sample, reassigning all sales in its last 90 days to a single customer and product."""
    star = Star(spark, sample)
    output_dir = tmp_path_factory.mktemp("future")
    [(cutoff,)] = (
        open_duckdb(sample)
        .sql(f"SELECT max(sale_date) - 90 {CUSTOMER_SALES}")
        .fetchall()
    )
    is_holdout = col("sale_date") > cutoff
    overrides = {
        name: when(is_holdout, 2).otherwise(col(name))
        for name in ("sale_customer_id", "sale_product_id")
    }
    replace_table(
        star.dated(star.sales).withColumns(overrides).drop("sale_date"),
        output_dir,
        FACT_TABLE,
    )
    replace_table(star.dimension(DATES), output_dir, DATES.table)
    return output_dir


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []


def test_segments_form_five_compact_clusters(spark, source):
    feature_cols = ["recency_days", "sale_days", "total_spent"]
    result = customer_segments(spark, source)
    expected_sql = (
        f"SELECT sale_customer_id, {', '.join(feature_cols)} FROM ({RFM_SCORES})"
    )
    assert_matches_sql(result.drop("segment"), source, expected_sql)

    customers = result.toArrow().to_pandas()
    log_features = np.log1p(customers[feature_cols].clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.45 * (scaled.to_numpy() ** 2).sum()
    )


def test_repeat_purchase_labels_match_reference_sql(spark, source):
    result = repeat_purchase_model(spark, source)
    assert_matches_sql(result.drop("probability"), source, OUTCOMES)
    assert all(0 <= probability <= 1 for probability in column(result, "probability"))


def test_repeat_purchase_probabilities_beat_recency_baseline_and_are_calibrated(
    spark, large_sample
):
    result = repeat_purchase_model(spark, large_sample).toArrow().to_pandas()
    labels = result.bought_again
    assert roc_auc(result.probability, labels) >= roc_auc(-result.recency_days, labels)
    assert abs(result.probability.mean() - labels.mean()) <= 0.1


def test_repeat_purchase_probabilities_have_no_holdout_leakage(
    spark, sample, other_future
):
    original, perturbed = (
        dict(
            collect_tuples(
                repeat_purchase_model(spark, tables).select(
                    "sale_customer_id", "probability"
                )
            )
        )
        for tables in (sample, other_future)
    )
    assert original == pytest.approx(perturbed, abs=1e-6)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, source, large_sample
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_holdout in open_duckdb(source).sql(PURCHASES).fetchall():
        (holdout if is_holdout else history)[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for row in sorted(product_recommendations(spark, source).collect()):
        recommendations[row.sale_customer_id].append(row)
    assert set(recommendations) <= set(history)
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        rows, baseline = recommendations[customer], set(
            islice((item for item in popular if item not in purchased), 10)
        )
        products = {row.sale_product_id for row in rows}
        assert (
            len(products) == len(baseline)
            and products.isdisjoint(purchased)
            and products <= buyer_counts.keys()
        )
        assert [row.position for row in rows] == list(range(1, len(baseline) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert {
            row.sale_product_id for row in rows if row.bought_later
        } == products & holdout[customer]
        hits += len(products & holdout[customer])
        baseline_hits += len(baseline & holdout[customer])
    if source == large_sample:
        assert hits > baseline_hits


def test_association_rules_include_frequent_pair_in_large_baskets(spark):
    sales = spark.range(200 * 110).selectExpr(
        "id AS sale_key",
        "id DIV 110 AS sale_customer_id",
        "1 AS store_key",
        "1 AS date_key",
        "if(id % 110 < 2, id % 110, id) AS sale_product_id",
    )
    assert_same_rows(
        mine_association_rules(sales), [(0, 1, 200 / 210), (1, 0, 200 / 210)]
    )


def test_recommendations_have_no_holdout_leakage(spark, sample, other_future):
    original, perturbed = (
        product_recommendations(spark, tables).drop("bought_later")
        for tables in (sample, other_future)
    )
    assert_same_rows(original, perturbed)


def test_forecasts_match_reference_least_squares_fit(spark, source):
    sales = open_duckdb(source).sql(DAILY_UNITS).fetchall()
    latest_date = max(day for _, day, _ in sales)
    expected = {}
    for category in {category for category, _, _ in sales}:
        units = {day: quantity for name, day, quantity in sales if name == category}
        n_train = (latest_date - min(units)).days + 1
        if n_train >= 365:
            days = [
                min(units) + timedelta(days=offset) for offset in range(n_train + 28)
            ]
            t = np.arange(len(days))
            weekdays = [
                [day.weekday() == weekday for day in days] for weekday in range(7)
            ]
            features = np.array(
                [
                    *weekdays,
                    t,
                    np.sin(2 * np.pi * t / 365.25),
                    np.cos(2 * np.pi * t / 365.25),
                ]
            ).T
            fitted = (
                features
                @ np.linalg.pinv(features[:n_train])
                @ [units.get(day, 0) for day in days[:n_train]]
            )
            expected |= {
                (category, day, n_train): value
                for day, value in zip(days[n_train:], fitted[n_train:])
            }
    assert expected
    assert {
        row[:3]: row[3]
        for row in collect_tuples(category_demand_forecast(spark, source))
    } == pytest.approx(expected)


def test_category_error_rate_is_at_most_half_of_majority_class_baseline(
    spark, large_sample
):
    result = fill_product_category(spark, large_sample).toArrow().to_pandas()
    labelled = result.dropna(subset="known_category")
    assert (
        result.product_key.is_unique
        and len(result) == Star(spark, large_sample).dimension(PRODUCTS).count()
    )
    assert result.predicted_category.isin(labelled.known_category).all()
    majority_share = labelled.known_category.value_counts(normalize=True).max()
    assert (labelled.predicted_category != labelled.known_category).mean() <= (
        1 - majority_share
    ) / 2


def test_category_prediction_has_no_label_leakage_from_identical_text(spark, tmp_path):
    examples = [(f"{colour} ball", " Toy") for colour in ("red", "blue", "green")]
    examples += [(f"{meat} kibble", "FOOD") for meat in ("beef", "duck", "fish")]
    examples += [("odd ball", "food")] * 30 + [("lamb kibble", ""), (None, None)]
    products = [
        {"product_key": key, "product_name": name, "product_category": category}
        for key, (name, category) in enumerate(examples)
    ]
    result = sorted(
        collect_tuples(
            fill_product_category(spark, write_tables(tmp_path, mart_products=products))
        )
    )
    assert result[0] == (0, "toy", "toy")
    assert result[-3:-1] == [(35, "food", "toy"), (36, None, "food")]
    assert result[-1][2] in ("toy", "food")


def test_record_matching_merges_duplicates_but_not_distinct_customers(
    spark, large_sample, tmp_path
):
    """Use the business IDs on the sales as ground truth, since the model never sees them."""
    result = (
        customer_record_matching(spark, large_sample, tmp_path).toArrow().to_pandas()
    )
    assert sorted(result.customer_key) == column(
        Star(spark, large_sample).dimension(CUSTOMERS), CUSTOMERS.key
    )
    assert column(read_table(spark, tmp_path, MASTERS_TABLE), "master_key") == sorted(
        set(result.master_key)
    )

    labels_sql = "SELECT customer_key, min(sale_customer_id) FROM mart_sales WHERE sale_customer_id > 1 GROUP BY ALL"
    labelled = result.merge(
        pd.DataFrame(
            open_duckdb(large_sample).sql(labels_sql).fetchall(),
            columns=[CUSTOMERS.key, "id"],
        )
    )
    account_count = labelled.id.nunique()
    missed_matches = len(labelled.drop_duplicates(["id", "master_key"])) - account_count
    assert missed_matches <= 0.1 * (len(labelled) - account_count)
    assert labelled.master_key.nunique() >= 0.9 * account_count


def test_record_matching_tolerates_typos_without_merging_household_members(
    spark, large_sample, tmp_path
):
    # These customer records are synthetic.
    values = [
        "Ottilie",
        "Quarrington",
        41,
        "oq@mail.example",
        "Peru",
        "Z9 9ZZ",
        "cat",
        "Zibeline",
        "Korat",
    ]
    base = dict(zip(CUSTOMERS.attributes, values))
    rows = [
        base,
        base | {"customer_first_name": "Otilie", "customer_email": " OQ@mail.example"},
        base
        | {
            "customer_first_name": "Ottillie",
            "customer_age": None,
            "customer_email": None,
        },
        base | {"customer_email": None, "customer_postal_code": "Y8 8YY"},
        base
        | {
            "customer_first_name": "Barnaby",
            "customer_age": 12,
            "customer_email": "bq@mail.example",
        },
        {},
        {},
        base
        | {
            "customer_first_name": "Barnabe",
            "customer_age": 70,
            "customer_email": None,
        },
    ]
    existing = Star(spark, large_sample).dimension(CUSTOMERS).toArrow().to_pylist()
    write_tables(
        tmp_path,
        mart_customers=existing
        + [row | {CUSTOMERS.key: key} for key, row in enumerate(rows, -8)],
    )
    result = (
        customer_record_matching(spark, tmp_path)
        .where("customer_key < 0")
        .orderBy(CUSTOMERS.key)
        .collect()
    )
    assert [row.master_key for row in result] == [-8, -8, -8, -8, -4, -3, -2, -1]
    assert {name: result[0][name] for name in base} == base | {
        "customer_postal_code": "Y8 8YY"
    }
