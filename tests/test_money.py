"""Monetary calculations match Python's decimal arithmetic on the shortest representation of each double."""

import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, collect_tuples
from tillstar.functions import money
from tillstar.operators.totals import mean_amount, roll_up, sum_sales, total_amount

INVALID_AMOUNTS = [None, math.nan, math.inf, -math.inf, 1.1e15]
EDGE_CASE_AMOUNTS = [
    1.005,
    -1.005,
    2.675,
    0.1 + 0.2,
    1.0049999999999997,
    -0.0,
    49_999.99,
    50_000.0,
    1e15,
    -1e15,
    1e-9,
]


@pytest.fixture(autouse=True)
def wide_decimals():
    with localcontext(prec=60):
        yield


def generate_amounts(count):
    rng = random.Random(2)
    amounts = [
        round(rng.uniform(-1, 3) * 10 ** rng.randrange(7), rng.choice([2, 2, 3, 7]))
        for _ in range(count)
    ]
    return [*EDGE_CASE_AMOUNTS, *amounts]


def reference_cents(value):
    return int(value.quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)


def test_to_cents_rounds_half_away_from_zero(spark):
    values = generate_amounts(2_000)
    df = spark.createDataFrame([(value,) for value in values], "amount double")
    result = df.select("amount", money.to_cents(col("amount")))
    assert_same_rows(
        result, [(value, reference_cents(Decimal(repr(value)))) for value in values]
    )


def test_price_times_quantity_is_rounded_once(spark):
    rows = [
        (price, quantity)
        for price in generate_amounts(300)
        for quantity in (-3, 0, 1, 7, 2**31 - 1)
    ]
    df = spark.createDataFrame(rows, "price double, quantity int")
    expected = [
        (
            price,
            quantity,
            (
                reference_cents(Decimal(repr(price)) * quantity)
                if abs(price * quantity) <= 1e15
                else None
            ),
        )
        for price, quantity in rows
    ]
    assert_same_rows(
        df.select("*", money.extended_cents(col("price"), col("quantity"))), expected
    )


def test_rolled_up_totals_match_decimal_reference(spark):
    rows = [
        (index % 400, index % 3, 1, amount)
        for index, amount in enumerate(generate_amounts(2_000))
    ]
    groups = defaultdict(list)
    for group, _, _, amount in rows:
        groups[group].append(Decimal(repr(amount)))
    expected = [
        (
            group,
            reference_cents(sum(amounts)) / 100,
            reference_cents(sum(amounts) / len(amounts)) / 100,
        )
        for group, amounts in groups.items()
    ]

    invalid_rows = [
        (group, 0, 1, amount) for group in (-1, 0) for amount in INVALID_AMOUNTS
    ]
    sales = spark.createDataFrame(
        rows + invalid_rows,
        "group int, batch int, sale_quantity int, sale_total_price double",
    )
    totals = roll_up(sum_sales(sales, ["group", "batch"]), ["group"])
    assert sorted(
        collect_tuples(totals.select("group", total_amount(), mean_amount()))
    ) == [(-1, None, None), *expected]
