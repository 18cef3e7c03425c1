"""Row numbers and running totals match an in-memory sort without sending a whole group to one task."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import ceil, desc, spark_partition_id

from tests.support import assert_same_rows, column, executed_plan
from tillstar.operators.ordering import (
    top_n_per_group,
    number_rows,
    compute_order_statistics,
    with_running_totals,
    compute_value_ranks,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(3)
ROWS = [
    (key, _rng.choice(["hot"] * 6 + [None, *"abcde"]), _rng.randrange(-40, 40))
    for key in range(900)
]
GROUPS = {group: [row for row in ROWS if row[1] == group] for _, group, _ in ROWS}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key bigint, group string, value bigint")


def largest_partition_share(df):
    sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return sizes[-1] / sum(sizes)


def test_row_numbers_follow_sort_order_across_partitions(rows):
    numbered = number_rows(rows, "number", [desc("value"), "key"], after=2**40)
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert_same_rows(
        numbered,
        [(*row, number) for number, row in enumerate(sorted_rows, start=2**40 + 1)],
    )
    assert largest_partition_share(numbered) < 0.25


def test_row_numbers_are_consecutive_with_empty_partitions(rows):
    numbered = number_rows(
        rows.filter("key BETWEEN 300 AND 349 OR key >= 850"), "number"
    )
    assert column(numbered, "number") == list(range(1, 101))
    assert number_rows(rows.filter("false"), "number", ["key"]).count() == 0


def test_row_numbers_are_stable_for_nondeterministic_input(spark):
    uuids = spark.range(200).selectExpr(
        "java_method('java.util.UUID', 'randomUUID') AS draw"
    )
    numbered = number_rows(uuids, "number")
    assert_same_rows(numbered.filter("number > 0"), numbered.filter("number <= 200"))


def test_running_totals_span_range_partitions_for_skewed_group(rows):
    expected = [
        (*row, running_total, sum(r[2] for r in group))
        for group in GROUPS.values()
        for row, running_total in zip(group, accumulate(r[2] for r in group))
    ]
    totals = with_running_totals(rows, ["group"], ["key"], ["value"])
    assert_same_rows(
        totals.select(*rows.columns, "running_value", "overall_value"), expected
    )


def test_value_ranks_count_lower_and_equal_rows(rows):
    expected = [
        (name, value, sum(row[2] < value for row in group), equal_count, len(group))
        for name, group in GROUPS.items()
        for value, equal_count in Counter(row[2] for row in group).items()
    ]
    assert_same_rows(compute_value_ranks(rows, ["group"], "value"), expected)


def test_order_statistics_are_exact(rows):
    positions = {"median": lambda count: ceil(count / 2), "last": lambda count: count}
    by_group = {name: sorted(row[2] for row in group) for name, group in GROUPS.items()}
    expected = [
        (name, len(values), values[(len(values) - 1) // 2], values[-1])
        for name, values in by_group.items()
    ]
    assert_same_rows(
        compute_order_statistics(rows, ["group"], "value", positions), expected
    )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    result = top_n_per_group(rows, ["group"], [desc("value"), "key"], 2)
    expected = [
        (*row, position)
        for group in GROUPS.values()
        for position, row in enumerate(
            sorted(group, key=lambda row: -row[2])[:2], start=1
        )
    ]
    assert_same_rows(result, expected)
    assert "row_number(), 2, Partial" in executed_plan(result)
