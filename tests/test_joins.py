"""Joins return complete results and distribute skewed keys across multiple tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, executed_plan
from tillstar.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
    tiled_join,
)


@pytest.fixture
def no_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(spark):
    df = spark.createDataFrame(
        [(None, 0), ("", 0), ("a", None), ("a", None), ("b", 1)],
        "text string, number int",
    )
    lookup_df = spark.createDataFrame(
        [(None, 0, 1), ("a", None, 2), ("a", 0, 3)], "text string, number int, key int"
    )
    expected = [
        (None, 0, 1),
        ("", 0, None),
        ("a", None, 2),
        ("a", None, 2),
        ("b", 1, None),
    ]
    assert_same_rows(lookup_join(df, lookup_df, ["text", "number"]), expected)


def test_lookup_join_against_aggregate_uses_skew_join(spark, configure, no_broadcast):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    assert "skew=true" in executed_plan(
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize(
    ("row_count", "join"),
    [(BROADCAST_ROWS, "Broadcast"), (BROADCAST_ROWS + 1, "SortMerge")],
)
def test_broadcast_depends_on_row_count(spark, no_broadcast, row_count, join):
    assert join in executed_plan(
        lookup_join(
            spark.range(9), broadcast_if_small(spark.range(5), row_count), ["id"]
        )
    )


def test_tiled_join_matches_nested_loop_join_and_balances_partitions(spark):
    left = [(key, i) for i, key in enumerate([1] * 90 + [2] * 40 + [3, 3, 4, None])] + [
        (1, 0)
    ]
    right = [(key, i) for i, key in enumerate([1] * 70 + [2, 3, 3, 5, None])]
    input_dfs = spark.createDataFrame(left, "key int, one int"), spark.createDataFrame(
        right, "key int, other int"
    )
    joined_df = tiled_join(*input_dfs, ["key"], tile_rows=10)

    expected = [
        (key, i, j)
        for key, i in left
        for right_key, j in right
        if key is not None and key == right_key
    ]
    assert_same_rows(joined_df, expected)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(expected) / 3
