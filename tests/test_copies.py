"""Deduplication counts duplicates exactly and does not shuffle unique rows."""

from collections import Counter

import pytest

from tests.support import assert_same_rows, measure_shuffle_write
from tillstar.operators import copies
from tillstar.operators.copies import deduplicate_with_counts
from tillstar.quality.landing import DISTINCT_TABLE, dedupe_raw_sales
from tillstar.schema import RAW_COLUMNS, RAW_TABLE
from tillstar.sources.stores import read_table, replace_table


@pytest.mark.parametrize(
    "words", [copies.FILTER_WORDS, 1], ids=["roomy filter", "full filter"]
)
def test_hash_collisions_do_not_merge_distinct_rows(spark, monkeypatch, words):
    monkeypatch.setattr(copies, "FILTER_WORDS", words)
    # Spark's hash skips nulls, so rows that differ only in the position of a null collide.
    rows = [
        ("a", None),
        (None, "a"),
        ("b", None),
        ("b", None),
        (None, "b"),
        ("", None),
        *[(None, None)] * 3,
    ]
    rows += [(str(i % 300), "x") for i in range(500)]
    deduplicated_df = deduplicate_with_counts(
        spark.createDataFrame(rows, "one string, other string")
    )
    assert_same_rows(
        deduplicated_df, [(*row, count) for row, count in Counter(rows).items()]
    )


def test_unique_row_payloads_are_not_shuffled(spark, tmp_path):
    numbers_df = spark.range(5_050).selectExpr("id % 5000 AS number")
    raw_df = numbers_df.selectExpr(
        *(f"md5(concat('{name}', number)) AS {name}" for name in RAW_COLUMNS)
    )
    replace_table(raw_df, tmp_path, RAW_TABLE)
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: dedupe_raw_sales(spark, tmp_path, tmp_path)
    )
    assert shuffle_bytes < 5_050 * 100
    assert_same_rows(
        read_table(spark, tmp_path, DISTINCT_TABLE).groupBy("copies").count(),
        [(1, 4_950), (2, 50)],
    )
