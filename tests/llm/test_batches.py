"""Test that batch slices are bounded in size and that a salted join matches a plain join while spreading hot keys."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import documents, property_test_settings
from tests.support import assert_same_rows, column, executed_plan
from tillstar.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    concat_segments,
    slices,
    make_text_udf,
)
from tillstar.llm.joins import salted_lookup_join
from tillstar.llm.words import hashed_words


def test_slices_preserve_texts_and_exceed_limit_by_at_most_one_text():
    texts = ["aaaa", None, "bbbb", "c" * 50, "", "dd", "eeeeeeeee"]
    batches = [batch.to_pylist() for batch in slices(pa.array(texts), 10)]
    assert sum(batches, []) == [text or "" for text in texts]
    assert len(batches) > 2 and all(len("".join(batch[1:])) <= 10 for batch in batches)


def test_flat_bytes_respect_slice_bounds():
    array_slice = pa.array(["skipped", "é", "", "xy", "skipped"])[1:4]
    assert from_flat_bytes(*to_flat_bytes(array_slice)).to_pylist() == [
        "é".encode(),
        b"",
        b"xy",
    ]
    assert concat_segments(
        array_slice, np.array([2, 1, 2]), np.array([0, 0, 3])
    ).to_pylist() == [b"", b"xyxy"]


@property_test_settings
@given(st.lists(st.text("aAbé猫 .\0", max_size=30), max_size=6))
def test_word_hashes_are_independent_of_position(texts):
    hashed = hashed_words(pa.array(["skipped", *texts])[1:])
    expected_words = [
        [word.encode() for word in re.findall("[abé]+|猫", text.lower())]
        for text in texts
    ]
    assert [text.split() for text in hashed.spaced.to_pylist()] == expected_words
    assert np.diff(hashed.offsets).tolist() == list(map(len, expected_words))
    word_hash_pairs = set(
        zip(sum(expected_words, []), hashed.hashes.tolist(), strict=True)
    )
    assert len(word_hash_pairs) == len(dict(word_hash_pairs))
    short_word_hashes = [
        word_hash for word, word_hash in word_hash_pairs if len(word) <= 16
    ]
    assert len(short_word_hashes) == len(set(short_word_hashes))


def test_tokenization_ignores_case_and_punctuation_in_any_script():
    words = (
        hashed_words(pa.array(["«Über»—DIE,Straße\xa0¡12! 猫が"]))
        .spaced[0]
        .as_py()
        .split()
    )
    assert [word.decode() for word in words] == [
        "über",
        "die",
        "straße",
        "12",
        "猫",
        "が",
    ]


def test_filter_on_udf_output_evaluates_udf_once(spark):
    length_udf = make_text_udf(
        lambda texts: list(map(len, texts.to_pylist())), pa.int32()
    )
    filtered_df = (
        documents(spark, ["a", None, "abc"])
        .withColumn("size", length_udf("text"))
        .filter("size > 1")
    )
    assert executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_salted_join_spreads_hot_key_across_partitions(
    spark, nothing_is_small, many_partitions
):
    skewed_df = spark.range(6_000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 50, 1)) AS key"
    )
    lookup_df = spark.range(0, 40).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"])
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", "left").select("id", "key", "value")
    )
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(column(partition_counts_df, "count")) < 6_000 / 4
