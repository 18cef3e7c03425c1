"""Tests that SimHash fingerprints and clusters match brute force across block counts and with skewed buckets."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import shiftleft

from tests.llm.corpus import make_dataframe, random_text, read_document_texts
from tests.support import assert_same_rows, column, collect_tuples
from tillstar.llm import hamming
from tillstar.llm.hamming import bucket_masks, link_fingerprints
from tillstar.llm.jobs import document_near_duplicates
from tillstar.llm.simhash import drop_near_duplicates, find_near_duplicates


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if components[edge[0]] != components[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def brute_force_close_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def clustered():
    """Return random fingerprints, chains with steps around the Hamming threshold, and a dense cluster (a third each)."""
    rng = random.Random(0)

    def flip_bits(value, count, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    fingerprints = [0, 15, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(400))]
    for _ in range(400):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([1, 4, 4, 5])))
    fingerprints += (
        flip_bits(fingerprints[9], rng.randint(3, 9), bit_width=30) for _ in range(400)
    )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


def test_corpus_clusters_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_document_texts(corpus).items()
    }
    components = reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(document_near_duplicates(spark, corpus), expected)


@pytest.mark.parametrize(
    ("distance", "bucket_rows", "slice_rows"),
    [(4, 64, 512), (4, 64, 8), (4, 1e-4, 3), (1, 64, 8), (9, 64, 20)],
)
def test_link_fingerprints_yields_same_components_as_brute_force(
    spark, clustered, monkeypatch, configure, distance, bucket_rows, slice_rows
):
    monkeypatch.setattr(hamming, "BUCKET_ROWS", bucket_rows)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in clustered], "fingerprint long"
    )
    edges = collect_tuples(link_fingerprints(fingerprints_df, distance, slice_rows))
    expected = brute_force_close_pairs({value: value for value in clustered}, distance)
    assert reference_connected_components(
        clustered, edges
    ) == reference_connected_components(clustered, expected)


def test_skewed_bucket_is_split_across_tiles(spark):
    fingerprints_df = spark.range(3_000).select(shiftleft("id", 8).alias("fingerprint"))
    tile_sizes = column(
        hamming._assign_tiles(fingerprints_df, [255], slice_rows=200)
        .groupBy("tile")
        .count(),
        "count",
    )
    assert len(tile_sizes) == 15 * 16 / 2 and tile_sizes[-1] < 500


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 5), (10**6, 15), (10**9, 35), (10**11, 70)]
)
def test_bucket_masks_scale_with_corpus_size_without_losing_recall(count, tables):
    masks = bucket_masks(count, 4)
    rng = random.Random(1)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2_000)
    )
    assert len(masks) == tables
    assert all(
        any(mask & difference == 0 for mask in masks) for difference in differences
    )


@pytest.mark.parametrize("large", [False, True])
def test_deduplication_keeps_one_row_per_cluster(spark, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    long_text = random_text(1, 2_000)
    expected = [
        (1, long_text, "a"),
        (3, "", "a"),
        (5, random_text(2), "a"),
        (5, random_text(3), "a"),
        (None, random_text(4), "a"),
    ]
    duplicates = [
        (2, f"{long_text.upper()} more"),
        (None, long_text),
        (4, None),
        (5, random_text(2), "b"),
        *expected[2:],
    ]
    docs_df = make_dataframe(spark, "documents", duplicates + expected)
    assert_same_rows(
        drop_near_duplicates(docs_df).select("doc_id", "text", "lang"), expected
    )
    clusters_df = (
        find_near_duplicates(docs_df).select("doc_id", "component_id").distinct()
    )
    assert_same_rows(
        clusters_df, [(1, 1), (2, 1), (None, 1), (3, 3), (4, 3), (5, 5), (None, None)]
    )
