"""Tests that shards are balanced for any link graph and cut far fewer edges than hash partitioning."""

import random
import zlib
from collections import Counter, defaultdict

from tests.llm.corpus import documents, make_dataframe, random_text, read_document_texts
from tests.support import assert_same_rows, collect_tuples
from tillstar.llm.jobs import NUM_SHARDS, document_shards
from tillstar.llm.label_propagation import MAX_PASSES, balance_shards
from tillstar.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = [row.size for row in rows]
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(
            sum(row.size for row in shard_rows) - sum(sizes) / num_shards
        ) <= max(sizes)
    assert {row.shard for row in rows} <= set(range(num_shards))


def test_shards_are_balanced_and_duplicates_are_colocated(spark, sample):
    texts = read_document_texts(sample)
    rows = document_shards(spark, sample).collect()
    assert_balanced_and_contiguous(rows, NUM_SHARDS)
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_oversized_group_is_split_and_assignment_ignores_row_order(
    spark, nothing_is_small
):
    docs_df = documents(
        spark, [random_text(0 if i % 3 == 0 else i // 2, 10) for i in range(600)]
    )
    assignments_df = assign_shards(docs_df, 8, passes=2)
    assert_balanced_and_contiguous(assignments_df.collect(), 8)
    assert_same_rows(assign_shards(docs_df.repartition(5), 8, passes=2), assignments_df)


def test_label_propagation_finds_planted_communities(spark):
    rng = random.Random(0)
    edges = [
        (node, rng.randrange(node % 4, 400, 4)) for node in range(400) for _ in range(6)
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(60)]
    nodes_df = spark.range(401).selectExpr("id AS node", "1L AS weight")
    invalid_edges = [(1, 1), (None, 2), (3, 9_999), (400, -1)]

    def edge_cut_ratio(passes):
        assignments_df = balance_shards(
            nodes_df,
            spark.createDataFrame(edges + invalid_edges, "a long, b long"),
            4,
            passes,
        )
        shard_by_node = dict(collect_tuples(assignments_df.select("node", "shard")))
        assert sorted(Counter(shard_by_node.values()).values()) == [100, 100, 100, 101]
        return sum(
            shard_by_node[src] != shard_by_node[dst] for src, dst in edges
        ) / len(edges)

    assert edge_cut_ratio(passes=0) > 0.7
    assert edge_cut_ratio(MAX_PASSES) < 0.3


def test_linked_documents_are_colocated_and_shards_are_written_in_slot_order(
    spark, tmp_path
):
    rows = [(i, random_text(i, 10), "en") for i in range(60)] + [
        (None, None, None),
        (7, random_text(7, 10), "en"),
    ]
    docs_df = make_dataframe(spark, "documents", rows)
    edges_df = spark.createDataFrame([(1, 20), (1, 40), (2, 50)], "a long, b long")
    assignments_df = assign_shards(docs_df, 3, edges_df)
    shard_by_doc = dict(collect_tuples(assignments_df.select("doc_id", "shard")))
    assert (
        shard_by_doc[1] == shard_by_doc[20] == shard_by_doc[40]
        and shard_by_doc[2] == shard_by_doc[50]
    )

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select(docs_df.columns), docs_df)
    assert_same_rows(
        written_df.select("doc_id", "shard", "slot"),
        assignments_df.select("doc_id", "shard", "slot"),
    )
    slots_by_file = defaultdict(list)
    for file_path, slot in collect_tuples(
        written_df.select("_metadata.file_path", "slot")
    ):
        slots_by_file[file_path].append(slot)
    assert all(slots == sorted(slots) for slots in slots_by_file.values())
