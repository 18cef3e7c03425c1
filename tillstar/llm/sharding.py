"""Partition documents into size-balanced shards, co-locating linked documents. Uses only Spark built-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tillstar.llm.columns import temp_column_name
from tillstar.llm.joins import salted_lookup_join, with_findings
from tillstar.llm.label_propagation import MAX_PASSES, balance_shards
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import top_n_per_group, with_running_totals
from tillstar.session import stage

_CONTENT_COLUMNS = ["version", "text_crc32", "weight"]


def _with_group_index(
    df: DataFrame, index_col: str, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a contiguous zero-based `index_col` within each group, even if the group spans multiple tasks."""
    with_counts = with_running_totals(
        df.withColumn(index_col, lit(1).cast("long")), keys, order, [index_col]
    )
    return with_counts.select(
        *df.columns, (col(f"running_{index_col}") - 1).alias(index_col)
    )


def _build_duplicate_edges(nodes: DataFrame) -> DataFrame:
    """Link each duplicate text to its first occurrence, producing one edge per row regardless of group size."""
    content_groups = nodes.groupBy(*_CONTENT_COLUMNS).agg(
        F.min("node").alias("first"), count("*").alias("copies")
    )
    duplicates = content_groups.filter("copies > 1").drop("copies")
    return salted_lookup_join(
        nodes.select("node", *_CONTENT_COLUMNS), duplicates, _CONTENT_COLUMNS, "inner"
    ).select("node", "first")


def _resolve_node_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Convert links between document ids to edges between nodes, using the first node for each id."""
    first_nodes = nodes.groupBy("doc_id").agg(F.min("node"))
    links = links.toDF("one_id", "other_id").dropna()
    for endpoint in ("one", "other"):
        links = lookup_join(
            links,
            first_nodes.toDF(f"{endpoint}_id", endpoint),
            [f"{endpoint}_id"],
            "inner",
        )
    return links.select("one", "other")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    passes: int = MAX_PASSES,
) -> DataFrame:
    """Assign every row to a shard and a slot within it.

    Returns `doc_id`, `size`, `text_crc32`, `version` (a second hash of the text), `shard` and `slot`.

    A row's size is the UTF-8 length of its text plus 1. Each shard's size differs from the mean by at most
    the largest row size. Identical texts are linked, as are the id pairs in the two columns of `links`.
    Linked rows are co-located as far as balance allows. Slots are zero-based and contiguous in each shard,
    in a pseudorandom order that spreads out duplicates. The result is independent of input order.

    Null texts are treated as empty. Duplicate rows and rows with a null id each get their own slot.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    content_exprs = (
        xxhash64(text_bytes),
        crc32(text_bytes),
        length(text_bytes).cast("long") + 1,
    )
    fingerprints = stage(
        docs.select("doc_id", *content_exprs).toDF("doc_id", *_CONTENT_COLUMNS)
    )
    nodes = stage(_with_group_index(fingerprints, "node", [], fingerprints.columns))
    edges = (
        _build_duplicate_edges(nodes)
        if links is None
        else _build_duplicate_edges(nodes).union(_resolve_node_edges(links, nodes))
    )
    assignments = stage(balance_shards(nodes, edges, num_shards, passes))
    with_slots = _with_group_index(
        assignments, "slot", ["shard"], [F.hash("node", "version"), "node"]
    )
    return with_slots.selectExpr(
        "doc_id", "weight AS size", "text_crc32", "version", "shard", "slot"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write the rows to a new `output_dir` as Parquet, partitioned by `shard` and sorted by `slot`.

    Rows with the same id and text are indistinguishable, so the first one is written to all of their slots.
    """
    version = xxhash64(coalesce("text", lit("")).cast("binary"))
    assignment_col = temp_column_name()
    keyed_docs = docs.select(
        "doc_id", version.alias("version"), struct("*").alias("row")
    )
    deduplicated = top_n_per_group(
        keyed_docs, ["doc_id", "version"], [xxhash64(to_json("row"))], 1
    )
    (
        with_findings(deduplicated, col("version"), assignments, assignment_col)
        .select("row.*", assignment_col)
        .withColumns({name: col(assignment_col)[name] for name in ("shard", "slot")})
        .drop(assignment_col)
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )
