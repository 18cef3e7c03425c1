"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from tillstar.llm.batches import make_text_udf
from tillstar.llm.columns import temp_column_name
from tillstar.llm.hamming import link_fingerprints
from tillstar.llm.joins import salted_lookup_join, with_findings
from tillstar.operators.components import with_component
from tillstar.operators.joins import broadcast_if_small
from tillstar.operators.ordering import top_n_per_group
from tillstar.session import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts.
    A text shorter than `shingle_words` is treated as one shingle. Null or blank text yields 0.
    """

    def fingerprint_batch(texts: pa.Array) -> np.ndarray:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return np.frombuffer(
            b"".join(_compute_fingerprint(value, shingle_words) for value in encoded),
            "<i8",
        )

    return make_text_udf(fingerprint_batch, pa.int64())(text)


def _with_groups(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Add `group`, the connected component of each fingerprint. Fingerprints are deduplicated before the search."""
    distinct_df = stage(hashed_df.select("fingerprint").distinct())
    components_df = with_component(
        distinct_df,
        "fingerprint",
        link_fingerprints(distinct_df, max_distance),
        "group",
    )
    joined_df = salted_lookup_join(
        hashed_df, components_df.filter("fingerprint != `group`"), ["fingerprint"]
    )
    return joined_df.withColumn("group", coalesce("group", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row.

    Rows are linked when their fingerprints are within Hamming distance `max_distance`. `component_id` is the
    minimum id in the connected component, or null if all its ids are null. Texts without words have
    fingerprint 0 and are linked like any other. Rows that share an id are assigned independently by text.
    """
    hashed_df = stage(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    grouped_df = stage(_with_groups(hashed_df, max_distance))
    min_ids_df = grouped_df.groupBy("group").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("rows")
    )
    joined_df = salted_lookup_join(grouped_df, min_ids_df.filter("rows > 1"), ["group"])
    return joined_df.select(
        "doc_id", "fingerprint", coalesce("lowest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component that `find_near_duplicates` finds.

    The row with the lowest id is kept, with null ids last. Ties are broken by a hash of the text,
    then by the remaining columns.
    """
    text_hash = xxhash64("text")
    result_column = temp_column_name()
    hashed_df = stage(
        docs.select(
            "doc_id",
            text_hash.alias("version"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "version")
    grouped_df = stage(
        _with_groups(hashed_df, max_distance)
        .groupBy("group", "doc_id", "version")
        .count()
    )
    canonical_df = grouped_df.groupBy("group").agg(
        F.min(sort_key).alias("winner"), F.sum("count").alias("rows")
    )
    duplicates_df = stage(
        salted_lookup_join(
            grouped_df, canonical_df.filter("rows > 1"), ["group"], "inner"
        )
        .select("doc_id", "version", "count", (sort_key == col("winner")).alias("wins"))
        .filter("NOT wins OR count > 1")
    )
    flagged_df = with_findings(
        docs,
        text_hash,
        broadcast_if_small(duplicates_df, duplicates_df.count()),
        result_column,
    )
    unique_df = flagged_df.filter(col(result_column).isNull()).drop(result_column)
    if duplicates_df.filter("wins").isEmpty():
        return unique_df
    tied_df = flagged_df.filter(col(result_column)["wins"]).drop(result_column)
    packed_df = tied_df.select(
        "doc_id", text_hash.alias("version"), struct("*").alias("row")
    )
    return unique_df.union(
        top_n_per_group(packed_df, ["doc_id", "version"], [to_json("row")], 1).select(
            "row.*"
        )
    )
