"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillstar.operators.joins import lookup_join, tiled_join, union_all
from tillstar.session import materialize

MAX_EDITS = 2

# For blocks of up to this many texts, pairwise comparison is cheaper than computing signatures.
SMALL_BLOCK_SIZE = 64

# A text of this length has about 400 deletion variants; longer texts are split into segments instead.
_SHORT_TEXT_LENGTH = 28


def _deletion_variants(text: Column) -> Column:
    """Hash every variant of `text` with up to two characters deleted. Texts within two edits share a variant."""
    past_end = F.length(text) + 1

    def delete_chars(first: Column, second: Column) -> Column:
        return overlay(overlay(text, lit(""), second, 1), lit(""), first, 1)

    def hash_variants_from(first: Column) -> Column:
        return transform(
            sequence(first + 1, past_end + 1),
            lambda second: xxhash64(delete_chars(first, second)),
        )

    return flatten(transform(sequence(lit(1), past_end), hash_variants_from))


def _segment_variants(text: str) -> Column:
    """Hash three segments of `text` for every length and offset that a matching text could have.

    Two edits leave at least one third of the shorter text intact and shift it by at most two positions.
    """
    segments = MAX_EDITS + 1
    return expr(f"""
        flatten(transform(sequence(length({text}) - {MAX_EDITS}, length({text})), total ->
            flatten(transform(sequence(0, {segments - 1}), segment ->
                transform(sequence(-{MAX_EDITS}, {MAX_EDITS}), shift -> xxhash64(total, segment, substring(
                    {text}, greatest(1, 1 + segment * int(total / {segments}) + shift), int(total / {segments})
                )))))))""")


def _find_similar_text_pairs(
    texts: DataFrame, block_by: Sequence[str], text: str, small_block_size: int
) -> DataFrame:
    """Return the `text_id` pairs of distinct texts in the same block that are at most `MAX_EDITS` apart."""
    large_blocks = (
        texts.groupBy(*block_by).count().filter(col("count") > small_block_size)
    )
    length = F.length(text)
    variants = concat(
        when(length <= _SHORT_TEXT_LENGTH, _deletion_variants(col(text))).otherwise(
            array()
        ),
        when(
            length > _SHORT_TEXT_LENGTH - MAX_EDITS, _segment_variants(text)
        ).otherwise(array()),
    )
    signatures = when(isnull("count"), array(lit(0))).otherwise(
        array_distinct(variants)
    )
    signature_index = materialize(
        lookup_join(texts, large_blocks, block_by).select(
            *block_by, explode(signatures).alias("signature"), "text_id", text
        )
    )
    on = [*block_by, "signature"]
    return (
        tiled_join(
            signature_index.toDF(*on, "text_id_a", "text_a"),
            signature_index.toDF(*on, "text_id_b", "text_b"),
            on,
        )
        .filter("text_id_a < text_id_b")
        .select(
            "text_id_a",
            "text_id_b",
            levenshtein("text_a", "text_b", MAX_EDITS).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )


def find_near_duplicates(
    df: DataFrame,
    key: str,
    block_by: Sequence[str],
    text: str,
    small_block_size: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return all pairs `<key>_a` < `<key>_b` with the same non-null blocking key and texts at most two edits apart.

    Texts are deduplicated before matching, and matching pairs are then joined back to their rows.
    """
    df = df.select(key, *block_by, text).dropna()
    texts = materialize(
        df.groupBy(*block_by, text).agg(
            F.min(key).alias("text_id"), count("*").alias("copies")
        )
    )
    keys_by_text = materialize(
        lookup_join(df, texts, [*block_by, text]).select("text_id", key)
    )

    exact_pairs = texts.filter("copies > 1").selectExpr(
        "text_id AS text_id_a", "text_id AS text_id_b", "0 AS distance"
    )
    pairs = materialize(
        union_all(
            [
                exact_pairs,
                _find_similar_text_pairs(texts, block_by, text, small_block_size),
            ]
        )
    )
    pairs = materialize(
        tiled_join(pairs, keys_by_text.toDF("text_id_a", "one"), ["text_id_a"])
    )
    pairs = tiled_join(pairs, keys_by_text.toDF("text_id_b", "other"), ["text_id_b"])
    return pairs.filter("distance > 0 OR one < other").select(
        least("one", "other").alias(f"{key}_a"),
        greatest("one", "other").alias(f"{key}_b"),
        "distance",
    )
