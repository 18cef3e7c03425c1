"""Deduplicate wide rows and count their occurrences, shuffling only potential duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit, pmod, xxhash64

from tillstar.functions.wide_rows import force_codegen_split
from tillstar.operators.joins import lookup_join, union_all
from tillstar.session import stage

# Maximum Bloom filter size in 64-bit words, so that it can be broadcast regardless of table size.
FILTER_WORDS = 1 << 19

# Mask of the three bits that a hash sets in its Bloom filter word.
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in `copies`. The input is read three times and must not change.

    Hashes that occur more than once are added to a Bloom filter. Rows that miss the filter are unique and
    skip the shuffle. The rest are grouped by all columns, so a collision costs time but never merges distinct rows.
    """
    hashed = df.withColumn("_hash", force_codegen_split(xxhash64(*df.columns)))
    word_index = pmod("_hash", lit(FILTER_WORDS)).alias("_word")
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = stage(
        duplicate_hashes.groupBy(word_index).agg(
            expr(f"bit_or({_BLOOM_MASK_EXPR})").alias("_bits")
        )
    )

    joined = lookup_join(
        hashed.select("*", word_index), broadcast(bloom_filter), ["_word"]
    )
    is_candidate = expr(f"({_BLOOM_MASK_EXPR}) & ~coalesce(_bits, 0L) = 0")
    unique = joined.filter(~is_candidate).select(
        *df.columns, lit(1).cast("bigint").alias("copies")
    )
    return union_all(
        [
            unique,
            joined.filter(is_candidate)
            .groupBy(*df.columns)
            .agg(count("*").alias("copies")),
        ]
    )
