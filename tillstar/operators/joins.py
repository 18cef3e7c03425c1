"""Skew-resistant joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillstar.session import materialize

TILE_ROWS = 512

# Broadcast threshold: tens of megabytes for a table with a few numeric columns.
BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `BROADCAST_ROWS`. Assumes only a few numeric columns."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup `table` that has one row per join key, using null-safe equality.

    Spark broadcasts the table if it is small enough. Otherwise the null-safe keys force a separate
    shuffle on each side, even directly after an aggregation on the same columns. Adaptive query
    execution (AQE) needs that plan shape to split skewed partitions.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose join key hash also occurs in `batch`.

    Unless the batch is very large, its hashes are broadcast, so `existing` is scanned but not shuffled.
    """
    hashes = materialize(batch.select(xxhash64(*on).alias("_key_hash")).distinct())
    return existing.join(
        broadcast_if_small(hashes, hashes.count()),
        xxhash64(*on) == col("_key_hash"),
        "semi",
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys to spread their output across tasks.

    AQE detects skew from input size, so it misses keys that only explode in the output. The rows of
    a skewed key are split into slices of about `tile_rows` on both sides, and each pair of slices
    (a tile) is joined independently. Both inputs are read twice.
    """
    key_hash = xxhash64(*on).alias("_key_hash")
    sides = {"_left": left, "_right": right}
    tagged = union_all(
        df.select(key_hash, lit(1).alias(side)) for side, df in sides.items()
    )
    skewed_keys = materialize(
        tagged.groupBy("_key_hash")
        .agg(*(ceil(count(side) / tile_rows).alias(f"{side}_slices") for side in sides))
        .filter("greatest(_left_slices, _right_slices) > 1")
    )
    skewed_key_count = skewed_keys.count()
    if skewed_key_count == 0:
        return left.join(right, list(on))
    skewed_keys = broadcast_if_small(skewed_keys, skewed_key_count)

    # An explicit partition count prevents AQE from coalescing the tiles.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = [*on, *sides]

    def add_salt(this_side: str, other_side: str) -> DataFrame:
        df = sides[this_side]
        this_slices, other_slices = (
            greatest(f"{side}_slices", lit(1)) for side in (this_side, other_side)
        )
        return (
            lookup_join(df.select("*", key_hash), skewed_keys, ["_key_hash"])
            .select(
                *df.columns,
                pmod(xxhash64(*df.columns), this_slices).alias(this_side),
                explode(sequence(lit(0), other_slices - 1)).alias(other_side),
            )
            .repartition(num_partitions, *tile_keys)
        )

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left").hint("merge"), tile_keys)
        .drop(*sides)
    )
