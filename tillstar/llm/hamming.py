"""Hamming-distance similarity join on 64-bit fingerprints, using pivot-based filtering.

By the triangle inequality, two fingerprints within r bits differ by at most r in their distance to any
pivot. Pairs that exceed this bound for any pivot are pruned, and the remaining candidates are verified
against the exact distance.

Pivots prune a fixed fraction of all pairs, which alone would leave quadratic work, so fingerprints are
bucketed first. With the bits split into b blocks, a close pair matches in at least b - r of them (Manku et
al., 2007), and b grows with the corpus. Oversized buckets are split into tiles. No step drops a close pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, lit, xxhash64

from tillstar.llm.joins import salted_lookup_join

NUM_PIVOTS = 24
BUCKET_ROWS = 64
SLICE_ROWS = 512


def bucket_masks(count: int, max_distance: int) -> list[int]:
    """Return bit masks sized for buckets of `BUCKET_ROWS`, such that every close pair matches under at least one."""
    num_blocks = max_distance + 1
    while count > BUCKET_ROWS * 2 ** (64 * (num_blocks - max_distance) / num_blocks):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(
    fingerprints: DataFrame, masks: list[int], slice_rows: int
) -> DataFrame:
    """Replicate fingerprints across tiles so that any two in a bucket share a tile where their `side`s sum to 0."""
    buckets = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    oversized = (
        bucketed.groupBy("bucket")
        .agg(ceil(F.count("*") / slice_rows).alias("slices"))
        .filter("slices > 1")
    )
    return (
        salted_lookup_join(bucketed, oversized, ["bucket"])
        .fillna({"slices": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "tinyint(sign(own - other)) AS side",
            "fingerprint",
        )
    )


def _pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row of distances per pivot. Pivots are sampled from the data so they also prune in dense clusters."""
    pivots = fingerprints[np.linspace(0, len(fingerprints) - 1, NUM_PIVOTS).astype(int)]
    return np.bitwise_count(pivots[:, None] ^ fingerprints).view(np.int8)


def _close_pairs(
    tiles: np.ndarray, sides: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of close pairs within each tile, one batch per row gap in first-pivot sort order."""
    table = _pivot_distances(fingerprints)
    order = np.lexsort((table[0], tiles))
    tiles = tiles[order]
    sides = sides[order]
    fingerprints = fingerprints[order]
    table = table.take(order, axis=1)
    rows = np.arange(len(order))
    for gap in range(1, len(order)):
        rows = rows[rows + gap < len(order)]
        rows = rows[
            (tiles[gap:][rows] == tiles[rows])
            & (table[0, gap:][rows] - table[0][rows] <= max_distance)
        ]
        if len(rows) == 0:
            return
        candidates = rows[sides[rows] + sides[gap:][rows] == 0]
        for distances in table[1:]:
            candidates = candidates[
                np.abs(distances[candidates] - distances[gap:][candidates])
                <= max_distance
            ]
        close = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[gap:][candidates])
            <= max_distance
        ]
        yield order[close], order[close + gap]


def _union_sets(roots: np.ndarray, first: np.ndarray, other: np.ndarray) -> None:
    """Merge each pair's union-find sets in place, compressing all paths to the smallest member of each set."""
    while (roots[first] != roots[other]).any():
        first, other = roots[first], roots[other]
        np.minimum.at(roots, np.maximum(first, other), np.minimum(first, other))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _spanning_links(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    tiles, sides, fingerprints = (
        table[name].to_numpy() for name in ("tile", "side", "fingerprint")
    )
    distinct, inverse = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in _close_pairs(
        tiles, sides, fingerprints.view(np.uint64), max_distance
    ):
        _union_sets(roots, inverse[left], inverse[right])
    non_root = distinct != distinct[roots]
    return pa.record_batch(
        {"fingerprint": distinct[non_root], "other": distinct[roots[non_root]]}
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by tile so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        tiles = table["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start:
            yield table[:last_tile_start]
        pending = table[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) with the same connected components as all pairs within `max_distance` bits.

    Tasks return spanning trees rather than all pairs, which avoids quadratic output for dense clusters.
    `fingerprints` must have a bigint column `fingerprint` with distinct values, and is read several times.
    """
    tiled = _assign_tiles(
        fingerprints, bucket_masks(fingerprints.count(), max_distance), slice_rows
    )
    # An explicit partition count stops AQE, which sizes partitions by bytes, from coalescing the tiles again.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_links(table, max_distance) for table in _rebatch_by_tile(batches)
        )

    sorted_tiles = tiled.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile"
    )
    return sorted_tiles.mapInArrow(link_partition, "fingerprint long, other long")
