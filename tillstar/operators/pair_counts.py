"""Exact item co-occurrence counts that avoid shuffling the pairs of large baskets.

The input is a materialized `members` table with one row per `basket` and `item`, plus `basket_size`.

Pairs in small baskets are enumerated with a self-join. For large baskets, items are hashed into groups, and
a tile covers all pairs between two groups. A basket sends only its two item lists to each tile. Tiles are
disjoint, so one task computes a tile's final counts and emits only the requested results. A basket with more
pairs than all other large baskets combined (the `giant`) is never expanded: its items are assigned to separate
groups, so a tile can tell from its group IDs whether its pairs also occur in that basket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, greatest, least, lit

from tillstar.operators.joins import lookup_join, union_all
from tillstar.session import stage

MAX_SMALL_BASKET_SIZE = 16

# Target number of pairs counted per task; uses hundreds of megabytes of memory.
TILE_PAIRS = 2_000_000

_PAIR_COLUMNS = ["item_a", "item_b"]
_TILE_COLUMNS = ["group_a", "group_b"]


@dataclass(frozen=True)
class _Workload:
    """The estimated number of `pairs` to count in large baskets, and the `giant` basket excluded from it, if any."""

    pairs: float
    giant: int | None = None
    giant_size: int = 0

    @property
    def needs_tiles(self) -> bool:
        return self.giant is not None or self.pairs > TILE_PAIRS


def _measure_workload(members: DataFrame, spare_giant: bool = True) -> _Workload:
    sizes = (
        members.filter(col("basket_size") > MAX_SMALL_BASKET_SIZE)
        .groupBy("basket")
        .count()
    )
    num_pairs, largest, size = sizes.selectExpr(
        "sum(count / 2 * count)", "max_by(basket, count)", "max(count)"
    ).first()
    if spare_giant and num_pairs and size**2 > max(num_pairs, TILE_PAIRS):
        return _Workload(num_pairs - size**2 / 2, largest, size)
    return _Workload(num_pairs or 0)


def _self_join_baskets(df: DataFrame, *columns: str) -> DataFrame:
    """Self-join on `basket`, suffixing `columns` with `_a` and `_b`."""
    left, right = (
        df.select("basket", *(col(name).alias(f"{name}_{side}") for name in columns))
        for side in "ab"
    )
    return left.join(right.hint("merge"), "basket").drop("basket")


def _count_pairs_by_self_join(members: DataFrame) -> DataFrame:
    return (
        _self_join_baskets(members, "item")
        .filter("item_a < item_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("baskets"))
    )


def _split_into_tiles(members: DataFrame, workload: _Workload) -> DataFrame:
    """Return rows with a tile's two groups, an item list from each, and the number of `baskets` containing both."""
    num_tiles = max(
        math.ceil(workload.pairs / TILE_PAIRS),
        members.sparkSession.sparkContext.defaultParallelism,
    )
    is_giant = col("basket").eqNullSafe(workload.giant)
    giant_items = members.filter(is_giant).selectExpr("item", "1 AS in_giant")
    group = expr(
        f"2 * pmod(xxhash64(item), {math.isqrt(2 * num_tiles)}) + coalesce(in_giant, 0)"
    )
    grouped = stage(
        lookup_join(members.filter(~is_giant), giant_items, ["item"]).withColumn(
            "group", group
        )
    )

    is_small = col("basket_size") <= MAX_SMALL_BASKET_SIZE
    small = (
        _self_join_baskets(grouped.filter(is_small), "group", "item")
        .filter("(group_a, item_a) < (group_b, item_b)")
        .groupBy(*_TILE_COLUMNS, *_PAIR_COLUMNS)
        .count()
        .selectExpr(
            *_TILE_COLUMNS,
            "array(item_a) AS items_a",
            "array(item_b) AS items_b",
            "count AS baskets",
        )
    )
    item_lists = (
        grouped.filter(~is_small)
        .groupBy("basket", "group")
        .agg(collect_list("item").alias("items"))
    )
    large = (
        _self_join_baskets(item_lists, "group", "items")
        .filter("group_a <= group_b")
        .withColumn("baskets", lit(1))
    )
    # Set the partition count explicitly, since AQE would coalesce tiles based on their small input size.
    return union_all([small, large]).repartition(2 * num_tiles, *_TILE_COLUMNS)


def _expand_pairs(batch: pa.RecordBatch) -> pa.Table:
    """Expand each row into the Cartesian product of its `items_a` and `items_b`."""
    exploded = batch.drop_columns("items_a").take(
        pc.list_parent_indices(batch["items_a"])
    )
    parent_indices = pc.list_parent_indices(exploded["items_b"])
    return pa.table(
        {
            "item_a": pc.list_flatten(batch["items_a"]).take(parent_indices),
            "item_b": pc.list_flatten(exploded["items_b"]),
            "baskets": exploded["baskets"].take(parent_indices),
        }
    )


def _count_tile_pairs(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Sum `baskets` per pair for one tile, compacting the buffer whenever pending rows exceed `TILE_PAIRS`."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by(_PAIR_COLUMNS, use_threads=False)
            .aggregate([("baskets", "sum")])
        )
        return totals.rename_columns({"baskets_sum": "baskets"})

    buffer = []
    for batch in batches:
        if sum(map(len, buffer[1:])) > TILE_PAIRS:
            buffer = [merge_counts(buffer)]
        buffer.append(_expand_pairs(batch))
    return merge_counts(buffer)


def _summarize_tiles(
    members: DataFrame,
    workload: _Workload,
    summarize: Callable[[pa.Table, bool], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `summarize` with each tile's pair counts and whether those pairs also occur in the giant basket."""

    def process_tile(
        groups: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group_a, group_b = (group.as_py() for group in groups)
        pairs = _count_tile_pairs(batches)
        if group_a == group_b:
            pairs = pairs.filter(pc.less(pairs["item_a"], pairs["item_b"]))
        yield from summarize(pairs, group_a % 2 == group_b % 2 == 1).to_batches()

    return (
        _split_into_tiles(members, workload)
        .groupBy(*_TILE_COLUMNS)
        .applyInArrow(process_tile, schema)
    )


def find_frequent_pairs(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that share at least `min_baskets` baskets, with the count in `baskets`."""

    def filter_frequent(pairs: pa.Table, in_giant: bool) -> pa.Table:
        baskets = pc.add(pairs["baskets"], int(in_giant))
        return (
            pairs.select(_PAIR_COLUMNS)
            .append_column("baskets", baskets)
            .filter(pc.greater_equal(baskets, min_baskets))
        )

    frequent_items = (
        members.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select("item")
    )
    eligible = lookup_join(members, stage(frequent_items), ["item"], "semi")
    workload = _measure_workload(eligible, spare_giant=min_baskets > 1)
    if not workload.needs_tiles:
        return _count_pairs_by_self_join(eligible).filter(col("baskets") >= min_baskets)
    pairs = _summarize_tiles(
        eligible,
        workload,
        filter_frequent,
        "item_a bigint, item_b bigint, baskets bigint",
    )
    return pairs.select(
        least(*_PAIR_COLUMNS).alias("item_a"),
        greatest(*_PAIR_COLUMNS).alias("item_b"),
        "baskets",
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Count the distinct items that co-occur with each `item`, as `neighbours`. Items with none are omitted."""

    def count_outside_giant(pairs: pa.Table, in_giant: bool) -> pa.Table:
        endpoints = pa.chunked_array(
            [] if in_giant else [*pairs["item_a"].chunks, *pairs["item_b"].chunks],
            pa.int64(),
        )
        return pa.Table.from_arrays(
            endpoints.value_counts().flatten(), ["item", "neighbours"]
        )

    workload = _measure_workload(members)
    if workload.needs_tiles:
        giant_counts = members.filter(col("basket") == workload.giant).select(
            "item", lit(workload.giant_size - 1)
        )
        counts = _summarize_tiles(
            members, workload, count_outside_giant, "item bigint, neighbours bigint"
        ).union(giant_counts)
    else:
        counts = _count_pairs_by_self_join(members).selectExpr(
            "explode(array(item_a, item_b)) AS item", "1 AS neighbours"
        )
    return counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))
