"""Row numbers, running totals and order statistics without a window over an entire group.

A window sends all rows of a group to one task. These operators instead range-partition the data, compute
within each partition, and adjust the result using a small row of offsets per partition. Range boundaries are
sampled, so the partitions are checkpointed to stay consistent with the offsets after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tillstar.functions.money import or_zero
from tillstar.operators.joins import lookup_join
from tillstar.session import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, name: str, order_by: Sequence[Column | str] = (), after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1` as the bigint column `name`.

    Rows are numbered in `order_by` order. If it is empty, input order is used and nothing is shuffled.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    indexed = materialize(ordered.withColumn(name, monotonically_increasing_id()))
    indexed = indexed.withColumn("_partition", shiftright(name, _ROW_BITS))

    # This collects only one row per partition, regardless of input size.
    sizes = indexed.groupBy("_partition").count().toArrow().sort_by("_partition")
    offsets = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_partition": sizes[0],
                "_rows_before": pc.subtract(pc.cumulative_sum(sizes[1]), sizes[1]),
            }
        )
    )
    row_number = after + col("_rows_before") + col(name) % (1 << _ROW_BITS) + 1
    return (
        indexed.join(broadcast(offsets), "_partition")
        .withColumn(name, row_number)
        .drop(*offsets.columns)
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add `running_<m>` (including the current row) and `overall_<m>` per group for each measure.

    `order_by` must have no ties within a group, and measures must not be null. Totals keep the data type
    of their measure. If `group_by` is empty, the whole table is treated as one group.
    """
    dtypes = dict(df.dtypes)
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": struct(*group_by) if group_by else lit(0),
                "_range": spark_partition_id(),
            }
        )
    )
    keys = ["_group", "_range"]

    # Only a partition's first and last groups can span partitions, so this yields at most two rows per partition.
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_totals = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .select(
            *keys,
            count("*").over(group_window).alias("_pieces"),
            *(
                F.sum(measure).over(preceding_window).alias(f"running_{measure}")
                for measure in measures
            ),
            *(
                F.sum(measure).over(group_window).alias(f"overall_{measure}")
                for measure in measures
            ),
        )
        .filter("_pieces > 1")
    )

    local_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for measure in measures:
        data_type = dtypes[measure]
        running_col = f"running_{measure}"
        overall_col = f"overall_{measure}"
        offset = or_zero(col(running_col)).cast(data_type)
        totals[running_col] = (
            offset + F.sum(measure).over(running_window).cast(data_type)
        ).cast(data_type)
        totals[overall_col] = coalesce(
            overall_col, F.sum(measure).over(full_window)
        ).cast(data_type)
    return (
        lookup_join(partitioned, broadcast(boundary_totals), keys)
        .withColumns(totals)
        .drop(*keys, "_pieces")
    )


def compute_value_ranks(
    df: DataFrame, group_by: Sequence[str], value: str
) -> DataFrame:
    """Return one row per group and distinct `value` with the counts that rank it in its group, nulls first.

    `rows_below`, `rows_equal` and `group_rows` are sufficient to derive ranks and percentiles.
    """
    counts = df.groupBy(*group_by, value).agg(count("*").alias("rows"))
    return with_running_totals(counts, group_by, [value], ["rows"]).select(
        *group_by,
        value,
        (col("running_rows") - col("rows")).alias("rows_below"),
        col("rows").alias("rows_equal"),
        col("overall_rows").alias("group_rows"),
    )


def compute_order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's `group_rows` and its exact values at the named positions in ascending order.

    Each position is a function that maps the group's row count to a 1-based index.
    """

    def get_value_at(position: Column) -> Column:
        return F.max(
            when(
                (position - col("rows_below")).between(1, col("rows_equal")), col(value)
            )
        )

    return (
        compute_value_ranks(df, group_by, value)
        .groupBy(*group_by, "group_rows")
        .agg(
            *(
                get_value_at(position_fn(col("group_rows"))).alias(name)
                for name, position_fn in positions.items()
            )
        )
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group sorted by `order_by`, with a 1-based `position`.

    For `n` up to 1,000, Spark applies the limit in each task before the shuffle, so skewed groups
    are reduced map-side.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)
