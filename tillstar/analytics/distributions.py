"""Sale amount and column value distributions: exact percentiles, mergeable sketches and an audit sample."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sqrt,
    xxhash64,
)

from tillstar.functions import money
from tillstar.jobs import job
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import compute_order_statistics
from tillstar.schema import BUSINESS_IDS, DATES, RAW_TABLE, STORES
from tillstar.session import stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, read_table, replace_table

CHECK_PERCENTILES = (25, 50, 75, 99)

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the month's row count.
QUANTILE_ACCURACY = 2_000
ESTIMATED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers: about 8 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
SKETCH_TABLE = "customer_sketches"

# MAX_TRACKED_VALUES bounds the count error to 0.1% of all rows, so with the threshold below every
# value with a frequency of at least 1% is reported, and none with a frequency under 0.5%.
PROFILED_COLUMNS = (*BUSINESS_IDS, "store_name", "supplier_name")
MAX_TRACKED_VALUES = 3_000
HEAVY_HITTER_SHARE = 0.0075
_MERGE_FAN_IN = 256

SAMPLE_RATE_DIVISOR = 20


def _filter_valid_amounts(star: Star) -> DataFrame:
    return star.sales.filter(money.is_valid_amount(col("sale_total_price")))


@job
def store_check_percentiles(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of sale amounts per store, using linear interpolation."""

    def percentile_position(percent: int, round_up: bool, row_count: Column) -> Column:
        return (
            call_function(
                "div", (row_count - 1) * percent + (99 if round_up else 0), lit(100)
            )
            + 1
        )

    positions = {
        f"{bound}_{percent}": partial(percentile_position, percent, bound == "upper")
        for percent in CHECK_PERCENTILES
        for bound in ("lower", "upper")
    }
    return compute_order_statistics(
        _filter_valid_amounts(Star(spark, source)),
        [STORES.key],
        "sale_total_price",
        positions,
    ).selectExpr(
        STORES.key,
        "group_rows AS amounts_count",
        *(
            f"lower_{p} + (upper_{p} - lower_{p}) * ((group_rows - 1) * {p} % 100 / 100) AS p{p}"
            for p in CHECK_PERCENTILES
        ),
    )


@job
def approx_check_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts per month, without interpolation."""
    star = Star(spark, source)
    estimates = percentile_approx(
        "sale_total_price", list(ESTIMATED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        star.describe(_filter_valid_amounts(star), DATES, "year", "month")
        .groupBy("year", "month")
        .agg(
            count("*").alias("amounts_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(ESTIMATED_QUANTILES)
            ),
        )
    )


@job
def approx_distinct_customers(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Estimate distinct customers per store and year, per store, per year and overall.

    Persists one HyperLogLog sketch per store and year, and derives all results from that table alone.
    """
    star = Star(spark, source)
    sales = star.describe(star.sales, DATES, "year").filter(
        "sale_customer_id IS NOT NULL AND year IS NOT NULL"
    )
    sketches = sales.groupBy(STORES.key, "year").agg(
        count("*").alias("orders_count"),
        hll_sketch_agg("sale_customer_id", SKETCH_PRECISION).alias("customers"),
    )
    return (
        replace_table(sketches, target, SKETCH_TABLE)
        .cube(STORES.key, "year")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )


@job
def approx_frequent_values(spark: SparkSession, source: Location) -> DataFrame:
    """Find heavy-hitter ids and names in the landing table in a single pass, using a bounded-size top-k sketch."""
    unpivoted = read_table(spark, source, RAW_TABLE).unpivot(
        [], list(PROFILED_COLUMNS), "column_name", "value"
    )
    # Merge in two stages so that no single task has to merge the sketches from all input partitions.
    partial_sketches = (
        unpivoted.withColumn("share", expr(f"spark_partition_id() DIV {_MERGE_FAN_IN}"))
        .groupBy("column_name", "share")
        .agg(
            expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    sketches = partial_sketches.groupBy("column_name").agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    max_heavy_hitters = int(1 / HEAVY_HITTER_SHARE) + 1
    return (
        sketches.selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {max_heavy_hitters}))"
        )
        .filter(f"item IS NOT NULL AND count >= total_rows * {HEAVY_HITTER_SHARE}")
        .selectExpr(
            "column_name", "item AS value", "count AS estimated_rows", "total_rows"
        )
    )


@job
def stratified_sales_sample(
    spark: SparkSession, source: Location, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of exactly 1 in 20 sales per store (rounded up), with sampling weights.

    Sales are hashed by key into about sqrt(n) buckets per store. Buckets are selected in order until the
    sample size is reached, so only selected buckets are shuffled and no window holds all of a store's sales.
    """
    sales = Star(spark, source).sales.select(
        "sale_key", STORES.key, DATES.key, "sale_total_price"
    )
    store_counts = stage(sales.groupBy(STORES.key).agg(count("*").alias("store_rows")))
    sample_size = ceil(col("store_rows") / SAMPLE_RATE_DIVISOR)
    key_hash = xxhash64(lit(seed), "sale_key")
    bucketed = lookup_join(sales, store_counts, [STORES.key]).withColumn(
        "lane", pmod(key_hash, ceil(sqrt("store_rows")))
    )

    bucket_keys = [STORES.key, "lane"]
    rows_before = F.sum("count").over(
        Window.partitionBy(STORES.key).orderBy("lane")
    ) - col("count")
    buckets = (
        bucketed.groupBy(*bucket_keys, "store_rows")
        .count()
        .select(*bucket_keys, (sample_size - rows_before).alias("open_places"))
    )
    selected_buckets = stage(buckets.filter("open_places > 0"))
    return (
        lookup_join(bucketed, selected_buckets, bucket_keys, "inner")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*bucket_keys).orderBy(key_hash, "sale_key")
            ),
        )
        .filter("place <= open_places")
        .select(*sales.columns, (col("store_rows") / sample_size).alias("weight"))
    )
