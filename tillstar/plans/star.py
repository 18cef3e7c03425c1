"""Second job: transform the landing table into six dimensions and a fact table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, lit, when

from tillstar.errors import require_equal_counts
from tillstar.functions import bitmaps
from tillstar.functions.calendar import date_key
from tillstar.functions.money import or_zero
from tillstar.jobs import job
from tillstar.operators.cleansing import typed
from tillstar.operators.dimensions import (
    build_dimension,
    digest_attributes,
    replace_digests_with_keys,
    match_members,
    require_distinct_digests,
    with_date_key,
)
from tillstar.operators.joins import union_all
from tillstar.operators.key_usage import count_key_usage
from tillstar.operators.ordering import number_rows
from tillstar.plans.landing import read_landing
from tillstar.schema import (
    ATTRIBUTE_DIMENSIONS,
    BUSINESS_IDS,
    CUSTOMERS,
    DATES,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    MEASURES,
    PRODUCTS,
    RAW_COLUMNS,
    RAW_TABLE,
    SELLERS,
    STORES,
    SUPPLIERS,
    Dimension,
)
from tillstar.session import run_concurrently, stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_target, replace_table

log = logging.getLogger(__name__)

ATTRIBUTES = tuple(
    name for dimension in ATTRIBUTE_DIMENSIONS for name in dimension.attributes
)

# Customers and products grow with sales volume and may need a shuffle join; the others are usually broadcast.
_LARGE_DIMENSIONS = (CUSTOMERS, PRODUCTS)
_SMALL_DIMENSIONS = (SELLERS, STORES, SUPPLIERS, DATES)


def select_dimension_attributes(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Select and cast the landing columns used to build a dimension."""
    return typed(raw, *(name for name in dimension.attributes if name in RAW_COLUMNS))


def build_dimension_from_raw(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension from the landing rows."""
    return build_dimension(select_dimension_attributes(raw, dimension), dimension)


def numbered_sales(raw: DataFrame, after: int = 0) -> DataFrame:
    """Cast the landing rows, replace their dimension attributes with hash digests and assign a `sale_key`."""
    sales = typed(raw, "source_id", "sale_date", *BUSINESS_IDS, *MEASURES, *ATTRIBUTES)
    return number_rows(
        digest_attributes(sales, ATTRIBUTE_DIMENSIONS), "sale_key", after=after
    )


def build_fact_table(
    numbered_df: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build the fact table from `numbered_sales` output. The date key is derived from the date without a join."""
    keyed_df = replace_digests_with_keys(
        numbered_df,
        {dimension: dimension_dfs[dimension] for dimension in ATTRIBUTE_DIMENSIONS},
    )
    return keyed_df.withColumn(DATES.key, date_key(col("sale_date"))).select(
        *FACT_COLUMNS
    )


def _check_fact_row_count(raw: DataFrame, fact: DataFrame) -> None:
    raw_count, fact_count = run_concurrently(raw.sparkSession, raw.count, fact.count)
    log.info("%s: %d rows, %s: %d rows", RAW_TABLE, raw_count, FACT_TABLE, fact_count)
    require_equal_counts(FACT_TABLE, fact_count, raw_count)


def write_star(spark: SparkSession, source: Location, target: Location | None) -> None:
    """Overwrite all seven star schema tables in one load, which fails if fact and landing row counts differ."""
    raw = read_landing(spark, source)
    with open_target(spark, target).load() as load:

        def write_dimension(dimension: Dimension) -> DataFrame:
            return load.replace(
                dimension.table, build_dimension_from_raw(raw, dimension)
            )

        tasks = [partial(write_dimension, dimension) for dimension in DIMENSIONS]
        numbered_df, *dimension_dfs = run_concurrently(
            spark, partial(numbered_sales, raw), *tasks
        )
        _check_fact_row_count(
            raw,
            load.replace(
                FACT_TABLE,
                build_fact_table(numbered_df, dict(zip(DIMENSIONS, dimension_dfs))),
            ),
        )


def summarize_star(star: Star) -> DataFrame:
    """Return each table's row count, distinct key count, key range and number of sales with a matching key."""
    dimension_key = when(col("members") > 0, col("key"))
    dimension_stats = (
        count_key_usage(
            star.sales,
            {dimension: star.dimension(dimension) for dimension in DIMENSIONS},
        )
        .groupBy("table_name")
        .agg(
            F.sum("members").alias("row_count"),
            count(dimension_key).alias("distinct_keys"),
            F.min(dimension_key).alias("min_key"),
            F.max(dimension_key).alias("max_key"),
            F.sum(when(dimension_key.isNotNull(), col("sales")).otherwise(0)).alias(
                "linked_sales"
            ),
        )
    )
    # Counting distinct keys with bitmaps shuffles only one row per 64 sales.
    key_bitmaps = star.sales.groupBy(bitmaps.word_index("sale_key")).agg(
        count("*").alias("sales"),
        bitmaps.bitmap_agg("sale_key").alias("bits"),
        F.min("sale_key").alias("min_key"),
        F.max("sale_key").alias("max_key"),
    )
    fact_stats = key_bitmaps.agg(
        lit(FACT_TABLE).alias("table_name"),
        or_zero(F.sum("sales")).alias("row_count"),
        or_zero(F.sum(bit_count("bits"))).alias("distinct_keys"),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
        or_zero(F.sum("sales")).alias("linked_sales"),
    )
    return union_all([dimension_stats, fact_stats])


@job
def build_star_schema(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Rebuild the star schema from the landing table and return a summary of the stored tables."""
    store = open_target(spark, target)
    write_star(spark, source, store)
    return summarize_star(Star(spark, store))


def _replace_dimension(
    spark: SparkSession, source: Location, target: Location | None, dimension: Dimension
) -> DataFrame:
    return replace_table(
        build_dimension_from_raw(read_landing(spark, source), dimension),
        target,
        dimension.table,
    )


@job
def build_dim_customers(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `dim_customers` with distinct customers, assigning surrogate keys 1..n in attribute order."""
    return _replace_dimension(spark, source, target, CUSTOMERS)


@job
def build_dim_sellers(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `dim_sellers` with distinct sellers, assigning surrogate keys 1..n in attribute order."""
    return _replace_dimension(spark, source, target, SELLERS)


@job
def build_dim_products(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `dim_products` with distinct products, assigning surrogate keys 1..n in attribute order."""
    return _replace_dimension(spark, source, target, PRODUCTS)


@job
def build_dim_stores(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `dim_stores` with distinct stores, assigning surrogate keys 1..n in attribute order."""
    return _replace_dimension(spark, source, target, STORES)


@job
def build_dim_suppliers(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `dim_suppliers` with distinct suppliers, assigning surrogate keys 1..n in attribute order."""
    return _replace_dimension(spark, source, target, SUPPLIERS)


@job
def build_dim_dates(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `dim_dates` with distinct sale dates, using yyyyMMdd keys."""
    return _replace_dimension(spark, source, target, DATES)


@job
def build_fact_sales(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite only `fact_sales`. Its foreign keys match dimensions built from the same landing table."""
    raw = read_landing(spark, source)

    def stage_dimension(dimension: Dimension) -> DataFrame:
        return stage(build_dimension_from_raw(raw, dimension))

    tasks = [partial(stage_dimension, dimension) for dimension in ATTRIBUTE_DIMENSIONS]
    numbered_df, *dimension_dfs = run_concurrently(
        spark, partial(numbered_sales, raw), *tasks
    )
    store = open_target(spark, target)
    with store.load() as load:
        _check_fact_row_count(
            raw,
            load.replace(
                FACT_TABLE,
                build_fact_table(
                    numbered_df, dict(zip(ATTRIBUTE_DIMENSIONS, dimension_dfs))
                ),
            ),
        )
    return store.read(FACT_TABLE)


@job
def lookup_dimension_keys(spark: SparkSession, source: Location) -> DataFrame:
    """Look up each landing row's keys in the stored dimensions; unmatched attribute tuples get a null key.

    Only distinct attribute tuples are compared by value. Sales are then joined to them by hash digest.
    """
    star = Star(spark, source)
    raw = read_landing(spark, source)

    def stage_matched_members(dimension: Dimension) -> DataFrame:
        members_df = stage(
            match_members(
                select_dimension_attributes(raw, dimension),
                star.dimension(dimension),
                dimension,
            )
        )
        require_distinct_digests(members_df, dimension)
        return members_df

    member_dfs = run_concurrently(
        spark,
        *(
            partial(stage_matched_members, dimension)
            for dimension in ATTRIBUTE_DIMENSIONS
        ),
    )
    passthrough_cols = ("source_id", "sale_date", "sale_customer_id", "sale_product_id")
    hashed_df = digest_attributes(
        typed(raw, *passthrough_cols, *ATTRIBUTES), ATTRIBUTE_DIMENSIONS
    )
    sales = with_date_key(
        replace_digests_with_keys(
            hashed_df, dict(zip(ATTRIBUTE_DIMENSIONS, member_dfs))
        ),
        star.dimension(DATES),
    )
    return sales.select(*passthrough_cols, *(dimension.key for dimension in DIMENSIONS))


@job
def flatten_star(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `wide_sales`, a denormalized table for analysts with every sale and all dimension attributes."""
    star = Star(spark, source)
    wide_df = star.sales
    # Each join widens the rows, so run the joins that may shuffle first.
    for dimension in (*_LARGE_DIMENSIONS, *_SMALL_DIMENSIONS):
        wide_df = star.describe(wide_df, dimension, *dimension.attributes)
    return replace_table(
        wide_df.select("sale_key", *MEASURES, *DATES.attributes, *ATTRIBUTES),
        target,
        "wide_sales",
    )
