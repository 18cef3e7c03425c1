"""Profile and clean the landing table before building the star schema."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, length, lit, trim, when

from tillstar.errors import require_equal_counts
from tillstar.functions.parsing import PARSED_COLUMNS, PARSERS, parse_column
from tillstar.functions.wide_rows import force_codegen_split
from tillstar.jobs import job
from tillstar.operators.cleansing import TYPED_COLUMNS, typed
from tillstar.operators.copies import deduplicate_with_counts
from tillstar.operators.joins import union_all
from tillstar.schema import (
    CUSTOMERS,
    PRODUCTS,
    RAW_COLUMNS,
    RAW_TABLE,
    RAW_TYPES,
    SELLERS,
    Dimension,
)
from tillstar.session import run_concurrently
from tillstar.sources.stores import Location, open_target, read_table, replace_table

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_sales"
ACCEPTED_TABLE = "accepted_sales"
DISTINCT_TABLE = "distinct_raw_sales"


def _is_unparseable() -> Column:
    """Check whether a non-null `text` fails to parse as the type of the landing column named in `column_name`."""

    def fails_to_parse_as(data_type: str) -> Column:
        columns = [name for name in PARSED_COLUMNS if RAW_TYPES[name] == data_type]
        return col("column_name").isin(columns) & PARSERS[data_type]("text").isNull()

    return isnotnull("text") & reduce(or_, map(fails_to_parse_as, PARSERS))


@job
def raw_column_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Return each landing column's null, blank, distinct and unparseable counts, and its maximum length.

    Values are counted in a single pass first, so the checks run once per distinct value rather than once per row.
    """
    unpivoted = read_table(spark, source, RAW_TABLE).unpivot(
        [], list(RAW_COLUMNS), "column_name", "text"
    )
    zero_counts = spark.sql(
        "SELECT explode(split(?, ',')) AS column_name, 0L AS count",
        [",".join(RAW_COLUMNS)],
    )
    value_counts = union_all(
        [unpivoted.groupBy("column_name", "text").count(), zero_counts]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    text = col("text")
    return value_counts.groupBy("column_name").agg(
        count_rows_where(text.isNull()).alias("null_count"),
        count_rows_where(trim(text) == "").alias("blank_count"),
        count(text).alias("distinct_count"),
        F.max(length(text)).alias("max_length"),
        count_rows_where(_is_unparseable()).alias("unreadable_count"),
    )


def split_invalid_and_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `raw` into invalid rows and typed valid rows.

    Invalid rows have unparseable numbers or dates. They stay as strings and list the failures in `bad_columns`.
    """
    parsed_values = {
        f"{name}_value": force_codegen_split(parse_column(name))
        for name in PARSED_COLUMNS
    }
    checks = ", ".join(
        f"if({name} IS NOT NULL AND {name}_value IS NULL, '{name}', NULL)"
        for name in PARSED_COLUMNS
    )
    # `explode` blocks predicate pushdown, which would otherwise make Spark parse every value twice.
    validated = raw.withColumns(parsed_values).selectExpr(
        "*", f"explode(array(concat_ws(',', {checks}))) AS bad_columns"
    )
    typed_columns = [
        f"{name}_value AS {name}" if name in TYPED_COLUMNS else name
        for name in RAW_COLUMNS
    ]
    id_columns = [
        "monotonically_increasing_id() AS raw_row_id",
        "id_value AS source_id",
    ]
    return (
        validated.filter("bad_columns != ''").select(*RAW_COLUMNS, "bad_columns"),
        validated.filter("bad_columns = ''").selectExpr(*typed_columns, *id_columns),
    )


@job
def quarantine_bad_sales(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Split the landing rows into typed `accepted_sales` and `quarantined_sales`, and return the latter."""
    raw = read_table(spark, source, RAW_TABLE)
    invalid, valid = split_invalid_and_valid(raw)
    store = open_target(spark, target)
    with store.load() as load:
        quarantined, accepted = run_concurrently(
            spark,
            lambda: load.replace(QUARANTINE_TABLE, invalid),
            lambda: load.replace(ACCEPTED_TABLE, valid),
        )
        invalid_count, valid_count, raw_count = run_concurrently(
            spark, quarantined.count, accepted.count, raw.count
        )
        require_equal_counts(
            f"{QUARANTINE_TABLE} and {ACCEPTED_TABLE}",
            invalid_count + valid_count,
            raw_count,
        )
    log.info("%d of %d landing rows quarantined", invalid_count, raw_count)
    return store.read(QUARANTINE_TABLE)


@job
def dedupe_raw_sales(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite `distinct_raw_sales` with the distinct landing rows and their occurrence counts in `copies`."""
    deduplicated = deduplicate_with_counts(
        read_table(spark, source, RAW_TABLE).select(*RAW_COLUMNS)
    )
    return replace_table(deduplicated, target, DISTINCT_TABLE)


def _find_id_conflicts(raw: DataFrame, dimension: Dimension) -> DataFrame:
    business_id = f"sale_{dimension.entity}_id"
    tuple_counts = (
        typed(raw, business_id, *dimension.attributes)
        .groupBy(business_id, *dimension.attributes)
        .count()
    )
    # An attribute conflicts if it has multiple distinct values, or a mix of null and non-null values.
    conflict_checks = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in dimension.attributes
    )
    return (
        tuple_counts.groupBy(
            lit(dimension.entity).alias("entity"), col(business_id).alias("business_id")
        )
        .agg(
            count(business_id).alias("tuple_count"),
            F.sum("count").alias("orders_count"),
            expr(f"concat_ws(',', {conflict_checks})").alias("changed_columns"),
        )
        .filter("tuple_count > 1")
    )


@job
def business_id_conflicts(spark: SparkSession, source: Location) -> DataFrame:
    """Return business IDs that would map to multiple surrogate keys, with their conflicting attributes."""
    raw = read_table(spark, source, RAW_TABLE)
    return union_all(
        _find_id_conflicts(raw, dimension)
        for dimension in (CUSTOMERS, SELLERS, PRODUCTS)
    )
