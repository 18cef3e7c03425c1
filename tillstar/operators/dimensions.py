"""Build and extend dimension tables, and look up surrogate keys for sales."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    some,
)

from tillstar.errors import require_equal_counts
from tillstar.functions.calendar import date_parts
from tillstar.functions.text import digest
from tillstar.functions.wide_rows import force_codegen_split
from tillstar.operators.joins import lookup_join, union_all
from tillstar.operators.ordering import number_rows
from tillstar.schema import DATES, Dimension


def attribute_order(dimension: Dimension) -> list[Column]:
    """Return the sort order for assigning surrogate keys: ascending by all attributes, nulls last."""
    return [asc_nulls_last(name) for name in dimension.attributes]


def _with_surrogate_keys(
    members: DataFrame, dimension: Dimension, after: int
) -> DataFrame:
    return number_rows(
        members, dimension.key, attribute_order(dimension), after
    ).select(*dimension.columns)


def build_dimension(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension with one row per distinct attribute tuple in typed `sales`, keyed 1..n in attribute order.

    The date dimension uses yyyyMMdd keys instead, and undated sales produce a single all-null row.
    """
    if dimension == DATES:
        dates = sales.select("sale_date").distinct()
        return dates.withColumns(date_parts(col("sale_date"))).select(*DATES.columns)
    return _with_surrogate_keys(
        sales.select(*dimension.attributes).distinct(), dimension, after=0
    )


def get_max_key(table: DataFrame, key: str) -> int:
    """Return the highest key in `table`, or 0 if it has none."""
    return table.agg(F.max(key)).first()[0] or 0


def match_members(
    sales: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each distinct attribute tuple in typed `sales` with its lowest key in `existing`, or null if it is new.

    Aggregating the union of both sides takes one shuffle, and hot tuples are combined map-side.
    """
    sale_attributes = sales.select(*dimension.attributes, lit(True).alias("is_sold"))
    return (
        union_all([existing.select(*dimension.columns), sale_attributes])
        .groupBy(*dimension.attributes)
        .agg(
            F.min(dimension.key).alias(dimension.key), some("is_sold").alias("is_sold")
        )
        .filter("is_sold")
        .select(*dimension.columns)
    )


def build_new_members(
    matched: DataFrame, dimension: Dimension, after: int
) -> DataFrame:
    """Return the members that `match_members` left unmatched, keyed from `after + 1` in attribute order."""
    return _with_surrogate_keys(matched.filter(isnull(dimension.key)), dimension, after)


def build_missing_dates(sales: DataFrame, existing: DataFrame) -> DataFrame:
    """Build the rows that the `existing` date dimension needs to cover typed `sales`."""
    missing = build_dimension(sales, DATES).join(
        _build_date_key_lookup(existing), "sale_date", "anti"
    )
    # An existing row may have a null date but still use the key, which must stay unique.
    return lookup_join(missing, existing.select(DATES.key), [DATES.key], "anti").select(
        *DATES.columns
    )


def _build_date_key_lookup(dates: DataFrame) -> DataFrame:
    return (
        dates.dropna(subset=[DATES.key, "sale_date"])
        .groupBy("sale_date")
        .agg(F.min(DATES.key).alias(DATES.key))
    )


def with_date_key(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the lowest key in `dates` for each sale's date, or null if there is no match or the sale is undated."""
    return lookup_join(sales, _build_date_key_lookup(dates), ["sale_date"])


def _digest_columns(dimension: Dimension) -> dict[str, Column]:
    return {
        f"_{dimension.entity}_digest_{seed}": digest(dimension.attributes, seed)
        for seed in (1, 2)
    }


def require_distinct_digests(members: DataFrame, dimension: Dimension) -> None:
    """Raise if two of the distinct attribute tuples in `members` have the same digest."""
    digest_count = count_distinct(*_digest_columns(dimension).values())
    require_equal_counts(
        f"the digests of {dimension.table}",
        *members.agg(digest_count, count("*")).first(),
    )


def digest_attributes(sales: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Replace each attribute tuple with a 128-bit digest to avoid shuffling attribute text with the sales."""
    digests, attributes = {}, []
    for dimension in dimensions:
        digests |= _digest_columns(dimension)
        attributes += dimension.attributes
    return sales.withColumns(
        {name: force_codegen_split(expr) for name, expr in digests.items()}
    ).drop(*attributes)


def replace_digests_with_keys(
    digested: DataFrame, dimension_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace digests with surrogate keys. Each attribute tuple in the sales must be in its dimension exactly once.

    Every sale matches its own tuple, so a hash collision can only add rows. An unchanged row count,
    which loads verify before publishing, therefore guarantees that every key is correct.
    """
    for dimension, members in dimension_tables.items():
        digests = _digest_columns(dimension)
        key_lookup = members.withColumns(digests).select(dimension.key, *digests)
        digested = digested.join(key_lookup, list(digests), "left").drop(*digests)
    return digested
