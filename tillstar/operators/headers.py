"""Validate export headers against the landing columns and resolve each column's position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tillstar.schema import RAW_COLUMNS


def _required_columns() -> Column:
    return split(lit(",".join(RAW_COLUMNS)), ",")


def _known_columns() -> Column:
    return F.filter("names", lambda name: array_contains(_required_columns(), name))


def is_valid_header() -> Column:
    """Return whether the header `names` contain every landing column exactly once."""
    return sort_array(_known_columns()) == sort_array(_required_columns())


def audit_headers(headers: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Report the missing and extra header columns per `file_name`, and whether the file would be loaded."""
    extra_columns = F.filter(
        "names", lambda name: ~array_contains(_required_columns(), name)
    )
    return headers.select(
        "file_name",
        size("names").alias("header_fields"),
        array_join(array_except(_required_columns(), "names"), ",").alias(
            "missing_columns"
        ),
        array_join(extra_columns, ",").alias("extra_columns"),
        is_valid_header().alias("accepted"),
        (_known_columns() == _required_columns()).alias("in_order"),
        *passthrough_columns,
    )


def with_column_positions(headers: DataFrame) -> DataFrame:
    """Keep valid headers and add the landing columns' `positions`, or null if all are in their default position."""
    is_default_order = F.slice("names", 1, len(RAW_COLUMNS)) == _required_columns()
    positions = transform(
        _required_columns(),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    return (
        headers.filter(is_valid_header())
        .withColumn("positions", when(~is_default_order, positions))
        .drop("names")
    )
