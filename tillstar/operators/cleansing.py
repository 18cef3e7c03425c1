"""Parse landing string columns into typed columns. Unparseable values become null; no rows are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tillstar.functions.parsing import PARSED_COLUMNS, parse_column
from tillstar.functions.wide_rows import MAX_NARROW_COLUMNS, force_codegen_split
from tillstar.schema import RAW_COLUMNS, require_columns

# Columns parsed in place. `id` remains a string, and its numeric value goes in `source_id`.
TYPED_COLUMNS = tuple(name for name in PARSED_COLUMNS if name != "id")


def typed(raw: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, parsing numbers and dates. The derived `source_id` column may also be requested."""

    def parse_if_needed(name: str) -> Column | str:
        if name != "source_id" and name not in TYPED_COLUMNS:
            return name
        parsed = parse_column("id" if name == "source_id" else name)
        return (
            force_codegen_split(parsed) if len(columns) > MAX_NARROW_COLUMNS else parsed
        ).alias(name)

    return raw.select(*map(parse_if_needed, columns))


def type_sales(raw: DataFrame) -> DataFrame:
    """Convert all landing columns to their types, adding `source_id` and a unique `raw_row_id`."""
    require_columns(raw, RAW_COLUMNS, "the landing table")
    raw_with_ids = raw.withColumn("raw_row_id", monotonically_increasing_id())
    return typed(raw_with_ids, *RAW_COLUMNS, "raw_row_id", "source_id")
