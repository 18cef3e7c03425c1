"""Helpers for adding columns to DataFrames with arbitrary column names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    name = temp_column_name()
    temp_df = df.withColumn(name, struct_col)
    return temp_df.withColumns(
        {field: col(name)[field] for field in temp_df.schema[name].dataType.names}
    ).drop(name)
