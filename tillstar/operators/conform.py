"""Conform a DataFrame to its table's declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField, StructType

from tillstar.schema import require_columns


def _conform_field_sql(field: StructField, source_field: StructField) -> str:
    data_type = field.dataType.simpleString()
    expr = f"CAST(`{field.name}` AS {data_type})"
    if not field.nullable:
        default = "0" if isinstance(field.dataType, NumericType) else "''"
        expr = f"coalesce({expr}, CAST({default} AS {data_type}))"
    elif not source_field.nullable:
        # Wrap the value in a nullable no-op so that Spark does not store the column as NOT NULL.
        expr = f"get(array_repeat({expr}, 1), 0)"
    return f"{expr} AS `{field.name}`"


def conform_to_schema(
    df: DataFrame, schema: StructType | str, table: str = "the report"
) -> DataFrame:
    """Select and cast the declared columns in schema order, raising if any are missing.

    In non-nullable columns, nulls are replaced with 0 for numbers and an empty string for text.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    require_columns(df, target_schema.names, table)
    return df.selectExpr(
        *(_conform_field_sql(field, df.schema[field.name]) for field in target_schema)
    )
