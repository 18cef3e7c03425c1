"""Definitions of the landing schema and the star schema built from it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillstar.errors import MissingColumnsError

RAW_TABLE = "raw_sales"
FEED_TABLE = "sales_feed"
DELIVERIES_TABLE = "till_deliveries"
FACT_TABLE = "fact_sales"

# Till export columns in file order, mapped to the data types they are parsed as.
RAW_TYPES = {
    "id": "int",
    "customer_first_name": "string",
    "customer_last_name": "string",
    "customer_age": "int",
    "customer_email": "string",
    "customer_country": "string",
    "customer_postal_code": "string",
    "customer_pet_type": "string",
    "customer_pet_name": "string",
    "customer_pet_breed": "string",
    "seller_first_name": "string",
    "seller_last_name": "string",
    "seller_email": "string",
    "seller_country": "string",
    "seller_postal_code": "string",
    "product_name": "string",
    "product_category": "string",
    "product_price": "double",
    "product_quantity": "int",
    "sale_date": "date",
    "sale_customer_id": "int",
    "sale_seller_id": "int",
    "sale_product_id": "int",
    "sale_quantity": "int",
    "sale_total_price": "double",
    "store_name": "string",
    "store_location": "string",
    "store_city": "string",
    "store_state": "string",
    "store_country": "string",
    "store_phone": "string",
    "store_email": "string",
    "pet_category": "string",
    "product_weight": "double",
    "product_color": "string",
    "product_size": "string",
    "product_brand": "string",
    "product_material": "string",
    "product_description": "string",
    "product_rating": "double",
    "product_reviews": "int",
    "product_release_date": "date",
    "product_expiry_date": "date",
    "supplier_name": "string",
    "supplier_contact": "string",
    "supplier_email": "string",
    "supplier_phone": "string",
    "supplier_address": "string",
    "supplier_city": "string",
    "supplier_country": "string",
}
RAW_COLUMNS = tuple(RAW_TYPES)
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampType()),
        *RAW_SCHEMA,
    ]
)

BUSINESS_IDS = ("sale_customer_id", "sale_seller_id", "sale_product_id")
MEASURES = ("sale_quantity", "sale_total_price")


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension. Members are identified by their full attribute tuple, not by business ID."""

    entity: str
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.entity}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.entity}s"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)


def _get_columns_by_prefix(*prefixes: str) -> tuple[str, ...]:
    return tuple(name for name in RAW_COLUMNS if name.startswith(prefixes))


CUSTOMERS = Dimension("customer", _get_columns_by_prefix("customer_"))
SELLERS = Dimension("seller", _get_columns_by_prefix("seller_"))
PRODUCTS = Dimension("product", _get_columns_by_prefix("product_", "pet_"))
STORES = Dimension("store", _get_columns_by_prefix("store_"))
SUPPLIERS = Dimension("supplier", _get_columns_by_prefix("supplier_"))
DATES = Dimension(
    "date", ("sale_date", "year", "quarter", "month", "day", "day_of_week")
)

ATTRIBUTE_DIMENSIONS = (CUSTOMERS, SELLERS, PRODUCTS, STORES, SUPPLIERS)
DIMENSIONS = (*ATTRIBUTE_DIMENSIONS, DATES)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)
FACT_COLUMNS = (
    "sale_key",
    "source_id",
    *(dimension.key for dimension in DIMENSIONS),
    *BUSINESS_IDS,
    *MEASURES,
)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise `MissingColumnsError` if any of `columns` are missing from `df`, listing all that are."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{dataset_name} lacks columns: {', '.join(missing_columns)}"
        )
