"""Normalize the star schema into a snowflake schema by moving repeated attributes to shared lookup tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.errors import require_equal_counts
from tillstar.jobs import job
from tillstar.operators.dimensions import build_dimension
from tillstar.operators.joins import lookup_join, union_all
from tillstar.schema import (
    ATTRIBUTE_DIMENSIONS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    STORES,
    SUPPLIERS,
    Dimension,
)
from tillstar.session import run_concurrently, stage
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_target

COUNTRIES = Dimension("country", ("country",))
CITIES = Dimension("city", ("country", "city"))
BREEDS = Dimension("breed", ("customer_pet_type", "customer_pet_breed"))
CATEGORIES = Dimension("category", ("pet_category", "product_category"))
BRANDS = Dimension("brand", ("product_brand",))

LOOKUP_TABLES = {
    COUNTRIES: "countries",
    CITIES: "cities",
    BREEDS: "breeds",
    CATEGORIES: "categories",
    BRANDS: "brands",
}

# For each dimension, the lookups it references and the dimension columns used to join to them.
NORMALIZED_ATTRIBUTES = {
    CUSTOMERS: {COUNTRIES: ("customer_country",), BREEDS: BREEDS.attributes},
    SELLERS: {COUNTRIES: ("seller_country",)},
    PRODUCTS: {CATEGORIES: CATEGORIES.attributes, BRANDS: BRANDS.attributes},
    STORES: {CITIES: ("store_country", "store_city")},
    SUPPLIERS: {CITIES: ("supplier_country", "supplier_city")},
}


def snowflake_table_name(dimension: Dimension) -> str:
    """Return a dimension's snowflake table name, prefixed so it can share a store with the star schema."""
    return f"snowflake_{dimension.entity}s"


def _select_lookup_attributes(star: Star, lookup: Dimension) -> DataFrame:
    attribute_dfs = [
        star.dimension(dim).select(*lookup_cols[lookup])
        for dim, lookup_cols in NORMALIZED_ATTRIBUTES.items()
        if lookup in lookup_cols
    ]
    city_country_dfs = (
        [_select_lookup_attributes(star, CITIES).select("country")]
        if lookup == COUNTRIES
        else []
    )
    return union_all(
        df.toDF(*lookup.attributes) for df in attribute_dfs + city_country_dfs
    )


@job
def build_snowflake_schema(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write the five lookup tables and the normalized dimensions; return each dimension row's lookup keys.

    Dimension keys are preserved, so the fact table does not need to change.
    """
    store = open_target(spark, target)
    star = Star(spark, source)

    def stage_lookup(lookup: Dimension) -> DataFrame:
        return stage(build_dimension(_select_lookup_attributes(star, lookup), lookup))

    staged_lookups = dict(
        zip(
            LOOKUP_TABLES,
            run_concurrently(
                spark, *(partial(stage_lookup, lookup) for lookup in LOOKUP_TABLES)
            ),
        )
    )

    def replace_with_lookup_key(
        df: DataFrame, lookup: Dimension, columns: tuple[str, ...]
    ) -> DataFrame:
        return lookup_join(
            df, staged_lookups[lookup].toDF(lookup.key, *columns), columns
        ).drop(*columns)

    with store.load() as load:

        def write_dimension(dimension: Dimension) -> None:
            df = star.dimension(dimension)
            for lookup, columns in NORMALIZED_ATTRIBUTES[dimension].items():
                df = replace_with_lookup_key(df, lookup, columns)
            table = snowflake_table_name(dimension)
            require_equal_counts(
                table,
                load.replace(table, df).count(),
                star.dimension(dimension).count(),
            )

        lookups = staged_lookups | {
            CITIES: replace_with_lookup_key(
                staged_lookups[CITIES], COUNTRIES, COUNTRIES.attributes
            )
        }
        tasks = [
            partial(load.replace, LOOKUP_TABLES[lookup], df)
            for lookup, df in lookups.items()
        ]
        run_concurrently(
            spark,
            *tasks,
            *(
                partial(write_dimension, dimension)
                for dimension in ATTRIBUTE_DIMENSIONS
            ),
        )

    def read_lookup_keys(dimension: Dimension) -> DataFrame:
        name_col = lit(star.stored_name(dimension.table))
        key_cols = [lookup.key for lookup in NORMALIZED_ATTRIBUTES[dimension]]
        df = store.read(snowflake_table_name(dimension)).select(
            name_col, dimension.key, *key_cols
        )
        df = df.toDF("dimension", "row_key", *key_cols)
        return (
            df.join(store.read(LOOKUP_TABLES[CITIES]), CITIES.key)
            if CITIES in NORMALIZED_ATTRIBUTES[dimension]
            else df
        )

    key_cols = (lookup.key for lookup in LOOKUP_TABLES)
    return union_all(map(read_lookup_keys, ATTRIBUTE_DIMENSIONS)).select(
        "dimension", "row_key", *key_cols
    )
