"""Read the fact and dimension tables of a stored star schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import DATES, FACT_TABLE, Dimension
from tillstar.sources.stores import Location, open_store


class Star:
    """A stored star schema, with tables named either `fact_sales` and `dim_*` or `mart_sales` and `mart_*`.

    This library writes the first naming convention, which takes precedence if a store has both.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.store = open_store(spark, location)
        self._delivered = not self.store.exists(FACT_TABLE)
        self._dimensions: dict[Dimension, DataFrame] = {}

    def stored_name(self, table: str) -> str:
        """Return the physical name of a star schema table in this store."""
        return f"mart_{table.partition('_')[2]}" if self._delivered else table

    def read(self, table: str) -> DataFrame:
        return self.store.read(self.stored_name(table))

    @cached_property
    def sales(self) -> DataFrame:
        return self.read(FACT_TABLE)

    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension not in self._dimensions:
            self._dimensions[dimension] = self.read(dimension.table)
        return self._dimensions[dimension]

    def describe(
        self, df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        """Left join dimension attributes to `df` on the dimension key. Unmatched rows get nulls.

        Spark broadcasts the dimension if it is small enough, and otherwise splits skewed partitions.
        """
        return df.join(
            self.dimension(dimension).select(dimension.key, *attributes),
            dimension.key,
            "left",
        )

    def dated(self, df: DataFrame) -> DataFrame:
        """Add `sale_date` from the date dimension, dropping rows without a known date."""
        dates_df = (
            self.dimension(DATES)
            .select(DATES.key, "sale_date")
            .filter("sale_date IS NOT NULL")
        )
        return df.join(dates_df, DATES.key)
