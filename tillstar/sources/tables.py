"""Base class for stores whose tables are managed by another system, and its Spark catalog implementation."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, when

from tillstar.errors import MissingTableError
from tillstar.session import run_concurrently, materialize

MARKS_TABLE = "load_marks"


class TableStore(ABC):
    """A store whose tables are overwritten independently.

    Loads are not atomic, so readers may see a partial load. Rerunning the job completes it.
    """

    spark: SparkSession

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a full table. Raise `MissingTableError` if it does not exist."""

    @abstractmethod
    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's data and schema with the materialized `df`."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to a table, creating the table if needed."""

    def exists(self, table: str) -> bool:
        try:
            self.read(table)
        except MissingTableError:
            return False
        return True

    def mark(self, name: str) -> Any:
        """Return the latest metadata value that a completed load recorded under `name`, or None."""
        if not self.exists(MARKS_TABLE):
            return None
        # Compare in Spark to avoid predicate pushdown, since some databases cannot compare long text columns.
        recorded_at = when(col("mark") == name, col("recorded_at"))
        latest_value = (
            self.read(MARKS_TABLE).agg(max_by("value", recorded_at)).first()[0]
        )
        return None if latest_value is None else json.loads(latest_value)

    @contextmanager
    def load(self) -> Iterator[TableStoreLoad]:
        """Stage tables and, if the block exits without an error, write them followed by the load metadata."""
        load = TableStoreLoad()
        yield load
        run_concurrently(
            self.spark,
            *(partial(self.overwrite, *item) for item in load.tables.items()),
        )
        for name, value in load.marks.items():
            metadata_df = self.spark.sql(
                "SELECT unix_micros(now()) AS recorded_at, :name AS mark, :value AS value",
                {"name": name, "value": json.dumps(value)},
            )
            self.append(MARKS_TABLE, metadata_df)


class TableStoreLoad:
    """One job's staged changes to a `TableStore`."""

    def __init__(self):
        self.tables: dict[str, DataFrame] = {}
        self.marks: dict[str, Any] = {}

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Materialize `df` as the table's new contents and return it, so it can be validated before the write."""
        self.tables[table] = materialize(df)
        return self.tables[table]

    def mark(self, name: str, value: Any) -> None:
        """Stage a small JSON metadata value to be recorded after all tables are written."""
        self.marks[name] = value


class Catalog(TableStore):
    """Tables and views in a Spark catalog namespace, defaulting to the current namespace.

    New tables use the format set in `spark.sql.sources.default`.
    """

    def __init__(self, spark: SparkSession, namespace: str = ""):
        self.spark = spark
        self._prefix = f"{namespace}." if namespace else ""

    def read(self, table: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self._prefix + table):
            raise MissingTableError(f"no table {self._prefix}{table} in the catalog")
        return self.spark.table(self._prefix + table)

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.write.saveAsTable(self._prefix + table, mode="overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        df.write.saveAsTable(self._prefix + table, mode="append")
