"""Plain Parquet tables, each at the fixed path `<root>/<table>`, with crash-recoverable loads.

A load writes its output to a staging folder and then commits a small manifest that lists its table
changes and metadata. Only then are the files published. A job that fails before the commit changes
nothing, and one that fails after it is completed by the next writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillstar.errors import LoadConflictError, MissingTableError
from tillstar.operators.joins import union_all
from tillstar.session import run_concurrently
from tillstar.sources.files import Folder, ScratchFolder, validate_table_name

_LOADS_DIR = "_loads"

# Data files alone preserve neither partition column types nor the schema of an empty partitioned table.
_SCHEMA_FILE = "_schema.json"


def _read_declared_schema(root: Folder, folder: str) -> StructType | None:
    schema_path = f"{folder}/{_SCHEMA_FILE}"
    return (
        StructType.fromJson(json.loads(root.read_text(schema_path)))
        if root.exists(schema_path)
        else None
    )


def _read_parquet(spark: SparkSession, root: Folder, folder: str) -> DataFrame:
    schema = _read_declared_schema(root, folder)
    return (spark.read.schema(schema) if schema else spark.read).parquet(root / folder)


class Warehouse:
    """The Parquet tables under `root`. A table that already exists as `<table>.parquet` keeps that path.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        manifest_path = self.root.find_last(f"{_LOADS_DIR}/*.json")
        self._note = (
            json.loads(self.root.read_text(manifest_path))
            if manifest_path
            else {"number": 0, "marks": {}, "changes": {}}
        )

    def folder(self, table: str) -> str:
        """Return a table's path relative to `root`."""
        return f"{table}.parquet" if self.root.exists(f"{table}.parquet") else table

    def address(self, table: str) -> str:
        """Return the URI of a table's Parquet files, for use by external tools."""
        return self.root / self.folder(table)

    def tables(self) -> list[str]:
        table_folders = (
            name.partition("/")[0] for name in self.root.find(f"*/{_SCHEMA_FILE}")
        )
        return sorted(
            {
                name.removesuffix(".parquet")
                for name in (*table_folders, *self.root.find("*.parquet"))
            }
        )

    def exists(self, table: str) -> bool:
        return self.root.exists(self.folder(table))

    def read(self, table: str) -> DataFrame:
        """Read a full table. The DataFrame is valid until the table is next overwritten."""
        if table in self._note["changes"] and not self._is_published():
            raise LoadConflictError(
                f"{table} in {self.root.uri} is being replaced; if its job has stopped, run it again"
            )
        if not self.exists(table):
            raise MissingTableError(f"no table {table} in {self.root.uri}")
        return _read_parquet(self.spark, self.root, self.folder(table))

    def mark(self, name: str) -> Any:
        """Return the metadata value that a load recorded under `name`, or None."""
        return self._note["marks"].get(name)

    @contextmanager
    def load(self) -> Iterator[WarehouseLoad]:
        """Stage changes, then commit and publish them all if the block exits without an error."""
        self.finish_last_load()
        staging = ScratchFolder(self.spark, self.root / _LOADS_DIR)
        load = WarehouseLoad(self, staging.uri.removeprefix(self.root / ""))
        try:
            yield load
        except BaseException:
            staging.remove()
            raise
        if load.changes or load.marks:
            version = self._note["number"] + 1
            metadata = self._note["marks"] | load.marks
            manifest = {
                "number": version,
                "marks": metadata,
                "staging": load.staging,
                "changes": load.changes,
            }
            try:
                self.root.create_text(
                    f"{_LOADS_DIR}/{version:012d}.json", json.dumps(manifest)
                )
            except FileExistsError as error:
                staging.remove()
                raise LoadConflictError(
                    f"{self.root.uri} was changed by another writer"
                ) from error
            self._note = manifest
            self.finish_last_load()
            staging.remove()

    def finish_last_load(self) -> None:
        """Publish the changes in the latest manifest. Every step is idempotent and safe to retry after a failure."""
        if not self._is_published():
            run_concurrently(
                self.spark,
                *(
                    partial(self._publish, *item)
                    for item in self._note["changes"].items()
                ),
            )
            self.root.make_folder(f"{self._note['staging']}/_published")

    def _is_published(self) -> bool:
        staging = self._note.get("staging")
        return not (
            self._note["changes"] and self.root.exists(staging)
        ) or self.root.exists(f"{staging}/_published")

    def _publish(self, table: str, changes: list[dict]) -> None:
        root, table_path = self.root, self.folder(table)
        for change in (entry for entry in changes if root.exists(entry["folder"])):
            staged_path = change["folder"]
            truncate_marker = f"{change['folder']}.emptied"
            if (
                change["replaces"]
                and root.exists(table_path)
                and not root.exists(truncate_marker)
            ):
                run_concurrently(
                    self.spark,
                    *(
                        partial(self._empty, table_path, part, change)
                        for part in change["replaces"]
                    ),
                )
                root.make_folder(truncate_marker)
            root.move_into(staged_path, table_path)

    def _empty(self, table_path: str, partition: str, change: dict) -> None:
        """Truncate a table, or one of its partitions, by overwriting it with an empty DataFrame."""
        if self.root.exists(table_path + partition):
            empty_df = self.spark.createDataFrame(
                [], _read_declared_schema(self.root, change["folder"])
            ).limit(0)
            partition_cols = change["partition_by"]
            writer = (
                empty_df.drop(*partition_cols).write
                if partition
                else empty_df.write.partitionBy(*partition_cols)
            )
            writer.parquet(self.root / (table_path + partition), mode="overwrite")


class WarehouseLoad:
    """Staged, unpublished changes to a warehouse. Different tables may be written concurrently.

    Returned DataFrames are valid until the load ends.
    """

    def __init__(self, warehouse: Warehouse, staging: str):
        self._warehouse = warehouse
        self._pending: dict[str, DataFrame] = {}
        self.staging = staging
        self.changes: dict[str, list[dict]] = {}
        self.marks: dict[str, Any] = {}

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with `df`, optionally partitioned by `partition_by`, and return the staged rows."""
        self._pending[table] = self._write(
            table, _rebalance(df, partition_by), partition_by, replaces=[""]
        )
        return self._pending[table]

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append `df` to a table, creating the table if needed, and return the staged rows.

        The table is rewritten first if it lacks any column of `df` or is stored as a single file.
        """
        if not self.exists(table):
            return self.replace(table, df, partition_by)
        existing_df = self.read(table)
        is_file = table not in self._pending and self._warehouse.root.is_file(
            self._warehouse.folder(table)
        )
        if is_file or not set(df.columns) <= set(existing_df.columns):
            existing_df = self.replace(
                table, union_all([existing_df, df.limit(0)]), partition_by
            )
        quoted_cols = {name: f"`{name}`" for name in df.columns}
        aligned_df = df.selectExpr(
            *(
                f"CAST({quoted_cols.get(c, 'NULL')} AS {dtype}) AS `{c}`"
                for c, dtype in existing_df.dtypes
            )
        )
        staged_df = self._write(
            table, _rebalance(aligned_df, partition_by), partition_by, replaces=[]
        )
        self._pending[table] = existing_df.unionByName(staged_df)
        return staged_df

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, partitions: Collection[str]
    ) -> None:
        """Overwrite only the given day or month partitions of a table with `df`, without a shuffle."""
        unchanged_df = self.read(table).filter(~col(partition_by).isin(*partitions))
        folders = [f"/{partition_by}={partition}" for partition in partitions]
        self._pending[table] = unchanged_df.union(
            self._write(table, df.select(unchanged_df.columns), partition_by, folders)
        )

    def exists(self, table: str) -> bool:
        return table in self._pending or self._warehouse.exists(table)

    def read(self, table: str) -> DataFrame:
        """Read a table, including this load's staged changes."""
        return (
            self._pending[table]
            if table in self._pending
            else self._warehouse.read(table)
        )

    def mark(self, name: str, value: Any) -> None:
        """Stage a small JSON metadata value, such as a batch name, to be committed with the changes."""
        self.marks[name] = value

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None, replaces: list[str]
    ) -> DataFrame:
        root = self._warehouse.root
        folder = f"{self.staging}/{uuid.uuid4().hex}"
        validate_table_name(table)
        partition_cols = [partition_by] if partition_by else []
        df.write.partitionBy(*partition_cols).parquet(root / folder)
        root.create_text(f"{folder}/{_SCHEMA_FILE}", df.schema.json())
        self.changes.setdefault(table, []).append(
            {"folder": folder, "partition_by": partition_cols, "replaces": replaces}
        )
        return _read_parquet(self._warehouse.spark, root, folder)


def _rebalance(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance so that each small partition is written as one file and skewed ones are split across tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df
