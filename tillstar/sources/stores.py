"""Resolve job source and target locations to table stores."""

from __future__ import annotations

import logging
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import ConfigurationError
from tillstar.session import generate_unique_path
from tillstar.sources.database import Database
from tillstar.sources.tables import Catalog, TableStore
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Store = Warehouse | TableStore
Location = str | PathLike | Store


def open_store(spark: SparkSession, location: Location) -> Store:
    """Open the store at a folder path, `jdbc:` URL or `catalog:<namespace>`. A store instance is returned as is."""
    if isinstance(location, Store):
        return location
    location = str(location)
    if location.startswith("jdbc:"):
        return Database(spark, location)
    if location.startswith("catalog:"):
        return Catalog(spark, location.removeprefix("catalog:"))
    return Warehouse(spark, location)


def open_target(spark: SparkSession, location: Location | None) -> Store:
    """Open a job's target store, defaulting to a new warehouse in the shared folder.

    A load that was interrupted while publishing its files is completed first.
    """
    if location is None:
        location = generate_unique_path(spark, "warehouse")
        log.info("no target given, writing to %s", location)
    store = open_store(spark, location)
    if isinstance(store, Warehouse):
        store.finish_last_load()
    return store


def open_warehouse(spark: SparkSession, location: Location | None) -> Warehouse:
    """Open the target warehouse for a job that updates tables incrementally and so needs atomic loads."""
    store = open_target(spark, location)
    if not isinstance(store, Warehouse):
        raise ConfigurationError("this job needs a warehouse folder as its target")
    return store


def read_table(spark: SparkSession, location: Location, table: str) -> DataFrame:
    """Read a full table from the store at `location`."""
    return open_store(spark, location).read(table)


def replace_table(df: DataFrame, location: Location | None, table: str) -> DataFrame:
    """Overwrite a table with `df` and return the stored result."""
    store = open_target(df.sparkSession, location)
    with store.load() as load:
        load.replace(table, df)
    return store.read(table)
