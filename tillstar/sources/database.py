"""Parallel JDBC reads and writes for relational databases that support standard SQL."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from itertools import pairwise

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.types import IntegralType, StringType

from tillstar.errors import ConfigurationError, MissingTableError, require_equal_counts
from tillstar.sources.tables import TableStore

DEFAULT_NUM_CONNECTIONS = 8
MAX_WRITE_ATTEMPTS = 3

# A table without an integer column is partitioned by the total length of up to this many string columns.
_MEASURED_TEXTS = 5

# The SQLSTATE class that a database returns for a query on an unknown table.
_UNRESOLVED_SQLSTATE_CLASS = "42"


class Database(TableStore):
    """A table store backed by the database at `url`. `options` are Spark JDBC options, including credentials.

    The `numPartitions` option sets the number of connections used to read or write one table.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._url = url
        self._options = {"fetchsize": "10000", "batchsize": "10000", **(options or {})}
        self._connections = int(
            self._options.pop("numPartitions", DEFAULT_NUM_CONNECTIONS)
        )

    def read(self, table: str) -> DataFrame:
        """Read a table in balanced partitions regardless of key distribution. Each row is in exactly one partition.

        Partitions are ranges of the first integer column, so queries can use an index on it, plus one
        partition for nulls. The bounds are quantiles, computed by reading only that column.
        """
        table_df = self._open(table)
        int_cols, string_cols = (
            [
                f'"{column.name}"'
                for column in table_df.schema
                if isinstance(column.dataType, data_type)
            ]
            for data_type in (IntegralType, StringType)
        )
        split_expr = (
            int_cols[0]
            if int_cols
            else " + ".join(
                f"COALESCE(LENGTH({c}), 0)" for c in string_cols[:_MEASURED_TEXTS]
            )
        )
        if not split_expr or self._connections == 1:
            return table_df
        percentiles = [i / self._connections for i in range(1, self._connections)]
        split_values_df = self._open(
            f"(SELECT {split_expr} AS slice_value FROM {table}) measured"
        )
        bounds = split_values_df.agg(
            percentile_approx("slice_value", percentiles)
        ).first()[0] or [0]
        inner_predicates = (
            f"{split_expr} > {low} AND {split_expr} <= {high}"
            for low, high in pairwise(bounds)
        )
        predicates = [
            f"{split_expr} <= {bounds[0]}",
            *inner_predicates,
            f"{split_expr} > {bounds[-1]}",
        ]
        return self._open(
            table, [*predicates, f"{split_expr} IS NULL"] if int_cols else predicates
        )

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Recreate a table from the materialized `df`.

        Each task writes in one transaction. A task lost right after its commit is retried and writes
        duplicate rows. The row count in the database detects this, and the table is then rewritten.
        """
        expected_count = df.count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            self._write(table, df, "overwrite")
            actual_count = self._open(
                f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
            ).first()[0]
            if actual_count == expected_count:
                break
        require_equal_counts(table, actual_count, expected_count)

    def append(self, table: str, df: DataFrame) -> None:
        self._write(table, df, "append")

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        df.coalesce(self._connections).write.options(**self._options).jdbc(
            self._url, table, mode
        )

    def _open(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        try:
            return self.spark.read.options(**self._options).jdbc(
                self._url, table, predicates=predicates
            )
        except Py4JJavaError as error:
            if not self._sql_state(error).startswith(_UNRESOLVED_SQLSTATE_CLASS):
                raise
            raise MissingTableError(f"no table {table} in the database") from error

    def _sql_state(self, error: Py4JJavaError) -> str:
        gateway = self.spark.sparkContext._gateway
        cause = error.java_exception
        while cause is not None and not is_instance_of(
            gateway, cause, "java.sql.SQLException"
        ):
            cause = cause.getCause()
        return "" if cause is None else cause.getSQLState() or ""


def in_process_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database. It opens no port, so it is only reachable in local mode."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "executors cannot reach an in-process database; give a JDBC target"
        )
    # Derby would otherwise leave its log in the working directory.
    getattr(spark._jvm, "java.lang.System").setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        {"numPartitions": "4"},
    )
