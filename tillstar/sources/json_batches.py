"""Write a table as JSON Lines batches to the bulk-load interface of an external system."""

from __future__ import annotations

import logging
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, to_json
from pyspark.sql.types import StructField, StructType

from tillstar.errors import MissingTableError
from tillstar.session import materialize
from tillstar.sources.files import Folder, write_file_atomically, validate_table_name

log = logging.getLogger(__name__)

MAX_BATCH_ROWS = 50_000
MAX_BATCH_BYTES = 16 << 20

# SQL templates and type mappings for ClickHouse MergeTree tables, passed as arguments to `HttpSink`.
CLICKHOUSE_DIALECT = {
    "statements": (
        "DROP TABLE IF EXISTS {table}",
        "CREATE TABLE {table} ({columns}) ENGINE = MergeTree ORDER BY tuple()",
    ),
    "types": {
        "bigint": "Int64",
        "int": "Int32",
        "double": "Float64",
        "string": "String",
        "date": "Date32",
    },
    "nullable": "Nullable({type})",
    "required": "{type}",
    "insert": "INSERT INTO {table} FORMAT JSONEachRow",
}

# Takes a batch ID and body. Must be idempotent, since a retry resends the same ID and body.
BatchSender = Callable[[str, bytes], None]


class Sink(Protocol):
    """A destination for JSON Lines batches."""

    def recreate(self, table: str, schema: StructType) -> BatchSender:
        """Recreate `table` empty with the given schema, and return the function tasks use to send batches."""


def _truncate_table_folder(spark: SparkSession, root: str, table: str) -> str:
    """Overwrite a table's folder with no rows and return its path. Partitioning the write leaves no data file."""
    validate_table_name(table)
    spark.range(0).withColumn("value", lit("")).write.partitionBy("id").mode(
        "overwrite"
    ).text(f"{root}/{table}")
    return f"{root}/{table}"


class FolderSink:
    """A sink that writes each batch as a JSON Lines file in `<folder>/<table>` on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Folder(spark, folder)

    def recreate(self, table: str, schema: StructType) -> BatchSender:
        uri = _truncate_table_folder(self._spark, self._root.uri, table)
        self._root.create_text(f"{table}/_schema.json", schema.json())
        return lambda batch_id, body: write_file_atomically(
            uri, f"{batch_id}.jsonl", body
        )

    def lines(self, table: str) -> DataFrame:
        """Read the lines written for a table into a `json_row` column."""
        if not self._root.exists(table):
            raise MissingTableError(f"no delivery of {table} in {self._root.uri}")
        return self._spark.read.text(self._root / table).toDF("json_row")


@dataclass(frozen=True)
class HttpSink:
    """A sink that posts `statements` to `statement_url` to recreate a table, then posts batches to `load_url`.

    `{table}` is substituted in URLs and statements, and `{columns}` in `statements` expands to the column
    definitions. Each definition maps its Spark type through `types` into the `nullable` or `required` template.
    If set, `insert` is the first line of each batch. The batch ID is sent as the `Idempotency-Key`
    header and replaces `{batch_id}` in `load_url`, for servers that expect their
    deduplication token there. Pass credentials in `headers`.
    """

    load_url: str
    statement_url: str
    statements: Sequence[str] = (
        "DROP TABLE IF EXISTS {table}",
        "CREATE TABLE {table} ({columns})",
    )
    types: Mapping[str, str] = field(default_factory=lambda: {"string": "VARCHAR"})
    nullable: str = "{type} NULL"
    required: str = "{type} NOT NULL"
    insert: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 300

    def _definition(self, column: StructField) -> str:
        spark_type = column.dataType.simpleString()
        template = self.nullable if column.nullable else self.required
        return f"{column.name} {template.format(type=self.types.get(spark_type, spark_type.upper()))}"

    def statements_for(self, table: str, schema: StructType) -> list[str]:
        columns = ", ".join(map(self._definition, schema))
        return [
            statement.format(table=table, columns=columns)
            for statement in self.statements
        ]

    def recreate(self, table: str, schema: StructType) -> BatchSender:
        for statement in self.statements_for(table, schema):
            self.post(
                self.statement_url.format(table=table),
                statement.encode(),
                {"Content-Type": "text/plain"},
            )
        insert_prefix = (
            f"{self.insert}\n".format(table=table).encode() if self.insert else b""
        )

        def send_batch(batch_id: str, body: bytes) -> None:
            headers = {
                "Content-Type": "application/x-ndjson",
                "Idempotency-Key": batch_id,
            }
            self.post(
                self.load_url.format(table=table, batch_id=batch_id),
                insert_prefix + body,
                headers,
            )

        return send_batch

    def post(self, url: str, body: bytes, headers: Mapping[str, str]) -> None:
        """Send one POST request. An unsuccessful response raises, which makes Spark retry the task."""
        request = urllib.request.Request(url, body, {**headers, **self.headers})
        urllib.request.urlopen(request, timeout=self.timeout_seconds).close()


class _RequestFileWriter(HttpSink):
    """A sink that treats URLs as folders. Files are named after the statement's first word or the batch ID."""

    def post(self, url: str, body: bytes, headers: Mapping[str, str]) -> None:
        batch_id = headers.get("Idempotency-Key")
        write_file_atomically(
            url,
            (
                f"{batch_id}.insert"
                if batch_id
                else f"{body.split()[0].decode().lower()}.sql"
            ),
            body,
        )


class RequestFileSink:
    """A sink that saves the `HttpSink` requests for the given `dialect` as files in `<folder>/<table>`."""

    def __init__(self, spark: SparkSession, folder: str, dialect: Mapping[str, Any]):
        self._spark = spark
        self._root = Folder(spark, folder)
        self._dialect = dialect

    def recreate(self, table: str, schema: StructType) -> BatchSender:
        url_template = (
            _truncate_table_folder(self._spark, self._root.uri, table)
            .replace("{", "{{")
            .replace("}", "}}")
        )
        return _RequestFileWriter(url_template, url_template, **self._dialect).recreate(
            table, schema
        )

    def create_statement(self, table: str) -> str:
        return self._root.read_text(f"{table}/create.sql")

    def lines(self, table: str) -> DataFrame:
        """Read the rows from a table's insert requests into a `json_row` column."""
        lines_df = self._spark.read.text(
            self._root / table, pathGlobFilter="*.insert"
        ).toDF("json_row")
        return lines_df.filter(col("json_row").startswith("{"))


def encode_json_rows(df: DataFrame) -> DataFrame:
    """Serialize each row as single-line JSON in `json_row`. Nulls are omitted; NaN and infinities become strings."""
    return df.select(
        to_json(struct("*"), {"ignoreNullFields": "true"}).alias("json_row")
    )


def split_into_batches(
    lines: Iterable[bytes], max_rows: int, max_bytes: int
) -> Iterator[list[bytes]]:
    """Group lines into non-empty batches within both limits. An oversized line gets its own batch."""
    batch, batch_bytes = [], 0
    for line in lines:
        if batch and (len(batch) == max_rows or batch_bytes + len(line) > max_bytes):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(line)
        batch_bytes += len(line)
    if batch:
        yield batch


def write_to_sink(
    df: DataFrame,
    sink: Sink,
    table: str,
    schema: StructType | None = None,
    max_rows: int = MAX_BATCH_ROWS,
    max_bytes: int = MAX_BATCH_BYTES,
) -> int:
    """Overwrite a table in `sink` with `df`, sending partitions in parallel, and return the row count.

    The table is created with `schema`, which defaults to the schema of `df`. The JSON lines are checkpointed
    first, so the table is truncated only after the rows have been computed, and a retried task produces
    identical batches with identical IDs.
    """
    line_col = concat("json_row", lit("\n")).cast("binary").alias("line")
    lines_df = materialize(encode_json_rows(df).select(line_col))
    write_id = uuid.uuid4().hex
    send_batch = sink.recreate(table, schema or df.schema)

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        lines = (
            line
            for record_batch in record_batches
            for line in record_batch.column(0).to_pylist()
        )
        for batch_index, batch in enumerate(
            split_into_batches(lines, max_rows, max_bytes)
        ):
            send_batch(
                f"{write_id}-{partition_id:06d}-{batch_index:06d}", b"".join(batch)
            )
            yield pa.record_batch({"sent": [len(batch)]})

    sent_count = (
        lines_df.mapInArrow(send_partition, "sent bigint").agg(F.sum("sent")).first()[0]
        or 0
    )
    log.info("%s: %d rows delivered", table, sent_count)
    return sent_count
