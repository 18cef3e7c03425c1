"""Read and write point-of-sale CSV exports, where each file has its own header.

`spark.read.csv` takes the column names from one file and reads all others by position, so a file with
reordered columns would load its values into the wrong columns. To avoid this, tasks first read only the
header of each file. A single Spark scan then reads the records by position, and each file's header maps
positions to columns. Values may contain line breaks, so each file is read by a single task.
"""

from __future__ import annotations

import csv
import io
import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector, FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    expr,
    lit,
    regexp_replace,
    transform,
    url_decode,
    when,
)

from tillstar.errors import MissingTableError
from tillstar.functions.csv_text import stripped
from tillstar.operators.headers import (
    audit_headers,
    is_valid_header,
    with_column_positions,
)
from tillstar.operators.joins import broadcast_if_small
from tillstar.schema import RAW_COLUMNS
from tillstar.session import run_concurrently, materialize
from tillstar.sources.files import Folder, get_task_file_system

CSV_SUFFIX = ".csv"

# Number of bytes to read when looking for a header: try the smaller size first, then the larger.
HEADER_BYTES = (8 << 10, 4 << 20)

# Spark assigns only about 30 files to a task, however small they are. Partitions are coalesced up to this size.
BYTES_PER_TASK = 128 << 20

# Maximum number of rejected files to prune from the scan, largest first. Rows from the rest are dropped afterwards.
UNOPENED_FILES = 10_000

# Spark's reader supports one line separator per file. LF also splits CRLF lines: an empty CRLF line is then
# skipped as a comment, and `_strip_trailing_carriage_return` removes the carriage return left on other lines.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "comment": "\r",
    "columnNameOfCorruptRecord": "written",
}
_CSV_FILTER_OPTIONS = {"pathGlobFilter": f"*{CSV_SUFFIX}"}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_PATH_SEGMENT_PATTERN = "[^/]+/+"
_WILDCARD_PATTERN = r"[*?\[\]{}\\]"
_HIDDEN_FILE_PATTERN = r"(^|/)[._][^/]*$"
_PARSE_ERROR_PATTERN = re.compile(
    r"error while reading file (\S+)\. .*TextParsingException", re.DOTALL
)


class LandingZone:
    """The location where exports arrive: a folder, or a folder glob that may end in a file name pattern.

    A file is identified by `file_name`, its path relative to the wildcard-free prefix of the pattern.
    """

    def __init__(self, spark: SparkSession, source: str):
        self._spark = spark
        self.source = Folder(spark, source).uri
        is_file_pattern = self.source.endswith(CSV_SUFFIX) and not Folder(
            spark, source
        ).is_folder("")
        self._folders, _, self._names = (
            self.source.rpartition("/")
            if is_file_pattern
            else (self.source, "", f"*{CSV_SUFFIX}")
        )
        self._base = Folder(
            spark,
            re.split(_WILDCARD_PATTERN, f"{self._folders}/")[0].rpartition("/")[0],
        )
        self._above = rf"\A({_PATH_SEGMENT_PATTERN}){{0,{len(re.findall(_PATH_SEGMENT_PATTERN, self._base / ''))}}}"

    def file_name(self) -> Column:
        """Return the relative path of each scanned row's source file."""
        relative_path = regexp_replace("_metadata.file_path", self._above, "")
        return url_decode(F.replace(relative_path, lit("+"), lit("%2B")))

    def name_of(self, uri: str) -> str:
        return unquote(re.sub(self._above, "", uri))

    def files(self) -> DataFrame:
        """List each export's `file_name` and `bytes` on the executors. Spark's own listing omits some files."""
        base_uri, pattern = self._base.uri, self._names

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = get_task_file_system(base_uri)
            for match in (
                name for batch in batches for name in batch["match"].to_pylist()
            ):
                entry = fs.get_file_info(f"{root}/{match}".rstrip("/"))
                entries = (
                    [entry]
                    if entry.is_file
                    else fs.get_file_info(FileSelector(entry.path))
                )
                if file_infos := [
                    info
                    for info in entries
                    if info.is_file and fnmatchcase(info.base_name, pattern)
                ]:
                    file_names = [
                        info.path.removeprefix(f"{root}/") for info in file_infos
                    ]
                    yield pa.record_batch(
                        {
                            "file_name": file_names,
                            "bytes": [info.size for info in file_infos],
                        }
                    )

        matches = (
            [""]
            if self._folders == base_uri
            else self._base.find(self._folders.removeprefix(f"{base_uri}/"))
        )
        if not matches or not self._base.exists(""):
            raise MissingTableError(f"there is no drop folder {self.source}")
        folders_df = self._spark.createDataFrame(
            pa.table({"match": pa.array(matches, pa.string())})
        )
        return folders_df.mapInArrow(list_files, "file_name string, bytes bigint")

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream the `file_name` and `bytes` of incoming exports, excluding those returned by `overlooked`."""
        reader = self._spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        files_df = reader.load(
            self.source, "binaryFile", _FILE_SCHEMA, **_CSV_FILTER_OPTIONS
        )
        return files_df.select(
            self.file_name().alias("file_name"), col("length").alias("bytes")
        )

    def exports(self) -> CsvExports:
        """Return all exports currently in the landing zone."""
        return CsvExports(self, [self.source], self._with_headers(self.files()))

    def overlooked(self) -> CsvExports:
        """Return the exports that Spark skips: empty files and files it treats as hidden."""
        return CsvExports(
            self,
            [],
            self._with_headers(self.files().filter(expr("bytes = 0") | _is_hidden())),
        )

    def arrived(self, files_df: DataFrame) -> CsvExports:
        """Return the exports in one `watch` micro-batch. The batch size bounds the names collected to the driver."""
        headers_df = self._with_headers(files_df.distinct())
        names = (
            row.file_name
            for row in headers_df.filter("problem IS NULL")
            .select("file_name")
            .collect()
        )
        return CsvExports(
            self,
            [
                self._base / re.sub(_WILDCARD_PATTERN, r"\\\g<0>", name)
                for name in names
            ],
            headers_df,
        )

    def _with_headers(self, files_df: DataFrame) -> DataFrame:
        base_uri = self._base.uri

        def read_headers(file_names: pa.Array) -> pa.Array:
            fs, root = get_task_file_system(base_uri)
            return pa.array(
                [_read_header(fs, f"{root}/{name}") for name in file_names.to_pylist()],
                pa.list_(pa.string()),
            )

        rejection_reason = (
            when(F.size("names") == 0, "has no header")
            .when(~is_valid_header(), "does not name every column once")
            .when(_is_hidden(), "has a name that hides it from Spark")
        )
        repartitioned_df = files_df.repartition(
            self._spark.sparkContext.defaultParallelism, "file_name"
        )
        column_names = transform(
            arrow_udf(read_headers, "array<string>")("file_name"), stripped
        )
        return materialize(
            repartitioned_df.withColumn("names", column_names)
        ).withColumn("problem", rejection_reason)


def _is_hidden() -> Column:
    return col("file_name").rlike(_HIDDEN_FILE_PATTERN)


def _read_header(fs: FileSystem, path: str) -> list[str]:
    """Return the fields of a file's first record, or an empty list if no record ends within `HEADER_BYTES`."""
    with fs.open_input_file(path) as file:
        for size in HEADER_BYTES:
            buffer = io.StringIO(
                file.read_at(size, 0).decode("utf-8-sig", "replace"), newline="\n"
            )
            try:
                fields = next(filter(None, csv.reader(buffer)), [])
            except csv.Error:
                break
            if buffer.read(1) or file.size() <= size:
                return fields
    return []


def _strip_trailing_carriage_return(num_fields: int) -> Column:
    """Strip the last field's trailing carriage return if `fields` has more of them than the raw record, `written`."""

    def cr_count_sql(text_expr: str) -> str:
        return rf"octet_length({text_expr}) - octet_length(replace({text_expr}, '\r'))"

    last_index = f"CASE {' '.join(f'WHEN fields[{i}] IS NOT NULL THEN {i}' for i in reversed(range(num_fields)))} END"
    parsed_count = cr_count_sql("concat_ws('', fields)")
    raw_count = cr_count_sql(r"trim(LEADING '\r\n' FROM written)")
    return expr(rf"""
        transform(array({last_index}), at -> if(
            endswith(fields[at], '\r') AND (NOT contains(written, '\r') OR {parsed_count} > {raw_count}),
            slice(fields, 1, at) || array(if(fields[at] = '\r', NULL, substr(fields[at], 1, length(fields[at]) - 1))),
            fields))[0]""")


@dataclass(frozen=True)
class CsvExports:
    """A set of exports in a landing zone. `headers` holds each file's column `names` and, if rejected, its `problem`."""

    folder: LandingZone
    paths: Sequence[str]
    headers: DataFrame

    def accepted(self) -> DataFrame:
        return self.headers.filter("problem IS NULL")

    def refusals(self) -> DataFrame:
        """Return the header audit for the rejected files."""
        return audit_headers(
            self.headers.filter("problem IS NOT NULL"), "problem"
        ).drop("accepted", "in_order")

    def rows(self) -> DataFrame:
        """Return `file_name` and the raw columns of every data record in the accepted files.

        Values remain untrimmed strings. Empty and missing fields are null; extra fields are dropped.
        """
        spark = self.headers.sparkSession
        layouts_df = with_column_positions(self.accepted())
        rejected_df = (
            self.headers.filter("problem IS NOT NULL")
            .orderBy(desc("bytes"))
            .limit(UNOPENED_FILES)
        )
        (file_count, total_bytes, max_position), skipped_files = run_concurrently(
            spark,
            layouts_df.selectExpr(
                "count(*)", "sum(bytes)", "max(array_max(positions))"
            ).first,
            lambda: [
                row.file_name for row in rejected_df.select("file_name").collect()
            ],
        )

        fields = [
            *RAW_COLUMNS,
            *(
                f"field_{position}"
                for position in range(len(RAW_COLUMNS), (max_position or 0) + 1)
            ),
        ]
        # The extra column makes the reader treat every shorter record as corrupt, exposing its raw text in `written`.
        schema = ", ".join(f"{name} string" for name in (*fields, "spare", "written"))
        raw_df = spark.read.csv(
            list(self.paths), schema, **_CSV_OPTIONS, **_CSV_FILTER_OPTIONS
        )
        records_df = raw_df.select(
            self.folder.file_name().alias("file_name"),
            "written",
            array(*fields, "spare"),
        )
        reorder_expr = (
            "if(positions IS NULL, fields, transform(positions, at -> get(fields, at)))"
        )
        # Coalesce before the join, which would otherwise allocate its memory again for every input partition.
        return (
            records_df.toDF("file_name", "written", "fields")
            .filter(~col("file_name").isin(skipped_files))
            .coalesce(
                max(
                    spark.sparkContext.defaultParallelism,
                    math.ceil((total_bytes or 0) / BYTES_PER_TASK),
                )
            )
            .join(
                broadcast_if_small(
                    layouts_df.select("file_name", "positions"), file_count
                ),
                "file_name",
            )
            .withColumn("fields", _strip_trailing_carriage_return(len(fields)))
            .withColumn("fields", expr(reorder_expr))
            .selectExpr(
                "file_name",
                *(f"get(fields, {i}) AS {name}" for i, name in enumerate(RAW_COLUMNS)),
            )
        )

    def land(self, write: Callable[[DataFrame], object]) -> CsvExports:
        """Pass the rows to `write` and return the exports with their final validation status.

        If Spark fails to parse a file, for example on a record with tens of thousands of fields, that
        file is also rejected and the write is retried with the remaining files.
        """
        exports, unparsable_uris = self, set()
        while True:
            try:
                write(exports.rows())
                return exports
            except (PySparkException, Py4JJavaError) as error:
                match = _PARSE_ERROR_PATTERN.search(str(error))
                if not match or match[1] in unparsable_uris:
                    raise
                unparsable_uris.add(match[1])
                is_unparsable = col("file_name").isin(
                    list(map(self.folder.name_of, unparsable_uris))
                )
                rejection_reason = when(is_unparsable, "cannot be parsed").otherwise(
                    col("problem")
                )
                exports = replace(
                    self, headers=self.headers.withColumn("problem", rejection_reason)
                )


def write_exports(df: DataFrame, folder: str, records_per_file: int = 20_000) -> None:
    """Overwrite `folder` with the raw columns of `df` as CSV files, each with a header."""
    df.select(*RAW_COLUMNS).write.option("maxRecordsPerFile", records_per_file).csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
