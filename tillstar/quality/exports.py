"""Validate till exports before they are loaded.

These jobs read either the drop folder itself or a store that archives the files in `csv_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    transform,
)

from tillstar.functions.csv_text import (
    extract_data_records,
    unquote_field,
    parse_header,
    split_raw_fields,
)
from tillstar.functions.text import fingerprint
from tillstar.jobs import job
from tillstar.operators.headers import audit_headers, with_column_positions
from tillstar.operators.joins import lookup_join
from tillstar.schema import RAW_COLUMNS
from tillstar.session import materialize
from tillstar.sources.csv_exports import CSV_SUFFIX, LandingZone
from tillstar.sources.stores import Location, open_store, read_table
from tillstar.sources.warehouse import Warehouse

ARCHIVE_TABLE = "csv_files"


def _resolve_drop_folder(spark: SparkSession, source: Location) -> LandingZone | None:
    """Return the source as a `LandingZone`, or None if it is an archive."""
    store = open_store(spark, source)
    is_archive = not isinstance(store, Warehouse) or store.exists(ARCHIVE_TABLE)
    return None if is_archive else LandingZone(spark, store.root.uri)


def _read_export_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Read each export as one row with its `file_name`, `content` and header `names`."""
    if folder := _resolve_drop_folder(spark, source):
        contents = spark.read.text(folder.source, wholetext=True)
        files = contents.select(
            folder.file_name().alias("file_name"), col("value").alias("content")
        )
    else:
        files = read_table(spark, source, ARCHIVE_TABLE).select("file_name", "content")
    return files.filter(col("file_name").endswith(CSV_SUFFIX)).withColumn(
        "names", parse_header(col("content"))
    )


def _read_landing_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Return `file_name` and the landing columns for each record that a load would ingest."""
    if folder := _resolve_drop_folder(spark, source):
        return folder.exports().rows()
    column_exprs = (
        f"get(fields, coalesce(positions[{i}], {i})) AS {name}"
        for i, name in enumerate(RAW_COLUMNS)
    )
    fields = transform(
        split_raw_fields(col("record")),
        lambda field: nullif(unquote_field(field), lit("")),
    )
    records = with_column_positions(_read_export_texts(spark, source)).withColumn(
        "record", explode(extract_data_records(col("content")))
    )
    return records.withColumn("fields", fields).selectExpr("file_name", *column_exprs)


@job
def csv_header_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Report each export's missing and extra header columns, and whether a load would accept it."""
    if folder := _resolve_drop_folder(spark, source):
        audit = audit_headers(folder.exports().headers, "problem")
        is_accepted = isnull("problem")
        return audit.withColumns(
            {"accepted": is_accepted, "in_order": is_accepted & col("in_order")}
        ).drop("problem")
    return audit_headers(_read_export_texts(spark, source))


@job
def csv_ragged_records(spark: SparkSession, source: Location) -> DataFrame:
    """Return records whose field count differs from the header's, which a load would truncate or pad."""
    return (
        _read_export_texts(spark, source)
        .withColumn("expected_fields", size("names"))
        .select(
            "*",
            posexplode(extract_data_records(col("content"))).alias(
                "position", "record"
            ),
        )
        .withColumn("record_no", col("position").cast("bigint") + 1)
        .withColumn("found_fields", size(split_raw_fields(col("record"))))
        .filter("found_fields != expected_fields")
        .select("file_name", "record_no", "expected_fields", "found_fields")
    )


@job
def resent_exports(spark: SparkSession, source: Location) -> DataFrame:
    """Return duplicate exports, which would load the same rows as another file and double-count its sales.

    The comparison ignores record order, column order, quoting and line endings. In each group of duplicates,
    the first file by name is the `original_file` and all others are returned.
    """
    per_file = _read_landing_rows(spark, source).groupBy("file_name")
    files = materialize(
        per_file.agg(
            count("*").alias("records_count"),
            fingerprint(RAW_COLUMNS).alias("contents"),
        )
    )
    originals = files.groupBy("contents").agg(F.min("file_name").alias("original_file"))
    duplicates = lookup_join(files, originals, ["contents"]).filter(
        "file_name != original_file"
    )
    return duplicates.select("file_name", "original_file", "records_count")
