"""First job: ingest point-of-sale CSV exports into the all-string landing table, and export it back to CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import MissingColumnsError, require_equal_counts
from tillstar.jobs import job
from tillstar.operators.cleansing import type_sales
from tillstar.schema import RAW_COLUMNS, RAW_TABLE, require_columns
from tillstar.session import run_concurrently
from tillstar.sources.csv_exports import LandingZone, CsvExports, write_exports
from tillstar.sources.stores import Location, open_target, open_warehouse, read_table

log = logging.getLogger(__name__)

REJECTED_TABLE = "refused_exports"
LOADED_TABLE = "loaded_exports"
EXPORT_FOLDER = "csv_exports"

# Maximum number of rejected files listed in the strict-mode error. The log lists all of them.
_MAX_REPORTED_REJECTIONS = 100


def read_landing(spark: SparkSession, source: Location) -> DataFrame:
    """Read the landing table's columns as strings, in schema order. Raise if any column is missing."""
    raw = read_table(spark, source, RAW_TABLE)
    require_columns(raw, RAW_COLUMNS, RAW_TABLE)
    return raw.selectExpr(*(f"CAST({name} AS string)" for name in RAW_COLUMNS))


def _report_rejected_files(exports: CsvExports, strict: bool) -> None:
    """Log each rejected file with the reason. In strict mode, raise if any file was rejected."""
    messages, rejected_count = [], 0
    for rejected_count, rejection in enumerate(
        exports.refusals().orderBy("file_name").toLocalIterator(), start=1
    ):
        missing_columns = rejection.header_fields and rejection.missing_columns
        message = f"{rejection.file_name} {f'lacks {missing_columns}' if missing_columns else rejection.problem}"
        log.warning("export refused: %s", message)
        if rejected_count <= _MAX_REPORTED_REJECTIONS:
            messages.append(message)
    if strict and rejected_count:
        raise MissingColumnsError(
            "\n".join(
                [f"the log names all {rejected_count} refused exports:", *messages]
            )
        )


@job
def load_csv_to_raw(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the landing table with the CSV exports in `source`, a directory or a glob pattern.

    A file is rejected if its header does not contain every landing column exactly once, or if its name
    starts with a dot or an underscore. Rejected files are skipped and listed in `refused_exports`; the
    rest are listed in `loaded_exports`. With `strict`, a rejection fails the job before anything is written.
    """
    exports = LandingZone(spark, source).exports()
    if strict:
        _report_rejected_files(exports, strict)
    store = open_target(spark, target)
    with store.load() as load:
        exports = exports.land(lambda df: load.replace(RAW_TABLE, df.drop("file_name")))
        run_concurrently(
            spark,
            lambda: _report_rejected_files(exports, strict),
            lambda: load.replace(REJECTED_TABLE, exports.refusals().hint("rebalance")),
            lambda: load.replace(
                LOADED_TABLE, exports.accepted().select("file_name").hint("rebalance")
            ),
        )
    raw = store.read(RAW_TABLE)
    log.info("%s: %d rows", RAW_TABLE, raw.count())
    return raw


@job
def type_raw_sales(spark: SparkSession, source: Location) -> DataFrame:
    """Cast the landing table's numeric and date columns; unparseable values become null."""
    return type_sales(read_landing(spark, source))


@job
def export_raw_to_csv(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Export the landing table as CSV, overwriting `csv_exports` in `target`, and read the files back.

    The round trip is lossless except for empty strings, which are read back as null.
    """
    raw = read_landing(spark, source)
    export_dir = open_warehouse(spark, target).root / EXPORT_FOLDER
    _, expected_count = run_concurrently(
        spark, lambda: write_exports(raw, export_dir), raw.count
    )
    exported_df = LandingZone(spark, export_dir).exports().rows().drop("file_name")
    require_equal_counts(export_dir, exported_df.count(), expected_count)
    log.info("%s: %d rows", export_dir, expected_count)
    return exported_df
