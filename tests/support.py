"""Shared test helpers for writing small tables and comparing results against DuckDB."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import ATTRIBUTE_DIMENSIONS, FACT_COLUMNS, RAW_COLUMNS, RAW_TYPES
from tillstar.sources.warehouse import WarehouseLoad

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RAW_FIELDS = [(name, pa.string()) for name in RAW_COLUMNS]


def _typed_fields(names: Iterable[str]) -> list[tuple[str, pa.DataType]]:
    return [(name, _ARROW_TYPES[RAW_TYPES[name]]) for name in names]


TABLE_FIELDS = {
    "raw_sales": _RAW_FIELDS,
    "sales_feed": [
        ("message_id", pa.int64()),
        ("sent_at", _TIMESTAMP_TYPE),
        *_RAW_FIELDS,
    ],
    "csv_files": [
        ("file_name", pa.string()),
        ("arrived_at", _TIMESTAMP_TYPE),
        ("content", pa.string()),
    ],
    "mart_sales": [
        *((name, pa.int64()) for name in FACT_COLUMNS[:-2]),
        *_typed_fields(FACT_COLUMNS[-2:]),
    ],
    "mart_dates": [
        ("date_key", pa.int64()),
        ("sale_date", pa.date32()),
        *((name, pa.int32()) for name in ("year", "quarter", "month", "day")),
        ("day_of_week", pa.string()),
    ],
    **{
        f"mart_{d.entity}s": [(d.key, pa.int64()), *_typed_fields(d.attributes)]
        for d in ATTRIBUTE_DIMENSIONS
    },
}


def append_rows(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet part file to a table in `folder`, filling missing columns with null."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), pa.schema(TABLE_FIELDS[table]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> Path:
    """Write all source tables to `folder`. Omitted tables are written empty."""
    for table in TABLE_FIELDS:
        append_rows(folder, table, tables.get(table, []))
    return folder


def to_date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def make_date_rows(start_date: date, num_days: int) -> list[dict]:
    """Build date dimension rows for `num_days` consecutive days from `start_date`."""
    return [
        {
            "date_key": to_date_key(day),
            "sale_date": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "day": day.day,
            "day_of_week": f"{day:%a}",
        }
        for day in (start_date + timedelta(days=offset) for offset in range(num_days))
    ]


def facts(sales: Iterable[Mapping]) -> list[dict]:
    """Build fact rows with a sequential `sale_key`, defaulting missing attribute dimension keys to 1."""
    default_keys = {dimension.key: 1 for dimension in ATTRIBUTE_DIMENSIONS}
    return [
        {"sale_key": sale_key, **default_keys, **sale}
        for sale_key, sale in enumerate(sales, start=1)
    ]


def open_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables in `folder` registered as views."""
    connection = duckdb.connect()
    for table in TABLE_FIELDS:
        path = Path(folder) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""

    def to_naive_utc(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(map(to_naive_utc, column.to_pylist()) for column in table.columns))
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows are equal as multisets, tolerating only floating-point error from summation order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
        expected = collect_tuples(expected)
    assert actual.num_rows == len(
        expected
    ), f"{actual.num_rows} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(collect_tuples(actual), key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, folder: Path, sql: str) -> None:
    assert_same_rows(actual_df, open_duckdb(folder).sql(sql).to_arrow_table())


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def column(df: DataFrame, name: str) -> list:
    """Return the values of one column in ascending order."""
    return sorted(df.select(name).toArrow()[name].to_pylist())


def write_files(folder: Path, contents: Mapping[str, str]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for file_name, text in contents.items():
        (folder / file_name).write_bytes(text.encode())
    return folder


def read_archived_files(source_dir: Path) -> dict[str, str]:
    """Return the CSV exports stored in the `csv_files` table, keyed by file name."""
    return dict(
        open_duckdb(source_dir)
        .sql("SELECT file_name, content FROM csv_files")
        .fetchall()
    )


def expected_landing_rows(contents: Mapping[str, str]) -> list[tuple]:
    """Return the file name and landing columns of each record that should load, parsed with Python's CSV reader."""
    rows = []
    for file_name, text in contents.items():
        header, *records = [
            *filter(None, csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")))
        ] or [[]]
        column_names = [field.strip() for field in header]
        if file_name.endswith(".csv") and all(
            column_names.count(required) == 1 for required in RAW_COLUMNS
        ):
            record_dicts = (dict(zip(column_names, record)) for record in records)
            rows += [
                (file_name, *(values.get(required) or None for required in RAW_COLUMNS))
                for values in record_dicts
            ]
    return rows


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


@contextmanager
def stop_before_writing(table: str) -> Iterator[None]:
    """Inject a crash just before the enclosed job writes `table`, and assert that the crash occurs."""
    original_write = WarehouseLoad._write

    def write_or_crash(load: WarehouseLoad, name: str, *args, **kwargs):
        if name == table:
            raise SimulatedCrash
        return original_write(load, name, *args, **kwargs)

    with mock.patch.object(WarehouseLoad, "_write", write_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


def list_data_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet files in `folder`."""
    return {path for path in folder.rglob("*.parquet") if path.is_file()}


def read_plain_parquet(folder: Path) -> pa.Table:
    """Read all Parquet files in a table directory directly, as an external tool would."""
    return (
        duckdb.connect()
        .read_parquet(list(map(str, list_data_files(folder))))
        .to_arrow_table()
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return list(map(context.statusStore().lastStageAttempt, stage_ids))


def measure_peak_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the highest peak execution memory of any stage, in bytes summed over its tasks."""
    return max(
        stage.peakExecutionMemory() for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run `action` and return its total shuffle write records and bytes from Spark's stage metrics."""
    stages = _collect_stage_metrics(spark, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )
