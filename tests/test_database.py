"""Tests for JDBC reads and writes against an embedded in-memory database."""

import pytest

from tests.support import assert_same_rows, column, collect_tuples
from tillstar.errors import (
    ConfigurationError,
    MissingTableError,
    RowCountMismatchError,
    require_equal_counts,
)
from tillstar.sources.database import MAX_WRITE_ATTEMPTS, Database, in_process_database
from tillstar.sources.stores import open_warehouse, replace_table


@pytest.fixture(scope="module")
def database(spark):
    return in_process_database(spark)


def inject_duplicate_writes(monkeypatch, num_writes):
    """Duplicate a row in each of the next `num_writes` writes, simulating a task retried after its commit."""
    original_write = Database._write
    remaining = iter(range(num_writes))

    def write_with_duplicate(self, table, df, mode):
        original_write(self, table, df, mode)
        if next(remaining, None) is not None:
            original_write(self, table, df.limit(1), "append")

    monkeypatch.setattr(Database, "_write", write_with_duplicate)


def test_extreme_and_null_keys_are_read_exactly_once(spark, database):
    rows = [
        (-(2**63), ""),
        (-5, " a "),
        (0, None),
        (None, "\N{PAW PRINTS}\n"),
        (2**63 - 1, "x" * 40_000),
    ]
    assert_same_rows(
        replace_table(
            spark.createDataFrame(rows, "id bigint, text string"), database, "extremes"
        ),
        rows,
    )


def test_evenly_spaced_keys_are_read_in_balanced_partitions(spark, database):
    stored_df = replace_table(spark.range(0, 16_000, 16), database, "steps")
    partition_sizes = column(
        stored_df.selectExpr("spark_partition_id() AS slice").groupBy("slice").count(),
        "count",
    )
    assert len(partition_sizes) == 4 and partition_sizes[-1] < 300
    assert [row.id for row in stored_df.sortWithinPartitions("id").collect()] == list(
        range(0, 16_000, 16)
    )


def test_string_only_table_is_read_in_multiple_partitions(spark, database):
    df = spark.range(20).selectExpr("string(id % 3) AS text")
    stored_df = replace_table(df, database, "texts")
    assert stored_df.rdd.getNumPartitions() == 4
    assert_same_rows(stored_df, df)


def test_table_can_be_replaced_by_query_on_itself(spark, database):
    stored_df = replace_table(spark.range(3), database, "own")
    assert collect_tuples(
        replace_table(stored_df.selectExpr("sum(id) AS total"), database, "own")
    ) == [(3,)]


def test_table_is_rewritten_when_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    inject_duplicate_writes(monkeypatch, 1)
    assert column(replace_table(spark.range(5), database, "retried"), "id") == list(
        range(5)
    )


def test_row_count_mismatch_raises_after_max_write_attempts(
    spark, database, monkeypatch
):
    inject_duplicate_writes(monkeypatch, MAX_WRITE_ATTEMPTS)
    with pytest.raises(RowCountMismatchError):
        replace_table(spark.range(5), database, "hopeless")


def test_failed_load_validation_preserves_existing_table(spark, database):
    replace_table(spark.range(2), database, "checked")
    with pytest.raises(RowCountMismatchError), database.load() as load:
        require_equal_counts(
            "checked", load.replace("checked", spark.range(9)).count(), 8
        )
    assert column(database.read("checked"), "id") == [0, 1]


def test_mark_returns_latest_value(database):
    assert database.mark("progress") is None
    for value in (["a"], {"b": 1}):
        with database.load() as load:
            load.mark("progress", value)
    assert (database.mark("progress"), database.mark("other")) == ({"b": 1}, None)


def test_missing_table_error_includes_table_name(database):
    with pytest.raises(MissingTableError, match="nowhere"):
        database.read("nowhere")


def test_jobs_requiring_atomic_loads_reject_database(spark, database):
    with pytest.raises(ConfigurationError):
        open_warehouse(spark, database)
