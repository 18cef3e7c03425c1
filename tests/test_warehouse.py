"""Tables are plain Parquet at fixed paths, and a failed load either has no effect or is rolled forward later."""

from unittest import mock

import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    column,
    list_data_files,
    read_plain_parquet,
    collect_tuples,
)
from tillstar.errors import ConfigurationError, LoadConflictError, MissingTableError
from tillstar.maintenance.repair import compact_warehouse
from tillstar.quality.tables import audit_table_counts
from tillstar.sources.files import Folder
from tillstar.sources.stores import open_warehouse, replace_table
from tillstar.sources.warehouse import Warehouse


def numbers(spark, *bounds):
    return spark.range(*bounds, numPartitions=2).selectExpr(
        "id", "string(id % 2) AS parity"
    )


def test_load_is_visible_to_readers_only_after_commit(spark, tmp_path):
    replace_table(numbers(spark, 2), tmp_path, "first")
    with Warehouse(spark, tmp_path).load() as load:
        load.replace("first", spark.range(5, 6))
        load.replace("second", numbers(spark, 1))
        load.mark("batch", [1, "a"])
        during = Warehouse(spark, tmp_path)
        assert (
            during.tables(),
            during.mark("batch"),
            column(during.read("first"), "id"),
        ) == (["first"], None, [0, 1])
    after = Warehouse(spark, tmp_path)
    assert (
        after.tables(),
        after.mark("batch"),
        collect_tuples(after.read("first")),
    ) == (["first", "second"], [1, "a"], [(5,)])


def test_replace_leaves_no_stale_parquet_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    replace_table(numbers(spark, 9), tmp_path, "numbers")
    replace_table(spark.range(5, 7), tmp_path, "numbers")
    assert_same_rows(spark.read.parquet(str(tmp_path / "numbers")), [(5,), (6,)])
    assert_same_rows(read_plain_parquet(tmp_path), [(5,), (6,)])
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "_loads"])
def test_unsafe_table_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(ConfigurationError, match="not a table name"):
        replace_table(spark.range(1), tmp_path / "mart", name)


def test_failed_load_leaves_warehouse_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    replace_table(numbers(spark, 2), warehouse, "numbers")
    before = list_data_files(tmp_path)
    with pytest.raises(SimulatedCrash), warehouse.load() as load:
        load.append("numbers", numbers(spark, 2, 4))
        raise SimulatedCrash
    for reader in (warehouse, Warehouse(spark, tmp_path)):
        assert column(reader.read("numbers"), "id") == [0, 1]
    assert list_data_files(tmp_path) == before


@pytest.mark.parametrize("moves_before_the_stop", [0, 5, 10])
def test_interrupted_commit_is_rolled_forward_by_next_writer(
    spark, tmp_path, moves_before_the_stop
):
    with Warehouse(spark, tmp_path).load() as load:
        load.replace("numbers", numbers(spark, 4), "parity")
    original_move = Folder.move_into
    remaining_moves = iter(range(moves_before_the_stop))

    def move_or_crash(*args):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move(*args)

    with mock.patch.object(Folder, "move_into", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        with Warehouse(spark, tmp_path).load() as load:
            load.replace_partitions(
                "numbers", numbers(spark, 11, 18, 2), "parity", ["1"]
            )
            load.append("numbers", numbers(spark, 20, 22), "parity")
    with pytest.raises(LoadConflictError, match="being replaced"):
        Warehouse(spark, tmp_path).read("numbers")
    assert column(open_warehouse(spark, tmp_path).read("numbers"), "id") == [
        0,
        2,
        11,
        13,
        15,
        17,
        20,
        21,
    ]


def test_append_merges_schemas(spark, tmp_path):
    replace_table(numbers(spark, 1), tmp_path, "numbers")
    with Warehouse(spark, tmp_path).load() as load:
        load.append("numbers", spark.sql("SELECT 'new' AS note, 7 AS id"))
    assert_same_rows(
        read_plain_parquet(tmp_path / "numbers"), [(0, "0", None), (7, None, "new")]
    )


def test_stale_writer_raises_load_conflict(spark, tmp_path):
    stale_writer = Warehouse(spark, tmp_path)
    replace_table(numbers(spark, 1), tmp_path, "numbers")
    with pytest.raises(LoadConflictError):
        replace_table(numbers(spark, 3), stale_writer, "numbers")
    assert Warehouse(spark, tmp_path).read("numbers").count() == 1


@pytest.mark.parametrize(("partition_by", "folders"), [(None, 1), ("parity", 2)])
def test_compaction_reduces_file_count_and_preserves_rows(
    spark, tmp_path, partition_by, folders
):
    for start in (0, 4, 8):
        with Warehouse(spark, tmp_path).load() as load:
            load.append("numbers", numbers(spark, start, start + 4), partition_by)
    assert collect_tuples(compact_warehouse(spark, tmp_path)) == [("numbers", 6)]
    assert compact_warehouse(spark, tmp_path).isEmpty()
    assert len({path.parent for path in list_data_files(tmp_path)}) == folders
    assert column(Warehouse(spark, tmp_path).read("numbers"), "id") == list(range(12))


def test_missing_table_raises_on_read_but_not_on_audit(spark, tmp_path):
    replace_table(numbers(spark, 3), tmp_path, "fact_sales")
    with pytest.raises(MissingTableError, match="raw_sales"):
        Warehouse(spark, tmp_path).read("raw_sales")
    audit = {
        table: stats
        for table, *stats in collect_tuples(audit_table_counts(spark, tmp_path))
    }
    assert audit.pop("fact_sales") == [True, 3, 2]
    assert list(audit.values()) == [[False, None, None]] * 7
