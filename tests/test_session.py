"""Intermediate results are written to the shared checkpoint directory and survive executor loss."""

import os
from types import SimpleNamespace

import pytest

from tests.support import SimulatedCrash, column
from tillstar.errors import ConfigurationError
from tillstar.session import (
    run_concurrently,
    materialize,
    scratch_scope,
    shared_folder,
    stage,
)
from tillstar.sources.database import in_process_database

FAKE_CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize("needs_one_machine", [shared_folder, in_process_database])
def test_local_fallback_is_rejected_on_cluster(needs_one_machine):
    with pytest.raises(ConfigurationError):
        needs_one_machine(FAKE_CLUSTER_SESSION)


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(3).repartition(2)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    before = set(os.listdir(shared_folder(spark)))
    with pytest.raises(SimulatedCrash), scratch_scope(spark):
        tables = run_concurrently(
            spark, lambda: stage(spark.range(3)), lambda: materialize(spark.range(3))
        )
        assert [column(df, "id") for df in tables] == [[0, 1, 2]] * 2
        assert len(os.listdir(shared_folder(spark))) == len(before) + 2
        raise SimulatedCrash
    assert set(os.listdir(shared_folder(spark))) == before


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
