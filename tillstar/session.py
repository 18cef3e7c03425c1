"""Spark session setup and shared scratch storage for intermediate job results."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import ConfigurationError
from tillstar.sources.files import ScratchFolder

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.log.level": "WARN",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide skew from a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_folder_lock = threading.Lock()
_scratch_scope: ContextVar[tuple[SparkSession, ExitStack] | None] = ContextVar(
    "scratch scope", default=None
)


def build_session(
    app_name: str = "tillstar", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Checkpoints are deleted on application exit.

    Cluster sizing is left to spark-submit.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
    if checkpoint_root := spark.conf.get("spark.checkpoint.dir", None):
        checkpoint_folder = ScratchFolder(spark, checkpoint_root)
        spark.sparkContext.setCheckpointDir(checkpoint_folder.uri)
        checkpoint_folder.remove_at_exit()
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise ConfigurationError(
                    "set spark.checkpoint.dir to a folder all executors share"
                )
            temp_folder = ScratchFolder(
                spark, f"file:{os.path.realpath(tempfile.gettempdir())}"
            )
            temp_folder.make_folder("")
            temp_folder.remove_at_exit()
            folder = temp_folder.uri
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/tillstar-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to reliable storage so the result survives executor loss.

    Uses a checkpoint by default. Inside a `scratch_scope`, which cannot clean up checkpoints, uses `stage` instead.
    """
    if _scratch_scope.get():
        return stage(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    The table is deleted when the active `scratch_scope` exits, or on application exit if there is none.
    Unlike a checkpoint it has size statistics, so Spark can choose a join strategy at planning time.
    """
    spark, exit_stack = _scratch_scope.get() or (rows.sparkSession, None)
    folder = ScratchFolder(spark, shared_folder(spark))
    if exit_stack:
        exit_stack.callback(folder.remove)
    rows.write.parquet(folder.uri)
    if not exit_stack:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope in which staged tables are read through `spark`, and delete them when it exits."""
    with ExitStack() as exit_stack:
        exit_stack.callback(
            _scratch_scope.reset, _scratch_scope.set((spark, exit_stack))
        )
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions in parallel threads to improve cluster utilization."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
