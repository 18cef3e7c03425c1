from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import write_tables
from tillstar.session import build_session, run_concurrently

# On small inputs, code compilation and process startup dominate the runtime.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        + (
            " -Djdk.lang.Process.launchMechanism=VFORK"
            if sys.platform == "linux"
            else ""
        )
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Disable AQE coalescing so that small inputs stay spread across all partitions, as they would on a cluster.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset with daylight saving time to expose time zone-dependent results.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with build_session("tillstar tests", FAST_STARTUP_CONF | conf) as session:
        yield session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> Path:
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def large_sample(samples) -> Path:
    return samples / "sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    configure(NO_COALESCE_CONF)


@pytest.fixture
def job_log(caplog) -> pytest.LogCaptureFixture:
    caplog.set_level("INFO", "tillstar")
    return caplog


@pytest.fixture(scope="session")
def on_all_tables(
    spark, sample, awkward, empty
) -> Callable[[Callable[[SparkSession, Path], None]], None]:
    """Run a check concurrently against the sample, edge-case and empty tables."""
    no_coalesce_session = spark.newSession()
    for name, value in NO_COALESCE_CONF.items():
        no_coalesce_session.conf.set(name, value)

    def run_check(
        check: Callable[[SparkSession, Path], None],
        session: SparkSession,
        data_dir: Path,
    ) -> None:
        try:
            check(session, data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    cases = [(spark, sample), (no_coalesce_session, awkward), (spark, empty)]
    return lambda check: run_concurrently(
        spark, *(partial(run_check, check, *case) for case in cases)
    )
