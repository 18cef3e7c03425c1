"""Tests that every job is exposed as a CLI command, with locations and credentials supplied by the caller."""

import inspect
import json
import subprocess
import sys
import uuid
from pathlib import Path

import tillstar
from tests.support import assert_matches_sql, write_files
from tillstar import cli
from tillstar.jobs import all_jobs
from tillstar.sources.stores import read_table
from tillstar.streaming.crosscheck import SALES_DAYS_SQL


def parse_cli_args(*args):
    return cli.build_parser().parse_args(list(map(str, args)))


def test_every_job_parameter_has_cli_option():
    for name, job_fn in all_jobs().items():
        spark_param, source_param, *other_params = inspect.signature(job_fn).parameters
        assert (spark_param, source_param) == ("spark", "source") and set(
            other_params
        ) <= {*cli.OPTIONS, "pace"}
        assert parse_cli_args(name, "--source", "anywhere").function is job_fn


def test_passes_options_to_job_and_saves_result(spark, awkward, tmp_path, capsys):
    job = "stream_close_sales_days"
    cli.run(
        spark,
        parse_cli_args(
            job,
            "--source",
            awkward,
            "--target",
            tmp_path,
            "--grace",
            24,
            "--save-to",
            tmp_path,
        ),
    )
    assert_matches_sql(read_table(spark, tmp_path, job), awkward, SALES_DAYS_SQL)
    assert "orders_count" in capsys.readouterr().out


def test_failed_job_reports_error_exits_nonzero_and_cleans_up_temp_files(tmp_path):
    source_dir = write_files(tmp_path / "drop", {"odd.csv": "note"})
    checkpoint_dir = write_files(tmp_path / "shared", {"kept": ""})
    args = [
        "load_csv_to_raw",
        "--source",
        source_dir,
        "--strict",
        "--conf",
        f"spark.checkpoint.dir={checkpoint_dir}",
    ]
    command = [sys.executable, "-m", "tillstar", *args]
    result = subprocess.run(
        command,
        cwd=Path(tillstar.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1 and "odd.csv lacks id," in result.stderr
    # Spark creates one empty subdirectory in the checkpoint directory at startup.
    [spark_subdir] = set(checkpoint_dir.rglob("*")) - {checkpoint_dir / "kept"}
    assert (
        (checkpoint_dir / "kept").exists()
        and spark_subdir.is_dir()
        and "tillstar" not in spark_subdir.name
    )
