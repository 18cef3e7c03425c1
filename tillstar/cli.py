"""Command-line interface with one subcommand per job and an option for each job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tillstar.errors import MartError
from tillstar.jobs import Job, all_jobs
from tillstar.plans.refresh import STAGES
from tillstar.session import build_session
from tillstar.sources.database import Database
from tillstar.sources.json_batches import CLICKHOUSE_DIALECT, HttpSink
from tillstar.sources.stores import Location, replace_table
from tillstar.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig

log = logging.getLogger("tillstar")


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _load_http_receiver(path: str) -> HttpSink:
    config = json.loads(Path(path).read_text())
    dialect = CLICKHOUSE_DIALECT if config.pop("column_store", False) else {}
    return HttpSink(**dialect | config)


# argparse settings for each job parameter. Omitted options fall back to the job's default.
OPTIONS = {
    "target": {"help": "where the job keeps its tables: a folder or a jdbc: URL"},
    "strict": {
        "action": "store_true",
        "help": "fail before writing if any export is refused",
    },
    "stage": {"choices": list(STAGES), "help": "run only this stage"},
    "run_id": {"help": "a stopped run is resumed only under the same id"},
    "batch_id": {
        "help": "the name of the batch; by default it is known by its contents"
    },
    "seed": {"type": int, "help": "the seed of random choices"},
    "grace": {
        "type": _parse_hours,
        "metavar": "HOURS",
        "help": "how long after its end a day stays open",
    },
    "receiver": {
        "type": _load_http_receiver,
        "metavar": "FILE",
        "help": "JSON object that describes an HTTP receiver",
    },
    "types": {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'other names for column types, e.g. {"date": "Date"}',
    },
    "namespace": {"help": "the catalog namespace in which tables are registered"},
}


def _add_job(subparsers: argparse._SubParsersAction, name: str, job_fn: Job) -> None:
    description = inspect.getdoc(job_fn)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=job_fn)
    parser.add_argument(
        "--source", required=True, help="a folder, a jdbc: URL or catalog:<namespace>"
    )
    parameters = inspect.signature(job_fn).parameters
    for parameter in (p for p in parameters if p in OPTIONS):
        parser.add_argument(
            f"--{parameter.replace('_', '-')}",
            default=argparse.SUPPRESS,
            **OPTIONS[parameter],
        )
    if "pace" in parameters:
        parser.add_argument(
            "--interval",
            help='keep running, with a batch every so often, e.g. "1 minute"',
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=CATCH_UP_TRIGGER.files_per_batch
        )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON object with user, password and so on",
    )
    parser.add_argument(
        "--save-to",
        metavar="LOCATION",
        help="also store the result as a table named after the job",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a Spark setting",
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for `jobs`, defaulting to the sales mart jobs."""
    parser = argparse.ArgumentParser(prog="tillstar", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in (jobs or all_jobs()).items():
        _add_job(subparsers, name, job_fn)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed command-line arguments."""
    jdbc_options = (
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    )

    def resolve_location(location: str) -> Location:
        return (
            Database(spark, location, jdbc_options)
            if location.startswith("jdbc:")
            else location
        )

    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    if "target" in options:
        options["target"] = resolve_location(options["target"])
    if "interval" in args:
        options["pace"] = TriggerConfig(args.interval, args.files_per_batch)

    result = args.function(spark, resolve_location(args.source), **options)
    if args.save_to:
        result = replace_table(result, resolve_location(args.save_to), args.job)
    if args.show:
        result.show(args.show)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with build_session(f"tillstar {args.job}", dict(args.conf)) as spark:
        try:
            run(spark, args)
        except MartError as error:
            log.error("%s", error)
            return 1
    return 0
