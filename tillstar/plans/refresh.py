"""Run the three jobs in order, from CSV exports to published reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import ConfigurationError, MissingTableError, require_equal_counts
from tillstar.jobs import job
from tillstar.plans.landing import load_csv_to_raw
from tillstar.plans.publishing import write_reports
from tillstar.plans.reports import REPORTS, TIME_SALES
from tillstar.plans.star import write_star
from tillstar.quality.tables import get_table_stats
from tillstar.schema import FACT_TABLE, RAW_TABLE, STAR_TABLES
from tillstar.sources.stores import Location, Store, open_target

log = logging.getLogger(__name__)

ALL_TABLES = (RAW_TABLE, *STAR_TABLES, *(report.table for report in REPORTS))

# Stages in execution order, mapped to the table returned after each one.
STAGES = {"landing": RAW_TABLE, "star": FACT_TABLE, "reports": TIME_SALES.table}

_PROGRESS_KEY = "full_refresh"


def verify_mart(store: Store) -> dict[str, int]:
    """Check that all mart tables exist and the fact and landing row counts match; return each table's count."""
    row_counts = {
        row.table_name: row.row_count
        for row in get_table_stats(store, ALL_TABLES).collect()
    }
    if missing_tables := [table for table in ALL_TABLES if row_counts[table] is None]:
        raise MissingTableError(f"the mart lacks {', '.join(missing_tables)}")
    for table in ALL_TABLES:
        log.info("%s: %d rows", table, row_counts[table])
    require_equal_counts(FACT_TABLE, row_counts[FACT_TABLE], row_counts[RAW_TABLE])
    return row_counts


@job
def full_refresh(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    stage: str | None = None,
    run_id: str = "",
    strict: bool = False,
) -> DataFrame:
    """Rebuild the mart from the exports in the `source` directory and return the stored monthly report.

    Stages share data only through stored tables, and progress is checkpointed in the target, so repeating
    an interrupted call resumes at the first incomplete stage. A different `run_id` restarts from the
    beginning. If `stage` is set (landing, star or reports), only that stage runs.
    """
    store = open_target(spark, target)
    stage_tasks = {
        "landing": lambda: load_csv_to_raw(spark, source, store, strict),
        "star": lambda: write_star(spark, store, store),
        "reports": lambda: write_reports(spark, store, store),
    }
    if stage is not None:
        if stage not in STAGES:
            raise ConfigurationError(
                f"unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        stage_tasks[stage]()
        return store.read(STAGES[stage])

    run_key = [str(source), run_id]
    progress = store.mark(_PROGRESS_KEY) or {}
    pending_stages = (progress.get("run") == run_key and progress["pending"]) or list(
        STAGES
    )
    for position, stage_name in enumerate(pending_stages, start=1):
        log.info("stage %s", stage_name)
        stage_tasks[stage_name]()
        with store.load() as load:
            load.mark(
                _PROGRESS_KEY, {"run": run_key, "pending": pending_stages[position:]}
            )
    verify_mart(store)
    return TIME_SALES.in_order(store.read(TIME_SALES.table))
