"""Streaming ingestion: CSV exports into the landing table, and till messages into typed sales or fact tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, when

from tillstar.errors import require_equal_counts
from tillstar.functions.calendar import date_key, utc_date
from tillstar.jobs import job
from tillstar.maintenance.incremental import copy_missing_tables, extend_dimension
from tillstar.operators.dimensions import (
    digest_attributes,
    replace_digests_with_keys,
    get_max_key,
)
from tillstar.operators.joins import prefilter_by_batch_keys
from tillstar.plans.landing import LOADED_TABLE, REJECTED_TABLE
from tillstar.schema import (
    BUSINESS_IDS,
    CUSTOMERS,
    MEASURES,
    PRODUCTS,
    RAW_COLUMNS,
    RAW_TABLE,
)
from tillstar.session import run_concurrently, scratch_scope, stage
from tillstar.sources.csv_exports import LandingZone
from tillstar.sources.star import Star
from tillstar.sources.stores import Location, open_warehouse
from tillstar.sources.warehouse import WarehouseLoad, Warehouse
from tillstar.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    read_messages,
    run_stream,
)

TYPED_SALES_TABLE = "feed_sales"
FEED_FACT_TABLE = "feed_fact_sales"

_FEED_DIMENSIONS = (CUSTOMERS, PRODUCTS)
_INITIAL_MAX_KEYS_STATE_KEY = "highest keys before the feed"


def _exclude_recorded_files(
    files: DataFrame, load: WarehouseLoad, table: str
) -> DataFrame:
    if not load.exists(table):
        return files
    return files.join(
        prefilter_by_batch_keys(load.read(table), files, ["file_name"]),
        "file_name",
        "anti",
    )


def _record_rejected_files(load: WarehouseLoad, rejected_files: DataFrame) -> None:
    new_rejections = stage(
        _exclude_recorded_files(rejected_files, load, REJECTED_TABLE).hint("rebalance")
    )
    if not (load.exists(REJECTED_TABLE) and new_rejections.isEmpty()):
        load.append(REJECTED_TABLE, new_rejections)


@job
def stream_csv_to_raw(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append each new export in the `source` folder to the landing table exactly once, with its `file_name`.

    Files are rejected and recorded as in `load_csv_to_raw`, and files that job has already loaded into
    the same target are skipped. Pre-existing rows have a null file name.
    """
    warehouse = open_warehouse(spark, target)
    landing_zone = LandingZone(spark, source)

    def ingest_files(load: WarehouseLoad, files: DataFrame) -> None:
        exports = landing_zone.arrived(
            _exclude_recorded_files(files, load, LOADED_TABLE)
        ).land(partial(load.append, RAW_TABLE))
        rejected_files = (
            exports.refusals().union(landing_zone.overlooked().refusals())
            if pace.interval
            else exports.refusals()
        )
        loaded_files = exports.accepted().select("file_name").hint("rebalance")
        run_concurrently(
            spark,
            lambda: load.append(LOADED_TABLE, loaded_files),
            lambda: _record_rejected_files(load, rejected_files),
        )

    run_stream(
        landing_zone.watch(pace.files_per_batch),
        warehouse,
        "exports",
        ingest_files,
        pace,
    )
    with scratch_scope(spark), warehouse.load() as load:
        _record_rejected_files(load, landing_zone.overlooked().refusals())
    return warehouse.read(RAW_TABLE).select("file_name", *RAW_COLUMNS)


@job
def stream_dedupe_sales(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append deduplicated, typed till messages to `feed_sales`, with the days from `sale_date` to `sent_at`."""
    warehouse = open_warehouse(spark, target)
    messages = read_messages(spark, source, pace, "sale_date", *BUSINESS_IDS, *MEASURES)
    sales = messages.withColumn(
        "days_late", datediff(utc_date(col("sent_at")), "sale_date")
    )
    run_stream(
        sales,
        warehouse,
        "typed_sales",
        lambda load, batch_df: load.append(TYPED_SALES_TABLE, batch_df),
        pace,
    )
    return warehouse.read(TYPED_SALES_TABLE)


def _get_initial_max_keys(warehouse: Warehouse) -> dict[str, int]:
    """Return each feed dimension's max key, recorded on the first run. Higher keys were added by the stream."""
    if warehouse.mark(_INITIAL_MAX_KEYS_STATE_KEY) is None:
        with warehouse.load() as load:
            max_keys = {
                dimension.key: get_max_key(load.read(dimension.table), dimension.key)
                for dimension in _FEED_DIMENSIONS
            }
            load.mark(_INITIAL_MAX_KEYS_STATE_KEY, max_keys)
    return warehouse.mark(_INITIAL_MAX_KEYS_STATE_KEY)


@job
def stream_sales_to_star(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append till messages to `feed_fact_sales`, inserting new customers and products into their dimensions.

    Both dimensions are copied from the star schema in `source` on first use. Surrogate keys never change.
    """
    warehouse = open_warehouse(spark, target)
    copy_missing_tables(
        Star(spark, source),
        warehouse,
        [dimension.table for dimension in _FEED_DIMENSIONS],
    )
    is_new = {
        key: col(key) > max_key
        for key, max_key in _get_initial_max_keys(warehouse).items()
    }

    def append_facts(load: WarehouseLoad, sales: DataFrame) -> None:
        dimension_tasks = [
            partial(extend_dimension, load, sales, dimension)
            for dimension in _FEED_DIMENSIONS
        ]
        input_count, *dimension_dfs = run_concurrently(
            spark, sales.count, *dimension_tasks
        )
        keyed_sales = replace_digests_with_keys(
            digest_attributes(sales, _FEED_DIMENSIONS),
            dict(zip(_FEED_DIMENSIONS, dimension_dfs)),
        )
        facts = keyed_sales.select(
            "message_id",
            *is_new,
            *(
                is_new[dimension.key].alias(f"new_{dimension.entity}")
                for dimension in _FEED_DIMENSIONS
            ),
            *(when(~is_new[key], col(key)).alias(f"stored_{key}") for key in is_new),
            date_key(col("sale_date")).alias("date_key"),
            *MEASURES,
        )
        require_equal_counts(
            "the appended facts",
            load.append(FEED_FACT_TABLE, facts).count(),
            input_count,
        )

    messages = read_messages(
        spark,
        source,
        pace,
        "sale_date",
        *MEASURES,
        *CUSTOMERS.attributes,
        *PRODUCTS.attributes,
    )
    run_stream(messages, warehouse, "facts", append_facts, pace)
    return warehouse.read(FEED_FACT_TABLE)
