"""Sessionize each customer's till messages into visits.

Spark's session windows require a watermark, which would drop late messages, and process all of a
customer's messages in one task. Instead, each batch is pre-aggregated to one span per customer and
half hour, and the spans are appended to `pending_visit_spans`. Periodically, and whenever the stream has
caught up, they are merged with the stored visits that they may extend or bridge. `get_current_visits`
includes the pending spans, so it is always up to date.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from tillstar.functions.calendar import shift_timestamp, time_slot
from tillstar.jobs import job
from tillstar.operators.joins import broadcast_if_small
from tillstar.operators.totals import TOTAL_COLUMNS, roll_up, sum_sales, total_amount
from tillstar.schema import MEASURES
from tillstar.session import scratch_scope, stage
from tillstar.sources.stores import Location, open_warehouse
from tillstar.sources.warehouse import WarehouseLoad, Warehouse
from tillstar.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    get_partition_values,
    read_messages,
    run_stream,
    utc_day,
)

VISITS_TABLE = "customer_visits"
PENDING_TABLE = "pending_visit_spans"

BATCHES_PER_MERGE = 60

# A longer gap between a customer's consecutive messages starts a new visit.
SESSION_GAP = timedelta(minutes=30)

_PENDING_BATCHES_STATE_KEY = "batches of pending visit spans"
_CUSTOMER_ID_COLUMN = "sale_customer_id"
_SPAN_COLUMNS = (_CUSTOMER_ID_COLUMN, "visit_start", "visit_end", *TOTAL_COLUMNS)


def _aggregate_spans(messages: DataFrame) -> DataFrame:
    """Aggregate sales per customer and time slot. Slots are `SESSION_GAP` long, so each span lies within one visit."""
    bounds = [
        F.min("sent_at").alias("visit_start"),
        F.max("sent_at").alias("visit_end"),
    ]
    return sum_sales(
        messages, [_CUSTOMER_ID_COLUMN, time_slot(col("sent_at"), SESSION_GAP)], *bounds
    ).select(*_SPAN_COLUMNS)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each customer's spans that overlap or are at most `SESSION_GAP` apart."""
    customer_window = Window.partitionBy(_CUSTOMER_ID_COLUMN).orderBy("visit_start")
    session_expiry = shift_timestamp(
        F.max("visit_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        SESSION_GAP,
    )
    sessionized_spans = spans.withColumn(
        "after_pause", col("visit_start") > session_expiry
    ).withColumn("visit", count_if("after_pause").over(customer_window))
    bounds = [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
    ]
    return roll_up(sessionized_spans, [_CUSTOMER_ID_COLUMN, "visit"], *bounds).select(
        *_SPAN_COLUMNS
    )


def _merged(visits: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge `spans` into `visits`, shuffling only the visits of customers that appear in `spans`."""
    customer_ids = stage(spans.select(_CUSTOMER_ID_COLUMN).distinct())
    customer_ids = broadcast_if_small(customer_ids, customer_ids.count())
    updated_visits = merge_spans(
        visits.join(customer_ids, _CUSTOMER_ID_COLUMN, "semi")
        .select(*_SPAN_COLUMNS)
        .unionByName(spans)
    )
    updated_visits = (
        updated_visits.withColumn("end_day", utc_day("visit_end"))
        .to(visits.schema)
        .hint("rebalance", "end_day")
    )
    return visits.join(customer_ids, _CUSTOMER_ID_COLUMN, "anti").unionByName(
        updated_visits
    )


def get_current_visits(warehouse: Warehouse) -> DataFrame:
    """Return the visits as of the latest batch of a running stream."""
    return _merged(warehouse.read(VISITS_TABLE), warehouse.read(PENDING_TABLE))


def _merge_pending_spans(load: WarehouseLoad) -> None:
    """Merge pending spans into the visits table, skipping `end_day` partitions too old to be affected."""
    spans = load.read(PENDING_TABLE)
    min_end_day = spans.agg(
        utc_day(shift_timestamp(F.min("visit_start"), -SESSION_GAP))
    ).first()[0]
    candidate_visits = load.read(VISITS_TABLE).filter(
        col("end_day") >= lit(min_end_day)
    )
    load.replace_partitions(
        VISITS_TABLE,
        _merged(candidate_visits, spans),
        "end_day",
        get_partition_values(candidate_visits, "end_day"),
    )
    load.replace(PENDING_TABLE, spans.limit(0))
    load.mark(_PENDING_BATCHES_STATE_KEY, 0)


@job
def stream_customer_visits(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain `customer_visits` and return the totals per visit. A late message may merge two visits."""
    warehouse = open_warehouse(spark, target)

    def process_batch(load: WarehouseLoad, messages: DataFrame) -> None:
        spans = _aggregate_spans(messages)
        if not load.exists(VISITS_TABLE):
            load.replace(
                VISITS_TABLE,
                merge_spans(spans).withColumn("end_day", utc_day("visit_end")),
                "end_day",
            )
            load.replace(PENDING_TABLE, spans.limit(0))
            return
        pending_batch_count = (warehouse.mark(_PENDING_BATCHES_STATE_KEY) or 0) + 1
        load.append(PENDING_TABLE, spans)
        load.mark(_PENDING_BATCHES_STATE_KEY, pending_batch_count)
        if pending_batch_count >= BATCHES_PER_MERGE:
            _merge_pending_spans(load)

    messages = read_messages(
        spark, source, pace, _CUSTOMER_ID_COLUMN, *MEASURES
    ).filter(isnotnull(_CUSTOMER_ID_COLUMN))
    run_stream(messages, warehouse, "visits", process_batch, pace)
    if warehouse.mark(_PENDING_BATCHES_STATE_KEY):
        with scratch_scope(spark), warehouse.load() as load:
            _merge_pending_spans(load)
    return warehouse.read(VISITS_TABLE).select(
        _CUSTOMER_ID_COLUMN,
        "visit_start",
        "visit_end",
        col("orders_count").alias("lines_count"),
        total_amount().alias("total_spent"),
    )
