"""Audit the delivery latency of till messages using the head office delivery log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)

from tillstar.functions.calendar import to_micros, shift_timestamp, utc_date
from tillstar.jobs import job
from tillstar.schema import DELIVERIES_TABLE
from tillstar.sources.stores import Location, read_table
from tillstar.streaming.closing import GRACE_PERIOD

# Clock skew limits: a message received more than this before or after its `sent_at` indicates a bad till clock.
MAX_CLOCK_AHEAD = timedelta(minutes=5)
MAX_CLOCK_BEHIND = timedelta(days=30)

_STORE_COLUMNS = ("store_name", "store_city")


def deduplicate_deliveries(delivery_log: DataFrame, *columns: str) -> DataFrame:
    """Return each message's `deliveries` count, with `received_at` and `columns` from its first delivery.

    Partial aggregation combines duplicates before the shuffle.
    """
    first_delivery = F.min(struct("received_at", "delivery_id", *columns)).alias(
        "first"
    )
    messages = delivery_log.groupBy("message_id").agg(
        count("*").alias("deliveries"), first_delivery
    )
    return messages.select("message_id", "deliveries", "first.*")


@job
def delivery_delay_audit(
    spark: SparkSession, source: Location, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Count redeliveries, clock-skewed messages and messages that missed the daily close, per store.

    Each message is evaluated on its first delivery, and counts as `after_grace` if that arrived at least `grace`
    after the end of the UTC day it was sent. Delay statistics exclude clock-skewed messages and are null if all
    of a store's messages are skewed.
    Use this to tune the grace period of `stream_close_sales_days` and to identify tills that need maintenance.
    """
    messages = deduplicate_deliveries(
        read_table(spark, source, DELIVERIES_TABLE), "sent_at", *_STORE_COLUMNS
    )
    delay = unix_micros("received_at") - unix_micros("sent_at")
    has_valid_clock = delay.between(
        -to_micros(MAX_CLOCK_AHEAD), to_micros(MAX_CLOCK_BEHIND)
    )
    is_late = utc_date(shift_timestamp(col("received_at"), -grace)) > utc_date(
        col("sent_at")
    )
    delay_seconds = when(
        has_valid_clock,
        floor(greatest(delay, lit(0)) / to_micros(timedelta(seconds=1))),
    )
    return messages.groupBy(*_STORE_COLUMNS).agg(
        count("*").alias("messages"),
        F.sum(col("deliveries") - 1).alias("redeliveries"),
        count_if(~has_valid_clock).alias("wrong_clock"),
        count_if(has_valid_clock & is_late).alias("after_grace"),
        avg(delay_seconds).alias("mean_delay_seconds"),
        F.max(delay_seconds).alias("longest_delay_seconds"),
    )
