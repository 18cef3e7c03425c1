"""Close sales days: finalize each day's store totals once and record late data as corrections.

A sale is assigned to its `sale_date`, falling back to the UTC date of `sent_at` if that cannot be parsed.
Days close on event time, so a replay closes the same days. Because a till's clock may be years ahead, a
day closes only once a quorum of recent messages was sent after its grace period. Every message is
accounted for in exactly one of three tables:

* `open_store_days`: running totals for days still within their grace period,
* `final_store_days`: totals for closed days, appended once and never updated,
* `sales_corrections`: messages that were sent or arrived after their day's grace period.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from tillstar.functions.calendar import shift_timestamp, utc_date
from tillstar.jobs import job
from tillstar.operators.joins import union_all
from tillstar.operators.totals import roll_up, sum_sales, total_amount
from tillstar.schema import MEASURES
from tillstar.session import run_concurrently, materialize
from tillstar.sources.stores import Location, open_warehouse
from tillstar.sources.warehouse import WarehouseLoad
from tillstar.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    read_messages,
    run_stream,
)

OPEN_TABLE = "open_store_days"
FINAL_TABLE = "final_store_days"
CORRECTIONS_TABLE = "sales_corrections"

GRACE_PERIOD = timedelta(days=1)

# A quorum is this share of the recent messages, with a minimum of two. Recent messages are the whole
# current batch plus earlier messages, downweighted to a total of at most VOTE_WINDOW_SIZE.
QUORUM_SHARE = 0.02
VOTE_WINDOW_SIZE = 1_000

_STORE_DAY_KEY_COLUMNS = ["sale_date", "store_name", "store_city"]
_FIRST_OPEN_DAY_STATE_KEY = "first open sales day"
_VOTES_STATE_KEY = "recent votes for the first open sales day"


def _get_latest_quorum_day(votes: Mapping[int, float]) -> int | None:
    """Return the latest day that reaches a quorum, counting votes for that day or any later one."""
    quorum = max(2, QUORUM_SHARE * sum(votes.values()))
    cumulative_votes = 0
    for day in sorted(votes, reverse=True):
        if (cumulative_votes := cumulative_votes + votes[day]) >= quorum:
            return day
    return None


def _advance_watermark(
    warehouse: Warehouse, load: WarehouseLoad, batch_votes: DataFrame
) -> int | None:
    """Record each message's vote for a `day` and return the first open day, in days since the Unix epoch."""
    votes = Counter(dict(warehouse.mark(_VOTES_STATE_KEY) or []))
    votes.update(dict(batch_votes.groupBy("day").count().collect()))
    candidate_days = (
        warehouse.mark(_FIRST_OPEN_DAY_STATE_KEY),
        _get_latest_quorum_day(votes),
    )
    first_open_day = max(
        (day for day in candidate_days if day is not None), default=None
    )
    scale = VOTE_WINDOW_SIZE / max(votes.total(), VOTE_WINDOW_SIZE)
    load.mark(
        _VOTES_STATE_KEY,
        [(day, count * scale) for day, count in votes.items() if count * scale >= 0.5],
    )
    load.mark(_FIRST_OPEN_DAY_STATE_KEY, first_open_day)
    return first_open_day


@job
def stream_close_sales_days(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Close each day `grace` after it ends and return totals per day, store and `status`.

    The status is `final`, `open` or `correction`. Every message is counted exactly once.
    """
    warehouse = open_warehouse(spark, target)
    sale_date = col("sale_date")
    first_open_day_when_sent = utc_date(shift_timestamp(col("sent_at"), -grace))

    def close_days(load: WarehouseLoad, messages: DataFrame) -> None:
        first_open_day = date_from_unix_date(
            lit(warehouse.mark(_FIRST_OPEN_DAY_STATE_KEY))
        )
        reason = when(sale_date < first_open_day_when_sent, "sent late").when(
            sale_date < first_open_day, "arrived late"
        )
        flagged_messages = messages.withColumn("reason", reason)
        totals = sum_sales(
            flagged_messages.filter("reason IS NULL"), _STORE_DAY_KEY_COLUMNS
        )
        if load.exists(OPEN_TABLE):
            totals = roll_up(
                totals.unionByName(load.read(OPEN_TABLE)), _STORE_DAY_KEY_COLUMNS
            )
        totals = materialize(totals)

        batch_votes = messages.select(unix_date(first_open_day_when_sent).alias("day"))
        is_closed = (
            unix_date(sale_date) < lit(_advance_watermark(warehouse, load, batch_votes))
        ).eqNullSafe(True)
        run_concurrently(
            spark,
            lambda: load.append(FINAL_TABLE, totals.filter(is_closed)),
            lambda: load.replace(OPEN_TABLE, totals.filter(~is_closed)),
            lambda: load.append(
                CORRECTIONS_TABLE, flagged_messages.filter("reason IS NOT NULL")
            ),
        )

    messages = read_messages(spark, source, pace, *_STORE_DAY_KEY_COLUMNS, *MEASURES)
    dated_messages = messages.withColumn(
        "sale_date", coalesce(sale_date, utc_date(col("sent_at")))
    )
    run_stream(dated_messages, warehouse, "sales_days", close_days, pace)

    totals_by_status = {
        "final": warehouse.read(FINAL_TABLE),
        "open": warehouse.read(OPEN_TABLE),
        "correction": sum_sales(
            warehouse.read(CORRECTIONS_TABLE), _STORE_DAY_KEY_COLUMNS
        ),
    }
    return union_all(
        totals.withColumn("status", lit(status))
        for status, totals in totals_by_status.items()
    ).select(
        *_STORE_DAY_KEY_COLUMNS,
        "status",
        "orders_count",
        "total_quantity",
        total_amount().alias("total_sales_amount"),
    )
