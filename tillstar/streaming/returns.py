"""Match returns in the till feed to their candidate purchases.

A stream-stream outer join would evict unmatched returns at the watermark. Sale lines are persisted
instead, so a purchase is matched to its returns however late it arrives. Each batch is joined only to
the stored lines that share its join keys, and its matches are appended to `return_matches`. Returns
without a purchase are kept in `unmatched_returns`, where a daily partition is rewritten only when one
of its returns gets its first match.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from tillstar.functions.calendar import shift_timestamp, time_slot
from tillstar.jobs import job
from tillstar.operators.joins import tiled_join, union_all, prefilter_by_batch_keys
from tillstar.session import run_concurrently, materialize
from tillstar.sources.stores import Location, open_warehouse
from tillstar.sources.warehouse import WarehouseLoad
from tillstar.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    get_partition_values,
    read_messages,
    run_stream,
    utc_day,
)

LINES_TABLE = "returnable_lines"
MATCHES_TABLE = "return_matches"
UNMATCHED_TABLE = "unmatched_returns"

RETURN_PERIOD = timedelta(days=14)

_JOIN_KEYS = ["sale_customer_id", "sale_product_id", "store_name"]
_MATCH_COLUMNS = [
    "return_message_id",
    "purchase_message_id",
    *_JOIN_KEYS[:2],
    "returned_at",
    "purchased_at",
]
_RETURN_COLUMNS = [name for name in _MATCH_COLUMNS if not name.startswith("purchase")]


def _return_day_column() -> Column:
    return utc_day("returned_at").alias("return_day")


def _select_returns(lines: DataFrame) -> DataFrame:
    return lines.filter("sale_quantity < 0").selectExpr(
        "message_id AS return_message_id", "sent_at AS returned_at", *_JOIN_KEYS
    )


def _select_purchases(lines: DataFrame) -> DataFrame:
    return lines.filter("sale_quantity > 0").selectExpr(
        "message_id AS purchase_message_id", "sent_at AS purchased_at", *_JOIN_KEYS
    )


def match_returns(returns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Join each return to purchases with the same customer, product and store in the preceding `RETURN_PERIOD`.

    Timestamps are bucketed into slots of one period, so each return is compared with only two slots of purchases.
    """
    returned_at = col("returned_at")
    purchased_at = col("purchased_at")
    return_slot = time_slot(returned_at, RETURN_PERIOD)
    candidates = tiled_join(
        returns.withColumn("slot", explode(array(return_slot - 1, return_slot))),
        purchases.withColumn("slot", time_slot(purchased_at, RETURN_PERIOD)),
        [*_JOIN_KEYS, "slot"],
    )
    return candidates.filter(
        purchased_at.between(shift_timestamp(returned_at, -RETURN_PERIOD), returned_at)
    ).select(*_MATCH_COLUMNS)


def _get_days_in_return_window(days: set[str]) -> set[str]:
    offsets = range(-RETURN_PERIOD.days, RETURN_PERIOD.days + 1)
    return {
        str(date.fromisoformat(day) + timedelta(days=offset))
        for day in days
        for offset in offsets
    }


def _update_unmatched_returns(
    load: WarehouseLoad, returns: DataFrame, matches: DataFrame
) -> None:
    """Insert new `returns` that have no match, and delete stored returns that are now matched."""
    unmatched = returns.select(*_RETURN_COLUMNS, _return_day_column())
    affected_partitions = set()
    if load.exists(UNMATCHED_TABLE):
        existing = load.read(UNMATCHED_TABLE).filter(
            col("return_day").isin(get_partition_values(matches, "return_day"))
        )
        affected_partitions = get_partition_values(
            prefilter_by_batch_keys(existing, matches, ["return_message_id"]),
            "return_day",
        )
        unmatched = unmatched.unionByName(
            existing.filter(col("return_day").isin(affected_partitions))
        )
    unmatched = unmatched.join(
        matches.select("return_message_id").distinct(), "return_message_id", "anti"
    )
    if affected_partitions:
        load.replace_partitions(
            UNMATCHED_TABLE, unmatched, "return_day", affected_partitions
        )
    else:
        load.append(UNMATCHED_TABLE, unmatched, "return_day")


def _add_matches(
    load: WarehouseLoad, new_lines: DataFrame, existing_lines: DataFrame | None
) -> None:
    """Append the matches that involve a line from this batch, and update the unmatched returns."""
    if existing_lines is None:
        matches = match_returns(
            _select_returns(new_lines), _select_purchases(new_lines)
        )
    else:
        existing_lines = materialize(
            prefilter_by_batch_keys(existing_lines, new_lines.dropna(), _JOIN_KEYS)
        )
        new_return_matches = match_returns(
            _select_returns(new_lines),
            _select_purchases(new_lines.unionByName(existing_lines)),
        )
        matches = new_return_matches.unionByName(
            match_returns(_select_returns(existing_lines), _select_purchases(new_lines))
        )
    _update_unmatched_returns(
        load,
        _select_returns(new_lines),
        load.append(
            MATCHES_TABLE, matches.select("*", _return_day_column()), "return_day"
        ),
    )


@job
def stream_match_returns(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Left join each return to all matching purchases from the preceding 14 days."""
    warehouse = open_warehouse(spark, target)

    def process_batch(load: WarehouseLoad, new_lines: DataFrame) -> None:
        existing_lines = None
        if load.exists(LINES_TABLE):
            days = _get_days_in_return_window(
                get_partition_values(new_lines, "sent_day")
            )
            existing_lines = load.read(LINES_TABLE).filter(col("sent_day").isin(days))
        run_concurrently(
            spark,
            lambda: _add_matches(load, new_lines, existing_lines),
            lambda: load.append(LINES_TABLE, new_lines, "sent_day"),
        )

    messages = read_messages(spark, source, pace, *_JOIN_KEYS, "sale_quantity").filter(
        "sale_quantity != 0"
    )
    run_stream(
        messages.withColumn("sent_day", utc_day("sent_at")),
        warehouse,
        "returns",
        process_batch,
        pace,
    )
    return union_all(map(warehouse.read, (MATCHES_TABLE, UNMATCHED_TABLE))).select(
        *_MATCH_COLUMNS
    )
