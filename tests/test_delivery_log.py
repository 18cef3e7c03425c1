"""The delivery audit uses each message's first arrival, and replaying the log in order finalizes days correctly."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    TABLE_FIELDS,
    append_rows,
    assert_same_rows,
    open_duckdb,
    collect_tuples,
)
from tillstar.quality.crosscheck import DELIVERY_DELAYS
from tillstar.quality.deliveries import delivery_delay_audit
from tillstar.schema import DELIVERIES_TABLE, FEED_TABLE
from tillstar.streaming.closing import stream_close_sales_days

LOG = f"{DELIVERIES_TABLE}.parquet"
LOG_FIELDS = [
    ("delivery_id", pa.int64()),
    ("received_at", pa.timestamp("us", "UTC")),
    *TABLE_FIELDS[FEED_TABLE],
]
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def write_log(folder, *deliveries):
    """Write a delivery log from (message ID, store, delay in hours) tuples, with every message sent at noon."""
    rows = [
        dict(
            delivery_id=i,
            message_id=key,
            store_name=store,
            sent_at=NOON,
            received_at=NOON + timedelta(hours=hours),
        )
        for i, (key, store, hours) in enumerate(deliveries)
    ]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(LOG_FIELDS)), folder / LOG)
    return folder


def test_audit_uses_first_delivery_of_each_message(spark, tmp_path):
    duplicates = [(1, "A", 90), (1, "A", 1), (1, None, 1)]
    near_cutoff = [(2, "A", 35), (3, "A", 36)]
    write_log(tmp_path, *duplicates, *near_cutoff, (4, "A", 9_000), (5, None, -1))
    expected = [
        ("A", None, 4, 2, 1, 1, 24 * 3600.0, 36 * 3600),
        (None, None, 1, 0, 1, 0, None, None),
    ]
    assert_same_rows(delivery_delay_audit(spark, tmp_path), expected)


def test_audit_of_empty_log_returns_no_rows(spark, tmp_path):
    assert delivery_delay_audit(spark, write_log(tmp_path)).isEmpty()


def test_audit_matches_reference_sql(spark, sample):
    connection = open_duckdb(sample)
    connection.read_parquet(str(sample / LOG)).create_view(DELIVERIES_TABLE)
    assert_same_rows(
        delivery_delay_audit(spark, sample),
        connection.sql(DELIVERY_DELAYS).to_arrow_table(),
    )


def test_clock_skew_does_not_close_days_early_and_late_data_does_not_change_closed_days(
    spark, sample, tmp_path
):
    log = (
        pq.read_table(sample / LOG)
        .sort_by([("received_at", "ascending"), ("delivery_id", "ascending")])
        .to_pylist()
    )
    published_rows = set()
    for start, stop in ((0, len(log) // 2), (len(log) // 2, len(log))):
        append_rows(tmp_path, FEED_TABLE, log[start:stop])
        totals = collect_tuples(
            stream_close_sales_days(spark, tmp_path, tmp_path / "mart")
        )
        final_rows = {row for row in totals if row[3] == "final"}
        assert published_rows < final_rows
        assert (
            log[stop - 1]["received_at"].date() - max(row[0] for row in final_rows)
        ).days in (2, 3)
        assert sum(row[4] for row in totals) == len(
            {delivery["message_id"] for delivery in log[:stop]}
        )
        published_rows = final_rows
