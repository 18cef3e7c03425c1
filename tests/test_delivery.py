"""JSON batches respect size limits, are never empty, and are delivered idempotently."""

import json
import math
import os
import urllib.request
from datetime import date
from unittest import mock

import pytest
from pyspark import cloudpickle
from pyspark.sql.types import StructType

from tests.support import column
from tillstar.plans.publishing import write_reports
from tillstar.plans.reports import REPORTS
from tillstar.sources.json_batches import (
    FolderSink,
    HttpSink,
    split_into_batches,
    write_to_sink,
    encode_json_rows,
)
from tillstar.sources.stores import read_table


def received_ids(sink):
    return sorted(
        json.loads(line)["id"] for line in column(sink.lines("numbers"), "json_row")
    )


def test_batches_respect_row_and_byte_limits():
    lines = [b"a", b"b", b"c", b"ddd", b"oversized", b"e"]
    assert list(split_into_batches(lines, 2, 3)) == [
        [b"a", b"b"],
        [b"c"],
        [b"ddd"],
        [b"oversized"],
        [b"e"],
    ]
    assert list(split_into_batches([], 2, 3)) == []


def test_json_omits_nulls_and_encodes_non_finite_numbers_as_strings(spark):
    df = spark.createDataFrame(
        [(None, math.nan, -math.inf, 'a\n"b"')], "a int, b double, c double, d string"
    )
    assert column(encode_json_rows(df), "json_row") == [
        r'{"b":"NaN","c":"-Infinity","d":"a\n\"b\""}'
    ]


def test_write_overwrites_previous_data_and_skips_empty_batches(spark, tmp_path):
    sink = FolderSink(spark, tmp_path)
    write_to_sink(spark.range(100, 103), sink, "numbers")
    assert (
        write_to_sink(
            spark.range(0, 80, 1, 8).filter("id < 20"), sink, "numbers", max_rows=4
        )
        == 20
    )
    assert received_ids(sink) == list(range(20))
    batch_files = tmp_path.glob("numbers/**/*.jsonl")
    assert sorted(len(path.read_text().splitlines()) for path in batch_files) == [
        2,
        2,
        4,
        4,
        4,
        4,
    ]


def test_resending_batch_is_idempotent(spark, tmp_path):
    sink = FolderSink(spark, tmp_path)
    send = sink.recreate("numbers", spark.range(1).schema)
    for batch_id, body in [
        ("a", b'{"id":1}\n'),
        ("b", b'{"id":2}\n'),
        ("a", b'{"id":1}\n'),
    ]:
        send(batch_id, body)
    assert received_ids(sink) == [1, 2]


def test_failed_query_leaves_sink_untouched(spark, tmp_path):
    with pytest.raises(Exception, match="no such report"):
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('no such report')) AS text"
        )
        write_to_sink(failing_df, FolderSink(spark, tmp_path), "numbers")
    assert os.listdir(tmp_path) == []


def test_http_sink_recreates_table_and_sends_batch_id(spark):
    # The URLs and credential are fake, and urlopen is mocked so no real request is sent.
    sink = HttpSink(
        "https://db.invalid/{table}?token={batch_id}",
        "https://db.invalid/sql",
        headers={"Authorization": "made-up"},
    )
    with mock.patch.object(urllib.request, "urlopen") as urlopen:
        send = sink.recreate(
            "top", StructType.fromDDL("id bigint NOT NULL, name string")
        )
        cloudpickle.loads(cloudpickle.dumps(send))("7-1", b"{}\n")

    requests = [call.args[0] for call in urlopen.call_args_list]
    assert [
        (request.get_method(), request.full_url, request.data) for request in requests
    ] == [
        ("POST", "https://db.invalid/sql", b"DROP TABLE IF EXISTS top"),
        (
            "POST",
            "https://db.invalid/sql",
            b"CREATE TABLE top (id BIGINT NOT NULL, name VARCHAR NULL)",
        ),
        ("POST", "https://db.invalid/top?token=7-1", b"{}\n"),
    ]
    assert requests[-1].get_header("Idempotency-key") == "7-1"
    assert all(request.get_header("Authorization") == "made-up" for request in requests)
    assert "made-up" not in repr(sink)
