"""Test text quality metrics against reference SQL, and boilerplate line removal using per-host thresholds."""

import duckdb
import pytest

from tests.llm.corpus import documents, make_dataframe, in_order, random_text
from tests.support import assert_same_rows, executed_plan, collect_tuples
from tillstar.llm.jobs import QUALITY_VERDICTS, document_quality
from tillstar.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    with_text_metrics,
)

FOOTER = "Subscribe to our newsletter"


def test_quality_results_match_reference_sql(spark, corpus):
    conn = duckdb.connect()
    conn.read_parquet(str(corpus / "documents.parquet")).create_view("documents")
    assert_same_rows(
        document_quality(spark, corpus), conn.sql(QUALITY_VERDICTS).to_arrow_table()
    )


def test_text_metrics_match_expected_values(spark):
    ngram = "a b c d e f g h"
    texts = [
        "é🐾 #<x>\n\né🐾 #<x>\n \n ",
        "go " * 8,
        "go " * 9,
        f"{ngram} x y {ngram} z",
        f"{ngram} i {ngram} i",
    ]
    metrics_df = with_text_metrics(documents(spark, texts)).orderBy("doc_id")
    assert [row[5:] for row in collect_tuples(metrics_df)] == [
        (4, 12, 6, 1, 0),
        (8, 16, 0, 0, 0),
        (9, 18, 0, 0, 9),
        (19, 19, 0, 0, 16),
        (18, 18, 0, 0, 18),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, request, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
    notice = random_text(99, 30)
    rows = [
        (0, f"{random_text(0)}\n{FOOTER}\n---\n{notice}", None, "shop"),
        (
            1,
            f"  {FOOTER.upper()}!\n---\n{random_text(1)}\n{FOOTER}\n{notice}",
            None,
            "shop",
        ),
        (2, f"{random_text(2, 5)}\n{FOOTER}\n---\n{notice}", None, "shop"),
        (3, f"{random_text(3)}\n{FOOTER}\n{FOOTER}\n{FOOTER}", None, None),
        *[(4, f"{random_text(4)}\n{FOOTER}", None, None)] * 3,
    ]
    result_df = apply_quality_rules(
        make_dataframe(spark, "documents", rows),
        limits=QualityThresholds(always_allowed=2),
    )
    assert collect_tuples(
        result_df.orderBy("doc_id").select(
            "removed_lines", "clean_text", "base_failed", "kept"
        )
    ) == [
        ([1, 3], f"{random_text(0)}\n---", False, True),
        ([0, 3, 4], f"---\n{random_text(1)}", False, True),
        ([1, 3], f"{random_text(2, 5)}\n---", False, False),
        *(([], text, False, True) for _, text, _, _ in rows[3:]),
    ]


@pytest.mark.parametrize(
    ("limits", "removed"),
    [
        (QualityThresholds(always_allowed=1, line_share=0.4), False),
        (QualityThresholds(always_allowed=1, line_share=0.39), True),
        (QualityThresholds(always_allowed=1, line_share=0.9, most_allowed=3), True),
    ],
)
def test_removes_line_only_above_document_frequency_threshold(spark, limits, removed):
    docs = documents(
        spark, [random_text(seed) + f"\n{FOOTER}" * (seed < 4) for seed in range(10)]
    )
    assert (
        in_order(apply_quality_rules(docs, limits=limits), "removed_lines")
        == [[1] * removed] * 4 + [[]] * 6
    )


def test_long_line_frequency_threshold_does_not_grow_with_host_size(spark):
    notice = random_text(5_000, 30)
    quotation = random_text(5_001, 30)
    texts = [f"{random_text(seed, 5)}\n{notice}" for seed in range(6)]
    texts += [f"{random_text(seed)}\n{FOOTER}\nThank you" for seed in range(6, 12)]
    texts += [f"{random_text(seed)}\n{quotation}" for seed in range(12, 17)]
    docs = documents(spark, texts + [f"page {i}" for i in range(2_000)])
    result_df = (
        apply_quality_rules(docs).filter(f"doc_id < {len(texts)}").orderBy("doc_id")
    )
    assert (
        collect_tuples(result_df.select("removed_lines", "kept"))
        == [([1], False)] * 6 + [([1], True)] * 6 + [([], True)] * 5
    )


def test_report_avoids_python_udfs_and_does_not_shuffle_text(
    spark, sample, nothing_is_small
):
    report_df = document_quality(spark, sample)
    plan = executed_plan(report_df)
    assert "Python" not in plan and "Arrow" not in plan
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        report_df._jdf.queryExecution(), "formatted"
    )
    exchanges = [node for node in formatted_plan.split("\n\n") if ") Exchange" in node]
    assert exchanges and not any("text#" in node for node in exchanges)
