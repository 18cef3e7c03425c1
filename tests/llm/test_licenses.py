"""Test license notice detection against a naive reference search, and SPDX expression parsing and evaluation."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    in_order,
    property_test_settings,
    read_document_texts,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples
from tillstar.llm import license_terms
from tillstar.llm.jobs import document_licenses
from tillstar.llm.license_terms import (
    RESTRICTION,
    MalformedExpressionError,
    evaluate_expression,
)
from tillstar.llm.licenses import BASE_PHRASES, PHRASES, scan_licenses

NOTICES = [
    "CC-BY-NC cc by nc\ncc_by.nc-sa 4.0",
    "Released UNDER the\tMIT   license; Apache License, Version 2.0",
    "thunder the mit license, under the mit licenses, cc by ncé, cc\xa0by nc, apache license version 20",
    "é🐾 under the MİT license under the mit license",
]


def reference_license_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )

    def find_matches(phrases):
        candidates = [
            (phrase.split(), label)
            for phrase, label in phrases.items()
            if phrase in " ".join(words)
        ]
        return [
            (pos, label)
            for tokens, label in candidates
            for pos in range(len(words))
            if words[pos : pos + len(tokens)] == tokens
        ]

    starts = [pos for pos, _ in find_matches(BASE_PHRASES)]
    labels = (
        ",".join(sorted({label for _, label in find_matches(phrases)}))
        for phrases in (BASE_PHRASES, PHRASES)
    )
    return (
        doc_id,
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
    )


def test_notice_positions_match_reference(spark, corpus, tmp_path):
    for corpus_dir in (corpus, write_corpus(tmp_path, documents=enumerate(NOTICES))):
        actual = document_licenses(spark, corpus_dir).toArrow()
        assert_same_rows(
            actual.drop_columns("score"),
            [
                reference_license_scan(*row)
                for row in read_document_texts(corpus_dir).items()
            ],
        )
        assert all(0 <= score <= 1 for score in actual["score"].to_pylist())


def test_spdx_tags_and_notices_yield_labels_and_strictest_restriction(spark):
    expected_by_text = {
        "é🐾 /* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */\nint or;": (
            ["gpl-2", "mit"],
            0.1,
        ),
        "# spdx-license-identifier:MIT\n# SPDX-License-Identifier: CC-BY-NC-4.0": (
            ["cc-by-nc", "mit"],
            0.9,
        ),
        "SPDX-License-Identifier: MIT OR\nApache-2.0": (["malformed-expression"], 0.7),
        "SPDX-License-Identifier": (["malformed-expression"], 0.7),
        "All rights reserved.": (["all-rights-reserved"], 1.0),
        "All rights reserved. Redistribution and use in source and binary forms": (
            ["all-rights-reserved", "bsd"],
            0.1,
        ),
        None: ([], 0.0),
    }
    scanned_df = scan_licenses(documents(spark, expected_by_text))
    assert collect_tuples(
        scanned_df.orderBy("doc_id").select("licenses", "restriction")
    ) == list(expected_by_text.values())
    [notice] = in_order(scanned_df, "notices")[0]
    assert (notice["word"], notice["expression"]) == (1, "(gpl-2 OR mit)")


@pytest.mark.parametrize(
    ("text", "expression", "restriction"),
    [
        (
            "MIT OR GPL-3.0+ AND CC-BY-NC-4.0",
            "(mit OR (gpl-3 AND cc-by-nc))",
            license_terms.PERMISSIVE,
        ),
        (
            "(MIT or GPL-3.0) and CC-BY-NC-4.0",
            "((mit OR gpl-3) AND cc-by-nc)",
            license_terms.LIMITED,
        ),
        (
            "MIT AND GPL-2.0 WITH LLVM-exception",
            "(mit AND (gpl-2 WITH llvm-exception))",
            license_terms.WEAK_COPYLEFT,
        ),
        (
            "GPL-2.0-or-later WITH Odd-exception",
            "(gpl-2 WITH odd-exception)",
            license_terms.COPYLEFT,
        ),
        ("LicenseRef-Own. See the file", "licenseref-own", license_terms.UNKNOWN),
        ("Apache-2.0) applies", "apache-2", license_terms.PERMISSIVE),
        pytest.param(
            "(" * 5_000 + "0BSD" + ")" * 5_000,
            "0bsd",
            license_terms.PUBLIC,
            id="deep brackets",
        ),
    ],
)
def test_expressions_evaluate_to_expected_values(text, expression, restriction):
    terms = evaluate_expression(text)
    assert (terms.expression, terms.restriction) == (expression, restriction)


@pytest.mark.parametrize(
    "text",
    ["", "AND MIT", "MIT AND", "(MIT OR ISC", "()", "(MIT OR ISC) WITH LLVM-exception"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpressionError):
        evaluate_expression(text)


def _operator_strategy(operator, aggregate, parts):
    def join_operands(operands):
        texts, restrictions = zip(*operands)
        return f" {operator} ".join(texts), aggregate(restrictions)

    return st.lists(parts, min_size=1, max_size=3).map(join_operands)


def _parenthesized_strategy(parts):
    return _operator_strategy("OR", min, _operator_strategy("AND", max, parts)).map(
        lambda expr: (f"({expr[0]})", expr[1])
    )


@property_test_settings
@given(
    st.recursive(
        st.sampled_from(sorted(RESTRICTION.items())),
        _parenthesized_strategy,
        max_leaves=12,
    )
)
def test_restriction_matches_generated_expression_tree(case):
    text, restriction = case
    assert evaluate_expression(text).restriction == restriction
