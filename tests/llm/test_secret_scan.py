"""Test secret detection against a reference regex scan, and credential format inference. All credentials are fake."""

import hashlib
import math
import random
import re
import string

import pytest

from tests.llm.corpus import in_order, read_document_texts, write_corpus
from tests.support import assert_same_rows
from tillstar.llm.credential_formats import (
    infer_formats,
    generate_synthetic_credentials,
)
from tillstar.llm.grammars import infer_automaton
from tillstar.llm.jobs import document_secrets

HEX = "0123456789abcdef01234567"
EDGE_CASES = [
    f'é🐾 TOKEN = "{HEX}" and {HEX[:-1]} and x{HEX}0',
    'password=short passwd: \'sixsix\' Api_Key":"a.b=c/d" apikey =\tnotthis paſſword=notthis to\u212aen=notthis',
    "secret=token=abcdef token=token: abcdef",
    f"AKIA{'A' * 15} xAKIA{'A' * 16} AKIAAKIA{'7' * 12} secret=AKIA{'1' * 24}",
]
REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{rule_name}:{match.start()}:{match.end()}")
        for rule_index, (rule_name, pattern, group, min_length) in enumerate(
            REFERENCE_RULES
        )
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for _, _, span in spans)
    counts = (sum(rule_index == i for _, rule_index, _ in spans) for i in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.fixture(scope="module")
def formats():
    return infer_formats(generate_synthetic_credentials())


def test_detected_secrets_match_reference_exactly(spark, corpus, tmp_path):
    for corpus_dir in (corpus, write_corpus(tmp_path, documents=enumerate(EDGE_CASES))):
        assert_same_rows(
            document_secrets(spark, corpus_dir),
            [
                reference_secret_scan(*row)
                for row in read_document_texts(corpus_dir).items()
            ],
        )


def test_automaton_models_fixed_prefix_as_chain_and_random_suffix_as_loop():
    rng = random.Random(0)
    automaton = infer_automaton(
        f"key-{rng.randrange(10 ** math.ceil(rng.expovariate(0.2)))}"
        for _ in range(500)
    )
    assert len(automaton.states) == 6
    assert all(
        sum(math.exp(log_prob) for log_prob, _ in state.values()) == pytest.approx(1)
        for state in automaton.states
    )
    assert (
        automaton.log_likelihood("key-" + "5" * 80)
        > -math.inf
        == automaton.log_likelihood("key-")
    )
    assert automaton.log_likelihood("key-55") > automaton.log_likelihood("may-55") + 10
