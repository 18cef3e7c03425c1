"""Test that each pipeline stage removes only the content it targets. All texts and credentials are synthetic."""

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import random_text, write_corpus
from tests.support import column
from tillstar.session import stage
from tillstar.sources.stores import read_table

WORDS = random_text(0, 400).split()
CLEAN_DOCS = {
    doc_id: " ".join(random.Random(doc_id).choices(WORDS, k=40))
    for doc_id in range(200)
} | {200: random_text(200, 2_000)}
TOXIC_DOCS = {
    doc_id: f"{CLEAN_DOCS[doc_id - 300]} you zork" for doc_id in range(300, 340)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[1],
    401: CLEAN_DOCS[1].upper(),
    402: f"{CLEAN_DOCS[200]} more",
}
DOCS_WITH_SECRETS = {600: f"{random_text(600)} password: hunter22"}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, str(write_corpus(tmp_path))).count() == 0
