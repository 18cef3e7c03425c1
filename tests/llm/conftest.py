from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tillstar.llm.html_extraction import fit_extractor
from tillstar.llm.prefix_table import Vocabulary
from tillstar.llm.tree_model import TreeModel
from tillstar.llm.vocabularies import read_ranks, resolve_vocabulary_path
from tillstar.operators import joins


@pytest.fixture(scope="session", params=["sample", "odd texts"])
def corpus(request, sample, tmp_path_factory) -> Path:
    if request.param == "sample":
        return sample
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=enumerate(EDGE_CASE_TEXTS)
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary(read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="session")
def extractor() -> TreeModel:
    return fit_extractor()


@pytest.fixture
def nothing_is_small(monkeypatch, configure) -> None:
    """Disable broadcast joins to exercise the code paths for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
