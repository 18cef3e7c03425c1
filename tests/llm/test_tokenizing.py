"""Tests that token counts match `tokenizers`, token IDs match `tiktoken`, and decoding is lossless."""

import hashlib
import random
import string
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import property_test_settings, read_document_texts
from tests.support import assert_same_rows, collect_tuples
from tillstar.errors import ConfigurationError
from tillstar.llm.batches import to_flat_bytes
from tillstar.llm.byte_bpe import ID_TYPE, decode_tokens, edit_tokens, encode_texts
from tillstar.llm.jobs import document_encodings, document_token_counts
from tillstar.llm.prefix_arrays import BatchEncoder
from tillstar.llm.prefix_table import PrefixTable, Vocabulary
from tillstar.llm.pretokens import SPLIT_PATTERN, split_texts
from tillstar.llm.token_counts import TokenCounter
from tillstar.llm.vocabularies import (
    read_merge_rules,
    read_ranks,
    resolve_vocabulary_path,
)

FRAGMENTS = [
    *"abstdm' \n\t\x1c\x85\xa0\u2003é1½-=日🐾",
    "  ",
    "re",
    "ll",
    "the",
    "00",
    "<|endoftext|>",
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
pre_token_strategy = st.lists(
    st.sampled_from([b"a", b"b", b"aa", b"in", b"g", b"0", b"-", b"\xe6", b"\x97"])
).map(b"".join)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(token_ids):
    return np.array(token_ids, ID_TYPE).tobytes()


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return make_tiktoken_encoding(vocabulary.ranks)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_merge_rules(resolve_vocabulary_path("byte_bpe_50k.json")))


def reference_token_counts(tokenizer, batch):
    return [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in batch]


@property_test_settings
@given(st.lists(texts, max_size=4))
def test_pre_tokenization_matches_split_pattern(batch):
    result = split_texts(pa.array(batch, pa.string()))
    pre_tokens = [
        piece.decode() for piece in result.distinct.take(result.numbers).to_pylist()
    ]
    pre_tokens_per_text = [
        pre_tokens[start:stop]
        for start, stop in zip(result.offsets, result.offsets[1:])
    ]
    assert pre_tokens_per_text == [regex.findall(SPLIT_PATTERN, text) for text in batch]


@property_test_settings
@given(st.lists(texts, max_size=4))
def test_token_counts_match_reference_for_arbitrary_text(counter, tokenizer, batch):
    assert counter.count(
        pa.array(batch, pa.string())
    ).tolist() == reference_token_counts(tokenizer, batch)


def test_token_counts_match_reference_for_unicode_and_long_words(counter, tokenizer):
    rng = random.Random(0)
    characters = (
        chr(code_point)
        for code_point in range(0, sys.maxunicode // 5, 13)
        if not 0xD800 <= code_point < 0xE000
    )
    batch = [f"a{character}1 {character}'s" for character in characters]
    batch += [
        "".join(rng.choices(alphabet, k=30_001))
        for alphabet in ("a", "acgt", string.digits, "-= ")
    ]
    assert counter.count(pa.array(batch)).tolist() == reference_token_counts(
        tokenizer, batch
    )


def test_corpus_token_counts_match_reference(spark, corpus, tokenizer):
    texts_by_id = read_document_texts(corpus)
    counts = reference_token_counts(tokenizer, texts_by_id.values())
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(texts_by_id.items(), counts)
    ]
    assert_same_rows(document_token_counts(spark, corpus), expected)


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, corpus, encoding):
    def compute_count_and_digests(text):
        token_ids = encoding.encode_ordinary(text)
        return (
            len(token_ids),
            hashlib.sha256(pack_token_ids(token_ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in read_document_texts(corpus).items()
    ]
    assert_same_rows(document_encodings(spark, corpus), expected)


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_batch_encoder_matches_tiktoken_for_each_pre_token(file):
    ranks = read_ranks(resolve_vocabulary_path(file))
    rng = random.Random(1)
    batch = [
        "".join(rng.choices(rng.sample(FRAGMENTS, 3), k=rng.randint(1, 40))).encode()
        for _ in range(3_000)
    ]
    token_ids, offsets = BatchEncoder(Vocabulary(ranks)).encode(
        *to_flat_bytes(pa.array(batch))
    )
    expected = map(make_tiktoken_encoding(ranks)._encode_single_piece, batch)
    assert [
        piece_ids.tolist() for piece_ids in np.split(token_ids, offsets[1:-1])
    ] == list(expected)


@property_test_settings
@given(pre_token_strategy, pre_token_strategy, pre_token_strategy, pre_token_strategy)
def test_incremental_append_and_replace_match_full_encoding(
    vocabulary, encoding, prefix, old, suffix, new
):
    table = PrefixTable(vocabulary, prefix)
    table.append(old + suffix)
    assert table.tokens() == (
        encoding._encode_single_piece(table.data) if table.data else []
    )
    table.replace(len(prefix), len(prefix + old), new)
    assert (table.data, table.last) == (
        prefix + new + suffix,
        PrefixTable(vocabulary, prefix + new + suffix).last,
    )


def test_replace_recomputes_only_nearby_positions(vocabulary, encoding):
    table = PrefixTable(
        vocabulary,
        "".join(random.Random(2).choices(string.ascii_lowercase, k=20_000)).encode(),
    )
    assert table.replace(5_000, 5_003, b"inserted") < 2 * vocabulary.longest
    assert table.tokens() == encoding._encode_single_piece(table.data)


def test_edit_tokens_matches_encoding_of_edited_text(spark, vocabulary, encoding):
    rng = random.Random(3)
    cases = [
        ("a ", None, None, "b", "a b"),
        (None, 3, 1, "new", "new"),
        ("it is", -4, 2, None, " is"),
    ]
    for _ in range(200):
        text, replacement = (
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(size))) for size in (20, 3)
        )
        start, stop = sorted(rng.randrange(25) for _ in range(2))
        cases.append(
            (text, start, stop, replacement, text[:start] + replacement + text[stop:])
        )
    cases_df = spark.createDataFrame(
        cases, "text string, start int, stop int, new string, edited string"
    ).coalesce(1)
    edited_df = edit_tokens(
        encode_texts(cases_df, vocabulary),
        vocabulary,
        col("start"),
        col("stop"),
        col("new"),
    )
    for text, token_ids, decoded in collect_tuples(
        decode_tokens(edited_df, vocabulary).select("edited", "token_ids", "decoded")
    ):
        assert (token_ids, decoded) == (
            pack_token_ids(encoding.encode_ordinary(text)),
            text.encode(),
        )


def test_invalid_vocabulary_raises_configuration_error(monkeypatch):
    with pytest.raises(ConfigurationError, match="not a plain byte-level BPE"):
        read_merge_rules(resolve_vocabulary_path("word_bpe_49k.json"))
    with pytest.raises(ConfigurationError, match="every byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ConfigurationError, match="not a merge"):
        Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path("any.json")
