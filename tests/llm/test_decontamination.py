"""Test benchmark contamination detection against a dynamic-programming edit distance reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_dataframe,
    property_test_settings,
    random_text,
    read_document_texts,
)
from tests.support import assert_same_rows, column, executed_plan, collect_tuples
from tillstar.llm.decontamination import (
    MatchConfig,
    best_match,
    drop_contaminated,
    find_contamination,
)
from tillstar.llm.jobs import benchmark_quotations
from tillstar.sources.stores import read_table


def reference_best_match(pattern, words):
    distances = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(words, 1):
        previous, distances = distances, [0]
        for row, pattern_word in enumerate(pattern):
            distances.append(
                min(
                    previous[row] + (pattern_word != word),
                    previous[row + 1] + 1,
                    distances[row] + 1,
                )
            )
        best = min(best, (distances[-1], end))
    return best


@property_test_settings
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, words):
    assert best_match(pattern, words) == reference_best_match(pattern, words)


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(block_bytes=300)],
    ids=["one block", "in blocks"],
)
def test_finds_exactly_the_matches_within_max_edit_distance(spark, matching):
    rng = random.Random(0)
    vocab = random_text(0, 7).split()
    items = [rng.choices(vocab, k=rng.randint(8, 24)) for _ in range(8)]

    def apply_random_edits(words):
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(words) + 1)
            words = (
                words[:pos]
                + rng.choices(vocab, k=rng.randrange(2))
                + words[pos + rng.randrange(2) :]
            )
        return words

    padding = [rng.choices(vocab, k=rng.choice([0, 20])) for _ in range(201)]
    texts = [
        padding[i] + apply_random_edits(rng.choice(items)) + padding[i + 1]
        for i in range(200)
    ]
    expected = [
        (doc_id, item_id, len(pattern), *match)
        for doc_id, words in enumerate(texts)
        for item_id, pattern in enumerate(items)
        if (match := reference_best_match(pattern, words))[0] <= len(pattern) // 4
    ]
    docs = documents(spark, map(" ".join, texts))
    benchmark = make_dataframe(spark, "benchmark", enumerate(map(" ".join, items)))
    clean_ids = sorted(set(range(200)) - {row[0] for row in expected})
    assert 10 < len(clean_ids) < 100
    assert_same_rows(find_contamination(docs, benchmark, matching), expected)
    assert column(drop_contaminated(docs, benchmark, matching), "doc_id") == clean_ids


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    cjk_text = "猫は古い壁の上で眠っています"
    items = [
        (1, "Été comme hiver, le chat dort sur le mur."),
        (2, "The end."),
        (3, cjk_text),
    ]
    texts = [
        "«ÉTÉ COMME HIVER» le\nchat -- dort sur le MUR",
        "the END",
        "This is the end.",
        f"今、{cjk_text}。",
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_dataframe(spark, "benchmark", items)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "distance"),
        [(0, 1, 0), (1, 2, 0), (2, 2, 0), (3, 3, 0)],
    )


@pytest.mark.parametrize(
    ("matching", "kept"),
    [
        (MatchConfig(), [0, 2, 3]),
        (MatchConfig(block_bytes=30), [0, 2, 3]),
        (MatchConfig(min_words=6), [2, 3]),
    ],
)
def test_embedded_short_items_are_reported_and_min_words_only_affects_dropping(
    spark, matching, kept
):
    question = "What is the capital of Peru?"
    texts = [
        f"They asked: {question} Nobody knew.",
        question,
        question.replace("Peru", "Chad"),
        "To Lima, not Limas.",
    ]
    docs = documents(spark, texts)
    benchmark = make_dataframe(
        spark, "benchmark", [(1, question), (2, "Lima"), (3, "?")]
    )
    assert_same_rows(
        find_contamination(docs, benchmark, matching),
        [(0, 1, 6, 0, 8), (1, 1, 6, 0, 6), (3, 2, 1, 0, 2)],
    )
    assert column(drop_contaminated(docs, benchmark, matching), "doc_id") == kept


def test_rejects_partial_matches_hash_collisions_and_cross_document_matches(spark):
    words = [
        *random_text(1, 5).split(),
        "abcdefgh1stuvwxyz",
        *random_text(2, 24).split(),
    ]
    colliding_words = [word.replace("h1s", "h2s") for word in words]
    texts = [words[:20], colliding_words, words[:3], words[3:], ["so", *words]]
    docs = documents(spark, map(" ".join, texts)).coalesce(1)
    matches_df = find_contamination(
        docs,
        make_dataframe(spark, "benchmark", [(7, " ".join(words))]),
        MatchConfig(error_percent=0),
    )
    assert_same_rows(matches_df, [(4, 7, 30, 0, 31)])


def test_large_benchmark_is_matched_in_single_pass(spark):
    items = [
        (item_id, " ".join(f"w{item_id}x{i}" for i in range(40)))
        for item_id in range(15_000)
    ] + [(-1, "The end.")]
    assert sum(len(text) for _, text in items) > 5 << 20
    docs = documents(
        spark,
        [items[0][1], items[14_999][1].replace("x7 ", "y "), "the end", random_text(1)],
    )
    matches_df = find_contamination(docs, make_dataframe(spark, "benchmark", items))
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "distance"),
        [(0, 0, 0), (1, 14_999, 1), (2, -1, 0)],
    )
    assert executed_plan(matches_df).count("ArrowEvalPython") == 1


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, [random_text(1), None]),
            make_dataframe(spark, "benchmark", []),
        ).count()
        == 2
    )


def test_finds_all_verbatim_matches_in_sample_corpus(spark, sample):
    items = collect_tuples(read_table(spark, sample, "benchmark"))
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in read_document_texts(sample).items()
        for item_id, passage in items
        if passage in text
    }
    matches = set(
        collect_tuples(benchmark_quotations(spark, sample).select("doc_id", "item_id"))
    )
    assert verbatim and verbatim <= matches and len(matches) <= 1.1 * len(verbatim)
