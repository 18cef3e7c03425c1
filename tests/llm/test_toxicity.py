"""Tests that the toxicity classifier is accurate on held-out data, sparse, deterministic, and uses only text features."""

import random
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    documents,
    make_dataframe,
    in_order,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows, column, collect_tuples
from tillstar.llm.jobs import document_toxicity
from tillstar.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

FAST_TRAINING = TrainingConfig(min_updates=3_000)
WORDS = random_text(0, 300).split()


def make_text_containing(seed, *phrases):
    rng = random.Random(seed)
    return " ".join([*rng.choices(WORDS, k=15), *phrases, *rng.choices(WORDS, k=15)])


@pytest.fixture(scope="module")
def examples(spark):
    """Return synthetic documents and labels. Both classes share a vocabulary; only "you <any word> zork" is toxic."""
    templates = ["zork {} you", "you {} zork", "you {} but then a zork", "{} you zork"]
    texts = [
        make_text_containing(i, templates[i % 4].format(WORDS[i])) for i in range(300)
    ]
    labels = [(i, None, int(i % 4 == 1)) for i in range(300)]
    return documents(spark, texts), make_dataframe(spark, "labels", labels)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, FAST_TRAINING)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_sample
):
    scores = document_toxicity(spark, large_sample).toArrow().to_pandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        pq.read_table(large_sample / "labels.parquet").to_pandas()
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01


def test_held_out_labels_and_metadata_columns_do_not_leak_into_scores(
    spark, sample, tmp_path
):
    scores = document_toxicity(spark, sample).toArrow()
    held_out_ids = {
        doc_id for doc_id, is_held_out, _, _ in collect_tuples(scores) if is_held_out
    }
    labels = collect_tuples(pq.read_table(sample / "labels.parquet"))
    modified_corpus = write_corpus(
        tmp_path,
        documents=[
            row[:2]
            for row in collect_tuples(pq.read_table(sample / "documents.parquet"))
        ][::-1],
        labels=[
            (doc_id, None, 1 - toxic if doc_id in held_out_ids else toxic)
            for doc_id, _, toxic in labels
        ],
    )
    assert_same_rows(document_toxicity(spark, modified_corpus), scores)


def test_skip_gram_is_learned_and_detected_at_end_of_long_text(spark, model):
    long_text = f"{random_text(5, 50_000)} you old zork"
    texts = [
        make_text_containing(1, "YOU, dear zork!"),
        make_text_containing(1, "zork dear you"),
        long_text,
        f"{make_text_containing(2)} you",
        f"a zork {make_text_containing(3)}",
    ]
    assert column(drop_toxic(documents(spark, texts), model), "doc_id") == [1, 3, 4]


def test_l1_regularization_produces_sparse_model(examples, model):
    dense_model = fit_toxicity(*examples, replace(FAST_TRAINING, l1=0.0))
    assert 0 < len(model.features) < len(dense_model.features) / 100


def test_distributed_training_on_capped_sample_is_deterministic_and_accurate(
    spark, examples
):
    docs_df, labels_df = examples
    config = replace(FAST_TRAINING, max_examples=240, learner_examples=80)
    baseline_model, repartitioned_model = (
        fit_toxicity(df, labels_df, config) for df in (docs_df, docs_df.repartition(5))
    )
    assert np.array_equal(
        baseline_model.features, repartitioned_model.features
    ) and np.array_equal(baseline_model.weights, repartitioned_model.weights)
    predicted_toxic = (
        np.array(in_order(score_toxicity(docs_df, baseline_model), "score")) > 0.5
    )
    assert np.mean(predicted_toxic == (np.arange(300) % 4 == 1)) > 0.98


def test_null_and_empty_texts_score_equally_and_untrained_model_scores_zero(
    spark, examples, model
):
    blank_df = documents(spark, [None, "", "?!"])
    assert len(set(in_order(score_toxicity(blank_df, model), "score"))) == 1
    untrained_model = fit_toxicity(
        examples[0], make_dataframe(spark, "labels", [(1, 1, None), (-5, 1, 1)])
    )
    assert in_order(score_toxicity(blank_df, untrained_model), "score") == [0.0] * 3
