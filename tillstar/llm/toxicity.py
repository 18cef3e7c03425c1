"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each weight
has its own learning rate, and L1 regularization keeps nearly all weights at exactly zero, so the model
sent to the executors is small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillstar.llm.batches import slices, make_text_udf
from tillstar.llm.columns import temp_column_name
from tillstar.llm.words import HASH_MULTIPLIER, hashed_words
from tillstar.operators.ordering import top_n_per_group
from tillstar.session import stage

FEATURE_BITS = 22

# Word offsets for pair features: bigrams, plus skip-grams with gaps of one and two words.
PAIR_DISTANCES = (1, 2, 3)

# Word prefixes of these byte lengths are also features, so that inflected forms share a weight.
STEM_BYTES = (5, 7)

# Bias feature, present in every text. Its large value lets it, rather than common words, capture the base rate.
_BIAS, _BIAS_VALUE = 1 << FEATURE_BITS, 3.0
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most `max_examples` labelled documents are sampled by a hash of their ids. Those no larger than
    `max_example_bytes` are partitioned across learners, about `learner_examples` each, and the learners' weights
    are averaged. Each learner runs as one task for `epochs` epochs, or more if needed to reach `min_updates`
    updates. Toxic examples are rare, so they are given the class weight `toxic_weight`.
    """

    max_examples: int = 40_000
    max_example_bytes: int = 256 << 10
    learner_examples: int = 7_000
    epochs: int = 6
    min_updates: int = 8_000
    toxic_weight: float = 4.0
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 15.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model: feature indices and their non-zero weights, with at most `2 ** FEATURE_BITS + 1` entries."""

    features: np.ndarray
    weights: np.ndarray


def _iter_hashed_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashed feature indices for each feature type, with one entry per occurrence."""

    def to_bucket(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * HASH_MULTIPLIER) >> np.uint64(64 - FEATURE_BITS)).view(
            np.int64
        )

    _, hashes, prefixes, offsets = hashed_words(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    yield np.arange(len(texts)), np.full(len(texts), _BIAS)
    yield rows, to_bucket(hashes)
    for distance in PAIR_DISTANCES:
        same_row = rows[distance:] == rows[:-distance]
        pair_hashes = (
            hashes[:-distance] + np.uint64(distance)
        ) * HASH_MULTIPLIER ^ hashes[distance:]
        yield rows[distance:][same_row], to_bucket(pair_hashes[same_row])
    for length in STEM_BYTES:
        long_enough = prefixes >> np.uint64(8 * (length - 1)) > 0
        yield rows[long_enough], to_bucket(
            prefixes[long_enough] & np.uint64(256**length - 1)
        )


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, feature) pairs as two arrays, optionally filtered by `feature_mask`."""
    keys = []
    for rows, features in _iter_hashed_features(texts):
        selected = slice(None) if feature_mask is None else feature_mask[features]
        keys.append(rows[selected] << 32 | features[selected])
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    return distinct_keys >> 32, distinct_keys.astype(np.int32)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _train_ftrl(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    """Run FTRL-proximal over one learner's examples. The result is independent of input row order."""
    examples = examples.sort_by("doc_id")
    labels = examples["toxic"].to_pylist()
    feature_sets = []
    for batch in slices(examples["text"].combine_chunks(), _SLICE_BYTES):
        rows, features = _extract_features(batch)
        feature_sets += np.split(
            features, np.searchsorted(rows, np.arange(1, len(batch)))
        )

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(grad_sum, -config.l1, config.l1) - grad_sum
        return soft_thresholded / ((config.beta + grad_norm) / config.alpha + config.l2)

    # Per-feature accumulators: the adjusted gradient sum (z in the paper) and the L2 norm of past gradients (sqrt(n)).
    grad_sums, grad_norms = np.zeros((2, _BIAS + 1), np.float32)
    rng = np.random.default_rng(0)
    for _ in range(max(config.epochs, math.ceil(config.min_updates / len(labels)))):
        for index in rng.permutation(len(labels)):
            features = feature_sets[index].astype(np.intp)
            values = np.ones(len(features), np.float32)
            values[-1] = _BIAS_VALUE
            grad_sum, grad_norm = grad_sums[features], grad_norms[features]
            weights = compute_weights(grad_sum, grad_norm)
            error = _sigmoid(weights @ values) - labels[index]
            gradient = values * (
                error * config.toxic_weight if labels[index] else error
            )
            new_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
            grad_sums[features] = (
                grad_sum + gradient - (new_norm - grad_norm) / config.alpha * weights
            )
            grad_norms[features] = new_norm
    weights = compute_weights(grad_sums, grad_norms)
    weights[_BIAS] *= _BIAS_VALUE
    nonzero = np.flatnonzero(weights)
    return pa.table({"feature": nonzero, "weight": weights[nonzero].astype(np.float64)})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null labels and ids are ignored, and a document with conflicting labels counts as toxic. Documents are
    deduplicated by id. Returns an empty model if there are no training examples.
    """
    sampled_labels_df = stage(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    num_learners = max(
        1, math.ceil(sampled_labels_df.count() / config.learner_examples)
    )

    def train_learner(examples: pa.Table) -> pa.Table:
        weights = _train_ftrl(examples, config)
        return weights.append_column(
            "learner", pa.repeat(examples["learner"][0], len(weights))
        )

    partitioned_df = (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .filter(octet_length("text") <= config.max_example_bytes)
        .join(broadcast(sampled_labels_df), "doc_id")
        .withColumn("learner", pmod(F.hash("doc_id"), lit(num_learners)))
        .repartitionById(num_learners, "learner")
    )
    learner_weights = (
        top_n_per_group(partitioned_df, ["learner", "doc_id"], ["text"], 1)
        .groupBy("learner")
        .applyInArrow(train_learner, "feature long, weight double, learner int")
        .toArrow()
        .sort_by("learner")
    )
    features, positions = np.unique(
        learner_weights["feature"].to_numpy(), return_inverse=True
    )
    weight_sums = np.bincount(positions, learner_weights["weight"].to_numpy())
    return ToxicityModel(
        features, weight_sums / max(1, len(learner_weights["learner"].unique()))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add `output_column`, the probability that the text is toxic. Only the `text` column is used.

    Features are binary, so position and frequency are ignored. Null and empty texts get the same score
    as a text with no known words, and an empty model scores every text as 0.
    """

    def score_batch(texts: pa.Array) -> np.ndarray:
        if len(model.features) == 0:
            return np.zeros(len(texts))
        feature_mask = np.zeros(_BIAS + 1, bool)
        feature_mask[model.features] = True
        rows, features = _extract_features(texts, feature_mask)
        weights = model.weights[np.searchsorted(model.features, features)]
        return _sigmoid(np.bincount(rows, weights, len(texts)))

    return docs.withColumn(
        output_column, make_text_udf(score_batch, pa.float64(), _SLICE_BYTES)("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, unchanged."""
    score_column = temp_column_name()
    return (
        score_toxicity(docs, model, score_column)
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )
