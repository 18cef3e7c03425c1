"""A tree-structured conditional random field (CRF), with exact marginals by sum-product message passing.

Each node has a state. Its unary potential is a sum of feature weights, and a shared table holds the pairwise
potentials of parent and child states. Inference is batched across trees, one level at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """The parent index (-1 for the root), depth and feature names of each node."""

    parents: Sequence[int]
    depths: Sequence[int]
    features: Sequence[Sequence[str]]


class _Forest:
    """A batch of trees as flat arrays: non-root nodes by level, and (node, feature) pairs for known features."""

    def __init__(self, trees: Sequence[Tree], feature_index: Mapping[str, int]):
        sizes = [len(tree.parents) for tree in trees]
        self.size = sum(sizes)
        self.parents = np.concatenate([tree.parents for tree in trees]) + np.repeat(
            np.cumsum(sizes) - sizes, sizes
        )
        depths = np.concatenate([tree.depths for tree in trees])
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )[1:-1]
        names = [node_features for tree in trees for node_features in tree.features]
        features = np.array(
            [feature_index.get(name, -1) for name in chain.from_iterable(names)], int
        )
        self.nodes = np.repeat(np.arange(self.size), list(map(len, names)))[
            features >= 0
        ]
        self.features = features[features >= 0]


def _sum_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    ).astype(float)


class TreeModel(NamedTuple):
    """CRF parameters: the feature index, per-state feature weights and pairwise parent-child potentials."""

    numbers: Mapping[str, int]
    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return the marginal probability of each state, with one row per node in input order."""
        return self._pass_messages(_Forest(trees, self.numbers))[0]

    def _pass_messages(self, forest: _Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the expected count of each parent-child state pair."""
        # Upward pass: compute the log weight of each node's subtree, for each state of the node.
        inside = _sum_by_group(self.weights[forest.features], forest.nodes, forest.size)
        messages = np.zeros_like(inside)
        for level in reversed(forest.levels):
            messages[level] = np.logaddexp.reduce(
                self.couplings + inside[level, None, :], axis=2
            )
            np.add.at(inside, forest.parents[level], messages[level])

        # Downward pass: normalized inside scores give the root marginals. Each child's is derived from its parent's.
        marginals = np.exp(inside - np.logaddexp.reduce(inside, axis=1, keepdims=True))
        pair_counts = np.zeros_like(self.couplings)
        for level in forest.levels:
            conditional = np.exp(
                self.couplings + inside[level, None, :] - messages[level, :, None]
            )
            joint = marginals[forest.parents[level], :, None] * conditional
            marginals[level] = joint.sum(axis=1)
            pair_counts += joint.sum(axis=0)
        return marginals, pair_counts

    def _gradients(
        self, forest: _Forest, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the log-likelihood of `states`: observed minus expected counts."""
        marginals, pair_counts = self._pass_messages(forest)
        observed = np.eye(len(self.couplings))[states]
        observed_pairs = sum(
            observed[forest.parents[level]].T @ observed[level]
            for level in forest.levels
        )
        residuals = (observed - marginals)[forest.nodes]
        return (
            _sum_by_group(residuals, forest.features, len(self.weights)),
            observed_pairs - pair_counts,
        )


def fit_tree_model(
    trees: Sequence[Tree],
    states: Sequence[Sequence[int]],
    num_states: int,
    epochs: int = 15,
    batch_size: int = 40,
    learning_rate: float = 1.0,
    weight_decay: float = 0.002,
) -> TreeModel:
    """Fit a CRF by maximizing the likelihood of the labelled node `states`, using AdaGrad with weight decay."""
    names = sorted(
        {name for tree in trees for features in tree.features for name in features}
    )
    feature_index = {name: index for index, name in enumerate(names)}
    model = TreeModel(
        feature_index,
        np.zeros((len(names), num_states)),
        np.zeros((num_states, num_states)),
    )
    batches = [
        (
            _Forest(trees[start : start + batch_size], feature_index),
            np.concatenate(states[start : start + batch_size]),
        )
        for start in range(0, len(trees), batch_size)
    ]
    parameters = model.weights, model.couplings
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for forest, labels in batches * epochs:
        for parameter, gradient, accumulator in zip(
            parameters, model._gradients(forest, labels), accumulators
        ):
            # Clip gradients so that large early errors don't shrink the learning rate of all later steps.
            step = np.clip(gradient - weight_decay * parameter, -2, 2)
            accumulator += step**2
            parameter += learning_rate * step / np.sqrt(accumulator)
    return model
