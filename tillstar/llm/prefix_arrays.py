"""Vectorized version of `prefix_table` that encodes a batch of pre-tokens, one prefix length at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillstar.llm.prefix_table import PrefixTable, Vocabulary

# With fewer pre-tokens than this remaining, vectorized operations are slower than plain loops.
MIN_BATCH_PIECES = 64

_NO_MERGE = np.iinfo(np.int64).max


class BatchEncoder:
    """Array-backed BPE encoder. A lookup miss returns -1, which indexes the sentinel at the end of a table."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        tokens = vocabulary.tokens
        ranks = vocabulary.ranks
        self._lengths = np.array(list(map(len, tokens)))
        self._lefts, self._rights = np.array(
            [vocabulary.halves.get(rank, (-1, -1)) for rank in range(len(tokens))]
        ).T
        merged = np.flatnonzero(self._lefts >= 0)
        self._made_at = np.where(self._lefts >= 0, np.arange(len(tokens)), -1)
        self._pairs = pd.Index(self._lefts[merged] << 32 | self._rights[merged])
        self._pair_ranks = np.append(merged, _NO_MERGE)

        # Build a trie of reversed tokens, and find each token's longest proper suffix that is also a token.
        suffixes = list(
            dict.fromkeys(
                token[start:] for token in tokens for start in range(len(token))
            )
        )
        node_by_suffix = {
            suffix: node for node, suffix in enumerate([b"", *suffixes], -1)
        }
        self._steps = pd.Index(
            [node_by_suffix[suffix[1:]] << 8 | suffix[0] for suffix in suffixes]
        )
        self._node_tokens = np.array(
            [*(ranks.get(suffix, -1) for suffix in suffixes), -1]
        )
        self._shorter = np.array(
            [
                next(
                    (
                        ranks[token[i:]]
                        for i in range(1, len(token))
                        if token[i:] in ranks
                    ),
                    -1,
                )
                for token in tokens
            ]
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty pre-tokens `data[offsets[i]:offsets[i + 1]]` as a flat token array and its offsets."""
        prefix_lengths = np.arange(1, len(data) + 1) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        last_tokens = self._longest_tokens(data, prefix_lengths)
        self._settle(last_tokens, data, offsets)
        is_token_end = np.zeros(len(data), bool)
        positions = offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            lengths = self._lengths[last_tokens[positions]]
            positions = (positions - lengths)[lengths < prefix_lengths[positions]]
        return last_tokens[is_token_end], np.searchsorted(
            np.flatnonzero(is_token_end), offsets
        )

    def _longest_tokens(
        self, data: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest suffix token of each prefix, which is the first candidate for its last token."""
        positions = np.arange(len(data))
        longest = np.empty(len(data), np.int64)
        nodes = np.full(len(data), -1)
        depth = 0
        while len(positions):
            nodes = self._steps.get_indexer(nodes << 8 | data[positions - depth])
            tokens = self._node_tokens[nodes]
            matches = np.flatnonzero(tokens >= 0)
            longest[positions[matches]] = tokens[matches]
            depth += 1
            active = np.flatnonzero((nodes >= 0) & (prefix_lengths[positions] > depth))
            positions = positions[active]
            nodes = nodes[active]
        return longest

    def _settle(
        self, last_tokens: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Shorten each candidate in `last_tokens` in place until it is compatible with the preceding token."""
        starts = offsets[:-1]
        stops = offsets[1:]
        length = 1
        while len(starts) >= MIN_BATCH_PIECES:
            positions = starts + length - 1
            while len(
                positions := positions[self._lengths[last_tokens[positions]] < length]
            ):
                candidates = last_tokens[positions]
                positions = positions[
                    ~self._may_follow(
                        last_tokens[positions - self._lengths[candidates]], candidates
                    )
                ]
                last_tokens[positions] = self._shorter[last_tokens[positions]]
            length += 1
            active = starts + length <= stops
            starts, stops = starts[active], stops[active]
        for start, stop in zip(starts, stops):
            last_tokens[start:stop] = PrefixTable(
                self._vocabulary, data[start:stop].tobytes()
            ).last

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized `Vocabulary.may_follow` over arrays of token pairs."""
        codes, pairs = pd.factorize(left << 32 | right)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        rank_limit = _NO_MERGE
        while len(pending):
            compatible[pending] = is_valid = (
                self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]
                >= rank_limit
            )
            active = np.flatnonzero(
                is_valid & (np.maximum(self._made_at[left], self._made_at[right]) >= 0)
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            undo_left = self._made_at[left] > self._made_at[right]
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._rights[left], left)
            right = np.where(undo_left, right, self._lefts[right])
        return compatible[codes]
