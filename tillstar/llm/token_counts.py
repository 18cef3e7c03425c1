"""Token counting with vectorized BPE merges.

The distinct pre-tokens of a batch of texts are concatenated into one array. Each iteration merges the
lowest-ranked pair of every pre-token in a few array operations. A pre-token with no merges left is
removed from the array, and its remaining symbols are its tokens.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstar.llm.batches import to_flat_bytes, segment_sums, make_text_udf
from tillstar.llm.pretokens import split_texts
from tillstar.llm.vocabularies import MergeRules, read_merge_rules

# Sentinel rank: the -1 returned by a failed lookup, cast to uint32.
_NO_MERGE = np.iinfo(np.uint32).max


class TokenCounter:
    """Counts tokens using byte-level BPE merge rules."""

    def __init__(self, rules: MergeRules):
        left, right, self._merged = np.array(rules.merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._byte_tokens = np.array(rules.byte_tokens, np.int64)
        self._specials = (
            "|".join(map(re.escape, sorted(rules.specials, key=len, reverse=True)))
            or r"[^\s\S]"
        )

        # Entry [a, b] is true if any merge joins a token ending in byte a to a token starting with byte b.
        self._joinable = np.zeros((256, 256), bool)
        boundary_bytes = {
            token: (byte, byte) for byte, token in enumerate(rules.byte_tokens)
        }
        for first, second, merged in rules.merges:
            boundary_bytes[merged] = boundary_bytes[first][0], boundary_bytes[second][1]
            self._joinable[boundary_bytes[first][1], boundary_bytes[second][0]] = True

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. Each special token counts as one."""
        segments = pc.split_pattern_regex(texts, self._specials)
        pretokens = split_texts(segments.values)
        segment_counts = segment_sums(
            self._count_pieces(pretokens.distinct)[pretokens.numbers], pretokens.offsets
        )
        return segment_sums(segment_counts + 1, segments.offsets.to_numpy()) - 1

    def _count_pieces(self, pretokens: pa.Array) -> np.ndarray:
        """Count tokens per pre-token, splitting at unmergeable boundaries so long ones need far fewer iterations."""
        data, offsets = to_flat_bytes(pretokens)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return segment_sums(
            self._survivors(self._byte_tokens[data], np.diff(splits)),
            np.searchsorted(splits, offsets),
        )

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges to the ragged array `symbols` and return the token count of each sequence."""
        token_counts = lengths.copy()
        sequence_ids = np.arange(len(lengths))
        while len(sequence_ids):
            starts = np.cumsum(lengths) - lengths
            ranks = self._pairs.get_indexer(
                symbols << 32 | np.roll(symbols, -1)
            ).astype(np.uint32)
            ranks[starts - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, starts)
            has_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            positions = _drop_overlaps(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[positions] = self._merged[ranks[positions]]
            keep_mask[positions + 1] = False
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[has_merge]
            symbols = symbols[keep_mask]
            sequence_ids = sequence_ids[has_merge]
            token_counts[sequence_ids] = lengths
        return token_counts


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges (e.g. repeated symbols), keeping the first, third, etc. of consecutive positions."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def count_tokens(docs: DataFrame, tokenizer_file: str | os.PathLike) -> DataFrame:
    """Add `n_tokens`, the token count of each text under the byte-level BPE in a `tokenizers` JSON file.

    No BOS/EOS tokens, padding or truncation are applied. Null and empty texts have 0 tokens, and each row
    is counted independently.
    """
    counter = TokenCounter(read_merge_rules(tokenizer_file))
    return docs.withColumn("n_tokens", make_text_udf(counter.count, pa.int64())("text"))
