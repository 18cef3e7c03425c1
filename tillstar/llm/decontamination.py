"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

If an item is split into k + 1 segments, any occurrence with at most k word substitutions, insertions or
deletions contains at least one segment unchanged. Each document's word n-grams are looked up in an index of
segment hashes, and candidates are verified with Myers' bit-parallel edit distance algorithm (1999). There
are no false negatives within the edit budget, and documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, inline, octet_length, xxhash64

from tillstar.llm.batches import slices, make_text_udf
from tillstar.llm.columns import temp_column_name
from tillstar.llm.joins import with_findings
from tillstar.llm.words import HASH_MULTIPLIER, HashedWords, hashed_words
from tillstar.operators.joins import union_all
from tillstar.operators.ordering import with_running_totals
from tillstar.session import stage

# Longer segments are indexed by a prefix of this many words, which can add candidates but never loses a match.
KEY_NGRAM_SIZE = 8

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and the amount of benchmark data an executor holds in memory.

    An item's edit budget is `error_percent` of its word count, rounded down, or 0 if it has fewer than
    `exact_below` words. Items shorter than `min_words` also occur in uncontaminated text, so they are always
    reported but only cause a document to be dropped if they match all of it. A benchmark larger than
    `block_bytes` is split into blocks of that size, each requiring one pass over the documents. A block's
    index takes about twice as much memory as the block itself.
    """

    error_percent: int = 25
    min_words: int = 8
    block_bytes: int = 32 << 20
    exact_below: int = 8

    def budget(self, word_count: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum edit distance for an item's word count, or for each count in an array."""
        return (word_count >= self.exact_below) * (
            word_count * self.error_percent // 100
        )


def best_match(pattern: Sequence[bytes], words: Iterable[bytes]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `words`, and the end of the first such span."""
    word_masks: dict[bytes, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # Bit vectors hold a distance matrix column's +1/-1 deltas: vertical in vp/vn and horizontal in hp/hn.
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(words, 1):
        xv = word_masks.get(word, 0) | vn
        d0 = ((xv & vp) + vp) ^ vp | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vn = hp << 1 & d0 & full_mask
        vp = (hn << 1 | ~(hp << 1 | d0)) & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _merged(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, stop in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(stop, merged[-1][1])
        else:
            merged.append([start, stop])
    return merged


def _ngram_hashes(
    words: HashedWords, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length in `lengths` with the hashes of the n-grams starting at each word."""
    hashes = words.hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * HASH_MULTIPLIER + words.hashes[length:]


def _pieces(
    words: HashedWords, config: MatchConfig, item_offset: int
) -> tuple[np.ndarray, ...]:
    """Split each item into `budget + 1` segments and return their keys, key lengths, item indices and word offsets."""
    word_counts = np.diff(words.offsets)
    segment_counts = np.where(
        word_counts >= max(config.min_words, 1), config.budget(word_counts) + 1, 0
    )
    items = np.repeat(np.arange(len(word_counts)), segment_counts)
    segment_indices = (
        np.arange(len(items)) - (np.cumsum(segment_counts) - segment_counts)[items]
    )
    starts, stops = (
        word_counts[items] * i // segment_counts[items]
        for i in (segment_indices, segment_indices + 1)
    )
    lengths = np.minimum(stops - starts, KEY_NGRAM_SIZE)
    keys = np.zeros(len(items), np.uint64)
    for length, hashes in _ngram_hashes(words, np.unique(lengths).tolist()):
        keys[lengths == length] = hashes[
            (words.offsets[items] + starts)[lengths == length]
        ]
    return (
        keys,
        lengths,
        (items + item_offset).astype(np.int32),
        starts.astype(np.int32),
    )


class _ItemIndex:
    """An index over one block of benchmark items, with segments stored in flat arrays sorted by hash."""

    def __init__(self, block: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = block["item_id"].combine_chunks()
        self._short: dict[bytes, list[int]] = defaultdict(list)
        normalized_texts = []
        segments = []
        item_offset = 0
        for words in map(
            hashed_words, slices(block["text"].combine_chunks(), _SLICE_BYTES)
        ):
            for row in np.flatnonzero(
                np.diff(words.offsets) < config.min_words
            ).tolist():
                if normalized_text := b" ".join(words.spaced[row].as_py().split()):
                    self._short[normalized_text].append(item_offset + row)
            normalized_texts.append(words.spaced)
            segments.append(_pieces(words, config, item_offset))
            item_offset += len(words.spaced)
        self._wordings = pa.concat_arrays(normalized_texts)
        keys, lengths, items, starts = map(np.concatenate, zip(*segments))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = np.column_stack((items, starts))[order]
        self._lengths = np.unique(lengths).tolist()
        # Prefilter on the high bits of each hash to skip the binary search for nearly all n-grams.
        self._shift = np.uint64(64 - max(20, (8 * len(keys)).bit_length()))
        self._occupied = np.zeros(1 << 64 - int(self._shift), bool)
        self._occupied[keys >> self._shift] = True

    def _hits(self, words: HashedWords) -> np.ndarray:
        """Return the word position and `_owners` range of each n-gram found in the index, sorted by position."""
        hits = [np.empty((0, 3), np.int64)]
        for _, hashes in _ngram_hashes(words, self._lengths):
            positions = np.flatnonzero(
                self._occupied[(hashes >> self._shift).view(np.int64)]
            )
            lo, hi = (
                np.searchsorted(self._keys, hashes[positions], side)
                for side in ("left", "right")
            )
            hits.append(np.column_stack((positions, lo, hi))[lo < hi])
        all_hits = np.concatenate(hits)
        return all_hits[np.argsort(all_hits[:, 0])]

    def _verified(self, words: list[bytes], hits: np.ndarray) -> Iterator[tuple]:
        """Verify the candidate `hits` in one text and yield the items that match within their edit budget."""
        item_starts = defaultdict(set)
        for position, lo, hi in hits.tolist():
            for item, start in self._owners[lo:hi].tolist():
                item_starts[item].add(position - start)
        for item in sorted(item_starts):
            pattern = self._wordings[item].as_py().split()
            budget = self._matching.budget(len(pattern))
            windows = _merged(
                (max(0, offset - budget), offset + len(pattern) + budget)
                for offset in item_starts[item]
            )
            window_matches = (
                (best_match(pattern, words[start:stop]), start)
                for start, stop in windows
            )
            distance, end = min(
                (distance, start + end) for (distance, end), start in window_matches
            )
            if distance <= budget:
                yield item, len(pattern), distance, end

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches as `(item_id, item_words, distance, end_word)` tuples."""
        hashed = hashed_words(texts)
        results = [[] for _ in range(len(texts))]
        hits = self._hits(hashed)
        hit_offsets = np.searchsorted(hits[:, 0], hashed.offsets)
        is_short = np.diff(hashed.offsets) < self._matching.min_words
        for row in np.flatnonzero(is_short | (np.diff(hit_offsets) > 0)).tolist():
            words = hashed.spaced[row].as_py().split()
            row_hits = hits[hit_offsets[row] : hit_offsets[row + 1]] - (
                hashed.offsets[row],
                0,
                0,
            )
            exact_items = self._short.get(b" ".join(words), ()) if is_short[row] else ()
            matched = [
                *((item, len(words), 0, len(words)) for item in exact_items),
                *self._verified(words, row_hits),
            ]
            results[row] = [
                (self._ids[item].as_py(), *metrics) for item, *metrics in matched
            ]
        return results


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks of at most `block_bytes` of text plus one item."""
    size = octet_length("text").cast("long")
    items = (
        benchmark.select("item_id", "text", size.alias("size"))
        .filter("size > 0")
        .distinct()
    )
    num_blocks = math.ceil((items.agg(F.sum("size")).first()[0] or 0) / block_bytes)
    if num_blocks <= 1:
        return [items]
    staged_df = stage(with_running_totals(items, [], ["item_id", "text"], ["size"]))
    return [
        staged_df.filter(ceil(col("running_size") / block_bytes) == block + 1)
        for block in range(num_blocks)
    ]


def _match_block(block: DataFrame, config: MatchConfig) -> Column:
    items = block.select("item_id", "text").toArrow()
    index = _ItemIndex(items, config)
    metric_fields = dict.fromkeys(("item_words", "distance", "end_word"), pa.int32())
    match_type = pa.struct({"item_id": items["item_id"].type, **metric_fields})
    return make_text_udf(index.matches, pa.list_(match_type), _SLICE_BYTES)("text")


def _search(
    docs: DataFrame,
    key_cols: list[Column | str],
    blocks: list[DataFrame],
    config: MatchConfig,
) -> DataFrame:
    block_matches = (
        docs.select(*key_cols, _match_block(block, config).alias("found"))
        .select("*", inline("found"))
        .drop("found")
        for block in blocks
    )
    # Materialize each block's matches before collecting the next, so only one block is in memory at a time.
    return (
        next(block_matches)
        if len(blocks) == 1
        else union_all(map(stage, block_matches))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of a `docs` row and a `benchmark` item (`item_id`, `text`).

    The output columns are `doc_id`, `item_id`, `item_words`, `distance` (minimum word-level edit distance) and
    `end_word` (exclusive end offset, in words, of the first match at that distance). Case and punctuation are ignored.
    Null and empty texts and items never match, items are deduplicated, and null ids are preserved.
    Items of any length are reported, regardless of `config.min_words`.
    """
    return _search(
        docs,
        ["doc_id"],
        _split_into_blocks(benchmark, config.block_bytes),
        replace(config, min_words=1),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain an item of at least `config.min_words` words or consist solely of a shorter one."""
    blocks = _split_into_blocks(benchmark, config.block_bytes)
    match_col = temp_column_name()
    if len(blocks) == 1:
        return (
            docs.withColumn(match_col, _match_block(blocks[0], config))
            .filter(F.size(match_col) == 0)
            .drop(match_col)
        )
    text_hash = xxhash64("text")
    matches = _search(
        docs, ["doc_id", text_hash.alias("version")], blocks, config
    ).select("doc_id", "version")
    return (
        with_findings(docs, text_hash, matches.distinct(), match_col)
        .filter(col(match_col).isNull())
        .drop(match_col)
    )
