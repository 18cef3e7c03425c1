"""Word tokenization and hashing for the text operators, ignoring case and punctuation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import to_flat_bytes, from_flat_bytes

# Table for `bytes.translate`: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
FOLD_ASCII = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Matches non-ASCII punctuation, or a character from a script written without spaces.
_UNICODE_WORD_BREAK = r"[^\x00-\x7f\pL\pM\pN]|([\p{Han}\p{Hiragana}\p{Katakana}])"

# An odd multiplier that mixes the bits of a hash: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Tokenized texts: text `i` has space-separated words `spaced[i]` and hashes `hashes[offsets[i]:offsets[i + 1]]`.

    `heads` holds the first eight bytes of each word as a little-endian integer.
    """

    spaced: pa.Array
    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Return the texts as lowercase bytes, with only spaces between words and a trailing space."""
    segmented = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_WORD_BREAK, r" \1 "
    )
    data, offsets = to_flat_bytes(segmented)
    normalized = np.insert(data, offsets[1:], ord(" ")).tobytes().translate(FOLD_ASCII)
    return from_flat_bytes(
        np.frombuffer(normalized, np.uint8), offsets + np.arange(len(offsets))
    )


def hashed_words(texts: pa.Array) -> HashedWords:
    """Split texts into lowercase alphanumeric words and hash them. Each Chinese or Japanese character is a word.

    A hash covers a word's length and its first and last eight UTF-8 bytes. No per-word Python objects are created.
    """
    normalized = _normalize_texts(texts)
    data, offsets = to_flat_bytes(normalized)
    starts, stops = (
        np.flatnonzero(np.diff(data != ord(" "), prepend=False)).reshape(-1, 2).T
    )
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = (stops - starts).astype(np.uint64)
    word_masks = ~np.uint64(0) >> 8 * (8 - np.minimum(lengths, 8))
    prefixes, suffixes = (
        byte_windows[positions] & word_masks
        for positions in (starts, np.maximum(stops - 8, starts))
    )
    hashes = lengths * HASH_MULTIPLIER
    for part in (prefixes, suffixes):
        hashes = (hashes ^ hashes >> 32 ^ part) * HASH_MULTIPLIER
    return HashedWords(normalized, hashes, prefixes, np.searchsorted(starts, offsets))
