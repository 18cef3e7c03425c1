"""Split texts into pre-tokens, which byte-level BPE then encodes independently.

Split points match `SPLIT_PATTERN`, but are computed for a whole batch of texts from the classes of
adjacent characters. This is much faster than running the regex on each text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import DictionaryEncodedLists, to_flat_bytes, from_flat_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE_SPACE = r"[\t-\r\x85\pZ]"


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    unique_code_points, inverse_indices = np.unique(code_points, return_inverse=True)
    characters = pa.array(map(chr, unique_code_points), pa.string())
    masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, _WHITE_SPACE),
    }
    return np.select(list(map(np.asarray, masks.values())), list(masks), _OTHER).astype(
        np.uint8
    )[inverse_indices]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256)).tobytes()),
        np.uint8,
    )
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = _classify_code_points(code_points)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each pre-token, followed by the end offset of the last one."""
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= classes[:-1] != classes[1:]

    # Split off the last whitespace character before other text. If it is an ASCII space, attach it to that text.
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )
    is_split[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_split[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_split)


def split_texts(texts: pa.Array) -> DictionaryEncodedLists:
    """Split each text into pre-tokens, dictionary-encoded as indices into a binary array of distinct values."""
    data, text_offsets = to_flat_bytes(texts)
    splits = _find_split_offsets(data, text_offsets)
    encoded = from_flat_bytes(data, splits).dictionary_encode()
    return DictionaryEncodedLists(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(splits, text_offsets),
    )
