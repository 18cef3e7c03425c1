"""Byte-level BPE encoding, decoding and incremental re-encoding for DataFrames.

Token ids are stored in `token_ids`, a binary column of little-endian unsigned 32-bit integers that
a training job can memory-map directly.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, greatest, lit, octet_length

from tillstar.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    concat_segments,
    make_text_udf,
)
from tillstar.llm.columns import with_struct_fields
from tillstar.llm.prefix_arrays import BatchEncoder
from tillstar.llm.prefix_table import PrefixTable, Vocabulary
from tillstar.llm.pretokens import split_texts

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20


def _encode(texts: pa.Array, encoder: BatchEncoder) -> pa.Array:
    """Return the packed token ids of each text, encoding each distinct pre-token only once."""
    pretokens = split_texts(texts)
    ids, offsets = encoder.encode(*to_flat_bytes(pretokens.distinct))
    return concat_segments(
        from_flat_bytes(ids.astype(ID_TYPE), offsets),
        pretokens.numbers,
        pretokens.offsets,
    )


def _decode(packed_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    data, offsets = to_flat_bytes(packed_ids)
    return concat_segments(token_bytes, data.view(ID_TYPE), offsets // ID_TYPE.itemsize)


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (octet_length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens`. Pre-tokens are encoded independently, with no special token handling.

    With `round_trip`, the same task also decodes the ids and adds the digest `decoded_sha256`, which
    uses far less memory than a second pass. Null and empty texts produce no ids, and duplicate rows get
    identical ids.
    """
    encoder = BatchEncoder(vocabulary)
    token_bytes = pa.array(vocabulary.tokens, pa.binary())
    return_type = pa.struct(
        {"token_ids": pa.binary()}
        | ({"decoded_sha256": pa.string()} if round_trip else {})
    )

    def encode(texts: pa.Array) -> pa.Array:
        columns = [_encode(texts, encoder)]
        if round_trip:
            decoded = _decode(columns[0], token_bytes).to_pylist()
            columns.append(
                pa.array(
                    [hashlib.sha256(data).hexdigest() for data in decoded], pa.string()
                )
            )
        return pa.StructArray.from_arrays(columns, type=return_type)

    return _with_token_count(
        with_struct_fields(
            docs, make_text_udf(encode, return_type, _SLICE_BYTES)("text")
        )
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. A partial token sequence may not be valid UTF-8.

    Null and empty ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    token_bytes = pa.array(vocabulary.tokens, pa.binary())
    decode_udf = make_text_udf(
        lambda packed_ids: _decode(packed_ids, token_bytes), pa.binary(), _SLICE_BYTES
    )
    return df.withColumn("decoded", decode_udf("token_ids"))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_length] != right[:min_length], True)))


def _reencode_edit(
    ids: list[int], start: int, stop: int, new_text: str, vocabulary: Vocabulary
) -> list[int]:
    """Re-encode the pre-tokens affected by an edit, reusing the ids of the unchanged prefix and suffix."""
    token_bytes = [vocabulary.tokens[token] for token in ids]
    text = b"".join(token_bytes).decode()
    pretokens = split_texts(pa.array([text, text[:start] + new_text + text[stop:]]))
    before, after = (pretokens.numbers[lo:hi] for lo, hi in pairwise(pretokens.offsets))
    prefix_len = _common_prefix_length(before, after)
    suffix_len = _common_prefix_length(
        before[prefix_len:][::-1], after[prefix_len:][::-1]
    )
    _, offsets = to_flat_bytes(pretokens.distinct.take(before))
    lo, hi = np.searchsorted(
        np.cumsum([0, *map(len, token_bytes)]),
        offsets[[prefix_len, len(before) - suffix_len]],
    )
    changed = pretokens.distinct.take(
        after[prefix_len : len(after) - suffix_len]
    ).to_pylist()
    return (
        ids[:lo]
        + [
            token
            for pretoken in changed
            for token in PrefixTable(vocabulary, pretoken).tokens()
        ]
        + ids[hi:]
    )


def edit_tokens(
    df: DataFrame, vocabulary: Vocabulary, start: Column, stop: Column, new_text: Column
) -> DataFrame:
    """Update `token_ids` and `n_tokens` to reflect replacing code points `[start, stop)` with `new_text`.

    Positions are zero-based and clamped to the text bounds. A null `start` appends to the text,
    a null `stop` inserts at `start`, and a null `new_text` deletes the range.
    """

    def apply_edits(
        packed_ids: pa.Array, starts: pa.Array, stops: pa.Array, new_texts: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (packed_ids, starts, stops, new_texts))
        )
        edited = (
            _reencode_edit(np.frombuffer(ids, ID_TYPE).tolist(), *edit, vocabulary)
            for ids, *edit in rows
        )
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in edited], pa.binary()
        )

    start = greatest(coalesce(start, lit(2**31 - 1)), lit(0))
    args = (
        coalesce("token_ids", lit(b"")),
        start,
        greatest(start, stop),
        coalesce(new_text, lit("")),
    )
    return _with_token_count(
        df.withColumn(
            "token_ids", arrow_udf(apply_edits, "binary").asNondeterministic()(*args)
        )
    )
