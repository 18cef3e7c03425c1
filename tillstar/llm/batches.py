"""Apply Python functions to a text column in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 8 << 20


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch into slices of at most `max_bytes` plus one value. Nulls become empty strings."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:stop]


def make_text_udf(
    batch_fn: Callable[[pa.Array], Sequence],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `batch_fn`, which takes a string or binary slice and returns one value per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(batch_fn(chunk), return_type)
            for texts in batches
            for chunk in slices(texts, slice_bytes)
        )

    # Spark would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return arrow_udf(process_batches, from_arrow_type(return_type)).asNondeterministic()


class DictionaryEncodedLists(NamedTuple):
    """Dictionary-encoded lists: `numbers[offsets[i]:offsets[i + 1]]` holds list `i` as indices into `distinct`."""

    distinct: Sequence
    numbers: np.ndarray
    offsets: np.ndarray


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment `values[offsets[i]:offsets[i + 1]]`. Segments may be empty."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[offsets])


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of each segment `data[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, data))],
    )


def concat_segments(
    values: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the `values` selected by each segment of `indices` into one binary value per segment."""
    data, value_offsets = to_flat_bytes(values.take(indices))
    return from_flat_bytes(data, value_offsets[offsets]).cast(pa.binary())
