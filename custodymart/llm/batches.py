"""Helpers for processing Arrow batches within a task: bounded slices, raw buffers, words and ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from custodymart.session import BATCH_BYTES_SETTING as BATCH_BYTES_SETTING
from custodymart.session import prefer_small_batches as prefer_small_batches

# Intermediate arrays use tens of bytes per byte of text, so limit how much a task processes at once.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order. ``codes`` are indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes`` or the input is exhausted."""

    def read_merged_batch() -> pa.RecordBatch | None:
        pending, pending_bytes = [], 0
        while pending_bytes < min_bytes and (batch := next(batches, None)) is not None:
            pending.append(batch)
            pending_bytes += batch.nbytes
        return (
            pa.concat_batches(pending)
            if len(pending) > 1
            else next(iter(pending), None)
        )

    while (merged := read_merged_batch()) is not None:
        yield merged


def iter_bounded_slices(
    sizes: np.ndarray, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within ``max_bytes`` and ``max_rows``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_bytes, side="right"
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(*texts: pa.Array) -> Iterator[slice]:
    return iter_bounded_slices(
        sum(pc.binary_length(column).to_numpy() for column in texts)
    )


def map_texts(
    func: Callable[..., pa.Array], return_type: str, *texts: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to bounded slices of non-null text columns. Other columns stay in the JVM."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_text_slices(*columns)
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)(*texts)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, and the n + 1 offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace. ``owners`` holds each word's text index, and ``counts`` each text's word count."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, ..., start + length - 1`` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
