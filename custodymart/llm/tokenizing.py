"""Tokenize a task's texts, encoding each distinct word once. Token IDs match the ``tokenizers`` library exactly.

A byte-level BPE tokenizer never merges across word boundaries. Texts are therefore split at those boundaries, the
chunks are deduplicated across texts before encoding, and the IDs are reassembled with vectorized array operations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from custodymart.llm.batches import (
    iter_bounded_slices,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

# Size of each group of texts whose chunks are encoded together. Intermediate arrays use about 4x this much memory.
GROUP_BYTES = 48 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes texts without adding special tokens. Falls back to whole texts if the tokenizer is unsafe to chunk for."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _splits_at_word_ends(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if self._token_bytes is None:
            for row_slice in iter_text_slices(texts):
                encodings = self._tokenizer.encode_batch_fast(
                    texts[row_slice].to_pylist(), add_special_tokens=False
                )
                yield from (
                    np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings
                )
        else:
            for group in iter_bounded_slices(
                pc.binary_length(texts).to_numpy(), GROUP_BYTES, len(texts)
            ):
                yield from self._encode_by_chunks(texts[group])

    def _encode_by_chunks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        chunks, first_chunk_indices = zip(
            *(
                _split_into_chunks(texts[row_slice])
                for row_slice in iter_text_slices(texts)
            )
        )
        dict_encoded = pa.chunked_array(chunks).dictionary_encode()
        unique_chunks = dict_encoded.chunk(0).dictionary
        encoded = [
            self._encode_chunks(unique_chunks[chunk_slice])
            for chunk_slice in iter_text_slices(unique_chunks)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded))
        starts = lengths_to_offsets(lengths)
        for batch, first_indices in zip(
            dict_encoded.chunks, first_chunk_indices, strict=True
        ):
            codes = batch.indices.to_numpy()
            batch_lengths = lengths[codes]
            yield from np.split(
                ids[concat_ranges(starts[codes], batch_lengths)],
                lengths_to_offsets(batch_lengths)[first_indices[1:]],
            )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-chunk token counts, derived by aligning byte offsets."""
        data, offsets = get_string_buffers(chunks)
        # Adjacent chunks that the tokenizer would split anyway are cheaper to pass as a single string.
        strings = _strings_from_buffers(
            data, offsets[~_find_word_boundaries(data)[offsets]]
        ).to_pylist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_DTYPE)
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return zero-copy chunks of the texts and the index of each text's first chunk. The last chunk is empty."""
    data, offsets = get_string_buffers(texts)
    is_boundary = _find_word_boundaries(data)
    is_boundary[offsets] = True
    chunk_offsets = np.append(np.flatnonzero(is_boundary), len(data))
    return _strings_from_buffers(data, chunk_offsets), np.searchsorted(
        chunk_offsets, offsets[:-1]
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by ID. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(added_token.content.encode())
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking where the byte-level regex is guaranteed to split.

    It splits before whitespace that follows non-whitespace, and before a period or comma that follows a letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    after_non_space = (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    after_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    at_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    at_punct = (next_bytes == ord(".")) | (next_bytes == ord(","))
    return np.pad((after_non_space & at_space) | (after_letter & at_punct), 1)[
        : len(data) + 1
    ]
