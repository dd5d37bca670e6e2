"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the open windows at each fill level. Each document is placed at the level that minimises the sum
of the squared counts. This keeps a wide range of gap sizes available, so that later documents can fill windows
exactly. Each task packs its own partition in a single streaming pass, with no shuffle.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.llm.batches import (
    iter_bounded_slices,
    coalesce_batches,
    iter_text_slices,
)
from custodymart.llm.corpus import text_or_empty
from custodymart.llm.tokenizing import GROUP_BYTES, TOKEN_DTYPE, Encoder, read_tokenizer

CONTEXT_LENGTH = 2048
END_OF_DOCUMENT = 1
# A window with at most this fraction unused is left for padding rather than filled with a document fragment.
GAP_TOLERANCE = 0.005
# A task flushes all its open windows once their total capacity exceeds this many tokens.
MAX_OPEN_TOKENS = 1 << 24

PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = CONTEXT_LENGTH,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids`` (little-endian 32-bit, unpadded) and ``pieces``.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A piece holds ``length``
    of these tokens, beginning at ``start`` in the document and at ``offset`` in the sequence. A document is split
    only when it exceeds ``window``, or to fill the remaining gaps when a task flushes its open windows.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, so duplicate rows and null ids are
    preserved. An empty input produces no sequences. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    tokenizer_definition = read_tokenizer(tokenizer_path)
    eos = np.array([eos_id], TOKEN_DTYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_definition)
        packer = SumOfSquaresPacker(window)
        for batch in coalesce_batches(batches, GROUP_BYTES // 2):
            encoded = encoder.encode(batch["text"])
            for row_slice in iter_text_slices(batch["text"]):
                for doc_id in batch["doc_id"][row_slice].to_pylist():
                    packer.add(doc_id, np.concatenate([next(encoded), eos]))
                yield from _to_record_batches(packer.take_closed(), window)
            del batch, encoded
            pa.default_memory_pool().release_unused()
        packer.close_all()
        yield from _to_record_batches(packer.take_closed(), window)

    piece_schema = ", ".join(f"{field.name}: long" for field in PIECE_TYPE)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).toDF(
        "doc_id", "text"
    )
    sequences = texts.mapInArrow(
        pack_partition, f"token_ids binary, pieces array<struct<{piece_schema}>>"
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the piece's ``token_ids`` and their checksum."""
    token_bytes = TOKEN_DTYPE.itemsize
    ids = F.substring(
        "token_ids",
        (token_bytes * F.col("offset") + 1).cast("int"),
        (token_bytes * F.col("length")).cast("int"),
    )
    pieces = sequences.select(
        "sequence_id", "token_ids", F.inline("pieces")
    ).withColumn("token_ids", ids)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


class SumOfSquaresPacker:
    """Online bin packer for one task. ``counts[level]`` is the number of open windows holding ``level`` tokens."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self._open: defaultdict[int, list[list[Piece]]] = defaultdict(list)
        self._closed: list[list[Piece]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.window):
            piece = Piece(
                doc_id, start, len(ids), ids[start : start + self.window].copy()
            )
            level = self.best_level(len(piece.ids))
            pieces = self._open[level].pop() if level else []
            pieces.append(piece)
            self.counts[level] -= level > 0
            if (level := level + len(piece.ids)) == self.window:
                self._closed.append(pieces)
            else:
                self._open[level].append(pieces)
                self.counts[level] += 1
        if self.counts.sum() * self.window > MAX_OPEN_TOKENS:
            self.close_all()

    def best_level(self, size: int) -> int:
        """Return the fill level (0 for a new window) at which adding ``size`` tokens minimises the sum of squares."""
        source_counts = self.counts[: self.window - size + 1]
        target_counts = self.counts[size:]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        insertion_cost = 2 * target_counts + 1
        # Empty and full windows are excluded from the sum. The reversed argmin breaks ties by the highest level.
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            self.window - size - int(np.argmin((removal_cost + insertion_cost)[::-1]))
        )

    def close_all(self) -> None:
        """Close all open windows, filling the gaps in the fullest ones with tokens from the emptiest."""
        windows = [
            pieces for level in sorted(self._open) for pieces in self._open[level]
        ]
        emptiest_idx = 0
        while len(windows) > emptiest_idx:
            pieces = windows.pop()
            gap = self.window - sum(len(piece.ids) for piece in pieces)
            while gap > GAP_TOLERANCE * self.window and len(windows) > emptiest_idx:
                piece = windows[emptiest_idx].pop()
                if len(piece.ids) > gap:
                    windows[emptiest_idx].append(
                        piece._replace(start=piece.start + gap, ids=piece.ids[gap:])
                    )
                pieces.append(piece._replace(ids=piece.ids[:gap]))
                gap -= len(pieces[-1].ids)
                emptiest_idx += not windows[emptiest_idx]
            self._closed.append(pieces)
        self._open.clear()
        self.counts[:] = 0

    def take_closed(self) -> list[list[Piece]]:
        closed, self._closed = self._closed, []
        return closed


def _to_record_batches(
    sequences: list[list[Piece]], window: int
) -> Iterator[pa.RecordBatch]:
    def iter_piece_metadata(pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
            offset += len(piece.ids)

    for row_slice in iter_bounded_slices(
        np.full(len(sequences), window * TOKEN_DTYPE.itemsize)
    ):
        ids = pa.array(
            [
                b"".join(piece.ids.tobytes() for piece in pieces)
                for pieces in sequences[row_slice]
            ],
            pa.binary(),
        )
        metadata = pa.array(
            [list(iter_piece_metadata(pieces)) for pieces in sequences[row_slice]],
            pa.list_(PIECE_TYPE),
        )
        yield pa.record_batch([ids, metadata], ["token_ids", "pieces"])
