"""Apply a chat template to conversations for training, using vectorized byte operations.

Each turn has five segments: start marker, role, separator, text and end marker. A single cumulative sum of the
segment lengths gives their offsets, and each segment type is then scattered into one preallocated Arrow
buffer, which becomes the output column. Turns are never materialized as Python strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.llm.batches import (
    iter_bounded_slices,
    get_string_buffers,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
)
from custodymart.llm.corpus import text_or_empty
from custodymart.operators.ordered import SUM, earlier, scan_groups

PART_BYTES = 1 << 20


class ChatTemplate(NamedTuple):
    """A chat template: the turn markers, other reserved control tokens, and the role to train on.

    A control token inside a role or text is escaped by inserting a backslash after its first character, even if
    backslashes are already present there. Escaping is always reversible and leaves all other text unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def escape(self, texts: pa.Array) -> pa.Array:
        prefix_pattern, suffix_pattern = self._control_patterns()
        return pc.replace_substring_regex(
            texts, rf"({prefix_pattern})(\\*(?:{suffix_pattern}))", r"\1\\\2"
        )

    def unescape(self, text: str) -> str:
        prefix_pattern, suffix_pattern = self._control_patterns()
        return re.sub(rf"({prefix_pattern})\\(\\*(?:{suffix_pattern}))", r"\1\2", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into the original role and text of each turn."""
        turn_pattern = "(.*?)".join(
            map(re.escape, (self.start, self.separator, self.end))
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(turn_pattern, formatted, re.DOTALL)
        ]

    def check(self) -> None:
        """Raise ``ValueError`` if control tokens could overlap each other or their escaped forms."""
        tokens = self._controls()
        leading_chars = {token[:1] for token in tokens} | {"\\"}
        if any(
            len(token) < 2 or "\\" in token or leading_chars.intersection(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and leading characters used only so"
            )

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _control_patterns(self) -> tuple[str, str]:
        prefixes, suffixes = zip(*((token[0], token[1:]) for token in self._controls()))
        return "|".join(map(re.escape, sorted(set(prefixes)))), "|".join(
            map(re.escape, suffixes)
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    ``loss_spans`` holds the ``start`` and ``end`` offsets, in code points, of each text from the trained role. A
    typical conversation has only part 0. Conversations larger than ``part_bytes`` are split at turn boundaries so
    that none is too large for a task; concatenating the parts in ascending order restores the conversation.

    A null role or text is treated as empty. Turns with a null ``conv_id`` form one conversation. A null ``turn``
    sorts last, ties are broken by role and text, and duplicate rows are kept. Empty input produces no rows.
    Other columns are ignored.
    """
    template.check()
    normalized_df = turns_df.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        F.monotonically_increasing_id().alias("copy"),
    )
    marker_bytes = len((template.start + template.separator + template.end).encode())
    turn_bytes = (
        F.octet_length("role").cast("long") + F.octet_length("text") + marker_bytes
    )
    offsets_df = scan_groups(
        normalized_df,
        ["conv_id"],
        normalized_df.columns[1:],
        {"before": earlier(SUM, turn_bytes)},
        collapse=None,
    )
    part = F.floor(F.coalesce("before", F.lit(0)) / part_bytes).alias("part")
    parts_df = offsets_df.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(F.struct("before", "role", "text"))).alias("turns"),
        F.sum(turn_bytes).alias("size"),
    )

    @F.arrow_udf("text string, loss_spans array<struct<start: long, end: long>>")
    def render_parts(conversations: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _render_conversations(template, conversations[row_slice])
                for row_slice in iter_bounded_slices(sizes.to_numpy())
            ]
        )

    return parts_df.withColumn("formatted", render_parts("turns", "size")).select(
        "conv_id", "part", "formatted.*"
    )


def _render_conversations(
    template: ChatTemplate, conversations: pa.ListArray
) -> pa.StructArray:
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    segments = list(_iter_segments(template, turns))

    byte_offsets = _segment_offsets([pc.binary_length(segment) for segment in segments])
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment_index, segment in enumerate(segments):
        content, offsets = get_string_buffers(segment)
        output[
            concat_ranges(
                byte_offsets[segment_index : -1 : len(segments)], np.diff(offsets)
            )
        ] = content
    text_offsets = byte_offsets[turn_offsets * len(segments)].astype(np.int32)
    texts = pa.StringArray.from_buffers(
        len(conversations), pa.py_buffer(text_offsets), buffer
    )

    char_offsets = _segment_offsets([pc.utf8_length(segment) for segment in segments])
    trained_turns = np.flatnonzero(
        pc.equal(turns.field("role"), template.trained_role).to_numpy(
            zero_copy_only=False
        )
    )
    conv_indices = np.searchsorted(turn_offsets, trained_turns, side="right") - 1
    conv_starts = char_offsets[turn_offsets[conv_indices] * len(segments)]
    end_markers = (trained_turns + 1) * len(segments) - 1
    span_bounds = [
        char_offsets[end_markers - 1] - conv_starts,
        char_offsets[end_markers] - conv_starts,
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
        np.bincount(conv_indices, minlength=len(texts)),
    )
    return pa.StructArray.from_arrays([texts, spans], ["text", "loss_spans"])


def _iter_segments(template: ChatTemplate, turns: pa.StructArray) -> Iterator[pa.Array]:
    yield pa.repeat(template.start, len(turns))
    yield template.escape(turns.field("role"))
    yield pa.repeat(template.separator, len(turns))
    yield template.escape(turns.field("text"))
    yield pa.repeat(template.end, len(turns))


def _segment_offsets(lengths: list[pa.Array]) -> np.ndarray:
    """Return the output start offset of every segment, in turn order, followed by the final end offset."""
    return lengths_to_offsets(
        np.column_stack(
            [segment_lengths.to_numpy() for segment_lengths in lengths]
        ).ravel()
    )
