import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from custodymart.llm import packing, tokenizing
from custodymart.llm.packing import SumOfSquaresPacker, pack_documents, explode_pieces
from custodymart.llm.tokenizing import TOKEN_DTYPE, Encoder, read_tokenizer
from tests.llm.support import documents, random_text, with_clashing_columns

EDGE_CASE_STRINGS = [
    "a",
    "Z",
    "é",
    "語",
    "🙂",
    "9",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    ".",
    ",",
    "'s",
    "'",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(library, encoder, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        encode_text(library, text) for text in texts
    ]


def test_encoding_matches_reference_across_text_groups_and_tokenizer_types(monkeypatch):
    monkeypatch.setattr(tokenizing, "GROUP_BYTES", 10)
    for filename in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer_json = read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], filename)
        )
        reference_tokenizer, texts = Tokenizer.from_str(tokenizer_json), [
            "Some words, some MORE.",
            "",
            "some more",
        ]
        encoded = Encoder(tokenizer_json).encode(pa.array(texts))
        assert [ids.tolist() for ids in encoded] == [
            encode_text(reference_tokenizer, text) for text in texts
        ]


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(2)
    packer = SumOfSquaresPacker(20)

    def compute_placement_cost(level: int, size: int) -> int:
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return np.sum(counts[1:-1] ** 2)

    for doc_id in range(500):
        size = rng.randint(1, 20)
        min_cost = min(
            compute_placement_cost(level, size)
            for level in range(21 - size)
            if level == 0 or packer.counts[level]
        )
        packer.add(doc_id, np.zeros(size, TOKEN_DTYPE))
        assert np.sum(packer.counts**2) == min_cost


def test_most_windows_are_filled_exactly_when_sizes_allow():
    rng = random.Random(2)
    packer = SumOfSquaresPacker(20)
    for doc_id in range(500):
        packer.add(doc_id, np.zeros(rng.randint(1, 12), TOKEN_DTYPE))
    assert len(packer.take_closed()) > 10 * packer.counts.sum()


def test_open_windows_stay_bounded_when_no_two_documents_fit_together(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 1000)
    packer = SumOfSquaresPacker(20)
    for doc_id in range(1000):
        packer.add(doc_id, np.zeros(13, TOKEN_DTYPE))
        assert packer.counts.sum() <= 50
    packer.close_all()
    window_lengths = [
        sum(len(piece.ids) for piece in pieces) for pieces in packer.take_closed()
    ]
    assert (
        sum(window_lengths) == 13_000
        and max(window_lengths) == 20
        and len(window_lengths) < 1.04 * 650
    )


def test_every_token_is_packed_exactly_once_with_minimal_padding(spark, library):
    rng = random.Random(4)
    rows = [(doc_id, random_text(rng, rng.randint(1, 1200))) for doc_id in range(400)]
    rows += [(400, None), (401, ""), (402, random_text(rng, 250_000)), (None, "no id")]
    pieces = explode_pieces(
        pack_documents(with_clashing_columns(documents(spark, rows)).repartition(3))
    ).collect()

    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(
            tokens_by_doc[piece.doc_id]
        ) and piece.ids_crc32 == zlib.crc32(piece.token_ids)
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_DTYPE
        ).tolist()
    assert tokens_by_doc == {
        doc_id: [*encode_text(library, text), 1] for doc_id, text in rows
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_duplicate_rows_are_each_packed(spark):
    pieces = explode_pieces(
        pack_documents(documents(spark, [(1, "a b")] * 2).coalesce(1))
    ).collect()
    assert [
        (piece.doc_id, piece.start, piece.length, piece.offset) for piece in pieces
    ] == [(1, 0, 3, 0), (1, 0, 3, 3)]


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).count() == 0
