import os
import random
import struct
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claimloom.llm import queries
from claimloom.llm.piece_model import BPE, BYTE, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from claimloom.llm.tables import read_table
from claimloom.llm.tokenizer import DEFAULT_MODEL_FILE, PieceTokenizer
from claimloom.llm.viterbi import Segmenter
from tests.llm.corpus import (
    make_documents_df,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.from_file()


@pytest.fixture(scope="module")
def segmenter(tokenizer):
    return Segmenter(tokenizer.model)


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    )


def build_model_bytes(
    scores: dict[str, float], model_type: int, squeeze_spaces: bool = False
) -> bytes:
    """Build a serialized SentencePiece model protobuf with byte fallback."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    encoded_pieces = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, 1])
    normalizer_spec = bytes([0x20, squeeze_spaces])
    return (
        b"".join(encoded_pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text(" \nthe=éing0")
    )
)
def test_token_ids_match_sentencepiece_for_arbitrary_text(segmenter, original, texts):
    ids = segmenter.segment([f" {text}".encode() if text else b"" for text in texts])
    assert ids.to_pylist() == [original.encode(text) for text in texts]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(3))
def test_token_ids_match_sentencepiece_for_random_vocabularies(model_type, seed):
    """Integer scores produce many ties. Long texts with no split points are segmented individually."""
    rng = random.Random(seed)
    long_pieces = [
        "".join(chars) for size in (3, 4) for chars in product("▁abé", repeat=size)
    ]
    pieces = [
        *"▁abé",
        *map("".join, product("▁abé", repeat=2)),
        *rng.sample(long_pieces, 150),
    ]
    model_bytes = build_model_bytes(
        {piece: -rng.randrange(1, 12) for piece in pieces}, model_type
    )
    texts = [
        "".join(rng.choices(" abéü漢", [5, 9, 9, 9, 1, 1], k=length))
        for length in range(1, 60)
    ]
    texts += ["".join(rng.choices(" abé", k=900)), "a" * 1001]
    ids = Segmenter(PieceModel.parse(model_bytes)).segment(
        [f" {text}".encode() for text in texts]
    )
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_bytes).encode(
        texts
    )


def test_rejects_model_with_lossy_normalization():
    with pytest.raises(ValueError, match="normalises"):
        PieceModel.parse(build_model_bytes({"a": -1}, UNIGRAM, squeeze_spaces=True))


def test_edge_case_rows_round_trip(spark, tokenizer, original):
    rows = with_edge_case_rows(
        ["  padded  ", "a literal ▁ and <s> <0x0A>", "=" * 5001, " " * 700]
    )
    encoded_df = tokenizer.encode(make_documents_df(spark, rows))
    texts_by_id = {row[0]: row[1] or "" for row in rows}
    for row in encoded_df.collect():
        assert row.round_trip and row.n_tokens == len(row.ids)
        assert (
            row.ids == original.encode(texts_by_id[row.doc_id])
            or "▁" in texts_by_id[row.doc_id]
        )
    decoded_df = tokenizer.decode(with_conflicting_columns(encoded_df))
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (row[0], row[1] or "") for row in rows
    )


def test_decode_handles_null_special_and_invalid_ids(spark, tokenizer, original):
    hello_ids = original.encode("hello")
    lead_byte_id = original.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [1, *hello_ids, 2]),
        (3, [*hello_ids, None, 99_999, -1]),
        (4, [lead_byte_id]),
    ]
    decoded_df = tokenizer.decode(make_df(spark, "doc_id long, ids array<int>", rows))
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, "hello"),
        (3, "hello" + " ⁇ " * 3),
        (4, "�"),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        tokenizer.decode(tokenizer.encode(make_documents_df(spark, []))).collect() == []
    )


def test_query_matches_sentencepiece(spark, small_dir, original):
    encoded_df = queries.piece_encoding(spark, small_dir)
    rows = collect_sorted_rows(
        encoded_df.join(read_table(spark, small_dir, "documents"), "doc_id"),
        "text",
        "ids",
        "round_trip",
    )
    assert len(rows) == 200 and all(
        round_trip and ids == original.encode(text) for text, ids, round_trip in rows
    )
