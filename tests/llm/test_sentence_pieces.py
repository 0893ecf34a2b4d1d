import random
import struct
from itertools import cycle, islice, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stockloom.llm import fragments, queries
from stockloom.llm.sentence_pieces import SentencePieceModel, decode, encode
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_records, stored, collect_sorted_tuples


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.from_file(
        fragments.get_tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.content)


def build_unigram_model():
    """Build a unigram model from a hand-encoded protobuf with synthetic scores."""

    def serialize_piece(piece, score, piece_type):
        payload = (
            b"\x0a"
            + bytes([len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return b"\x0a" + bytes([len(payload)]) + payload

    rng = random.Random(0)
    multi_char_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("▁abc", repeat=size)
    ]
    serialized_pieces = [
        serialize_piece(piece, -rng.randrange(64, 512) / 64, 1)
        for piece in [*"▁abc", *rng.sample(multi_char_pieces, 120)]
    ]
    return SentencePieceModel(
        serialize_piece("<unk>", 0, 2) + b"".join(serialized_pieces)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.text(" \n\r.=-_*aeinstéß▁中😀", max_size=80),
        min_size=1,
        max_size=4,
    )
)
def test_bpe_ids_match_sentencepiece_and_round_trip(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_ids_match_sentencepiece():
    model = build_unigram_model()
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aabbc ", k=rng.randrange(300))) for _ in range(200)
    ] + ["ab?c"]
    assert model.encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=model.content
    ).encode(texts)


@pytest.mark.parametrize("pattern", ["a", " ", "thequickbrownfox", "=-"])
def test_infinite_stream_is_tokenized_with_bounded_lookahead(model, pattern):
    consumed_chars = emitted_chars = 0

    def generate_characters():
        nonlocal consumed_chars
        for character in cycle(pattern):
            consumed_chars += 1
            yield character

    for piece in islice(model.search.pieces(generate_characters()), 2000):
        emitted_chars += len(piece)
        assert consumed_chars - emitted_chars <= 128


def test_full_cache_does_not_affect_encoding(model, library, monkeypatch):
    monkeypatch.setattr(fragments, "_MEMO_BYTES", 5000)
    for text in (generate_text(seed, 200, 300) for seed in range(6)):
        assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_decode_handles_null_special_and_invalid_ids(model):
    ids = pa.array(
        [None, [], [1, 2], [None, -1, 10**6], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert model.decode(ids).to_pylist() == [None, "", "", "⁇  ⁇  ⁇ ", "�"]


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [*make_edge_case_rows(), (1, "ab" * 100_000)]
    records = collect_records(
        decode(encode(documents(spark, rows, clashing=True), model), model)
    )
    assert len(records) == len(rows)
    for row in records:
        assert row["decoded"] == row["text"]
        assert row["ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )
    assert_other_columns_preserved(records, "ids")


def test_empty_input(spark, model):
    assert decode(encode(documents(spark, []), model), model).collect() == []


def test_query_matches_sentencepiece(spark, sample_data, library):
    expected = [
        (row["doc_id"], library.encode(row["text"]), True)
        for row in stored(sample_data, "documents")
    ]
    result_df = queries.sentencepiece_round_trip(spark, sample_data)
    assert collect_sorted_tuples(result_df, "doc_id", "ids", "round_trips") == sorted(
        expected
    )
