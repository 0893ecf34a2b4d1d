import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import queries
from stockloom.llm.fragments import get_tokenizer_path
from stockloom.llm.token_shards import write_token_shards
from stockloom.llm.token_stream import Encoder
from stockloom.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)
from tests.support import create_df, collect_records, stored, collect_sorted_tuples

ROWS = [
    (7 * doc_id % 101, generate_text(doc_id, 5 * doc_id)) for doc_id in range(101)
] + make_edge_case_rows(20_000)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def named_encoder(request):
    return request.param, Encoder.from_file(
        get_tokenizer_path(request.param), queries.EOS_TOKEN_ID
    )


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens") / "new shards")
    return write_token_shards(
        documents(spark, ROWS, clashing=True),
        output_dir,
        queries.load_word_encoder(),
        shard_tokens=8000,
    )


@pytest.fixture(scope="module")
def stream(shards):
    """Return ``(token_id, position, doc_id, offset)`` for every token."""
    return [
        (token, start + offset, doc_id, offset)
        for start, doc_id, ids in collect_sorted_tuples(
            shards.documents(), "start", "doc_id", "ids"
        )
        for offset, token in enumerate(unpack_token_ids(ids))
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(" \n\x1c\x85.,!'stdAΣé<|>1中")
        | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
    )
)
def test_fragment_encoding_matches_reference_tokenizer(named_encoder, texts):
    name, encoder = named_encoder
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_with_reference_tokenizer(text, name) for text in texts
    ]


@pytest.mark.parametrize("length", [1, 63, 64, 256, 5000, 300_000])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 257, 100_000])
def test_wavelet_matrix_matches_numpy_array(length, alphabet):
    rng = np.random.default_rng(length + alphabet)
    ids = 3 * rng.integers(alphabet, size=length)
    matrix = WaveletMatrix.of(ids)
    query_tokens = np.array([*ids[:5], 1, -1, 10**7])
    positions = rng.integers(length, size=200)
    start = length // 3
    end = length - length // 4
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    assert matrix.count(query_tokens, start, end).tolist() == [
        np.sum(ids[start:end] == token) for token in query_tokens
    ]
    occurrences, offsets = matrix.occurrences(query_tokens)
    for token, token_positions in zip(
        query_tokens, np.split(occurrences, offsets[1:-1]), strict=True
    ):
        assert np.array_equal(token_positions, np.flatnonzero(ids == token))


def test_edge_case_rows_round_trip_in_doc_id_order(shards):
    starts, doc_ids, lengths, ids = zip(
        *collect_sorted_tuples(shards.documents(), "start", "doc_id", "n_tokens", "ids")
    )
    assert list(doc_ids) == [None] * 3 + sorted(
        doc_id for doc_id, _ in ROWS if doc_id is not None
    )
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    written_docs = Counter(
        (doc_id, tuple(unpack_token_ids(packed_ids)))
        for doc_id, packed_ids in zip(doc_ids, ids)
    )
    assert written_docs == Counter(
        (doc_id, tuple(encode_with_reference_tokenizer(text))) for doc_id, text in ROWS
    )
    manifest = collect_records(shards.manifest())
    assert len(manifest) > 8
    assert sum(shard["n_bytes"] for shard in manifest) < 2 * sum(lengths)


def test_reads_counts_and_occurrences_from_shard_files(shards, stream):
    query_tokens = [queries.EOS_TOKEN_ID, stream[500][0], 49_000]
    counts = Counter(token for token, *_ in stream[30_000:70_000])
    assert collect_sorted_tuples(shards.counts(query_tokens, 30_000, 70_000)) == sorted(
        (token, counts[token]) for token in query_tokens
    )
    assert set(collect_sorted_tuples(shards.occurrences(query_tokens))) == {
        entry for entry in stream if entry[0] in query_tokens
    }


def test_reads_tokens_by_position(spark, shards, stream):
    valid_positions = [0, 0, len(stream) - 1, *range(5, len(stream), 997)]
    positions_df = create_df(
        spark,
        "position long",
        [(position,) for position in [*valid_positions, None, -1, len(stream)]],
    )
    assert Counter(collect_sorted_tuples(shards.tokens_at(positions_df))) == Counter(
        stream[position] for position in valid_positions
    )


def test_write_raises_if_output_directory_exists(spark, shards):
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, ROWS), shards.folder, queries.load_word_encoder()
        )


def test_empty_input(spark, tmp_path):
    empty_shards = write_token_shards(
        documents(spark, []), str(tmp_path / "none"), queries.load_word_encoder()
    )
    assert (
        empty_shards.documents().collect() == empty_shards.counts([2]).collect() == []
    )


def test_query_matches_reference_tokenizer_despite_shuffle_output_loss(
    spark, sample_data, with_losses
):
    expected, start = [], 0
    for doc_id, text in sorted(
        (row["doc_id"], row["text"]) for row in stored(sample_data, "documents")
    ):
        ids = np.array(encode_with_reference_tokenizer(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    records = with_losses(lambda: queries.wavelet_token_shards(spark, sample_data))
    assert sorted(tuple(row.values()) for row in records) == expected
