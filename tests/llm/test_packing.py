import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import queries
from stockloom.llm.packing import (
    SplitPenalties,
    find_optimal_splits,
    find_split_candidates,
    pack_sequences,
    build_padded_sequences,
)
from tests.llm.corpus import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)
from tests.support import collect_records, stored, collect_sorted_tuples


def sort_and_validate_chunks(chunks, sequence_length):
    """Return the sorted chunks, asserting that sequence IDs and offsets are contiguous and no sequence overflows."""
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )
    assert (sorted_chunks[0]["sequence_id"], sorted_chunks[0]["offset"]) == (0, 0)
    for previous, chunk in pairwise(sorted_chunks):
        valid_positions = (
            previous["sequence_id"],
            previous["offset"] + previous["length"],
        ), (previous["sequence_id"] + 1, 0)
        assert (chunk["sequence_id"], chunk["offset"]) in valid_positions
        assert (
            chunk["start"]
            == (previous["start"] + previous["length"]) % previous["doc_tokens"]
        )
    assert all(
        0 < chunk["length"] <= sequence_length - chunk["offset"]
        for chunk in sorted_chunks
    )
    return sorted_chunks


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=40
    ),
    st.integers(10, 30),
)
def test_optimal_splits_match_quadratic_dp(steps, sequence_length):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = dict(zip(positions.tolist(), [0, *(cost for _, cost in steps)]))
    min_cost = {0: 0}
    for end in positions[1:].tolist():
        min_cost[end] = penalties[end] + min(
            cost + sequence_length - (end - start)
            for start, cost in min_cost.items()
            if end - start <= sequence_length
        )

    splits = find_optimal_splits(
        positions, np.array(list(penalties.values())), sequence_length
    ).tolist()
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(
        np.diff(splits)
    ) <= sequence_length
    assert (
        sum(
            sequence_length - (end - start) + penalties[end]
            for start, end in pairwise(splits)
        )
        == min_cost[splits[-1]]
    )


def test_splits_document_only_to_reduce_sequence_count():
    def compute_splits(document_bounds):
        candidates = find_split_candidates(
            np.array(document_bounds), np.array([100]), 100, SplitPenalties()
        )
        return find_optimal_splits(*candidates, 100).tolist()

    assert compute_splits([0, 90, 150]) == [0, 90, 150]
    assert compute_splits([0, 90, 150, 200]) == [0, 100, 200]


def test_packing_edge_case_rows_preserves_tokens_and_order(spark):
    rows = [
        (7 * doc_id % 101, generate_text(doc_id, 3 * doc_id)) for doc_id in range(101)
    ]
    rows += [(500, "no stop " * 3000), *make_edge_case_rows(20_000)]
    chunks_df = pack_sequences(
        documents(spark, rows, clashing=True),
        queries.load_word_encoder(),
        512,
        block_tokens=10_000,
    )
    sorted_chunks = sort_and_validate_chunks(collect_records(chunks_df), 512)
    reconstructed_docs = []
    for chunk in sorted_chunks:
        prefix_ids = reconstructed_docs.pop()[1] if chunk["start"] else ()
        reconstructed_docs.append(
            (chunk["doc_id"], (*prefix_ids, *unpack_token_ids(chunk["ids"])))
        )
    assert Counter(reconstructed_docs) == Counter(
        (doc_id, tuple(encode_with_reference_tokenizer(text))) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in reconstructed_docs] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert {
        unpack_token_ids(chunk["ids"])[-1]
        for chunk in sorted_chunks
        if chunk["doc_id"] in range(101)
    } == set(encode_with_reference_tokenizer("."))

    sequences = collect_sorted_tuples(
        build_padded_sequences(chunks_df, 512, pad_id=77_777),
        "sequence_id",
        "n_tokens",
        "ids",
    )
    assert all(
        unpack_token_ids(ids)[num_tokens:] == [77_777] * (512 - num_tokens)
        for _, num_tokens, ids in sequences
    )
    assert b"".join(
        ids[: 4 * num_tokens] for _, num_tokens, ids in sequences
    ) == b"".join(chunk["ids"] for chunk in sorted_chunks)


def test_empty_input(spark):
    assert (
        pack_sequences(documents(spark, []), queries.load_word_encoder()).collect()
        == []
    )


def test_query_packs_all_tokens_with_low_padding_overhead(spark, sample_data):
    token_ids_by_doc = {
        row["doc_id"]: np.array(encode_with_reference_tokenizer(row["text"]), "<u4")
        for row in stored(sample_data, "documents")
    }
    sorted_chunks = sort_and_validate_chunks(
        collect_records(queries.sequence_packing(spark, sample_data)), 4096
    )
    for chunk in sorted_chunks:
        token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert chunk["doc_tokens"] == len(token_ids)
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["start"] :][: chunk["length"]]
        )
    total_tokens = sum(chunk["length"] for chunk in sorted_chunks)
    assert (
        total_tokens
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * 4096 * (sorted_chunks[-1]["sequence_id"] + 1)
    )
