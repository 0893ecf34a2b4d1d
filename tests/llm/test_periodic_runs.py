"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import queries
from stockloom.llm.arrays import lengths_to_offsets
from stockloom.llm.periodic_runs import (
    collapse_periodic_runs,
    find_runs,
    lcp_array,
    suffix_array,
)
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    get_final_plan,
    collect_records,
    get_sample_dir,
    stored,
    collect_sorted_tuples,
)


def brute_force_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Find runs by checking every period at every position, keeping the smallest period for each span."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, 2 * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def get_remaining_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def assert_matches_reference(row: dict, text: str | None, min_words: int = 12) -> None:
    words = split_words(text)
    runs = brute_force_runs(words, min_words)
    assert [tuple(run.values()) for run in row["runs"]] == runs
    assert row["n_words"] == len(words)
    assert split_words(row["text"]) == get_remaining_words(words, runs)
    assert runs or row["text"] == text


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(values):
    symbols = [0, *values, 4]
    suffixes, ranks = suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        next(
            index
            for index, (x, y) in enumerate(zip(symbols[a:], symbols[b:]))
            if x != y
        )
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(np.array(symbols), suffixes, ranks).tolist() == [0, *expected_lcp]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=70), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_batched_runs_match_brute_force(texts, min_words):
    offsets = lengths_to_offsets([len(text) for text in texts])
    actual = find_runs(np.array(sum(texts, []), np.int32), offsets, min_words)
    expected = [
        (offset + start, length, period)
        for offset, text in zip(offsets, texts)
        for start, length, period in brute_force_runs(text, min_words)
    ]
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize("min_words", [2, 12])
def test_edge_case_rows_and_nested_runs(spark, min_words):
    rng = random.Random(5)
    repetitive_texts = [
        " ".join(fibonacci_word(900)),
        ("ha " * 13 + "no\n") * 5,
        "\t" + "é 中 😀  " * 9 + "\r\n",
        generate_text(4, 40) + generate_text(5, 7) * 6 + generate_text(6, 30),
        *(" ".join(rng.choices("ab", [5, 1], k=300)) for _ in range(20)),
    ]
    docs_df = documents(
        spark, [*make_edge_case_rows(3000), *enumerate(repetitive_texts)], clashing=True
    ).selectExpr("*", "text AS given")
    result = collect_records(collapse_periodic_runs(docs_df, min_words))
    assert len(result) == len(make_edge_case_rows(1)) + len(repetitive_texts)
    for row in result:
        assert_matches_reference(row, row["given"], min_words)
    assert_other_columns_preserved(result, "n_words")


def test_preserves_whitespace_outside_runs(spark):
    docs_df = documents(spark, [(1, "  Title\n\n" + "on and " * 8 + "\n\tThe end.\n")])
    assert collect_sorted_tuples(collapse_periodic_runs(docs_df), "text") == [
        ("  Title\n\non and \n\tThe end.\n",)
    ]


def test_long_repetitive_texts_finish_within_time_limit(spark):
    texts = [
        "a " * 400_000 + "b " + "a " * 400_000,
        generate_text(7, 100_000) * 3,
        " ".join(fibonacci_word(300_000)),
    ]
    start_time = time.monotonic()
    result = dict(
        collect_sorted_tuples(
            collapse_periodic_runs(documents(spark, list(enumerate(texts)))),
            "doc_id",
            "runs",
        )
    )
    assert time.monotonic() - start_time < 60
    assert [tuple(run.values()) for run in result[0]] == [
        (0, 400_000, 1),
        (400_001, 400_000, 1),
    ]
    assert [tuple(run.values()) for run in result[1]] == [(0, 300_000, 100_000)]
    assert max(run["length"] / run["period"] for run in result[2]) == pytest.approx(
        3.618, abs=0.001
    )


def test_empty_input(spark):
    assert collect_records(collapse_periodic_runs(documents(spark, []))) == []


def test_query_matches_reference_without_shuffle(spark):
    sample_dir = get_sample_dir("sf0.001")
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    rows = collect_records(result_df := queries.collapsed_runs(spark, sample_dir))
    assert len(rows) == len(texts) and "Exchange" not in get_final_plan(result_df)
    for row in rows:
        assert_matches_reference(row, texts[row["doc_id"]])
