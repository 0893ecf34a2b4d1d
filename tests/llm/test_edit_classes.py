"""Test edit-distance clustering against a reference Levenshtein implementation. All texts and typos are synthetic."""

import math
import random
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm.edit_classes import CodePointBatch, band_width, edit_classes
from stockloom.llm.edit_fingerprints import fingerprint
from stockloom.llm.queries import document_fingerprints
from stockloom.runtime import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    label_connected_components,
)
from tests.llm.test_edit_fingerprints import add_typos
from tests.support import collect_sorted_tuples


def levenshtein(a: str, b: str) -> int:
    """Compute the Levenshtein distance by filling the full dynamic programming table row by row."""
    code_points, row = np.array(list(map(ord, b))), (columns := np.arange(len(b) + 1))
    for row_index, char in enumerate(a, start=1):
        costs = np.append(
            row_index, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(costs - columns) + columns
    return row[-1]


def max_edit_distance(*texts: str) -> int:
    return math.isqrt(max(map(len, texts))) // 4


def compute_edit_classes(spark, rows, **options) -> dict:
    docs_df = documents(spark, rows, clashing=True)
    return dict(
        collect_sorted_tuples(
            edit_classes(
                materialize(docs_df.withColumn("fingerprint", fingerprint())),
                docs_df,
                **options,
            )
        )
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0😀", max_size=30), st.text("abé😀", max_size=30)),
        min_size=1,
        max_size=6,
    )
)
def test_distance_threshold_check_matches_levenshtein(pairs):
    batch = CodePointBatch(*map(pa.array, zip(*pairs)))
    indices = np.arange(len(pairs))
    distances = np.array([levenshtein(*pair) for pair in pairs])
    assert (
        batch.within(indices, indices + len(indices), distances).all()
        and batch.within(indices, indices + len(indices), distances + 3).all()
    )
    assert not batch.within(indices, indices + len(indices), distances - 1).any()


def test_recall_at_threshold_for_typos_and_shifts_across_text_lengths(spark):
    mutations = [
        lambda text, seed: add_typos(text, max_edit_distance(text), seed),
        lambda text, seed: generate_text(-seed, 50)[: max_edit_distance(text)] + text,
        lambda text, _: text[:50] + text[50 + max_edit_distance(text) :],
    ]
    cases, rows = [
        (num_words, mutate) for num_words in (100, 500, 2500) for mutate in mutations
    ], []
    for seed in range(1, 1 + 100 * len(cases)):
        num_words, mutate = cases[seed % len(cases)]
        rows += [
            (seed, text := generate_text(1000 + seed, num_words)),
            (-seed, mutate(text, seed)),
        ]
    clusters = compute_edit_classes(spark, rows)
    matched = np.array([clusters[seed] == -seed for seed, _ in rows[::2]])
    assert matched.reshape(100, len(cases)).mean(axis=0).min() >= 0.9
    assert all(abs(doc_id) == abs(label) for doc_id, label in clusters.items())


def test_clusters_match_brute_force_levenshtein(spark, tmp_path):
    base_texts = {
        doc_id: generate_text(doc_id % 2, 70) + generate_text(100 + doc_id % 8, 6)
        for doc_id in range(56)
    }
    texts = {
        doc_id: add_typos(text, doc_id % 7, doc_id)
        for doc_id, text in base_texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if levenshtein(texts[a], texts[b]) <= max_edit_distance(texts[a], texts[b])
    ]
    expected = label_connected_components(texts, edges)
    assert 8 < len(set(expected.values())) < 40
    assert (
        compute_edit_classes(spark, list(texts.items()), block_bytes=2**15) == expected
    )

    documents(spark, list(texts.items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        dict(
            collect_sorted_tuples(
                document_fingerprints(spark, str(tmp_path)), "doc_id", "component_id"
            )
        )
        == expected
    )


def test_many_candidates_just_over_distance_threshold_finish_within_time_limit(spark):
    rng = random.Random(1)
    text = generate_text(1, 480)
    rows = [
        (doc_id, text + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=22)))
        for doc_id in range(1000)
    ]
    start_time = time.monotonic()
    assert compute_edit_classes(spark, rows) == {doc_id: doc_id for doc_id, _ in rows}
    assert time.monotonic() - start_time < 60


def test_edge_case_rows(spark):
    merged = {
        doc_id: label
        for doc_id, label in compute_edit_classes(
            spark, make_edge_case_rows()[:-1]
        ).items()
        if doc_id != label
    }
    assert merged == {9001: 9000, 9101: 9100, 2**62: -(2**62)}


@pytest.mark.parametrize("count", [0, 2])
def test_no_candidate_pairs(spark, count):
    assert compute_edit_classes(
        spark, [(seed, generate_text(seed, 50)) for seed in range(count)]
    ) == {n: n for n in range(count)}


def test_band_width_decreases_as_distance_threshold_increases():
    assert band_width(0.05, 0.95) > band_width(0.25, 0.95) > band_width(0.4, 0.95)
    with pytest.raises(ValueError):
        band_width(2, 0.95)
