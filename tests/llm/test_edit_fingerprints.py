import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import edit_fingerprints as edit
from stockloom.llm.arrays import mix64, random_uint64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    label_connected_components,
)
from tests.support import create_df, collect_sorted_tuples


def reference_fingerprint(text):
    """Compute a fingerprint by building each random-walk embedding in full and hashing the sampled steps."""
    if not text:
        return "0" * edit.FINGERPRINT_DIGITS
    digits = ""
    for walk, random_bits in enumerate(edit.coins()):
        embedding = []
        for char_code in (
            (code_point ^ code_point >> 16 << 11) & 0xFFFF
            for code_point in map(ord, text)
        ):
            advance = False
            while not advance:
                advance = random_bits[
                    (char_code ^ char_code >> 8) & 0xFF,
                    len(embedding) % edit.RANDOM_TABLE_STEPS,
                ]
                embedding.append(char_code)
        [steps] = edit.sample_walk_steps(walk, np.array([len(embedding)])).tolist()
        values = np.array([(step << 16) + embedding[step] for step in steps], np.uint64)
        digits += "".join(
            f"{digit:x}"
            for digit in mix64(random_uint64(walk, edit.SAMPLES_PER_WALK) + values)
            >> 60
        )
    return digits


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for row_index, x in enumerate(a, start=1):
        prev_row, row = row, [row_index]
        for col_index, y in enumerate(b):
            row.append(
                min(
                    prev_row[col_index] + (x != y),
                    prev_row[col_index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(text, num_typos, seed):
    rng = random.Random(seed)
    for _ in range(num_typos):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "#", "#" + text[index]]) + text[index + 1 :]
        )
    return text


def test_batched_fingerprints_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 256,
        "a" * 257,
        *(generate_text(seed, 10 * seed**2) for seed in range(12)),
    ]
    assert edit.fingerprints(pa.array(texts)).to_pylist() == [
        reference_fingerprint(text) for text in texts
    ]
    assert edit.fingerprints(pa.array([None], pa.string())).to_pylist() == [
        reference_fingerprint("")
    ]


@settings(max_examples=500, deadline=None)
@given(st.text("abé", max_size=24), st.text("abé", max_size=24), st.integers(0, 12))
def test_bounded_edit_distance_matches_levenshtein(a, b, max_distance):
    assert edit.is_within_edit_distance(a, b, max_distance) == (
        levenshtein(a, b) <= max_distance
    )


def test_similarity_decreases_with_edit_distance_and_covers_full_text(spark):
    rows = []
    for seed in range(40):
        text, unrelated_text = generate_text(seed, 600), generate_text(seed + 100, 600)
        half = len(text) // 2
        variants = [
            text,
            add_typos(text, 4, seed),
            add_typos(text, 20, seed),
            text[:half] + unrelated_text[:half],
            unrelated_text,
        ]
        rows += [(kind, text, variant) for kind, variant in enumerate(variants)]
    texts_df = create_df(spark, "kind int, a string, b string", rows)
    fingerprints_df = texts_df.withColumns(
        {name: edit.fingerprint(name) for name in "ab"}
    )
    avg_similarity_df = (
        fingerprints_df.withColumn("likeness", edit.likeness("a", "b"))
        .groupBy("kind")
        .avg("likeness")
    )
    identical, few_typos, many_typos, half_replaced, unrelated = (
        mean for _, mean in collect_sorted_tuples(avg_similarity_df)
    )
    assert (
        identical
        == 1
        > few_typos
        > 0.95
        > many_typos
        > 0.65
        > half_replaced
        > 0.45
        > 0.2
        > unrelated
    )


def test_similarity_is_null_for_null_input(spark):
    df = create_df(spark, "a string, b string", [(None, "0" * edit.FINGERPRINT_DIGITS)])
    assert df.select(edit.likeness("a", "b")).first()[0] is None


@pytest.mark.parametrize("max_edits", [None, 6])
def test_clusters_match_brute_force(spark, max_edits):
    texts = {
        doc_id: add_typos(generate_text(doc_id % 3, 150), doc_id % 20, doc_id)
        for doc_id in range(150)
    }
    digits = {
        doc_id: np.array(list(reference_fingerprint(text))).reshape(edit.NUM_WALKS, -1)
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (digits[a] != digits[b]).sum(axis=1).min() <= 6
        and (
            max_edits is None
            or edit.is_within_edit_distance(texts[a], texts[b], max_edits)
        )
    ]
    docs_df = documents(spark, list(texts.items())).withColumn(
        "fingerprint", edit.fingerprint()
    )
    clusters = dict(
        collect_sorted_tuples(
            edit.similar_classes(docs_df, 0.9, max_edits, block_bytes=2**15)
        )
    )
    assert clusters == label_connected_components(texts, edges)
    assert 3 < len(set(clusters.values())) < 120


def test_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows()[:-1], clashing=True).withColumn(
        "fingerprint", edit.fingerprint()
    )
    clusters_df = edit.similar_classes(docs_df)
    merged = {
        doc_id: label
        for doc_id, label in collect_sorted_tuples(clusters_df)
        if doc_id != label
    }
    assert merged == {9001: 9000, 9101: 9100, 2**62: -(2**62)}


def test_empty_input(spark):
    assert (
        edit.similar_classes(
            documents(spark, []).withColumn("fingerprint", edit.fingerprint())
        ).collect()
        == []
    )
