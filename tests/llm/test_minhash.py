import random
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pytest

from stockloom.llm import queries, queries_sql
from stockloom.llm.arrays import random_uint64
from stockloom.llm.minhash import (
    NUM_BINS,
    MinHashSketcher,
    drop_near_duplicates,
    cluster_near_duplicates,
    compute_signatures,
)
from stockloom.llm.stars import build_star_edges, build_verified_clusters
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    label_connected_components,
    split_words,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    query_duckdb,
    collect_sorted_tuples,
)


def brute_force_dedup(rows, shingle_size, threshold_pct):
    shingle_sets = {}
    for doc_id, text in rows:
        words = [word.lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap
        >= threshold_pct * (len(shingles_a) + len(shingles_b) - overlap)
    ]
    labels = label_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def edit_words(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(2)}"
    return " ".join(words)


@pytest.mark.parametrize("block_bytes", [2**22, 2**15])
def test_many_candidates_near_threshold_match_brute_force(spark, block_bytes):
    rows = [
        (doc_id, edit_words(generate_text(7, 90), 2 + doc_id % 3, doc_id))
        for doc_id in range(200)
    ]
    chained_text = generate_text(8, 60)
    for doc_id in random.Random(0).sample(range(300, 330), 30):
        rows.append((doc_id, chained_text := edit_words(chained_text, 1, doc_id)))
    rows += [(doc_id, generate_text(9, 40)) for doc_id in range(400, 500)]
    rows += [
        (doc_id, generate_text(10, 80) + generate_text(doc_id, doc_id % 30))
        for doc_id in range(500, 560)
    ]
    rows += [
        (600, "ONE"),
        (601, "two words"),
        (602, "É"),
        (603, "é"),
        *make_edge_case_rows(20_000)[:10],
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows), 3, 0.85, block_bytes)
    assert collect_sorted_tuples(
        clusters_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_dedup(rows, 3, 85)


def test_clusters_leaves_at_exact_threshold_when_neither_matches_hub(spark):
    shingle_sets = {1: range(100, 120), 2: range(20), 3: range(17), 4: range(4, 20)}
    star_edges_df = build_star_edges(
        create_df(
            spark,
            "id long, buckets array<long>",
            [(doc_id, [7, 8]) for doc_id in shingle_sets],
        )
    )
    assert collect_sorted_tuples(star_edges_df) == [(1, 2), (1, 3), (1, 4)]
    payloads = [
        (doc_id, np.array(shingles, np.uint64).tobytes())
        for doc_id, shingles in shingle_sets.items()
    ]
    clusters_df = build_verified_clusters(
        star_edges_df,
        create_df(spark, "id long, payload binary", payloads),
        MinHashSketcher(1, 0.85),
        2**20,
    )
    assert collect_sorted_tuples(clusters_df) == [(2, 2), (3, 2)]


def test_prunes_sets_sharing_only_boilerplate_without_pairwise_comparison(spark):
    shingle_sets = {
        1: range(17),
        2: range(20),
        3: [*range(17), *range(100, 104)],
        4: [*range(17), *range(200, 203)],
    }
    rows = [
        (doc_id, doc_id, np.array(shingles, np.uint64).tobytes())
        for doc_id, shingles in shingle_sets.items()
    ]
    pruned_df = MinHashSketcher(1, 0.85).too_original(
        create_df(spark, "id long, clan long, payload binary", rows)
    )
    assert collect_sorted_tuples(pruned_df) == [(3,)]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_densified_signatures_estimate_similarity_at_any_set_size(size):
    def make_text(pair_id, start):
        return " ".join(f"{pair_id}-{i}" for i in range(start, start + size))

    texts = [
        make_text(pair_id, start) for pair_id in range(40) for start in (0, size // 3)
    ]
    signatures = compute_signatures(*MinHashSketcher(1, 0.8).sets(pa.array(texts)))
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.03)


def test_densification_fills_empty_bins_from_first_non_empty_probe():
    texts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([1, 2, 20, 2000, *[100] * 500])
    ]
    shingles, offsets = MinHashSketcher(1, 0.8).sets(pa.array([*texts, None]))
    signatures = compute_signatures(shingles, offsets)
    assert not signatures[-1].any()
    for signature, (start, stop) in zip(signatures.tolist(), pairwise(offsets[:6])):
        minima = {
            value * NUM_BINS >> 64: value
            for value in reversed(shingles[start:stop].tolist())
        }
        for bin_index in range(NUM_BINS):
            probes = (
                int(random_uint64(attempt, NUM_BINS)[bin_index]) % NUM_BINS
                for attempt in count()
            )
            assert (
                signature[bin_index]
                == minima[
                    (
                        bin_index
                        if bin_index in minima
                        else next(filter(minima.__contains__, probes))
                    )
                ]
            )


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rows = [row for row in make_edge_case_rows() if row[0] != 9101] + [
        (9200, generate_text(4, 30)),
        (9200, generate_text(5, 30)),
    ]
    result = collect_records(
        drop_near_duplicates(documents(spark, rows, clashing=True))
    )
    assert sorted(row["doc_id"] for row in result) == [
        -(2**62),
        *range(9000, 9008),
        9100,
        9200,
    ]
    assert {(row["doc_id"], row["text"]) for row in result} <= set(rows)
    assert_other_columns_preserved(result)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_data):
    expected = query_duckdb(sample_data, queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL)
    assert_same_rows(queries.minhash_dedup(spark, sample_data), expected)
