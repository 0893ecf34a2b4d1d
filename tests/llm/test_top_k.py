"""Compare histogram-based top-k selection with a full sort of the scores. All vectors are synthetic."""

import io
import math
import tracemalloc

import numpy as np
import pytest

from stockloom.llm import queries, top_k
from stockloom.llm.queries_sql import TOP_K_INNER_PRODUCT_SQL
from stockloom.llm.top_k import nearest_neighbours
from tests.support import (
    assert_same_rows,
    create_df,
    query_duckdb,
    collect_sorted_tuples,
)

SCHEMA = "vec_id long, embedding array<double>"


def clamp_to_int64(value: int) -> int:
    return max(min(value, 2**63 - 1), -(2**63))


def brute_force_top_k(query_rows, candidate_rows, k: int) -> list[tuple]:
    def quantize_vectors(rows) -> dict:
        valid_vectors = [
            (vec_id, [clamp_to_int64(math.floor(64 * x)) for x in vector])
            for vec_id, vector in rows
            if vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ]
        return dict(sorted(valid_vectors, reverse=True))

    neighbours = []
    candidates = quantize_vectors(candidate_rows)
    for query_id, query in sorted(quantize_vectors(query_rows).items()):
        scores = [
            (-clamp_to_int64(sum(x * y for x, y in zip(query, candidate))), vec_id)
            for vec_id, candidate in candidates.items()
        ]
        top_scores = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return neighbours


@pytest.mark.parametrize("block_values, bin_bits", [(2**22, 8), (8 * 40, 6)])
def test_tied_scores_match_brute_force(spark, block_values, bin_bits):
    vectors = np.random.default_rng(1).normal(size=(240, 8)) / 8
    vectors[::3] = vectors[0]
    rows = [(3 * i - 100, vector) for i, vector in enumerate(vectors.tolist())]
    query_rows = rows[:190]
    neighbours_df = nearest_neighbours(
        create_df(spark, SCHEMA, query_rows),
        create_df(spark, SCHEMA, rows),
        7,
        64,
        block_values,
        bin_bits,
    )
    assert collect_sorted_tuples(neighbours_df) == brute_force_top_k(
        query_rows, rows, 7
    )


@pytest.mark.parametrize("k", [3, 50])
def test_edge_case_rows(spark, k):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 0.0],
        [-1e-9, 1e-9],
        [0.5],
        [0.5, -0.25, 3.0],
        [-1.0, -1.0],
        [1e5 + 0.3, -7e4],
        [3e7 + 0.1, 3e7],
        [1e30, -1e30],
        [-1e30, 2.0],
        [0.1] * 5000,
    ]
    rows = [
        *enumerate(vectors),
        (None, [1.0]),
        (2**62, [1.0, 1.0]),
        (-7, [2.0]),
        (-7, [2.0]),
        (-7, [1.0, 9.0]),
    ]
    conflicting_columns = "id vector block prefix needed bin score rank query_id position tile content".split()
    vectors_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )
    assert collect_sorted_tuples(
        nearest_neighbours(vectors_df, vectors_df, k, bin_bits=13)
    ) == brute_force_top_k(rows, rows, k)


@pytest.mark.parametrize("asked, held", [(0, 0), (0, 2), (2, 0), (1, 1), (2, 2)])
def test_empty_and_small_inputs_with_zero_scores(spark, asked, held):
    rows = [(1, [0.0]), (2, [0.0])]
    neighbours_df = nearest_neighbours(
        create_df(spark, SCHEMA, rows[:asked]), create_df(spark, SCHEMA, rows[:held])
    )
    assert collect_sorted_tuples(neighbours_df) == brute_force_top_k(
        rows[:asked], rows[:held], 20
    )


def test_later_passes_prune_blocks_outside_top_k(spark, monkeypatch):
    rows = list(
        enumerate((np.random.default_rng(2).normal(size=(640, 16)) / 4).tolist())
    )
    query_rows = rows[::40]
    n_blocks = 16
    k = 2
    pairs_per_pass = []
    original_scored = top_k._BlockGrid.scored

    def scored_spy(grid, packed, *args, **kwargs):
        pairs_per_pass.append(
            sum(
                len(np.load(io.BytesIO(content))["id"])
                for _, content in packed.collect()
            )
        )
        return original_scored(grid, packed, *args, **kwargs)

    monkeypatch.setattr(top_k._BlockGrid, "scored", scored_spy)
    neighbours_df = nearest_neighbours(
        create_df(spark, SCHEMA, query_rows),
        create_df(spark, SCHEMA, rows),
        k,
        64,
        640 * 16 // n_blocks,
    )
    assert collect_sorted_tuples(neighbours_df) == brute_force_top_k(
        query_rows, rows, k
    )
    assert pairs_per_pass[0] == n_blocks * len(query_rows) and max(
        pairs_per_pass[1:]
    ) < 1.5 * k * len(query_rows)


def test_peak_memory_is_bounded_with_many_queries_and_few_candidates():
    ids = np.arange(300_000)
    query_block = {
        "id": ids,
        "vector": np.ones((len(ids), 2), np.int8),
        "prefix": 0 * ids,
        "needed": np.full(len(ids), 20),
    }
    candidate_block = {"id": np.array([-2, -1]), "vector": np.ones((2, 2), np.int8)}
    tracemalloc.start()
    n_scores = sum(
        top_k._compute_histograms(8, 8, True, batch)["scores"].sum()
        for batch in top_k._scores(query_block, candidate_block, 2**8)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_scores == 2 * len(ids) and peak_bytes < 32 * 2**20


def test_query_matches_sql(spark, sample_data):
    assert_same_rows(
        queries.exact_top_k(spark, sample_data),
        query_duckdb(sample_data, TOP_K_INNER_PRODUCT_SQL),
    )
