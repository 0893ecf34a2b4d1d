import numpy as np
import pytest

from stockloom.llm import lattice_dedup, queries
from stockloom.llm.lattice_dedup import (
    LatticeLSH,
    simhash_codes,
    e8_roots,
    max_hamming_distance,
    near_duplicate_vectors,
    nearest_e8_point,
)
from stockloom.llm.tiles import compare_in_tiles
from tests.llm.corpus import label_connected_components, add_conflicting_columns
from tests.support import create_df, stored, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def partners(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(ids), dtype=bool
    )
    labels = label_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))]
    )
    return sorted(
        (vec_id, int(degree), labels[vec_id], labels[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_e8_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    nearest = nearest_e8_point(points)
    assert len(e8_roots()) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ e8_roots().T).max() <= 1


@pytest.mark.parametrize("cells", [1, 400, 100_000])
def test_recall_at_threshold_for_coarse_and_fine_lattices(cells):
    rng = np.random.default_rng(1)
    lsh = LatticeLSH.tuned(cells, probes=3, threshold=0.9, recall=0.99)
    vectors = l2_normalize(rng.normal(size=(1000, 64)))
    base_cells, neighbour_cells = (
        np.hstack([lsh.cells(batch, table) for table in range(lsh.tables)])
        for batch in (vectors, partners(vectors, 0.9, rng))
    )
    assert (
        np.mean([bool({*a} & {*b}) for a, b in zip(base_cells, neighbour_cells)]) > 0.97
    )
    assert (
        np.mean(base_cells[1:, ::4] == base_cells[:-1, ::4])
        < 3 / max(cells, 16) + 0.001
    )


@pytest.mark.parametrize("misses", [0.05, 0.001])
def test_simhash_filter_bounds_false_negatives_and_rejects_distant_pairs(misses):
    rng = np.random.default_rng(5)
    max_distance = max_hamming_distance(0.9, misses)
    vectors = l2_normalize(rng.normal(size=(20_000, 64)))
    near_distances, far_distances = (
        np.bitwise_count(
            simhash_codes(vectors) ^ simhash_codes(partners(vectors, cosine, rng))
        ).sum(axis=1)
        for cosine in (0.9, 0.5)
    )
    assert (
        np.mean(near_distances > max_distance) < 1.5 * misses
        and np.mean(far_distances <= max_distance) < 0.001
    )


def test_shuffles_only_candidate_vectors_and_isolated_pairs_only_once(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    shuffled_counts = []
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack([base_vectors, partners(base_vectors[:50], 0.97, rng)])

    def compare_in_tiles_spy(members_df, *args):
        shuffled_counts.append(
            members_df.count() if "embedding" in members_df.columns else 0
        )
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(lattice_dedup, "compare_in_tiles", compare_in_tiles_spy)
    result_df = near_duplicate_vectors(
        create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    )
    assert (
        collect_sorted_tuples(result_df)
        == brute_force_dedup(range(len(vectors)), vectors)
        and sum(shuffled_counts) == 100
    )


@pytest.mark.parametrize(
    ("block_rows", "sample_rows"), [(2048, 2048), (60, 2048), (150, 1)]
)
def test_skewed_cells_match_brute_force(spark, block_rows, sample_rows):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    clusters = [
        partners(base_vectors[[row] * size], cosine, rng)
        for row, size, cosine in [(0, 300, 0.99), (0, 40, 0.92)]
    ]
    loose_cluster = partners(base_vectors[[1] * 80], 0.945, rng)
    vectors = np.vstack(
        [
            base_vectors,
            *clusters,
            loose_cluster,
            5 * base_vectors[[2] * 50],
            partners(base_vectors[100:200], 0.8999, rng),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = create_df(
        spark, SCHEMA, list(zip(ids, vectors.tolist()))
    ).repartition(3)
    result_df = near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-7, block_rows=block_rows, sample_rows=sample_rows
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(ids, vectors)


def test_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
        [inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=100),
        *[
            (1, [1.0, 0.0, 0.0, 0.0]),
            (2, [9.0, 3.0, 3.0, 1.0]),
            (2, [9.0, 3.0, 3.0, 1.0]),
            (2, None),
        ],
        *[
            (3, [1e300, 0.0]),
            (4, [1e-300, 0.0]),
            (None, [1.0, 0.0]),
            (5, [-1.0, 0.0]),
            (6, [1.0] * 5000),
        ],
    ]
    assert collect_sorted_tuples(
        near_duplicate_vectors(
            add_conflicting_columns(create_df(spark, SCHEMA, rows)), recall=0.9999
        )
    ) == [
        *[(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)],
        *[(vec_id, 0, vec_id, True) for vec_id in (5, 6, *range(100, 109))],
    ]


def test_empty_input(spark):
    assert near_duplicate_vectors(create_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, sample_data):
    ids, vectors = zip(
        *(
            (row["vec_id"], row["embedding"])
            for row in stored(sample_data, "embeddings")
        )
    )
    assert collect_sorted_tuples(
        queries.embedding_dedup(spark, sample_data)
    ) == brute_force_dedup(ids, np.array(vectors))


def test_query_finds_transitive_near_duplicates(spark, tmp_path):
    # The vectors and their near duplicates are synthetic.
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.normal(size=(100, 64)))
    near_duplicates = partners(base_vectors, 0.96, rng)
    vectors = np.concatenate(
        [
            base_vectors,
            near_duplicates,
            partners(near_duplicates, 0.89, rng),
            partners(near_duplicates[:50], 0.98, rng),
        ]
    )
    create_df(spark, SCHEMA, enumerate(vectors.tolist())).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = brute_force_dedup(range(len(vectors)), vectors)
    assert (
        collect_sorted_tuples(queries.embedding_dedup(spark, str(tmp_path))) == expected
    )
    assert sum(kept for *_, kept in expected) == 200
