"""Test connected components, greedy matching and item co-occurrence against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from stockloom.operators import chains
from stockloom.operators.components import connected_components
from stockloom.operators.cooccurrence import top_cooccurring_items
from stockloom.operators.matching import grant_requests
from stockloom.runtime import GROUP_LIMIT_SETTING, session_settings
from tests import sequential
from tests.support import create_df, collect_sorted_tuples


def test_connected_components_with_chain_star_and_random_edges(spark, any_task_size):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, 1001 + spoke) for spoke in range(100)
    ]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2100, 2200)) for _ in range(90)]
    labels = connected_components(
        create_df(spark, "a int, b int", [*edges, *edges[:9], (7, 7), (None, 3)])
    )
    members = defaultdict(list)
    for node, component in collect_sorted_tuples(labels):
        members[component].append(node)
    assert sorted(members.values()) == sorted(
        map(sorted, set(sequential.find_connected_components(edges).values()))
    )


def run_greedy_matching(spark, pairs):
    requests = [(first, second, seq) for seq, (first, second) in enumerate(pairs)]
    requests_df = create_df(
        spark, "person string, email string, turn int", requests + requests[:3]
    )
    granted = grant_requests(requests_df, ("person", "email"), ["turn"])
    return sorted(
        collect_sorted_tuples(granted), key=lambda request: request[2]
    ), sequential.match_greedily(requests)


def test_rejected_request_does_not_reserve_keys(spark):
    granted, _ = run_greedy_matching(
        spark,
        [("A", "x"), ("B", "x"), ("B", "y"), ("A", "z"), ("C", None), ("D", None)],
    )
    assert granted == [("A", "x", 0), ("B", "y", 2), ("C", None, 4), ("D", None, 5)]


def test_matching_with_empty_input(spark):
    assert run_greedy_matching(spark, []) == ([], [])


def test_matching_with_chains_hot_keys_and_random_pairs(spark, any_task_size):
    rng = random.Random(5)
    chain = [(f"c{(step + 1) // 2}", f"m{step // 2}") for step in range(36)]
    random_pairs = [
        (f"p{rng.randrange(70)}", rng.choice([None, "hot", f"e{rng.randrange(30)}"]))
        for _ in range(150)
    ]
    granted, expected = run_greedy_matching(spark, chain + random_pairs)
    assert granted == expected


@pytest.fixture
def passes(monkeypatch):
    """Capture the DataFrame written by each graph contraction pass."""
    outputs, original_fn = [], chains._followed
    monkeypatch.setattr(
        chains, "_followed", lambda df: outputs.append(original_fn(df)) or outputs[-1]
    )
    return outputs


def test_million_request_chain_is_distributed_across_tasks(spark, passes):
    requests = spark.range(1_000_000).selectExpr(
        "(id + 1) DIV 2 AS person", "id DIV 2 AS email", "id AS turn"
    )
    granted = (
        grant_requests(requests, ("person", "email"), ["turn"])
        .select("turn")
        .toArrow()["turn"]
        .to_pylist()
    )
    expected = sequential.match_greedily(
        ((seq + 1) // 2, seq // 2, seq) for seq in range(1_000_000)
    )
    assert sorted(granted) == [seq for _, _, seq in expected]
    assert len(passes) <= 5 and len(passes[0].inputFiles()) > 1
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(passes[0].groupBy("slice").count())
        )
        <= 100_000
    )


@pytest.mark.parametrize("shape", ["tree", "cycles"])
def test_contraction_matches_sequential_reference(spark, passes, shape):
    rng = random.Random(8)
    pairs = []
    max_keys = [0, 0]
    for step in range(4000):
        pair = [max(key - rng.choice([0, 0, 0, 1, 2]), 0) for key in max_keys]
        if shape == "tree" or rng.random() < 0.6:
            pair[step % 2] = max_keys[step % 2] = max_keys[step % 2] + 1
        pairs.append(
            (
                step + rng.choice([0] * 30 + [-900, 900]),
                pair[0],
                rng.choice([pair[1]] * 99 + [None]),
            )
        )
    requests = [
        (first, second, seq)
        for seq, (_, first, second) in enumerate(sorted(pairs, key=lambda p: p[0]))
    ]
    with session_settings(spark, {GROUP_LIMIT_SETTING: 50}):
        granted = collect_sorted_tuples(
            chains.grant_requests_in_slices(
                create_df(spark, "first int, second int, request int", requests)
            )
        )
    assert sorted(granted, key=lambda request: request[2]) == sequential.match_greedily(
        requests
    )
    assert 1 < len(passes) <= 12


@pytest.mark.parametrize(
    ("small_basket", "block_items"), [(100, 1024), (12, 3), (3, 16)]
)
def test_cooccurrence_is_exact_across_basket_size_thresholds(
    spark, small_basket, block_items
):
    rng = random.Random(11)
    sizes = [70, 60, 55, 20, 14] + [rng.randint(1, 6) for _ in range(70)]
    baskets = [rng.sample(range(80 if size > 6 else 45), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in range(80):
        ranked = sorted(
            (-count, b)
            for (a, b), count in pair_counts.items()
            if a == item and count >= 2
        )
        basket_count = sum(item in basket for basket in baskets)
        expected += [
            (item, rank, b, -neg_count, basket_count)
            for rank, (neg_count, b) in enumerate(ranked[:4], 1)
        ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_df(
        spark, "basket bigint, item bigint", basket_items + basket_items[:50]
    )
    assert (
        collect_sorted_tuples(
            top_cooccurring_items(basket_items_df, 4, small_basket, block_items)
        )
        == expected
    )


def test_cooccurrence_with_thousands_of_items_per_basket(spark):
    incidence = np.random.default_rng(3).integers(2, size=(24, 4000)).astype(float)
    pair_counts = (incidence.T @ incidence).astype(int) * ~np.eye(4000, dtype=bool)
    top_items = np.argsort(-pair_counts, axis=1, kind="stable")[:, :6]
    actual = top_cooccurring_items(
        create_df(spark, "basket bigint, item bigint", np.argwhere(incidence).tolist()),
        6,
    )
    expected = [
        (item, rank + 1, other, pair_counts[item, other])
        for (item, rank), other in np.ndenumerate(top_items)
    ]
    assert collect_sorted_tuples(actual.drop("baskets")) == expected
