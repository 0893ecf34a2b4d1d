"""Compare the conversation trie with a reference trie built from full prefixes. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from stockloom.llm import queries
from stockloom.llm.prefix_trie import _build_segments, build_prefix_trie
from stockloom.runtime import session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    stored,
    collect_sorted_tuples,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def build_reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    conv_ids_by_path = defaultdict(list)
    subtree_paths = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_path[tuple(turns[:depth])].append(conv_id)
    for path in conv_ids_by_path:
        for depth in range(len(path) + 1):
            subtree_paths[path[:depth]].append(path)
    return [
        {
            "conv_id": ids[0],
            "depth": len(path),
            "parent_conv_id": conv_ids_by_path[path[:-1]][0] if path else None,
            "n_convs": len(ids),
            "n_children": sum(
                len(descendant) == len(path) + 1 for descendant in subtree_paths[path]
            ),
            "n_leaves": sum(
                len(subtree_paths[descendant]) == 1
                for descendant in subtree_paths[path]
            ),
            "saved_chars": sum(
                (len(conv_ids_by_path[descendant]) - 1) * len(descendant[-1][1])
                for descendant in subtree_paths[path]
                if descendant
            ),
            "ends": [
                conv_id for conv_id in ids if len(conversations[conv_id]) == len(path)
            ],
        }
        for path, ids in conv_ids_by_path.items()
    ]


def in_order(rows) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    normalized_rows = [
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def collect_trie_rows(trie) -> list[dict]:
    conv_ids_by_end_node = defaultdict(list)
    for node, ids in collect_sorted_tuples(trie.ends):
        conv_ids_by_end_node[node] += ids
    rows = collect_records(trie.nodes.drop("parent"))
    return [{"ends": conv_ids_by_end_node[row.pop("node")]} | row for row in rows]


def make_shared_prefix_rows() -> list[tuple]:
    """Generate rows with few distinct turns, so most nodes are shared. A third of the conversations are identical."""
    rng, rows = random.Random(3), []
    for conv_id in range(-40, 200):
        turns = [("user", "hi"), ("bot", "hello"), ("user", "bye")]
        if conv_id % 3:
            turns = [
                (rng.choice(["user", "bot"]), rng.choice(["hi", "é😀"]))
                for _ in range(rng.randint(1, 9))
            ]
        rows += [
            (7 * conv_id, 10 * turn, *message) for turn, message in enumerate(turns)
        ]
    return rows


@pytest.mark.parametrize("shard_conversations, segment_turns", [(1024, 64), (7, 2)])
def test_trie_is_independent_of_shard_and_segment_size(
    spark, shard_conversations, segment_turns
):
    rows = make_shared_prefix_rows()
    conv_ids_df = create_df(
        spark, "conv_id long", [(-1000,), (3,), (3,), (7,), (None,)]
    )
    trie = build_prefix_trie(
        create_df(spark, SCHEMA, rows), conv_ids_df, shard_conversations, segment_turns
    )
    assert_same_rows(
        collect_trie_rows(trie),
        build_reference_trie(in_order(rows) | {-1000: [], 3: []}),
    )
    assert (
        max(len(ids) for _, ids in collect_sorted_tuples(trie.ends))
        <= shard_conversations
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        *(
            (conv_id, turn, "user", text)
            for conv_id in (1, 2)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, long_text])
        ),
        *[
            (3, None, None, None),
            (3, -5, "ab", "c"),
            (4, 0, "", ""),
            (4, 1, "a", "bc"),
            (None, 0, "user", "lost"),
        ],
        *[
            (2**62, 0, "user", "twice"),
            (2**62, 0, "user", "twice"),
            (-(2**62), 9, "user", "twice"),
        ],
    ]
    conflicting_columns = "node parent depth position digest chars high low turns shared n_leaves _slice _route".split()
    turns_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )
    assert_same_rows(
        collect_trie_rows(build_prefix_trie(turns_df, turns_df)),
        build_reference_trie(in_order(rows)),
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 5, "user", "y"),
        (2, 5, "user", "x"),
    ]
    assert collect_sorted_tuples(
        build_prefix_trie(create_df(spark, SCHEMA, rows)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


def test_skewed_conversation_matches_reference(spark, small_tasks):
    rows = [
        (conv_id, turn, "user", "ok")
        for conv_id, n_turns in [(5, 400), (2, 130), (9, 64)]
        for turn in range(n_turns)
    ]
    rows.append((2, 130, "user", "no"))
    assert_same_rows(
        collect_trie_rows(build_prefix_trie(create_df(spark, SCHEMA, rows))),
        build_reference_trie(in_order(rows)),
    )


def test_segments_of_one_conversation_are_distributed_across_tasks(spark, small_tasks):
    turns_df = spark.range(4000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'ok' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        segments_per_task = collect_sorted_tuples(
            _build_segments(turns_df, None, 8).groupBy("_metadata.file_name").count(),
            "count",
        )
    assert (
        sum(count for (count,) in segments_per_task) == 500
        and segments_per_task[-1][0] < 250
    )


def test_empty_input(spark):
    assert collect_trie_rows(build_prefix_trie(create_df(spark, SCHEMA, []))) == []


def test_query_matches_reference(spark, sample_data):
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in stored(sample_data, "conversations")
    ]
    expected = build_reference_trie(in_order(rows))
    for node in expected:
        del node["ends"]
    assert_same_rows(queries.conversation_prefixes(spark, sample_data), expected)
