"""Check that a trie with attached turns reconstructs its input conversations exactly. All turns are synthetic."""

from stockloom.llm.prefix_trie import PrefixTrie, build_prefix_trie
from stockloom.llm.trie_turns import reconstruct_turns, attach_turns
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_prefix_trie import SCHEMA, make_shared_prefix_rows, in_order
from tests.support import create_df, collect_sorted_tuples


def numbered(rows) -> list[tuple]:
    return [
        (conv_id, turn, *message)
        for conv_id, turns in in_order(rows).items()
        for turn, message in enumerate(turns)
    ]


def test_shared_turns_are_deduplicated_and_round_trip_through_parquet(spark, tmp_path):
    rows = [
        *make_shared_prefix_rows(),
        *(
            (conv_id, turn, "user", text)
            for conv_id in (1, 2)
            for turn, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[
            (3, None, None, None),
            (3, -5, "ab", generate_text(1, 60_000)),
            (None, 0, "user", "lost"),
        ],
        *[(2**62, 0, "user", "twice"), (2**62, 0, "user", "twice")],
    ]
    conflicting_columns = (
        f"'mine' AS {name}" for name in ("digest", "depth", "node", "branch", "_route")
    )
    turns_df = create_df(spark, SCHEMA, rows).selectExpr("*", *conflicting_columns)
    conv_ids_df = create_df(spark, "conv_id long", [(-1000,)])
    for name, df in (
        attach_turns(build_prefix_trie(turns_df, conv_ids_df), turns_df)
        ._asdict()
        .items()
    ):
        df.write.parquet(f"{tmp_path}/{name}")
    trie = PrefixTrie(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in PrefixTrie._fields)
    )

    assert collect_sorted_tuples(reconstruct_turns(trie)) == numbered(rows)
    ((role, text, saved_chars),) = collect_sorted_tuples(
        trie.nodes.filter("depth = 0"), "role", "text", "saved_chars"
    )
    stored_chars = sum(
        len(text)
        for (text,) in collect_sorted_tuples(trie.nodes.filter("depth > 0"), "text")
    )
    assert (role, text) == (None, None) and stored_chars + saved_chars == sum(
        len(row[-1]) for row in numbered(rows)
    )


def test_reconstructs_multi_branch_paths_and_skewed_conversation(spark, small_tasks):
    # Each conversation extends the previous one by one turn, so its path spans the same branches plus one more.
    lengths = {conv_id: conv_id for conv_id in range(1, 14)} | {20: 300}
    rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    turns_df = create_df(
        spark, SCHEMA, [*rows, (30, 0, "user", "x"), (30, 0, "user", "y")]
    )
    reconstructed_rows = collect_sorted_tuples(
        reconstruct_turns(
            attach_turns(build_prefix_trie(turns_df), turns_df), turns_per_piece=16
        )
    )
    assert reconstructed_rows[:-2] == rows and sorted(
        text for *_, text in reconstructed_rows[-2:]
    ) == ["x", "y"]


def test_empty_input(spark):
    turns_df = create_df(spark, SCHEMA, [])
    assert (
        collect_sorted_tuples(
            reconstruct_turns(attach_turns(build_prefix_trie(turns_df), turns_df))
        )
        == []
    )
