"""Store each turn's text once per node of a conversation trie, and reconstruct the conversations from it.

Nodes that share the same minimum conversation id form a *branch*, a contiguous path. A conversation consists of a few
branch segments, so reconstruction takes a number of joins logarithmic in the segment count rather than one per turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from stockloom.llm.prefix_trie import TURN_DIGEST, PrefixTrie
from stockloom.operators.joins import lookup_join
from stockloom.operators.ordering import build_ordered_groups
from stockloom.runtime import materialize, self_cleaning, get_shuffle_partitions

TURNS_PER_CHUNK = 4096


def attach_turns(trie: PrefixTrie, turns: DataFrame) -> PrefixTrie:
    """Add the ``role`` and ``text`` of each node's last turn, using the ``turns`` the trie was built from.

    Both are null for the root. Irregular rows are handled as in ``build_prefix_trie``. Identical turns are
    deduplicated map-side, so even a very common text is shuffled only once per task.
    """
    hashed_turns = turns.filter("conv_id IS NOT NULL").withColumn(
        "digest", expr(TURN_DIGEST)
    )
    digests = materialize(
        hashed_turns.selectExpr("bigint(conv_id) AS conv_id", "turn", "digest")
    )
    digests_by_depth = (
        build_ordered_groups(digests, ["conv_id"], ["turn", "digest"])
        .numbered("depth")
        .result()
        .drop("turn")
    )
    texts = hashed_turns.selectExpr(
        "digest", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    ).distinct()
    nodes = lookup_join(
        trie.nodes.join(digests_by_depth, ["conv_id", "depth"], "left"), texts, "digest"
    )
    return trie._replace(
        nodes=materialize(nodes.select(*trie.nodes.columns, "role", "text"))
    )


def reconstruct_turns(
    trie: PrefixTrie, turns_per_piece: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return ``conv_id, turn, role, text`` for all conversations in a trie produced by ``attach_turns``.

    Turns are numbered from 0. A null role or text is returned as an empty string, and a conversation without turns
    produces no rows. Long conversations are split into chunks and distributed across tasks.
    """
    nodes = trie.nodes.filter("depth > 0").withColumnRenamed("conv_id", "branch")
    branch_aggs = F.min("depth").alias("first"), min_by(
        "parent_conv_id", "depth"
    ).alias("above")
    branches = materialize(nodes.groupBy("branch").agg(*branch_aggs))
    end_nodes = trie.ends.selectExpr("node", "explode(conv_ids) AS conv_id")
    last_segments = materialize(
        lookup_join(
            end_nodes, nodes.selectExpr("node", "branch", "depth last"), "node", "inner"
        ).drop("node")
    )
    ancestor_segments = lookup_join(
        last_segments.drop("last"), _find_branch_ancestors(branches), "branch", "inner"
    )
    segments = last_segments.unionByName(
        ancestor_segments.selectExpr("conv_id", "above AS branch", "last")
    )

    segment_ranges = lookup_join(segments, branches.drop("above"), "branch", "inner")
    chunks = segment_ranges.withColumn(
        "first", expr(f"explode(sequence(first, last, {turns_per_piece}L))")
    )
    depths = expr(
        f"explode(sequence(first, least(first + {turns_per_piece - 1}, last)))"
    )
    turn_keys = chunks.repartition(
        get_shuffle_partitions(chunks.sparkSession), "conv_id", "first"
    ).withColumn("depth", depths)
    turns = lookup_join(
        turn_keys,
        nodes.select("branch", "depth", "role", "text"),
        ["branch", "depth"],
        "inner",
    )
    return turns.selectExpr("conv_id", "depth - 1 AS turn", "role", "text")


@self_cleaning
def _find_branch_ancestors(branches: DataFrame) -> DataFrame:
    """Return each branch's ancestors (``above``) and the ``last`` depth its path from the root shares with each."""
    paths = branches.filter("first > 1").selectExpr(
        "branch", "above", "first - 1 AS last", "1L AS hops"
    )
    max_hops = 1
    while True:
        frontier = paths.filter(col("hops") == max_hops).selectExpr(
            "branch AS origin", "above AS branch"
        )
        joined = lookup_join(frontier, paths, "branch", "inner")
        new_paths = materialize(
            joined.selectExpr(
                "origin AS branch", "above", "last", f"hops + {max_hops} AS hops"
            )
        )
        if new_paths.isEmpty():
            return paths.drop("hops")
        paths = paths.union(new_paths)
        max_hops = 2 * max_hops
