"""Build a prefix trie of conversations and measure the savings from storing or computing each shared prefix once.

Conversations are sharded by id, so a very common first turn or whole conversation does not cause skew. Each shard
builds an inverted index from (position, turn) to a bitset of its matching conversations, and traverses its part of
the trie depth first by intersecting a node's bitset with those postings (the vertical bitmaps of Ayres, Flannick,
Gehrke and Yiu, KDD 2002). Spark then aggregates the partial nodes across shards.

A node's key is the sum of its turns' 128-bit digests, each salted with its position. A shard can therefore
start at any depth, and a very long conversation is split into *segments* that are processed by different tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloom.llm.arrays import chunk_slices
from stockloom.operators.joins import lookup_join
from stockloom.operators.ordering import find_hot_groups, build_ordered_groups
from stockloom.runtime import materialize, self_cleaning, ship_package

SHARD_CONVERSATIONS = 1024
SEGMENT_TURNS = 64

TURN_DIGEST = (
    "unhex(sha2(concat(sha2(coalesce(role, ''), 256), coalesce(text, '')), 256))"
)

_PARTIAL_NODE_SCHEMA = (
    "node binary, parent binary, depth bigint, chars_before bigint, conv_id bigint, n_convs bigint, "
    "ends array<bigint>, own_shared bigint, shared bigint, n_leaves bigint"
)


class PrefixTrie(NamedTuple):
    """The nodes of a trie and the conversations that end at each node.

    ``nodes`` has the binary keys ``node`` and ``parent``, the minimum conversation id of the node (``conv_id``) and
    of its parent (``parent_conv_id``), ``depth``, ``n_convs``, ``n_children``, and two subtree totals: ``n_leaves``
    and ``saved_chars``. The latter sums the length of each node's last turn, in code points, times ``n_convs - 1``.

    ``ends`` has ``node`` and an ascending ``conv_ids`` list per shard. A node's lists cover disjoint id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_conversations: int = SHARD_CONVERSATIONS,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows. Each distinct prefix of d turns is a node at depth d.

    Turns are equal if their role and text match. ``conversations`` may supply additional ``conv_id`` values; those
    without turns end at the root. Only digests are shuffled, so text of any length is read once and never moved.

    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. A null ``turn`` sorts
    first, ties are broken by digest, and duplicate rows count as repeated turns. Other columns are ignored. If there
    are no conversations, the trie has no nodes, not even a root.
    """
    segments = _build_segments(turns, conversations, segment_turns)
    parts = _build_partial_nodes(
        segments.selectExpr("*", "0L AS shared", "0L AS n_leaves"), shard_conversations
    )
    ends = parts.where("size(ends) > 0").selectExpr("node", "ends AS conv_ids")
    return PrefixTrie(_merge_partial_nodes(segments, parts, shard_conversations), ends)


@self_cleaning
def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Split each conversation's ``turns`` into bounded segments with their starting depth, key and code point offset.

    A trailing sentinel row marks each conversation's last segment, and produces an empty segment if it has no turns.
    """
    hashed_turns = materialize(
        turns.where("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) conv_id",
            "turn",
            f"{TURN_DIGEST} AS digest",
            "bigint(length(coalesce(text, ''))) chars",
        )
    )
    ids = hashed_turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.selectExpr("bigint(conv_id)").dropna())
    with_sentinels = hashed_turns.unionByName(
        ids.distinct().withColumn("closes", lit(True)), allowMissingColumns=True
    )
    hot_groups = find_hot_groups(hashed_turns, ["conv_id"])
    numbered = (
        build_ordered_groups(
            with_sentinels, ["conv_id"], ["closes", "turn", "digest"], hot_groups
        )
        .numbered("position")
        .result()
    )
    salted_hashes = "xxhash64(position, substring(digest, 1, 16)), xxhash64(position, substring(digest, 17, 16))"
    steps = numbered.selectExpr(
        "conv_id",
        f"greatest(position - if(closes, 2, 1), 0) DIV {segment_turns} * {segment_turns} AS depth",
        f"if(closes, NULL, array(position, {salted_hashes}, chars)) AS step",
    )
    terms = {
        "high": "CAST(step[1] AS decimal(20))",
        "low": "CAST(step[2] AS decimal(20))",
        "chars": "step[3]",
    }
    segments = steps.groupBy("conv_id", "depth").agg(
        expr("sort_array(collect_list(step)) AS turns"),
        expr("bool_or(step IS NULL) AS is_last"),
        *(
            expr(f"coalesce(sum({term}), 0) AS own_{name}")
            for name, term in terms.items()
        ),
    )
    segment_totals = {name: col(f"own_{name}") for name in terms}
    cumulative = (
        build_ordered_groups(segments, ["conv_id"], ["depth"], hot_groups)
        .running_sums(**segment_totals)
        .result()
    )
    offset_exprs = (f"{name} - own_{name} AS {name}" for name in terms)
    return cumulative.selectExpr(
        "conv_id", "depth", "turns", "is_last", "chars AS chars_after", *offset_exprs
    )


@self_cleaning
def _merge_partial_nodes(
    segments: DataFrame, parts: DataFrame, shard_conversations: int
) -> DataFrame:
    """Merge partial nodes across shards. Subtree totals are summed over a node's members to avoid a pass per level.

    Each node is owned by its member with the lowest id. A conversation therefore contributes at most one leaf, and
    saves the turns before the first node it owns. The shards are traversed again with these two weights attached
    to each conversation.
    """
    node_owners = parts.groupBy("node", "chars_before").agg(
        F.min("conv_id").alias("conv_id"),
        expr("sum(n_convs - size(ends)) = 0 AS is_leaf"),
    )
    # A conversation that owns no node saves all of its turns.
    conversation_lengths = segments.where("is_last").selectExpr(
        "conv_id", "chars_after AS chars_before"
    )
    per_conversation = node_owners.unionByName(
        conversation_lengths, allowMissingColumns=True
    ).groupBy("conv_id")
    weights = per_conversation.agg(
        expr("min(chars_before) AS shared"), expr("count_if(is_leaf) AS n_leaves")
    )
    weighted_segments = materialize(lookup_join(segments, weights, "conv_id"))
    nodes = materialize(
        _build_partial_nodes(weighted_segments, shard_conversations)
        .groupBy("node", "parent", "depth", "chars_before")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("n_leaves").alias("n_leaves"),
            expr(
                "sum(shared) - min_by(own_shared, conv_id) - (sum(n_convs) - 1) * chars_before AS saved_chars"
            ),
        )
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    with_counts = nodes.join(child_counts, "node", "left").fillna(0, "n_children")
    return lookup_join(
        with_counts,
        nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
        "parent",
    ).select(
        "node",
        "parent",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_chars",
    )


@self_cleaning
def _build_partial_nodes(segments: DataFrame, shard_conversations: int) -> DataFrame:
    """Build each shard's partial nodes. A shard holds consecutive segments, ordered by depth and conversation id."""
    ship_package(segments.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_NODE_SCHEMA))

    def traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in chunk_slices(batch["turns"], 2**16)
            for row in batch[chunk].to_pylist()
        )
        for shard in batched(rows, shard_conversations):
            yield pa.RecordBatch.from_pylist(
                [vars(part) for part in _ShardIndex(shard).parts()], arrow_schema
            )

    sorted_segments = segments.repartitionByRange(
        "depth", "conv_id"
    ).sortWithinPartitions("depth", "conv_id")
    return sorted_segments.mapInArrow(traverse_shards, _PARTIAL_NODE_SCHEMA)


@dataclass
class _PartialNode:
    """One shard's partial aggregate for a node. ``shared`` and ``n_leaves`` are the summed weights of its members."""

    node: bytes
    parent: bytes | None
    depth: int
    chars_before: int
    conv_id: int
    n_convs: int
    ends: list[int]
    own_shared: int
    shared: int
    n_leaves: int


class _ShardIndex:
    """A vertical bitmap index over one shard's segments. Bit i of a bitset represents the i-th segment."""

    def __init__(self, segments: tuple[dict, ...]) -> None:
        self.segments = segments
        self.entries = defaultdict(int)
        self.postings = defaultdict(int)
        self.stops = defaultdict(int)
        for index, segment in enumerate(segments):
            self.entries[
                segment["depth"],
                _node_key(segment["high"], segment["low"]),
                segment["chars"],
            ] |= (
                1 << index
            )
            self.stops[segment["depth"] + len(segment["turns"])] |= 1 << index
            for position, high, low, _ in segment["turns"]:
                self.postings[position, high, low] |= 1 << index

    def parts(self) -> Iterator[_PartialNode]:
        for (depth, key, chars), members in self.entries.items():
            # Skip the start node of continuation segments: the shards holding the preceding segments emit it.
            yield from self._subtree(members, depth, key, chars)[1 if depth else 0 :]

    def _subtree(
        self, members: int, start_depth: int, key: int, chars: int
    ) -> list[_PartialNode]:
        visited = []
        stack = [(None, members, start_depth, key, chars, chars)]
        while stack:
            parent, members, depth, key, chars_before, chars = stack.pop()
            first_segment, ending_segments = self._first(members), list(
                self._listed(members & self.stops[depth])
            )
            part = _PartialNode(
                node=key.to_bytes(16),
                parent=parent and parent.node,
                depth=depth,
                chars_before=chars_before,
                conv_id=first_segment["conv_id"],
                n_convs=members.bit_count(),
                ends=[
                    segment["conv_id"]
                    for segment in ending_segments
                    if segment["is_last"]
                ],
                own_shared=first_segment["shared"],
                shared=sum(segment["shared"] for segment in ending_segments),
                n_leaves=sum(segment["n_leaves"] for segment in ending_segments),
            )
            visited.append((part, parent))
            remaining = members & ~self.stops[depth]
            while remaining:
                position, high, low, length = self._first(remaining)["turns"][
                    depth - start_depth
                ]
                child_members = members & self.postings[position, high, low]
                stack.append(
                    (
                        part,
                        child_members,
                        position,
                        _node_key(high, low, key),
                        chars,
                        chars + length,
                    )
                )
                remaining ^= child_members
        for part, parent in reversed(visited[1:]):
            parent.shared += part.shared
            parent.n_leaves += part.n_leaves
        return [part for part, _ in visited]

    def _first(self, members: int) -> dict:
        return self.segments[(members & -members).bit_length() - 1]

    def _listed(self, members: int) -> Iterator[dict]:
        while members:
            yield self._first(members)
            members &= members - 1


def _node_key(high: int | Decimal, low: int | Decimal, parent_key: int = 0) -> int:
    return (parent_key + (int(high) << 64) + int(low)) % 2**128
