"""Build verified clusters from hash buckets using star graphs of candidate edges.

Each bucket member is paired only with the bucket's smallest id, the *hub*, so a bucket of n members
yields n - 1 candidates. This is sufficient for a bucket of true duplicates. If the leaves of a star still
belong to different clusters afterwards, they are compared pairwise in tiles, so no match between two
members of a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length

from stockloom.llm.frames import map_chunks
from stockloom.llm.tiles import (
    Tile,
    compare_in_tiles,
    local_connected_components,
    smallest_reachable,
)
from stockloom.operators.components import connected_components
from stockloom.operators.joins import lookup_join, semi_join, anti_join
from stockloom.runtime import materialize

BLOCK_BYTES = 4 * 2**20

# Per-row overhead added to the payload size. Bounds the rows per block, and therefore a tile's matrix sizes.
_ROW_WEIGHT = 4096


class PairVerifier(Protocol):
    """Checks whether two records match by comparing their binary payloads."""

    def pairs(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a mask of element-wise matches between ``left`` and ``right``."""

    def matrix(
        self, left: pa.Array, right: pa.Array, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return a left-by-right mask of matches among the pairs selected by ``candidate_mask``."""


def build_star_edges(banded: DataFrame) -> DataFrame:
    """Return distinct ``hub, id`` candidate edges from rows listing the ``buckets`` of each ``id``."""
    members = banded.select("id", explode("buckets").alias("bucket"))
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("id").alias("hub"), count("*").alias("size"))
        .filter("size > 1")
    )
    return materialize(
        lookup_join(members, hubs, "bucket", "inner")
        .filter("id != hub")
        .select("hub", "id")
        .distinct()
    )


def get_star_node_ids(star_edges: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of every hub and leaf."""
    return star_edges.selectExpr("explode(array(hub, id)) AS id").distinct()


def build_verified_clusters(
    star_edges: DataFrame,
    payloads: DataFrame,
    verifier: PairVerifier,
    block_bytes: int,
    find_prunable_ids: Callable[[DataFrame], DataFrame] | None = None,
    confirm: Callable[[pa.Scalar, pa.Scalar], bool] | None = None,
) -> DataFrame:
    """Return ``id, component_id`` for every matched record, given a materialized ``id, payload`` table.

    ``find_prunable_ids`` receives ``id, clan, payload`` for the leaves of oversized stars, where ``clan`` is the
    current cluster id. It returns the ``id`` of those that provably match no leaf from another cluster in that
    input, which then skip the tiled comparison. ``confirm`` is an expensive second check on two payloads that
    every match from the verifier must also pass.
    """

    def verify_edges(edges: pa.RecordBatch) -> dict:
        is_match = verifier.pairs(edges["hub_payload"], edges["payload"])
        if confirm:
            rows = np.flatnonzero(is_match)
            is_match[rows] = [
                confirm(edges["hub_payload"][row], edges["payload"][row])
                for row in rows
            ]
        return {
            "hub": edges["hub"].filter(is_match),
            "id": edges["id"].filter(is_match),
        }

    def verify_tile(tile: Tile) -> dict:
        is_match = verifier.matrix(
            tile.left["payload"], tile.right["payload"], tile.wanted
        )
        left, right = np.nonzero(
            _confirm_cross_cluster_edges(tile, is_match, confirm)
            if confirm
            else is_match
        )
        cluster_ids, roots, _ = local_connected_components(
            tile.left["clan"].to_numpy()[left], tile.right["clan"].to_numpy()[right]
        )
        return {"node": cluster_ids, "component": roots}

    edges = lookup_join(
        star_edges, payloads.toDF("hub", "hub_payload").hint("merge"), "hub"
    ).join(payloads.hint("merge"), "id")
    components = connected_components(
        map_chunks(edges, verify_edges, "hub long, id long", by="payload")
    )

    leaves = star_edges.join(components.toDF("id", "clan"), "id", "left").selectExpr(
        "hub", "id", "coalesce(clan, id) AS clan"
    )
    unresolved_hubs = (
        leaves.groupBy("hub")
        .agg((F.min("clan") < F.max("clan")).alias("mixed"))
        .filter("mixed")
    )
    unresolved_leaves = materialize(
        lookup_join(leaves, unresolved_hubs, "hub", "left_semi").withColumnRenamed(
            "hub", "bucket"
        )
    )
    oversized_buckets = (
        unresolved_leaves.groupBy("bucket")
        .count()
        .filter(col("count") * _ROW_WEIGHT > block_bytes)
    )
    if find_prunable_ids and not oversized_buckets.isEmpty():
        prune_candidates = semi_join(
            unresolved_leaves, oversized_buckets.select("bucket")
        )
        prunable_ids = find_prunable_ids(
            prune_candidates.select("id", "clan")
            .distinct()
            .join(payloads.hint("merge"), "id")
        )
        unresolved_leaves = materialize(
            anti_join(
                unresolved_leaves,
                semi_join(prune_candidates, prunable_ids).select("id", "bucket"),
            )
        )
    members = unresolved_leaves.join(
        payloads.withColumn("weight", length("payload") + _ROW_WEIGHT).hint("merge"),
        "id",
    )
    cross_cluster_edges = compare_in_tiles(
        members, verify_tile, "node long, component long", block_bytes
    )
    return smallest_reachable(components.unionByName(cross_cluster_edges))


def _confirm_cross_cluster_edges(
    tile: Tile,
    candidate_mask: np.ndarray,
    confirm: Callable[[pa.Scalar, pa.Scalar], bool],
) -> np.ndarray:
    """Confirm candidate edges, skipping redundant ones between clusters that are already connected."""
    left, right = (side["payload"] for side in (tile.left, tile.right))
    cluster_ids = np.concatenate(
        [side["clan"].to_numpy() for side in (tile.left, tile.right)]
    )
    confirmed = np.zeros_like(candidate_mask)
    right_cluster_ids = cluster_ids[len(left) :]
    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        columns = np.flatnonzero(candidate_mask[row])
        while len(columns := columns[right_cluster_ids[columns] != cluster_ids[row]]):
            column, columns = columns[0], columns[1:]
            if confirm(left[row], right[column]):
                confirmed[row, column] = True
                cluster_ids[cluster_ids == right_cluster_ids[column]] = cluster_ids[row]
    return confirmed
