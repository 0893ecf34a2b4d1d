"""Near-duplicate embedding detection with E8 lattice LSH (Jégou, Amsaleg, Schmid and Gros, ICASSP 2008).

Each hash table randomly projects the unit vectors onto 8-dimensional blocks and quantizes each block to its
nearest E8 point. A vector is assigned to that cell and probes the nearest neighbouring cells. Only ids and 256-bit
SimHash codes (Charikar, STOC 2002) are shuffled to the cells, where rows with similar codes form candidate groups.

Embeddings are joined back only for candidates, once per distinct group regardless of how many cells produced it.
Each task verifies candidates by exact cosine similarity and emits only edge counts and a spanning forest. A pair
is counted only in the first group it shares, which avoids double counting.

Both stages run in multiple passes. Each pass deletes its shuffle files before the next starts, so disk usage
does not grow with the number of tables.

Vectors within half the threshold angle of the same centroid are guaranteed to match each other. Preclustering
around centroids found in a sample avoids pairwise comparisons within very large groups of duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from stockloom.llm import arrays
from stockloom.llm.frames import map_chunks
from stockloom.llm.tiles import (
    Tile,
    compare_in_tiles,
    local_connected_components,
    intersection_sizes,
    smallest_reachable,
)
from stockloom.operators.joins import lookup_join, union_all
from stockloom.runtime import materialize, self_cleaning

# Per-dimension variance of a point uniformly distributed in an E8 cell (Conway and Sloane).
_CELL_VARIANCE = 929 / 12960

# Minimum and maximum number of cells per block. Higher cell counts require more blocks.
_CELLS_PER_BLOCK = (16, 1024)
_CALIBRATION_PAIRS = 4096
_MIN_SAMPLED_DUPLICATES = 4

_SIMHASH_BITS = 256
# Fraction of the false negative budget (1 - recall) allocated to the SimHash filter. The lattice gets the rest.
_SIMHASH_MISS_RATE = 0.1

# Batch sizes small enough for each batch's arrays to fit in the CPU cache.
_PAIRS_PER_STEP = 2**14
_VECTORS_PER_STEP = 256

# Approximate shuffle volume per pass, in copies of the dataset, and the size of a cell entry, in vector components.
_REPLICAS_PER_PASS = 2
_ENTRY_COMPONENTS = 16


@self_cleaning
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    probes: int = 3,
    cell_rows: int = 512,
    block_rows: int = 2048,
    sample_rows: int = 2048,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows by linking pairs with double-precision cosine similarity >= ``threshold``.

    Pairs below the threshold are never linked. At any dataset size, a pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. The lattice is tuned so that a vector
    collides with about ``cell_rows`` unrelated vectors per cell, with enough tables to reach the target recall.
    ``probes`` is the number of neighbouring cells probed per table, ``block_rows`` bounds memory per task, and
    ``sample_rows`` limits the sample used to find centroids.

    Returns one row per id: ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Null, empty and zero vectors are never linked, nor are vectors containing null, NaN or infinity, or pairs with
    different dimensions. Rows with a null id are dropped. For duplicate ids, the smallest valid vector is used.
    Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vectors = _assign_preclusters(embeddings, threshold, sample_rows)
    valid_vectors = vectors.filter("embedding IS NOT NULL")
    preclustered = vectors.filter("in_ball")
    num_vectors, avg_dim = valid_vectors.selectExpr(
        "count(*)", "coalesce(avg(size(embedding)), 0)"
    ).first()
    simhash_miss_rate = _SIMHASH_MISS_RATE * (1 - recall)
    lattice = LatticeLSH.tuned(
        num_vectors * (probes + 1) / cell_rows,
        probes,
        threshold,
        recall + simhash_miss_rate,
    )
    tables_per_pass = math.ceil(
        _REPLICAS_PER_PASS * max(avg_dim, 1) / (_ENTRY_COMPONENTS * (probes + 1))
    )
    candidates = _find_candidates(
        valid_vectors,
        lattice,
        tables_per_pass,
        max_hamming_distance(threshold, simhash_miss_rate),
        block_rows,
    )

    preclusters = preclustered.groupBy("clan").agg(
        (count("*") - 1).alias("links"), F.min("id").alias("root")
    )
    edge_dfs = [
        materialize(
            lookup_join(preclustered, preclusters, "clan").select("id", "root", "links")
        )
    ]
    members = candidates.selectExpr(
        "*", "posexplode(groups) AS (earlier, bucket)"
    ).selectExpr(
        "bucket",
        "id",
        "clan",
        "embedding",
        "slice(groups, 1, earlier) AS earlier_groups",
        "1 AS weight",
    )
    num_passes = math.ceil(members.count() / max(_REPLICAS_PER_PASS * num_vectors, 1))
    find_edges = partial(_find_tile_edges, threshold)
    for pass_index in range(num_passes):
        pass_members = members.filter(pmod("bucket", lit(num_passes)) == pass_index)
        edge_dfs.append(
            materialize(
                compare_in_tiles(
                    pass_members,
                    find_edges,
                    "id long, root long, links long",
                    block_rows,
                )
            )
        )
    edges = union_all(edge_dfs)

    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = vectors.join(link_counts, "id", "left").join(
        smallest_reachable(edges.select("id", "root")), "id", "left"
    )
    component_expr = "coalesce(component_id, id)"
    return labelled.selectExpr(
        "id AS vec_id",
        "coalesce(links, 0) AS n_links",
        f"{component_expr} AS component_id",
        f"id = {component_expr} AS kept",
    )


@dataclass(frozen=True)
class LatticeLSH:
    """``tables`` hash tables, each with ``blocks`` E8 lattices over Gaussian projections of standard deviation ``scale``."""

    blocks: int
    scale: float
    probes: int
    tables: int = 1

    @classmethod
    def tuned(
        cls, cells: float, probes: int, threshold: float, recall: float
    ) -> LatticeLSH:
        """Tune the tables to reach ``recall``, with a collision rate of about ``1 / cells`` for unrelated vectors.

        Regardless of the data, the projections of two vectors are Gaussians with correlation equal to their cosine
        similarity. Simulating such pairs therefore estimates the recall of a single table at the threshold.
        """
        cells = max(cells, _CELLS_PER_BLOCK[0])
        num_blocks = math.ceil(math.log(cells, _CELLS_PER_BLOCK[1]))
        single_table = cls(
            num_blocks,
            math.sqrt(cells ** (1 / (4 * num_blocks)) / (4 * math.pi) - _CELL_VARIANCE),
            probes,
        )
        left, noise = single_table.scale * _random_normal(
            0, 2, _CALIBRATION_PAIRS, 8 * num_blocks
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        shifts = 2 * arrays.random_uniform(1, *left.shape)
        left_keys = single_table._probed_cells(left + shifts)
        right_keys = single_table._probed_cells(right + shifts)
        num_misses = np.count_nonzero(
            (left_keys[:, :, None] != right_keys[:, None, :]).all(axis=(1, 2))
        )
        miss_rate = (num_misses + 1) / (_CALIBRATION_PAIRS + 2)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the cell keys of each unit vector in the given hash table."""
        seed = 2 * (unit_vectors.shape[1] << 16 | table)
        projected = (
            self.scale
            * unit_vectors
            @ _random_normal(seed, unit_vectors.shape[1], 8 * self.blocks)
        )
        shifted = projected + 2 * arrays.random_uniform(seed + 1, 8 * self.blocks)
        batches = np.array_split(shifted, math.ceil(len(shifted) / _VECTORS_PER_STEP))
        keys = np.concatenate([self._probed_cells(points) for points in batches])
        return arrays.mix64(keys + seed).view(np.int64)

    def _probed_cells(self, points: np.ndarray) -> np.ndarray:
        """Return linear hashes of each point's cell and of the nearest cells that differ from it in one block."""
        blocks, roots = points.reshape(-1, 8), e8_roots()
        nearest = nearest_e8_point(blocks)
        weights = arrays.random_uint64(2, self.blocks, 8).view(np.int64)
        base_keys = (2 * nearest).astype(np.int64).reshape(
            len(points), -1
        ) @ weights.ravel()
        key_deltas = (weights @ (2 * roots).astype(np.int64).T).ravel()
        # All roots have the same norm, so the largest dot products with the residual give the nearest cells.
        scores = ((blocks - nearest) @ roots.T).reshape(len(points), -1)
        cell_keys = [base_keys]
        for _ in range(self.probes):
            closest = scores.argmax(axis=1)
            scores[np.arange(len(points)), closest] = -np.inf
            cell_keys.append(base_keys + key_deltas[closest])
        return np.column_stack(cell_keys)


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Quantize to the nearest E8 point: all integers or all half-integers, with an even sum (Conway and Sloane, 1982)."""

    def round_to_even_sum(targets: np.ndarray) -> np.ndarray:
        rounded = np.rint(targets)
        odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
        max_error_cols = np.abs(targets[odd_rows] - rounded[odd_rows]).argmax(axis=1)
        rounded[odd_rows, max_error_cols] += np.where(
            targets[odd_rows, max_error_cols] > rounded[odd_rows, max_error_cols], 1, -1
        )
        return rounded

    integer_points = round_to_even_sum(points)
    half_integer_points = round_to_even_sum(points - 0.5) + 0.5
    integer_is_closer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(integer_is_closer[:, None], integer_points, half_integer_points)


@cache
def e8_roots() -> np.ndarray:
    """Return the 240 shortest vectors of E8, which are the offsets from a cell to its adjacent cells."""
    candidates = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return candidates[
        (np.square(candidates).sum(axis=1) == 2) & (candidates.sum(axis=1) % 2 == 0)
    ]


def simhash_codes(unit_vectors: np.ndarray) -> np.ndarray:
    """Pack random projection signs into 64-bit words. Two vectors differ in each bit with probability angle / π."""
    dim = unit_vectors.shape[1]
    return np.packbits(
        unit_vectors @ _random_normal(-dim, dim, _SIMHASH_BITS) > 0, axis=1
    ).view(np.uint64)


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``."""
    flip_prob = math.acos(threshold) / math.pi
    tail_prob = 0.0
    for bits in range(_SIMHASH_BITS, 0, -1):
        tail_prob += (
            math.comb(_SIMHASH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (_SIMHASH_BITS - bits)
        )
        if tail_prob > miss_rate:
            return bits
    return 0


@self_cleaning
def _assign_preclusters(
    embeddings: DataFrame, threshold: float, sample_rows: int
) -> DataFrame:
    """Return each ``id`` with its valid ``embedding``, if any, and its precluster id (``clan``).

    Vectors assigned to the same centroid share a precluster id and have ``in_ball`` set.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    by_id = (
        embeddings.filter("vec_id IS NOT NULL")
        .selectExpr("bigint(vec_id) AS id", "embedding")
        .groupBy("id")
    )
    vectors = materialize(
        by_id.agg(expr(f"min(embedding) FILTER (WHERE {is_valid}) AS embedding"))
    )
    sample = (
        vectors.filter("embedding IS NOT NULL")
        .orderBy(xxhash64("id"))
        .limit(sample_rows)
    )
    centroids = _find_centroids(sample.toArrow(), threshold)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_batch(batch: pa.RecordBatch) -> dict:
        precluster_ids = batch["id"].to_numpy().copy()
        in_ball = np.zeros(len(batch), bool)
        for indices, unit_vectors in _unit_vectors_by_dimension(batch["embedding"]):
            if (dim := unit_vectors.shape[1]) in centroids:
                in_radius = unit_vectors @ centroids[dim].T >= half_angle_cosine
                in_ball[indices] = matched = in_radius.any(axis=1)
                precluster_ids[indices[matched]] = arrays.random_uint64(
                    dim, in_radius.shape[1]
                ).view(np.int64)[in_radius[matched].argmax(axis=1)]
        return {
            "id": batch["id"],
            "embedding": batch["embedding"],
            "clan": precluster_ids,
            "in_ball": in_ball,
        }

    return map_chunks(
        vectors,
        assign_batch,
        f"{vectors.schema.toDDL()}, clan long, in_ball boolean",
        by="embedding",
    )


@self_cleaning
def _find_candidates(
    vectors: DataFrame,
    lattice: LatticeLSH,
    tables_per_pass: int,
    max_bits: int,
    block_rows: int,
) -> DataFrame:
    """Return vectors with a SimHash match in any cell, each with its sorted candidate ``groups`` (at most two per cell)."""
    table_batches = batched(range(lattice.tables), tables_per_pass)
    memberships = union_all(
        _search_hash_tables(vectors, lattice, tables, max_bits, block_rows)
        for tables in table_batches
    )
    groups = memberships.groupBy("id").agg(
        expr("sort_array(collect_set(name)) AS groups")
    )
    return vectors.join(groups.hint("shuffle_hash"), "id")


@self_cleaning
def _search_hash_tables(
    vectors: DataFrame,
    lattice: LatticeLSH,
    tables: Sequence[int],
    max_bits: int,
    block_rows: int,
) -> DataFrame:
    """Return the ``id`` and group key (``name``) of each candidate in ``tables``. Each vector is hashed once per table."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        cells = np.empty((len(batch), len(tables) * (lattice.probes + 1)), np.int64)
        codes = np.empty((len(batch), _SIMHASH_BITS // 64), np.uint64)
        for indices, unit_vectors in _unit_vectors_by_dimension(batch["embedding"]):
            cells[indices], codes[indices] = np.hstack(
                [lattice.cells(unit_vectors, table) for table in tables]
            ), simhash_codes(unit_vectors)
        code_lists = arrays.matrix_to_lists(codes.view(np.int64))
        return {
            "id": batch["id"],
            "clan": batch["clan"],
            "code": code_lists,
            "cells": arrays.matrix_to_lists(cells),
        }

    schema = "id long, clan long, code array<long>, cells array<long>"
    hashed = materialize(map_chunks(vectors, hash_batch, schema, by="embedding"))
    entries = hashed.selectExpr(
        "explode(cells) AS bucket", "id", "clan", "code", "1 AS weight"
    )
    return compare_in_tiles(
        entries, partial(_group_candidates, max_bits), "id long, name long", block_rows
    )


def _group_candidates(max_bits: int, tile: Tile) -> dict | None:
    """Assign each pair in a tile with similar SimHash codes and different preclusters to a shared candidate group.

    Within a block, each group is a connected component keyed by a hash of its member ids, so its key is the same in
    every cell. Candidates that span blocks of an oversized cell form a single group keyed by that cell.
    """
    is_diagonal = tile.left is tile.right
    left_codes = _simhash_matrix(tile.left)
    left, right = _find_hamming_pairs(
        left_codes, left_codes if is_diagonal else _simhash_matrix(tile.right), max_bits
    )
    is_cross_cluster = (
        tile.left["clan"].to_numpy()[left] != tile.right["clan"].to_numpy()[right]
    )
    if not is_cross_cluster.any():
        return None
    left = tile.left["id"].to_numpy()[left[is_cross_cluster]]
    right = tile.right["id"].to_numpy()[right[is_cross_cluster]]
    if not is_diagonal:
        ids = pc.unique(np.concatenate([left, right]))
        return {"id": ids, "name": np.full(len(ids), tile.left["bucket"][0].as_py())}
    ids, roots, _ = local_connected_components(left, right)
    root_indices = np.searchsorted(ids, roots)
    group_keys = np.zeros(len(ids), np.uint64)
    np.add.at(group_keys, root_indices, arrays.mix64(ids))
    return {"id": ids, "name": group_keys[root_indices].view(np.int64)}


def _simhash_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's SimHash codes as a matrix with one code per column."""
    return (
        batch["code"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(batch), -1)
        .T.copy()
    )


def _find_hamming_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Return index pairs within Hamming distance ``max_bits``. If ``a`` is ``b``, most appear in one order only."""
    batch_size = max(_PAIRS_PER_STEP // b.shape[1], 1)
    pairs = []
    for row_start in range(0, a.shape[1], batch_size):
        col_start = row_start if a is b else 0
        distances = np.bitwise_count(
            a[:, row_start : row_start + batch_size, None] ^ b[:, None, col_start:]
        ).sum(axis=0, dtype=np.uint16)
        rows, columns = divmod(
            np.flatnonzero(distances <= max_bits), distances.shape[1]
        )
        pairs.append([row_start + rows, col_start + columns])
    return np.concatenate(pairs, axis=1)


def _find_centroids(sample: pa.Table, threshold: float) -> dict[int, np.ndarray]:
    """Return the normalized centroids of the sample's dense clusters, keyed by dimension, largest cluster first."""
    centroids = {}
    for _, unit_vectors in _unit_vectors_by_dimension(
        sample["embedding"].combine_chunks()
    ):
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        unassigned = np.ones(len(unit_vectors), bool)
        cluster_sums = []
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if (
                unassigned[row]
                and np.count_nonzero(in_cluster := adjacency[row] & unassigned)
                >= _MIN_SAMPLED_DUPLICATES
            ):
                cluster_sums.append(unit_vectors[in_cluster].sum(axis=0))
                unassigned &= ~in_cluster
        if cluster_sums:
            centroids[unit_vectors.shape[1]] = _l2_normalize(np.array(cluster_sums))
    return centroids


def _find_tile_edges(threshold: float, tile: Tile) -> dict | None:
    """Link a tile's candidates by exact cosine similarity, skipping pairs that share an earlier group."""
    a = _to_scaled_matrix(tile.left["embedding"])
    b = _to_scaled_matrix(tile.right["embedding"])
    a_sq_norms = np.square(a).sum(axis=1)
    b_sq_norms = np.square(b).sum(axis=1)
    adjacency = tile.wanted & (
        a @ b.T / np.sqrt(np.outer(a_sq_norms, b_sq_norms)) >= threshold
    )
    if not adjacency.any():
        return None
    earlier_groups = [
        arrays.from_lists(side["earlier_groups"]) for side in (tile.left, tile.right)
    ]
    if all(len(group_keys) for group_keys, _ in earlier_groups):
        adjacency &= intersection_sizes(*earlier_groups) == 0
    left, right = np.nonzero(adjacency)
    ids, roots, link_counts = local_connected_components(
        tile.left["id"].to_numpy()[left], tile.right["id"].to_numpy()[right]
    )
    return {"id": ids, "root": roots, "links": link_counts}


def _unit_vectors_by_dimension(
    embeddings: pa.ListArray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and unit vectors for each distinct embedding dimension. Nulls are skipped."""
    dims = arrays.row_sizes(embeddings)
    groups = [np.flatnonzero(dims == dim) for dim in np.unique(dims) if dim]
    return [
        (indices, _l2_normalize(_to_scaled_matrix(embeddings.take(indices))))
        for indices in groups
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert same-dimension vectors to a float64 matrix, scaling rows by powers of two so squaring cannot overflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _random_normal(seed: int, *shape: int) -> np.ndarray:
    """Generate standard normal samples using the Box-Muller transform."""
    radius, angle = arrays.random_uniform(seed, 2, *shape)
    return np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)
