"""Compare bucket members pairwise within tasks, without materializing the pairs as rows.

A bucket that fits in one block is a single tile. An oversized bucket is split into blocks, and each pair of
blocks forms a tile, which distributes the work across tasks. Members with the same cluster id (``clan``) are
already known to be connected and are not compared. The largest cluster in an oversized bucket is never tiled
against itself, so a very large group of duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from stockloom.llm.arrays import offsets_to_row_indices, iter_sorted_groups
from stockloom.operators.components import connected_components
from stockloom.operators.joins import lookup_join
from stockloom.runtime import materialize, ship_package

_TILES_PER_BATCH = 256
_VALUES_PER_PRODUCT = 2048


class Tile(NamedTuple):
    """Two blocks of members and a boolean mask of the pairs to compare between them."""

    left: pa.RecordBatch
    right: pa.RecordBatch
    wanted: np.ndarray


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[Tile], dict | None],
    schema: str,
    block_weight: int,
) -> DataFrame:
    """Apply ``compare`` to each tile of ``bucket, id, clan, weight, ...`` rows and return its output columns.

    Each pair of bucket members with different ``clan`` values is selected in exactly one of the bucket's tiles.
    """
    ship_package(members.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            _build_tile(rows)
            for rows in iter_sorted_groups(batches, "tile")
            if len(rows) > 1
        )
        results = filter(None, (compare(tile) for tile in tiles if tile.wanted.any()))
        for result_batches in batched(map(pa.record_batch, results), _TILES_PER_BATCH):
            yield pa.concat_batches(result_batches)

    partitioned = _assign_tiles(members, block_weight).repartition("tile")
    return partitioned.sortWithinPartitions("tile", "side").mapInArrow(
        process_partition, schema
    )


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per member and ``tile``. ``side`` is -1 or 1, or 0 when a block is paired with itself."""
    cluster_weights = members.groupBy("bucket", "clan").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = cluster_weights.groupBy("bucket").agg(
        F.sum("weight").alias("total"),
        F.max("weight").alias("largest"),
        max_by("clan", "weight").alias("main_clan"),
    )
    oversized_buckets = bucket_stats.filter(col("total") > block_weight).selectExpr(
        "bucket",
        "main_clan",
        f"int(ceil((total - largest) / {block_weight})) AS mixed_blocks",
        f"int(ceil(largest / {block_weight})) AS clan_blocks",
    )
    block_assignments = lookup_join(
        members, materialize(oversized_buckets), "bucket"
    ).selectExpr(
        *members.columns,
        """CASE WHEN main_clan IS NULL THEN 0 WHEN clan = main_clan THEN mixed_blocks + pmod(hash(id), clan_blocks)
            ELSE pmod(hash(id), mixed_blocks) END AS block""",
        "coalesce(mixed_blocks + if(clan = main_clan, 0, clan_blocks), 1) AS partners",
    )
    replicated = block_assignments.filter("partners > 0").withColumn(
        "partner", expr("explode(sequence(0, partners - 1))")
    )
    return replicated.selectExpr(
        *members.drop("weight").columns,
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "tinyint(sign(block - partner)) AS side",
    )


def _build_tile(rows: pa.RecordBatch) -> Tile:
    sides = rows["side"].to_numpy()
    cluster_ids = rows["clan"].to_numpy()
    if sides[0] == 0:
        return Tile(rows, rows, cluster_ids[:, None] < cluster_ids)
    split = int(np.searchsorted(sides, 0))
    return Tile(
        rows[:split], rows[split:], cluster_ids[:split, None] != cluster_ids[split:]
    )


def intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in two ragged arrays."""
    distinct, codes = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    codes_by_side = np.split(codes, [len(left[0])])
    is_shared = np.logical_and(
        *(
            np.bincount(side_codes, minlength=len(distinct))
            for side_codes in codes_by_side
        )
    )
    column_indices = np.cumsum(is_shared) - 1
    num_shared = int(is_shared.sum())

    def iter_incidence_matrices(
        side_codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        rows = offsets_to_row_indices(offsets)[is_shared[side_codes]]
        columns = column_indices[side_codes[is_shared[side_codes]]]
        for start in range(0, num_shared, _VALUES_PER_PRODUCT):
            matrix = np.zeros(
                (len(offsets) - 1, min(_VALUES_PER_PRODUCT, num_shared - start)),
                np.float32,
            )
            in_chunk = (columns >= start) & (columns < start + _VALUES_PER_PRODUCT)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    sizes = np.zeros((len(left[1]) - 1, len(right[1]) - 1))
    for a, b in zip(
        iter_incidence_matrices(codes_by_side[0], left[1]),
        iter_incidence_matrices(codes_by_side[1], right[1]),
        strict=True,
    ):
        sizes += a @ b.T
    return sizes.astype(np.int64)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node of an in-memory edge list, the smallest node in its component, and its degree."""
    nodes, endpoints, degrees = np.unique(
        np.stack([src, dst]), return_inverse=True, return_counts=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots], degrees


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Return ``id, component_id`` for each non-isolated node, labelling components by their smallest node id."""
    labels = connected_components(edges)
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(labels, component_ids, "component").selectExpr(
        "node AS id", "component_id"
    )
