"""Exact top-k nearest neighbour search by integer inner product, using distributed radix select.

Queries and candidates are packed into blocks, and each task scores one tile: a query block against a candidate block.
Tasks emit histograms instead of raw scores. Spark sums the histograms, and the bin containing a query's k-th score
is subdivided in the next pass, until it covers a single value. A final pass keeps the scores above that threshold
and fills the remaining slots with the smallest ids tied at it.

Only the first pass scores all pairs. It also records each query's maximum score per block, so later passes prune
blocks whose maximum is below the query's bin. Without ties, little more than k blocks remain, whatever the total.

Rows are hash-partitioned into blocks by id, so even a vector shared by a third of the rows causes no skew, and its
ties cost one count per task. Nothing is broadcast, and the driver collects only size statistics for the two tables.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, transform

from stockloom.llm import arrays
from stockloom.operators.joins import union_all
from stockloom.operators.ordering import top_n_per_group
from stockloom.runtime import run_concurrently, materialize, self_cleaning, ship_package

BLOCK_VALUES = 2**22
BIN_BITS = 8

# Candidates are shuffled once per query block, so limit the number of query blocks searched at a time.
_BLOCKS_PER_WAVE = 4
_MIN_BLOCK_SIZE = 1024
_SCORES_PER_STEP = 2**18
_STEPS_PER_BATCH = 64
_MAX_SCORE = 2**63 - 1
_HISTOGRAM_SCHEMA = "id long, needed long, bin long, scores long, tile int, best long"


class _VectorTable(NamedTuple):
    """A materialized ``id, vector`` table with its row count, maximum dimension and maximum L2 norm."""

    rows: DataFrame
    count: int
    width: int
    length: float


class _ScoreBlock(NamedTuple):
    """Scores and search state for a batch of queries against a candidate block with ascending ``ids``.

    A query's k-th score is the ``needed``-th highest of the scores whose leading bits equal ``prefix``.
    ``others`` is a mask that is false for self-matches. ``tile`` identifies the pair of blocks.
    """

    query_ids: np.ndarray
    prefix: np.ndarray
    needed: np.ndarray
    ids: np.ndarray
    values: np.ndarray
    others: np.ndarray
    tile: int


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    scale: float = 64,
    block_values: int = BLOCK_VALUES,
    bin_bits: int = BIN_BITS,
) -> DataFrame:
    """Return each query's top ``k`` candidates (all, if there are fewer) as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding``. Each component x is quantized to ``floor(scale * x)``, and the score is the
    exact inner product of those integers. Ties are broken by the smaller id, and self-matches by id are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the smallest vector. Shorter vectors, including empty ones, are zero-padded. Components and scores are
    clamped to the 64-bit range. Other columns are ignored, and empty input produces empty output.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("k and bin_bits must be at least 1")
    return _search_top_k(queries, candidates, k, scale, block_values, bin_bits)


@self_cleaning
def _search_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    scale: float,
    block_values: int,
    bin_bits: int,
) -> DataFrame:
    spark = queries.sparkSession
    ship_package(spark)
    query_table, candidate_table = run_concurrently(
        spark, *(partial(_quantize_vectors, df, scale) for df in (queries, rows))
    )
    rows_per_block = max(
        block_values // max(query_table.width, candidate_table.width, 1), 1
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, candidate_table.count // _MIN_BLOCK_SIZE
    )
    num_candidate_blocks = max(
        math.ceil(candidate_table.count / rows_per_block), parallelism, 1
    )
    num_query_blocks = max(math.ceil(query_table.count / rows_per_block), 1)
    candidate_blocks = materialize(
        _pack_blocks(_assign_blocks(candidate_table.rows, num_candidate_blocks))
    )

    # Scores are bounded by the product of the maximum norms (Cauchy-Schwarz). Add one bit for the sign.
    score_bits = min(
        int(query_table.length * candidate_table.length * (1 + 1e-9)).bit_length() + 1,
        64,
    )
    searches = _assign_blocks(query_table.rows, num_query_blocks).selectExpr(
        "*", "0L AS prefix", f"bigint({k}) AS needed"
    )
    waves = (
        (
            searches.filter(col("block").isin(*block_ids)),
            _BlockGrid(candidate_blocks, num_candidate_blocks, len(block_ids)),
        )
        for block_ids in batched(range(num_query_blocks), _BLOCKS_PER_WAVE)
    )
    return union_all(
        _radix_select_top_k(wave, grid, k, score_bits, bin_bits) for wave, grid in waves
    )


@self_cleaning
def _radix_select_top_k(
    searches: DataFrame, grid: _BlockGrid, k: int, score_bits: int, bin_bits: int
) -> DataFrame:
    """Find each query's k-th score, most significant bits first, then rank the candidates at or above it."""
    query_tiles = grid.everywhere(searches)
    tile_maxima = None
    for open_bits in range(score_bits, 0, -bin_bits):
        bits = min(bin_bits, open_bits)
        histograms = grid.scored(
            query_tiles,
            partial(_compute_histograms, open_bits, bits, tile_maxima is None),
            _HISTOGRAM_SCHEMA,
            bins=2**bits,
        )
        if tile_maxima is None:
            histograms = materialize(histograms)
            tile_maxima = histograms.filter("best IS NOT NULL").select(
                "id", "tile", "best"
            )
        searches = materialize(
            searches.drop("prefix", "needed").join(
                _find_kth_score_bins(histograms), "id"
            )
        )
        active_tiles = tile_maxima.join(searches, "id").filter(
            f"shiftright(best, {open_bits - bits}) >= prefix"
        )
        query_tiles = _pack_blocks(
            active_tiles.withColumn("block", col("tile")).drop("tile", "best")
        ).toDF("tile", "content")
    top_scores = grid.scored(
        query_tiles, _filter_top_k_scores, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(
        top_scores, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")


def _find_kth_score_bins(histograms: DataFrame) -> DataFrame:
    """Return the bin containing each query's k-th score as ``prefix``, and its rank in that bin as ``needed``."""
    bin_counts = histograms.groupBy("id", "needed", "bin").agg(
        F.sum("scores").alias("scores")
    )
    bin_window = Window.partitionBy("id").orderBy(desc("bin"))
    needed = col("needed") - F.sum("scores").over(bin_window) + col("scores")
    top_bins = bin_counts.withColumn("needed", needed).filter("needed > 0")
    return top_bins.groupBy("id").agg(
        F.min("bin").alias("prefix"), F.min("needed").alias("needed")
    )


def _compute_histograms(
    open_bits: int, bits: int, is_first: bool, scores: _ScoreBlock
) -> dict:
    """Build a histogram over the next ``bits`` bits of the scores that match each query's prefix.

    A bin is pruned if this block alone has enough scores above it, since the k-th score cannot be that low. In the
    first pass, each query's highest bin also carries ``best``, the query's maximum score in this block.
    """
    num_bins = 2**bits
    num_queries = len(scores.query_ids)
    lowest_bins = (
        np.full(num_queries, -num_bins // 2) if is_first else scores.prefix << bits
    )
    bin_indices = (scores.values >> (open_bits - bits)) - lowest_bins[:, None]
    is_valid = (bin_indices.view(np.uint64) < num_bins) & scores.others
    bin_indices += num_bins * np.arange(num_queries)[:, None]
    counts = np.bincount(
        bin_indices[is_valid], minlength=num_queries * num_bins
    ).reshape(num_queries, num_bins)
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, columns = np.nonzero((counts > 0) & (counts_above < scores.needed[:, None]))
    max_scores = pa.nulls(len(rows), pa.int64())
    if is_first:
        max_scores = pa.array(
            scores.values.max(axis=1)[rows], mask=counts_above[rows, columns] > 0
        )
    return {
        "id": scores.query_ids[rows],
        "needed": scores.needed[rows],
        "bin": lowest_bins[rows] + columns,
        "scores": counts[rows, columns],
        "tile": np.full(len(rows), scores.tile, np.int32),
        "best": max_scores,
    }


def _filter_top_k_scores(scores: _ScoreBlock) -> dict:
    """Keep the scores above each query's k-th score (now equal to ``prefix``) and the first ``needed`` ties."""
    rows, columns = np.nonzero(
        (scores.values >= scores.prefix[:, None]) & scores.others
    )
    values = scores.values[rows, columns]
    is_tie = values == scores.prefix[rows]
    ties_before = np.cumsum(is_tie) - is_tie
    mask = ~is_tie | (
        ties_before - ties_before[np.searchsorted(rows, rows)] < scores.needed[rows]
    )
    return {
        "query_id": scores.query_ids[rows[mask]],
        "vec_id": scores.ids[columns[mask]],
        "score": values[mask],
    }


class _BlockGrid(NamedTuple):
    """The packed candidates and the tile grid's shape: ``rows`` consecutive query blocks by ``columns`` candidate blocks."""

    candidates: DataFrame
    columns: int
    rows: int

    def everywhere(self, searches: DataFrame) -> DataFrame:
        """Replicate each query block once per candidate block, returning ``tile, content``."""
        first_tile = f"block % {_BLOCKS_PER_WAVE} * {self.columns}"
        tile_expr = f"explode(sequence({first_tile}, {first_tile} + {self.columns - 1})) AS tile"
        return _pack_blocks(searches).selectExpr(tile_expr, "content")

    def scored(
        self,
        queries: DataFrame,
        reducer: Callable[[_ScoreBlock], dict],
        schema: str,
        bins: int = 1,
    ) -> DataFrame:
        """Score each tile's packed ``queries`` and apply ``reducer``, which uses ``bins`` bins per query."""

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in arrays.iter_sorted_groups(batches, "tile"):
                if len(tile) == 2:
                    candidate_block, query_block = (
                        dict(np.load(io.BytesIO(block)))
                        for block in tile["content"].to_pylist()
                    )
                    score_blocks = _scores(
                        query_block, candidate_block, bins, tile["tile"][0].as_py()
                    )
                    results = (
                        pa.record_batch(reducer(score_block))
                        for score_block in score_blocks
                    )
                    yield from map(
                        pa.concat_batches, batched(results, _STEPS_PER_BATCH)
                    )

        tile_expr = f"explode(sequence(block, block + {(self.rows - 1) * self.columns}, {self.columns})) AS tile"
        query_blocks = queries.selectExpr("tile", "true AS is_query", "content")
        blocks = query_blocks.unionByName(
            self.candidates.selectExpr(tile_expr, "false AS is_query", "content")
        )
        tiles = blocks.repartitionById(
            self.rows * self.columns, "tile"
        ).sortWithinPartitions("tile", "is_query")
        return tiles.mapInArrow(arrays.with_memory_release(score_tiles), schema)


def _scores(
    query_block: dict[str, np.ndarray],
    candidate_block: dict[str, np.ndarray],
    bins: int,
    tile: int = 0,
) -> Iterator[_ScoreBlock]:
    """Yield all pairwise scores of two blocks, batching queries to limit the memory used by scores and ``bins``.

    Floating-point inner products are exact as long as the product of the two norms fits in the mantissa. Other
    pairs are recomputed with arbitrary-precision integers.
    """
    dim = min(query_block["vector"].shape[1], candidate_block["vector"].shape[1])
    left = query_block["vector"][:, :dim]
    right = candidate_block["vector"][:, :dim]
    left_norms, right_norms = (
        np.linalg.norm(matrix.astype(float), axis=1) for matrix in (left, right)
    )
    score_bound = left_norms.max() * right_norms.max()
    right_transposed = np.ascontiguousarray(
        right.T, np.float32 if score_bound < 2**23 else np.float64
    )
    batch_size = max(_SCORES_PER_STEP // max(len(right), bins), 16)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        products = left[batch].astype(right_transposed.dtype) @ right_transposed
        if score_bound < 2**52:
            values = products.astype(np.int64)
        else:
            inexact = np.outer(left_norms[batch], right_norms) >= 2**52
            values = np.where(inexact, 0, products).astype(np.int64)
            for row in np.flatnonzero(inexact.any(axis=1)):
                exact = right[inexact[row]].astype(object) @ left[batch][row].astype(
                    object
                )
                values[row, inexact[row]] = np.clip(exact, -_MAX_SCORE - 1, _MAX_SCORE)
        not_self = query_block["id"][batch, None] != candidate_block["id"]
        yield _ScoreBlock(
            query_block["id"][batch],
            query_block["prefix"][batch],
            query_block["needed"][batch],
            candidate_block["id"],
            values,
            not_self,
            tile,
        )


def _quantize_vectors(vectors: DataFrame, scale: float) -> _VectorTable:
    all_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('Infinity'), false))"
    )
    quantized = vectors.filter(f"vec_id IS NOT NULL AND {all_finite}").select(
        col("vec_id").cast("long").alias("id"),
        transform("embedding", lambda x: floor(x.cast("double") * float(scale))).alias(
            "vector"
        ),
    )
    deduplicated = materialize(
        top_n_per_group(quantized, ["id"], ["vector"], 1).drop("position")
    )
    norm_expr = "sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))"
    count, max_dim, max_norm = deduplicated.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm_expr})"
    ).first()
    return _VectorTable(deduplicated, count, max_dim or 0, max_norm or 0.0)


def _assign_blocks(rows: DataFrame, num_blocks: int) -> DataFrame:
    return rows.withColumn("block", expr(f"int(pmod(xxhash64(id), {num_blocks}))"))


def _pack_blocks(rows: DataFrame) -> DataFrame:
    """Serialize each ``block`` into one ``content`` value, sorted by id, with vectors in the smallest dtype that fits."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_sorted_groups(batches, "block"):
            values, offsets = arrays.from_lists(block["vector"])
            dtype = np.min_scalar_type(
                min(values.min(initial=0), ~values.max(initial=0))
            )
            value_mask = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
            matrix = np.zeros(value_mask.shape, dtype)
            buffer = io.BytesIO()
            matrix[value_mask] = values
            scalars = block.drop_columns(["block", "vector"])
            np.savez(
                buffer,
                vector=matrix,
                **{name: scalars[name].to_numpy() for name in scalars.column_names},
            )
            yield pa.record_batch(
                {"block": block["block"][:1], "content": [buffer.getvalue()]}
            )

    return (
        rows.repartition("block")
        .sortWithinPartitions("block", "id")
        .mapInArrow(serialize_blocks, "block int, content binary")
    )
