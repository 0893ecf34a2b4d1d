"""Compute each item's exact top co-occurring items (partners) without a quadratic blowup on large baskets.

Baskets up to a fixed size are counted directly, which produces a bounded number of pairs per input row.
Larger baskets are never exploded into item pairs:

* Items in the same set of large baskets are interchangeable there, so each such *equivalence class*
  is processed once, and only its few lowest item ids are candidates for a top partner.
* The candidates are split into blocks. Each task multiplies the basket membership matrices of two
  blocks, and emits only each item's top partners and the pairs that also occur in small baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from stockloom.operators.joins import lookup_join, semi_join, anti_join
from stockloom.operators.ordering import number_rows, top_n_per_group
from stockloom.runtime import materialize, ship_package

MIN_COOCCURRENCES = 2
MAX_SMALL_BASKET_SIZE = 128
ITEMS_PER_BLOCK = 1024

_BASKETS_PER_MATMUL = 1024


def top_cooccurring_items(
    basket_items: DataFrame,
    top_n: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Rank each item's partners in integer ``(basket, item)`` rows by co-occurrence count, then lowest partner id.

    Returns ``item, position, partner, together`` and ``baskets``, the number of baskets containing the item.
    """
    basket_items = materialize(basket_items.toDF("basket", "item").distinct())
    item_support = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= MIN_COOCCURRENCES)
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.filter(col("size") > max_small_basket_size)
    )
    pair_counts = _count_small_basket_pairs(
        anti_join(basket_items, large_baskets.select("basket"))
    )
    if not large_baskets.isEmpty():
        large_basket_items = semi_join(
            lookup_join(basket_items, large_baskets, "basket", "inner"),
            item_support.select("item"),
        )
        pair_counts = _add_large_basket_counts(
            materialize(pair_counts), materialize(large_basket_items), top_n, block_size
        )
    frequent_pairs = pair_counts.filter(col("together") >= MIN_COOCCURRENCES)
    top_pairs = top_n_per_group(
        frequent_pairs, ["item"], [desc("together"), "partner"], top_n
    )
    return top_pairs.join(item_support, "item").select(
        "item", "position", "partner", "together", "baskets"
    )


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    item_arrays = basket_items.groupBy("basket").agg(
        expr("sort_array(collect_list(item)) AS items")
    )
    exploded = item_arrays.selectExpr("posexplode(items) AS (index, low)", "items")
    pairs = exploded.selectExpr(
        "low", "explode(slice(items, index + 2, size(items))) AS high"
    )
    pair_counts = pairs.groupBy("low", "high").agg(count("*").alias("together"))
    return pair_counts.selectExpr(
        "stack(2, low, high, high, low) AS (item, partner)", "together"
    )


def _add_large_basket_counts(
    small_counts: DataFrame, basket_items: DataFrame, top_n: int, block_size: int
) -> DataFrame:
    """Add large-basket counts to get exact totals for every pair that can still rank in an item's ``top_n``."""
    # Keep one extra partner throughout, since one of them may be the item itself.
    signatures = materialize(_compute_basket_signatures(basket_items))
    candidates = number_rows(
        top_n_per_group(signatures, ["class"], ["item"], top_n + 1),
        ["class", "item"],
        "place",
    )
    class_indices = materialize(
        lookup_join(
            signatures,
            candidates.filter("position = 1").select("class", "place"),
            "class",
        ).drop("class")
    )

    pair_keys = ["place", "partner_place"]
    small_pairs = lookup_join(
        lookup_join(small_counts, class_indices, "item"),
        class_indices.toDF("partner", "partner_place"),
        "partner",
    )
    candidate_rows = lookup_join(basket_items, candidates, "item", "inner")
    required_pairs = small_pairs.select(*pair_keys).dropna().distinct()
    overlaps = materialize(
        _count_block_overlaps(candidate_rows, required_pairs, top_n + 1, block_size)
    )
    small_pairs = lookup_join(small_pairs, overlaps.drop("partner"), pair_keys)
    totals = small_pairs.selectExpr(
        "item", "partner", "together + coalesce(overlap, 0) AS together"
    )

    top_overlaps = top_n_per_group(
        overlaps, ["place"], [desc("overlap"), "partner"], top_n + 1
    )
    large_pairs = lookup_join(class_indices, top_overlaps, "place", "inner").filter(
        "item != partner"
    )
    combined = totals.unionByName(
        large_pairs.selectExpr("item", "partner", "overlap AS together")
    )
    return combined.groupBy("item", "partner").agg(F.max("together").alias("together"))


def _compute_basket_signatures(basket_items: DataFrame) -> DataFrame:
    """Identify each item's basket set by its largest basket and a 120-bit digest, so a basket's items sort together."""
    digest_sql = "sha2(string(basket), 256)"
    high_sql, low_sql = (
        f"bit_xor(bigint(conv(substring({digest_sql}, {start}, 15), 16, 10)))"
        for start in (1, 16)
    )
    largest_sql = "max_by(basket, struct(size, basket))"
    return basket_items.groupBy("item").agg(
        expr(
            f"named_struct('largest', {largest_sql}, 'high', {high_sql}, 'low', {low_sql}) AS class"
        )
    )


def _count_block_overlaps(
    basket_items: DataFrame, required_pairs: DataFrame, top_n: int, block_size: int
) -> DataFrame:
    """Count shared baskets for each candidate's ``top_n`` partners per block, and for the ``required_pairs``."""

    def multiply_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        overlaps = np.zeros((block_size, block_size))
        output_mask = np.zeros((block_size, block_size), bool)
        partners = np.zeros(block_size, np.int64)
        for batch in batches:
            lookups = batch.filter(batch["partners"].is_null())
            baskets = batch.drop_null()
            output_mask[
                _flatten_to_numpy(lookups["slots"]),
                _flatten_to_numpy(lookups["partner_slots"]),
            ] = True
            partners[_flatten_to_numpy(baskets["partner_slots"])] = _flatten_to_numpy(
                baskets["partners"]
            )
            for start in range(0, len(baskets), _BASKETS_PER_MATMUL):
                chunk = baskets.slice(start, _BASKETS_PER_MATMUL)
                overlaps += _build_membership_matrix(
                    chunk["slots"], block_size
                ).T @ _build_membership_matrix(chunk["partner_slots"], block_size)

        scores = overlaps * block_size - partners.argsort().argsort()
        output_mask |= (
            scores >= np.sort(scores, axis=1)[:, [-min(top_n, block_size)]]
        ) & (overlaps >= MIN_COOCCURRENCES)
        rows, columns = np.nonzero(output_mask & (overlaps > 0))
        row_offset, column_offset = (block.as_py() * block_size for block in key)
        pair_columns = {
            "place": row_offset + rows,
            "partner_place": column_offset + columns,
            "partner": partners[columns],
        }
        yield pa.record_batch(
            pair_columns | {"overlap": overlaps[rows, columns].astype(np.int64)}
        )

    ship_package(basket_items.sparkSession)
    block = f"place DIV {block_size}"
    slot = f"int(place % {block_size})"
    per_block = basket_items.groupBy("basket", expr(f"{block} AS block"))
    basket_blocks = per_block.agg(
        expr(f"collect_list(struct({slot} AS slot, item)) AS members")
    )
    partner_blocks = basket_blocks.selectExpr(
        "basket",
        "block partner_block",
        "members.slot partner_slots",
        "members.item partners",
    )
    block_pairs = lookup_join(
        basket_blocks.selectExpr("basket", "block", "members.slot AS slots"),
        partner_blocks,
        "basket",
        "inner",
    )
    lookups = required_pairs.selectExpr(
        f"{block} AS block",
        f"array({slot}) AS slots",
        f"partner_place DIV {block_size} AS partner_block",
        f"array(int(partner_place % {block_size})) AS partner_slots",
    )
    tiles = (
        block_pairs.drop("basket")
        .unionByName(lookups, allowMissingColumns=True)
        .groupBy("block", "partner_block")
    )
    return tiles.applyInArrow(
        multiply_blocks, "place long, partner_place long, partner long, overlap long"
    )


def _flatten_to_numpy(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy()


def _build_membership_matrix(slots: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(slots), width), np.float32)
    matrix[
        np.repeat(np.arange(len(slots)), slots.value_lengths()),
        _flatten_to_numpy(slots),
    ] = 1
    return matrix
