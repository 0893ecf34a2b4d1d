"""Personalised product recommendations based on each buyer's category preferences.

A product's score is the probability that the buyer picks its category, times its share within that
category. A buyer's category shares are smoothed towards the shop-wide shares, so buyers with few
purchases get mostly best sellers.

Buyers are never cross-joined with the catalog. The ranking within a category is the same for all buyers,
as is the ranking across categories a buyer has never bought from. A buyer's best unpurchased products are
therefore at the top of those rankings, within their purchase count plus the number of recommendations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr

from stockloom.models.categories import fill_missing_categories
from stockloom.operators.catalog import filter_sellable
from stockloom.operators.joins import lookup_join
from stockloom.operators.ordering import build_ordered_groups, top_n_per_group
from stockloom.runtime import materialize

NUM_RECOMMENDATIONS = 6

# Weight of the shop-wide prior on each buyer's category preferences, in pseudo-purchases.
PRIOR_PURCHASES = 5.0

# Additive smoothing for each product's buyer count, so that unsold products get a non-zero score.
_PRIOR_BUYERS = 0.1
_RANKS_PER_ROW = 1000

# The ``list`` key identifies a ranking: ``[category]`` for one category, or an empty array for the whole shop.
_EXPLODE_LISTS_SQL = "explode(array(array(category), array())) AS list"


def recommend(
    products: DataFrame,
    purchases: DataFrame,
    count: int = NUM_RECOMMENDATIONS,
    prior: float = PRIOR_PURCHASES,
) -> DataFrame:
    """Return each buyer's top sellable products, excluding past purchases, as ``(buyer, position, product_id, score)``."""
    sellable = filter_sellable(
        fill_missing_categories(
            products.select("id", "name", "category", "ready_for_sale")
        )
    )
    catalog = materialize(
        sellable.selectExpr("id AS product_id", "coalesce(category, '') AS category")
    )
    purchased = materialize(
        lookup_join(
            purchases.select("buyer", "product_id").distinct(),
            catalog,
            "product_id",
            "inner",
        )
    )

    # A candidate from both rankings keeps the higher score, which includes the buyer's category preference.
    preferences = (
        purchased.selectExpr("buyer", _EXPLODE_LISTS_SQL)
        .groupBy("buyer", "list")
        .agg(F.count("*").alias("bought"))
    )
    candidates = lookup_join(
        _get_candidate_ranks(preferences, count),
        _build_popularity_rankings(catalog, purchased),
        ["rank", "list"],
        "inner",
    )
    scores = candidates.selectExpr(
        "buyer",
        "product_id",
        f"bought * category_share + {prior}D * shop_share AS score",
    )
    combined = scores.unionByName(
        purchased.select("buyer", "product_id"), allowMissingColumns=True
    )
    per_product = combined.groupBy("buyer", "product_id")
    unpurchased = per_product.agg(
        F.max("score").alias("score"), expr("every(score IS NOT NULL) AS is_new")
    ).filter("is_new")

    top_products = top_n_per_group(
        unpurchased, ["buyer"], [desc("score"), "product_id"], count
    )
    probability_expr = f"score / (count + {prior}D) AS score"
    return top_products.join(purchased.groupBy("buyer").count(), "buyer").selectExpr(
        "buyer", "int(position)", "product_id", probability_expr
    )


def _build_popularity_rankings(catalog: DataFrame, purchased: DataFrame) -> DataFrame:
    """Return each product's ``rank`` and share of purchases, both shop-wide and within its category."""
    buyer_counts = catalog.join(
        purchased.groupBy("product_id").count(), "product_id", "left"
    )
    weighted = materialize(
        buyer_counts.withColumn("weight", expr(f"coalesce(count, 0) + {_PRIOR_BUYERS}"))
    )
    shop_weight = weighted.selectExpr("double(sum(weight))").scalar()
    category_weights = weighted.groupBy(expr("category AS list")).agg(
        expr("double(sum(weight)) AS category_weight")
    )
    ordered = build_ordered_groups(
        weighted.selectExpr("*", _EXPLODE_LISTS_SQL),
        ["list"],
        [desc("weight"), "product_id"],
    )
    rankings = lookup_join(
        ordered.numbered("rank").result(),
        category_weights.withColumn("list", array("list")),
        "list",
    )
    return rankings.withColumns(
        {
            "shop_share": col("weight") / shop_weight,
            "category_share": expr("coalesce(weight / category_weight, 0)"),
        }
    )


def _get_candidate_ranks(preferences: DataFrame, count: int) -> DataFrame:
    """Return the candidate ranks per buyer and ranking. Large ranges are distributed across tasks in blocks."""
    blocks = preferences.selectExpr(
        "*", f"explode(sequence(1L, bought + {count}, {_RANKS_PER_ROW}L)) AS block"
    )
    ranks_expr = f"explode(sequence(block, least(block + {_RANKS_PER_ROW - 1}, bought + {count}))) AS rank"
    return blocks.repartition("buyer", "block").selectExpr(
        "buyer", "list", "bought", ranks_expr
    )
