"""Predict a product's category from the terms in its name using naive Bayes.

The model is two count tables, so it scales to any number of terms and categories. Every category is considered for
every name without a cross join. A term only raises the scores of the categories it occurs in, so scores are computed
in layers, each at the coarsest possible grain. The baseline layer scores every category as if it contained none of
the terms, once per term count. The terms are then added in *tiers*, in descending order of how many categories they
occur in. Each layer scores only the categories of its own tier's terms, once for all names that have the same terms
down to that tier. A term that occurs in every category is therefore scored once rather than once per name.

The prediction is the top-scoring category across layers. The layers' probability masses sum to that of all categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    ln,
    regexp_extract_all,
    size,
)

from stockloom.functions.text import ascii_lower
from stockloom.operators.joins import lookup_join, union_all
from stockloom.runtime import materialize

# Terms in at most CANDIDATES_PER_TERM categories form the last tier, and each higher tier spans a factor of
# _TIER_FACTOR. Both only control how the work is split and never affect results.
CANDIDATES_PER_TERM = 3
_TIER_FACTOR = 4
_SMOOTHING = 0.05

# A term's contribution to a score. Decimal sums are order-independent, so tie-breaking is deterministic across runs.
_TERM_WEIGHT_SQL = f"CAST(ln(1 + count / {_SMOOTHING}D) AS decimal(14,12))"
_PROFILE_COLUMNS = ["own", "commoner", "length"]

# Chinese has no spaces between words, so it is tokenized into character unigrams and bigrams.
_TERM_PATTERNS = (r"([\p{L}&&[^\p{IsHan}]]+)", r"(\p{IsHan})", r"(?=(\p{IsHan}{2}))")


def predict_categories(
    examples: DataFrame,
    products: DataFrame,
    candidates_per_term: int = CANDIDATES_PER_TERM,
) -> DataFrame:
    """Train on the labelled ``examples`` and add ``predicted_category`` and ``confidence`` to ``products``.

    The confidence is the predicted category's posterior probability. Both are null if there is no training data.
    A name with no known terms falls back to the most frequent category, with its share of the examples as confidence.
    """
    examples = examples.filter("category IS NOT NULL").select("name", "category")
    counts = materialize(_extract_terms(examples).groupBy("term", "category").count())
    category_sizes = examples.groupBy("category").agg(count("*").alias("examples"))
    term_totals = counts.groupBy("category").agg(F.sum("count").alias("uses"))
    vocabulary_size = counts.select(count_distinct("term")).scalar()
    unseen_log_prob = -ln(coalesce("uses", lit(0)) / _SMOOTHING + vocabulary_size)
    categories = materialize(
        category_sizes.join(term_totals, "category", "left").withColumn(
            "unseen", unseen_log_prob
        )
    )
    top_categories = _predict_top_categories(
        products.select("name").distinct(), counts, categories, candidates_per_term
    )

    most_frequent_expr = "min(struct(-examples, category)).category AS category"
    fallback = categories.selectExpr(
        f"struct({most_frequent_expr}, max(examples) / sum(examples) AS confidence)"
    ).scalar()
    predictions = lookup_join(products, top_categories, "name").withColumn(
        "_winner", coalesce("_winner", fallback)
    )
    return predictions.selectExpr(
        *products.columns,
        "_winner.category AS predicted_category",
        "_winner.confidence",
    )


def fill_missing_categories(products: DataFrame) -> DataFrame:
    """Return the products with null categories replaced by predicted ones."""
    predictions = predict_categories(products, products.filter("category IS NULL"))
    imputed = predictions.withColumn("category", col("predicted_category")).select(
        *products.columns
    )
    return products.filter("category IS NOT NULL").unionByName(imputed)


def _predict_top_categories(
    names: DataFrame, counts: DataFrame, categories: DataFrame, candidates_per_term: int
) -> DataFrame:
    """Return the prediction (``_winner``) for each name with a known term. Array sizes are bounded by name length."""
    profiled = materialize(_build_term_profiles(names, counts, candidates_per_term))
    lengths = profiled.select(collect_set("length")).scalar()
    baseline = categories.withColumn("lengths", lengths).selectExpr(
        "*", "explode(lengths) AS length", "0 AS gain"
    )
    gains = lookup_join(_profile_gains(profiled, counts), categories, "category")
    layers = (
        lookup_join(
            profiled.filter("size(commoner) = 0"),
            _aggregate_layer_scores(baseline, ["length"], "1"),
            "length",
            "inner",
        ),
        lookup_join(
            profiled,
            _aggregate_layer_scores(gains, _PROFILE_COLUMNS, "-expm1(-own_gain)"),
            _PROFILE_COLUMNS,
            "inner",
        ),
    )
    per_name = union_all(
        layer.select("name", "best", "scale", "mass") for layer in layers
    ).groupBy("name")
    aggregated = per_name.agg(
        F.min("best").alias("best"),
        expr("sort_array(collect_list(struct(scale, mass))) AS parts"),
    )
    normalizer = "aggregate(parts, 0D, (odds, part) -> odds + part.mass * exp(part.scale + best.cost))"
    return aggregated.selectExpr(
        "name",
        f"struct(best.category AS category, round(1 / {normalizer}, 9) AS confidence) _winner",
    )


def _build_term_profiles(
    names: DataFrame, counts: DataFrame, candidates_per_term: int
) -> DataFrame:
    """Return, per name and tier, its ``own`` terms, higher-tier terms (``commoner``) and total term count (``length``)."""
    tier = expr(
        f"if(count(*) <= {candidates_per_term}, 0, ceil(log({_TIER_FACTOR}, count(*)))) AS tier"
    )
    known_terms = lookup_join(
        _extract_terms(names), counts.groupBy("term").agg(tier), "term", "inner"
    )
    tiers = (
        known_terms.repartition("name")
        .groupBy("name", "tier")
        .agg(expr("sort_array(collect_list(term)) AS own"))
    )
    tier_window = Window.partitionBy("name").orderBy(desc("tier"))
    higher_tier_terms = collect_list("own").over(
        tier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    num_terms = F.sum(size("own")).over(
        tier_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return tiers.select(
        "name",
        "own",
        flatten(higher_tier_terms).alias("commoner"),
        num_terms.alias("length"),
    )


def _profile_gains(profiled: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum term weights per distinct profile and candidate category: ``own_gain`` for own terms, ``gain`` for all."""
    profile_terms = (
        profiled.select(*_PROFILE_COLUMNS).distinct().withColumn("term", explode("own"))
    )
    per_candidate = lookup_join(profile_terms, counts, "term", "inner").groupBy(
        *_PROFILE_COLUMNS, "category"
    )
    candidates = per_candidate.agg(expr(f"sum({_TERM_WEIGHT_SQL}) AS own_gain"))
    higher_tier_counts = lookup_join(
        candidates.withColumn("term", explode_outer("commoner")),
        counts,
        ["term", "category"],
    )
    return higher_tier_counts.groupBy(*candidates.columns).agg(
        expr(f"own_gain + coalesce(sum({_TERM_WEIGHT_SQL}), 0) AS gain")
    )


def _aggregate_layer_scores(
    gains: DataFrame, keys: list[str], new_share_expr: str
) -> DataFrame:
    """Return a layer's ``best`` category per key and the probability it contributes, as ``mass * exp(scale)``.

    ``new_share_expr`` is the fraction of a category's probability not counted by an earlier layer. Each key has one
    row per scale, since the probabilities of a long name would underflow a double.
    """
    scored = gains.withColumn(
        "score", expr("ln(examples) + length * unseen + double(gain)")
    )
    return scored.groupBy(*keys, expr("100 * floor(score / 100) AS scale")).agg(
        expr("min(struct(-score AS cost, category)) AS best"),
        expr(f"sum(exp(score - 100 * floor(score / 100)) * {new_share_expr}) AS mass"),
    )


def _extract_terms(products: DataFrame) -> DataFrame:
    matches = (
        regexp_extract_all(ascii_lower("name"), lit(pattern))
        for pattern in _TERM_PATTERNS
    )
    return products.withColumn("term", explode(array_distinct(concat(*matches))))
