"""Test that sketches stay within their error bounds and models beat simple baselines on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql.functions import col

from stockloom.models import categories
from stockloom.models.categories import predict_categories
from stockloom.models.demand import forecast_units
from stockloom.models.recommendations import PRIOR_PURCHASES, recommend
from stockloom.operators.sales import filter_dated_sales, get_order_lines
from stockloom.plans import predictions, sales
from stockloom.plans.predictions import SALES_CUTOFF
from stockloom.plans.sales_sql import SOLD_LINES, SOLD_ORDERS
from stockloom.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    get_sample_dir,
    query_duckdb,
    stored,
    table,
    collect_sorted_tuples,
)


def test_best_sellers(spark, data_dir):
    units = Counter()
    for line in query_duckdb(data_dir, SOLD_LINES):
        units[line["product_id"]] += line["quantity"]
    total = units.total()
    actual = collect_sorted_tuples(sales.approx_best_sellers(spark, data_dir))
    assert {product for product, _, _ in actual} >= {
        product for product in units if units[product] >= 0.001 * total
    }
    for product, estimate, reported_total in actual:
        assert reported_total == total
        assert estimate == units[product] >= 0.001 * total


def test_distinct_buyers(spark, data_dir):
    exact_sql = f"""SELECT category, coalesce(month, 'all') AS period, count(*) AS lines, count(DISTINCT buyer) AS buyers
        FROM ({SOLD_LINES}) WHERE month IS NOT NULL GROUP BY category, ROLLUP (month) ORDER BY ALL"""
    for actual, expected in zip(
        collect_sorted_tuples(sales.approx_distinct_buyers(spark, data_dir)),
        query_duckdb(data_dir, exact_sql),
        strict=True,
    ):
        assert actual[:3] == (
            expected["category"],
            expected["period"],
            expected["lines"],
        )
        assert abs(actual[3] - expected["buyers"]) <= max(2, 0.05 * expected["buyers"])


def test_order_value_quantiles(spark, data_dir):
    exact_sql = f"""SELECT currency, month, list(grand_total ORDER BY grand_total) AS totals
        FROM ({SOLD_ORDERS}) WHERE month IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = collect_sorted_tuples(
        sales.approx_order_value_quantiles(spark, data_dir)
    )
    for actual, expected in zip(
        estimates, query_duckdb(data_dir, exact_sql), strict=True
    ):
        totals = expected["totals"]
        rank_tolerance = 0.001 * len(expected["totals"]) + 1
        assert actual[:3] == (expected["currency"], expected["month"], len(totals))
        for quantile, value in zip((0.5, 0.9, 0.99), actual[3:]):
            assert value in totals
            assert (
                bisect_left(totals, value) + 1 - rank_tolerance
                <= quantile * len(totals)
                <= bisect_right(totals, value) + rank_tolerance
            )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.5), ("sf0.1", 0.75)])
def test_category_accuracy_on_held_out_products(spark, scale, accuracy):
    rows = collect_records(
        predictions.category_prediction(spark, get_sample_dir(scale))
    )
    label_matches = [
        row["stored_category"] == row["predicted_category"]
        for row in rows
        if row["stored_category"]
    ]
    assert sum(label_matches) >= accuracy * len(label_matches)
    assert all(0 < row["confidence"] <= 1 for row in rows)


def test_models_scale_to_ten_thousand_categories(spark):
    suffix_expr = "translate(string(id % 10000), '0123456789', 'abcdefghij')"
    products = spark.range(30_000).selectExpr(
        "id",
        f"concat('pet ', {suffix_expr}) AS name",
        "if(id < 20000, string(id % 10000), NULL) AS category",
        "true AS ready_for_sale",
    )
    predicted = predict_categories(products, products.filter("category IS NULL"))
    assert predicted.filter("predicted_category = string(id % 10000)").count() == 10_000
    purchases = create_df(spark, "buyer int, product_id bigint", [(1, 9_999), (2, 5)])
    assert {(2, 10_005), (2, 20_005)} <= set(
        collect_sorted_tuples(recommend(products, purchases), "buyer", "product_id")
    )


def predict_naive_bayes(examples, name):
    """Score every category and return the most likely one with its probability."""
    category_counts = Counter(category for _, category in examples)
    term_counts = defaultdict(Counter)
    for text, category in examples:
        term_counts[category].update(set(text.split()))
    vocabulary = set().union(*term_counts.values())
    scores = {}
    for category, counts in sorted(term_counts.items()):
        total = counts.total() + 0.05 * len(vocabulary)
        log_likelihood = math.fsum(
            math.log((counts[term] + 0.05) / total)
            for term in vocabulary.intersection(name.split())
        )
        scores[category] = math.log(category_counts[category]) + log_likelihood
    best = max(scores, key=scores.get)
    return best, pytest.approx(
        1 / sum(math.exp(score - scores[best]) for score in scores.values()), abs=1e-8
    )


def test_predicts_minority_category_when_each_term_is_more_frequent_elsewhere(spark):
    examples = [
        (term, term + letter) for term in ("dog", "rope") for letter in "abc"
    ] * 100 + [("dog rope", "x")] * 50
    products = create_df(spark, "name string, category string", examples)
    [actual] = collect_sorted_tuples(
        predict_categories(products, create_df(spark, "name string", [("dog rope",)]))
    )
    assert actual == ("dog rope", "x", pytest.approx(0.977, abs=0.001))


@pytest.mark.parametrize("nominees", [0, 3, 100])
def test_skewed_category_predictions_match_brute_force(spark, nominees):
    rng = random.Random(1)
    words = [a + b + c for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"]

    def generate_name():
        return " ".join(
            rng.choices(
                words,
                [1 / rank for rank in range(1, len(words) + 1)],
                k=rng.randint(1, 6),
            )
        )

    examples = [
        (generate_name(), f"c{rank}")
        for rank in range(1, 41)
        for _ in range(200 // rank)
    ] + [("", "unnamed")] * 30
    names = {generate_name() for _ in range(300)} | {
        "",
        "unknown",
        "aaa unknown",
        " ".join(words),
    }
    products = create_df(spark, "name string", [(name,) for name in names])
    predicted = predict_categories(
        create_df(spark, "name string, category string", examples), products, nominees
    )
    assert collect_sorted_tuples(predicted) == [
        (name, *predict_naive_bayes(examples, name)) for name in sorted(names)
    ]


def test_term_in_every_category_does_not_cause_join_explosion(spark, monkeypatch):
    captured_gains = []
    profile_gains = categories._profile_gains
    monkeypatch.setattr(
        categories,
        "_profile_gains",
        lambda *args: captured_gains.append(profile_gains(*args)) or captured_gains[-1],
    )
    words = [a + b + c for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"]
    examples = [
        (f"pet {words[n // 5]} {words[100 + n % 100]}", f"c{n}") for n in range(500)
    ]
    names = sorted({name for name, _ in examples})
    products = create_df(spark, "name string", [(name,) for name in names])
    predicted = collect_sorted_tuples(
        predict_categories(
            create_df(spark, "name string, category string", examples), products
        )
    )
    assert predicted[:20] == [
        (name, *predict_naive_bayes(examples, name)) for name in names[:20]
    ]
    assert captured_gains[0].count() <= len(examples) + 10 * len(names)


def test_category_prediction_with_minimal_or_empty_training_data(spark):
    products = create_df(
        spark,
        "name string, category string",
        [("Rope 繩", "toys"), ("", None), ("🐾", None)],
    )
    assert set(
        collect_sorted_tuples(
            predict_categories(products, products), "predicted_category", "confidence"
        )
    ) == {("toys", 1.0)}
    assert set(
        collect_sorted_tuples(
            predict_categories(products.limit(0), products),
            "predicted_category",
            "confidence",
        )
    ) == {(None, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_previous_month_baseline(spark, scale):
    rows = collect_records(predictions.demand_forecast(spark, get_sample_dir(scale)))
    model_error, baseline_error = (
        sum(abs(row[prediction_col] - row["actual_units"]) for row in rows)
        for prediction_col in ("forecast_units", "previous_units")
    )
    assert model_error < baseline_error
    assert all(0 <= row["forecast_units"] < math.inf for row in rows)


def test_forecast_ignores_sales_after_cutoff(spark, odd_data):
    products, items, orders = read_tables(
        spark, odd_data, "products", "order_items", "shop_orders"
    )
    lines = get_order_lines(items, filter_dated_sales(orders), "created_at")
    pre_cutoff_lines = lines.filter(col("created_at") < SALES_CUTOFF)
    assert_same_rows(
        forecast_units(products, lines, SALES_CUTOFF),
        forecast_units(products, pre_cutoff_lines, SALES_CUTOFF),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(spark, scale):
    data_dir = get_sample_dir(scale)
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for line in query_duckdb(
        data_dir,
        f"SELECT buyer, product_id, created_at FROM ({SOLD_LINES}) WHERE on_sale AND day IS NOT NULL",
    ):
        (train if line["created_at"] < SALES_CUTOFF else holdout)[line["buyer"]].add(
            line["product_id"]
        )
    for buyer, _, product, _ in collect_sorted_tuples(
        predictions.buyer_recommendations(spark, data_dir)
    ):
        recommendations[buyer].append(product)
    on_sale = {
        product["id"]
        for product in stored(data_dir, "products")
        if product["ready_for_sale"]
    }
    assert recommendations.keys() == train.keys()
    assert all(
        len(on_sale.intersection(recommendations[buyer]) - purchased) == 6
        for buyer, purchased in train.items()
    )

    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(on_sale, key=lambda product: (-buyer_counts[product], product))
    baseline = {
        buyer: list(islice((p for p in popular if p not in purchased), 6))
        for buyer, purchased in train.items()
    }
    model_hits, baseline_hits = (
        sum(not holdout[buyer].isdisjoint(top_k[buyer]) for buyer in train)
        for top_k in (recommendations, baseline)
    )
    assert model_hits > baseline_hits


def test_recommendations_match_brute_force(spark, any_task_size):
    category = {product: "abc"[product % 3] for product in range(30)}
    history = {
        buyer: {(buyer * step * step + step) % 30 for step in range(1 + buyer % 7)}
        for buyer in range(25)
    }
    history |= {98: set(range(28)), 99: set(range(30))}
    weight = {
        product: 0.1 + sum(product in purchased for purchased in history.values())
        for product in category
    }
    category_weight = {
        name: sum(weight[product] for product in category if category[product] == name)
        for name in "abc"
    }

    def score_product(purchased, product):
        affinity = (
            sum(category[other] == category[product] for other in purchased)
            / category_weight[category[product]]
        )
        return (
            weight[product]
            * (affinity + PRIOR_PURCHASES / sum(weight.values()))
            / (len(purchased) + PRIOR_PURCHASES)
        )

    products = table(
        spark,
        "products",
        [
            {"id": key, "category": name, "ready_for_sale": True}
            for key, name in category.items()
        ],
    )
    purchases = create_df(
        spark,
        "buyer int, product_id bigint",
        [(buyer, product) for buyer in history for product in history[buyer]],
    )
    actual = collect_sorted_tuples(recommend(products, purchases))
    for buyer, purchased in history.items():
        top_scores = sorted(
            (
                score_product(purchased, product)
                for product in category
                if product not in purchased
            ),
            reverse=True,
        )[:6]
        assert [
            score for row_buyer, _, _, score in actual if row_buyer == buyer
        ] == pytest.approx(top_scores)
    assert all(
        score == pytest.approx(score_product(history[buyer], product))
        for buyer, _, product, score in actual
    )
