"""Forecast each product's unit sales over the coming days.

A product's sales rate is an exponentially weighted mean over the days it was listed. The forecast
is ``max(0, growth * rate * days - offset)``: ``growth`` captures the shop-wide trend, and
``offset`` shifts the mean towards the median, which minimises absolute error for products with
intermittent demand. Both parameters and the decay period of the mean are tuned by backtesting on
the most recent known period.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from stockloom.functions.instants import EPOCH, to_micros
from stockloom.runtime import materialize

HORIZON_DAYS = 30

# The hyperparameter grid. The first value of each is the default when there is no history to backtest on.
DECAY_DAYS = (60, 15, 30, 120, 360)
GROWTH_FACTORS = (1.0, 0.7, 0.8, 0.9, 1.05, 1.1, 1.15, 1.2, 1.25, 1.3, 1.4, 1.6)
OFFSETS = (0.0, 0.25, 0.5, 0.75, 1.0)

# Zero-sales days added to every product as a prior, which shrinks a new product's rate towards zero.
_PRIOR_DAYS = 3


def forecast_units(
    products: DataFrame,
    sales: DataFrame,
    cutoff: datetime,
    days: int = HORIZON_DAYS,
    backdated_share: float = 0.001,
) -> DataFrame:
    """Return ``(product_id, forecast_units)`` for the products created before ``cutoff``.

    ``sales`` has ``product_id, created_at, quantity``. Sales at or after the cutoff are ignored.

    Product age is capped at the shop's age. The oldest ``backdated_share`` of the daily sales rows are assumed to
    be misdated and are excluded when estimating the opening date; their units still count. With 0, the opening
    date is the day of the oldest sale.
    """
    age_expr = f"({to_micros(cutoff - EPOCH)} - 1 - unix_micros(created_at)) DIV {to_micros(timedelta(days=1))} AS age"
    sales_by_day = sales.filter(col("created_at") < cutoff).groupBy(
        "product_id", expr(age_expr)
    )
    history = materialize(sales_by_day.agg(F.sum("quantity").alias("units")))
    product_ages = products.filter(col("created_at") < cutoff).selectExpr(
        "id AS product_id", age_expr
    )
    shop_age = history.selectExpr(
        f"coalesce(percentile(age, {1 - backdated_share}), 0)"
    ).first()[0]
    product_ages = product_ages.withColumn("age", least("age", lit(shop_age)))

    decay_index, growth, offset = _select_best_params(
        _estimate_daily_rates(product_ages, history, held_out=days), days
    )
    forecast_expr = f"greatest(0D, {growth}D * rates[{decay_index}] * {days} - {offset}D) AS forecast_units"
    return _estimate_daily_rates(product_ages, history, held_out=0).selectExpr(
        "product_id", forecast_expr
    )


def _estimate_daily_rates(
    product_ages: DataFrame, history: DataFrame, held_out: int
) -> DataFrame:
    """Return each product's daily rate per decay period as of ``held_out`` days before the cutoff, and units sold since."""
    weighted_sums = (
        f"sum(if(age >= {held_out}, units * exp(({held_out} - age) / {decay}), 0))"
        for decay in DECAY_DAYS
    )
    per_product = history.groupBy("product_id").agg(
        expr(f"array({', '.join(weighted_sums)}) AS sums"),
        expr(f"sum(if(age < {held_out}, units, 0)) AS since"),
    )
    weighted_days = (
        f"expm1(({held_out} - age - 1) / {decay}) / expm1(-1 / {decay})"
        for decay in DECAY_DAYS
    )
    rates = (
        f"coalesce(sums[{index}], 0) / ({days} + {_PRIOR_DAYS})"
        for index, days in enumerate(weighted_days)
    )
    joined = product_ages.filter(f"age >= {held_out}").join(
        per_product, "product_id", "left"
    )
    return joined.selectExpr(
        "product_id",
        f"array({', '.join(rates)}) AS rates",
        "coalesce(since, 0) AS since",
    )


def _select_best_params(backtest: DataFrame, days: int) -> tuple[int, float, float]:
    """Grid-search for the parameters with the lowest absolute error, evaluating all combinations in one pass."""
    param_grid = list(product(range(len(DECAY_DAYS)), GROWTH_FACTORS, OFFSETS))
    grid_sql = ", ".join(
        f"({index}, {decay_index}, {growth}D, {offset}D)"
        for index, (decay_index, growth, offset) in enumerate(param_grid)
    )
    trials = backtest.selectExpr(
        "rates",
        "since",
        f"inline(array({grid_sql})) AS (setting, memory, growth, shift)",
    )
    error = expr(
        f"round(sum(abs(greatest(0D, growth * rates[memory] * {days} - shift) - since)), 3) AS error"
    )
    best = trials.groupBy("setting").agg(error).orderBy("error", "setting").first()
    return param_grid[best["setting"] if best else 0]
