"""Backtesting queries that train a model on data before a cutoff and apply it to later data."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stockloom.functions.text import normalize_email
from stockloom.models.categories import predict_categories
from stockloom.models.demand import HORIZON_DAYS, forecast_units
from stockloom.models.recommendations import recommend
from stockloom.operators.sales import filter_dated_sales, get_order_lines
from stockloom.plans.clock import SNAPSHOT_TIME
from stockloom.sources.tables import read_table, read_tables

HORIZON = timedelta(days=HORIZON_DAYS)
CATALOG_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
SALES_CUTOFF = SNAPSHOT_TIME - HORIZON


def category_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CATALOG_CUTOFF
) -> DataFrame:
    """Predict a category for every product that has none or was created at or after ``cutoff``."""
    products = read_table(spark, data_dir, "products").select(
        "id", "name", "category", "created_at"
    )
    is_training_row = col("category").isNotNull() & (col("created_at") < cutoff)
    predictions = predict_categories(
        products.filter(is_training_row), products.filter(~is_training_row)
    )
    return predictions.selectExpr(
        "id AS product_id",
        "category AS stored_category",
        "predicted_category",
        "confidence",
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = SALES_CUTOFF
) -> DataFrame:
    """Return each product's 30-day forecast from ``cutoff``, with units sold in that period and the previous one."""
    products, items, orders = read_tables(
        spark, data_dir, "products", "order_items", "shop_orders"
    )
    sales = get_order_lines(items, filter_dated_sales(orders), "created_at")
    sold_at = col("created_at")
    sales_by_product = sales.filter(
        (sold_at >= cutoff - HORIZON) & (sold_at < cutoff + HORIZON)
    ).groupBy("product_id")
    actuals = sales_by_product.agg(
        F.sum(when(sold_at < cutoff, col("quantity"))).alias("previous_units"),
        F.sum(when(sold_at >= cutoff, col("quantity"))).alias("actual_units"),
    )
    joined_df = (
        forecast_units(products, sales, cutoff)
        .join(actuals, "product_id", "left")
        .fillna(0)
    )
    return joined_df.select(
        "product_id", "previous_units", "actual_units", "forecast_units"
    )


def buyer_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = SALES_CUTOFF
) -> DataFrame:
    """Recommend six products that each buyer has not yet bought, training on purchases before ``cutoff``."""
    products, items, orders = read_tables(
        spark, data_dir, "products", "order_items", "shop_orders"
    )
    training_orders = filter_dated_sales(orders).filter(col("created_at") < cutoff)
    return recommend(
        products,
        get_order_lines(
            items, training_orders, normalize_email("email").alias("buyer")
        ),
    )
