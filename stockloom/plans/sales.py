"""Order queries: best sellers, totals and sales reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import sales
from stockloom.operators.catalog import CATALOG_TABLES, Catalog
from stockloom.plans.clock import SNAPSHOT_TIME
from stockloom.runtime import materialize
from stockloom.sources.tables import read_table, read_tables

ORDER_TABLES = ("order_items", "shop_orders")


def hot_selling_products(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return product cards for the six best sellers of the last 30 days, padded with the newest products."""
    catalog = Catalog(*read_tables(spark, data_dir, *CATALOG_TABLES))
    return sales.get_best_seller_cards(
        catalog, *read_tables(spark, data_dir, *ORDER_TABLES), as_of
    )


def product_sales_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rank all sellable products by sales, showing how far each is from the best-seller list."""
    return sales.rank_products_by_sales(
        *read_tables(spark, data_dir, "products", *ORDER_TABLES), as_of
    )


def hot_selling_by_category(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the six best sellers for each category page."""
    return sales.get_best_sellers_by_category(
        *read_tables(spark, data_dir, "products", *ORDER_TABLES), as_of
    )


def hot_selling_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the best-seller list as of each day with sales."""
    daily_units_df = materialize(
        sales.daily_units(*read_tables(spark, data_dir, *ORDER_TABLES))
    )
    return sales.compute_best_seller_history(
        read_table(spark, data_dir, "products"), daily_units_df
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate days of stock cover for each sellable item from its sales rate over the last 30 days."""
    tables = read_tables(spark, data_dir, "products", "product_variants", *ORDER_TABLES)
    return sales.compute_stock_cover(*tables, as_of)


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, units and revenue by currency, month and category. Totals never span currencies."""
    return sales.compute_revenue_rollup(
        *read_tables(spark, data_dir, "products", *ORDER_TABLES)
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to six recommendations per product, ranked by co-occurrence in orders."""
    return sales.find_bought_together(
        *read_tables(spark, data_dir, "products", *ORDER_TABLES)
    )


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's order count, first and last order timestamps, and total spend in TWD."""
    return sales.summarize_user_orders(
        *read_tables(spark, data_dir, "shop_users", "shop_orders")
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort size and monthly retention, grouping buyers by their first purchase month."""
    return sales.compute_cohort_retention(read_table(spark, data_dir, "shop_orders"))


def order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's total as unit price times quantity."""
    lines_df = sales.with_line_totals(read_table(spark, data_dir, "order_items"))
    return lines_df.selectExpr(
        "id AS item_id", "order_id", "unit_price", "quantity", "line_total"
    )


def order_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's grand total and the difference between its stored subtotal and summed line totals."""
    return sales.compute_order_totals(
        *read_tables(spark, data_dir, "shop_orders", "order_items")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.1% of all-time units sold."""
    return sales.approx_best_sellers(*read_tables(spark, data_dir, *ORDER_TABLES))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct buyer counts per category."""
    return sales.approx_distinct_buyers(
        *read_tables(spark, data_dir, "products", *ORDER_TABLES)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per currency and month."""
    return sales.approx_order_value_quantiles(
        read_table(spark, data_dir, "shop_orders")
    )
