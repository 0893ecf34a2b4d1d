"""Queries that validate the inventory feed before it is merged into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import feeds
from stockloom.sources.tables import read_table, read_tables


def product_feed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product sheet rows cast to the types used by the sync. Numbers that overflow become null."""
    typed_df = feeds.cast_to_table_types(
        feeds.product_rows(read_table(spark, data_dir, "feed_rows"))
    )
    return typed_df.select(
        "run_at",
        "row_no",
        "sku",
        "name",
        "ready_for_sale",
        "short_desc",
        "delta",
        "price",
    )


def variant_feed_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant sheet row with its stored parent product and effective price."""
    feed, products = read_tables(spark, data_dir, "feed_rows", "products")
    resolved_df = feeds.cast_to_table_types(
        feeds.resolve_parents(feeds.variant_rows(feed), products)
    )
    return resolved_df.select(
        "run_at",
        "row_no",
        "parent_sku",
        "sku",
        "name",
        "delta",
        "product_id",
        "is_orphan",
        "price",
        "price_inherited",
    )


def duplicate_feed_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate SKUs in each export and the stock delta lost by keeping only the last row."""
    return feeds.duplicate_skus(read_table(spark, data_dir, "feed_rows"))


def negative_variant_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variant sheet's negative stock adjustments for manual review."""
    return feeds.find_negative_adjustments(read_table(spark, data_dir, "feed_rows"))


def suppressed_parent_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock adjustments that are ignored because they were entered on a parent product."""
    return feeds.find_suppressed_adjustments(read_table(spark, data_dir, "feed_rows"))


def staged_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's column constraint violations, independent of the stored data."""
    return feeds.find_row_violations(read_table(spark, data_dir, "feed_rows"))


def feed_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product sheet with the catalog to identify new, missing and changed SKUs."""
    return feeds.find_catalog_drift(
        *read_tables(spark, data_dir, "feed_rows", "products")
    )
