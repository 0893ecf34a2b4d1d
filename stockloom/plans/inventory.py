"""Queries that run or preview the inventory sync and return its results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockloom.jobs import maintenance, storefront
from stockloom.jobs.inventory import (
    SyncOptions,
    catalog_changes,
    deal_catalog,
    sync_inventory,
)
from stockloom.operators import feeds, inventory
from stockloom.operators.feeds import PRODUCT_SHEET, VARIANT_SHEET
from stockloom.operators.joins import lookup_join
from stockloom.plans.clock import SNAPSHOT_TIME
from stockloom.runtime import new_scratch_path
from stockloom.schema import PRICE, PRODUCT, VARIANT
from stockloom.sources.sheets import archive_sheets
from stockloom.sources.tables import read_table, read_tables
from stockloom.sources.warehouse import Warehouse


def product_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every product sheet export and return the resulting products."""
    products = _run_sync(spark, data_dir, SyncOptions(sheets=(PRODUCT_SHEET,))).table(
        "products"
    )
    return products.select(
        "sku",
        "id",
        "uuid",
        "name",
        "ready_for_sale",
        "short_desc",
        "price",
        "stock_count",
        "slug",
        "updated_at",
    )


def variant_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every variant sheet export and return the resulting variants."""
    variants = _run_sync(spark, data_dir, SyncOptions(sheets=(VARIANT_SHEET,))).table(
        "product_variants"
    )
    return variants.select(
        "sku", "id", "uuid", "product_id", "name", "price", "stock_count", "updated_at"
    )


def inventory_sync_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products and variants after a full sync, which applies both sheets and the stock rollup per run."""
    return get_stock_list(_run_sync(spark, data_dir, SyncOptions()))


def catalog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the catalog, run a full sync, and return the rows written by each run with old and new values."""
    return _sync_and_get_changes(spark, data_dir, SyncOptions(change_feed=True))


def catalog_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync that writes only new or changed rows, and return them with old and new values."""
    return _sync_and_get_changes(
        spark, data_dir, SyncOptions(change_feed=True, skip_unchanged=True)
    )


def storefront_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all pages, run a full sync, then refresh and return the changed pages with their stored values."""
    warehouse = Warehouse.trial(spark, data_dir)
    storefront.refresh_pages(warehouse)
    sync_inventory(warehouse, read_table(spark, data_dir, "feed_rows", strict=True))
    changes = storefront.refresh_pages(warehouse)
    schema = f"data struct<price: {PRICE}, stock_count: int, variants: array<string>>"
    pages = storefront.get_stored_pages(warehouse, changes).selectExpr(
        "uuid", f"from_json(document, '{schema}').data data"
    )
    return changes.join(pages, "uuid", "left").selectExpr(
        "sku",
        "action",
        "data.price",
        "data.stock_count",
        "array_size(data.variants) AS variant_count",
    )


def sync_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each feed row's outcome in a full sync, with the stock before and after."""
    return inventory.build_change_log(_preview_sync(spark, data_dir))


def sync_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a full sync would merge, skip and reject, by run and sheet."""
    runs = read_table(spark, data_dir, "feed_rows").select("run_at").distinct()
    return inventory.count_run_outcomes(_preview_sync(spark, data_dir), runs).drop(
        "duplicate_skus"
    )


def feed_cell_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell patches that a full sync would write back to the sheets."""
    return inventory.extract_cell_patches(_preview_sync(spark, data_dir))


def feed_write_back(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the cell patches to both sheets of every run, write them to a new folder, and return the written rows."""
    return archive_sheets(
        feeds.apply_row_patches(_preview_sync(spark, data_dir)),
        folder or new_scratch_path(spark, "sheets"),
    )


def parent_stock_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variant stock rolled up to each parent product in each run of a full sync."""
    feed, products, variants = read_tables(
        spark, data_dir, "feed_rows", "products", "product_variants"
    )
    rollups = inventory.evaluate_feed(feed, products, variants).products.filter(
        "rolled_up IS NOT NULL"
    )
    return rollups.selectExpr("run_at", "sku", "rolled_up AS stock_count")


def new_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that the sheet would insert, with their ids, public ids and column defaults."""
    feed, products = read_tables(spark, data_dir, "feed_rows", "products")
    new_products = inventory.get_first_insertions(feed, products)
    return new_products.select(
        "sku",
        "id",
        "uuid",
        "name",
        "stock_count",
        "reserved_count",
        "specs",
        "category",
        "original_price",
        "full_desc",
        "created_at",
    )


def parent_stock_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Repair and return the parent products whose stock differs from their variants' total."""
    return maintenance.repair_parent_stock(Warehouse.trial(spark, data_dir), as_of)


def variant_public_id_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing variant public ids and return each variant's public id before and after."""
    warehouse = Warehouse.trial(spark, data_dir)
    before_df = warehouse.table("product_variants").selectExpr(
        "id", "uuid AS stored_uuid"
    )
    maintenance.backfill_variant_ids(warehouse)
    joined_df = warehouse.table("product_variants").join(before_df, "id")
    return joined_df.selectExpr(
        "id AS variant_id",
        "sku",
        "stored_uuid",
        "stored_uuid IS NULL AS assigned",
        "uuid",
    )


def get_stock_list(warehouse: Warehouse) -> DataFrame:
    """Return the union of a warehouse's products and variants, including each variant's parent SKU."""
    products, variants = warehouse.tables("products", "product_variants")
    columns = ("name", "price", "stock_count", "updated_at")
    variant_rows = lookup_join(
        variants,
        products.selectExpr("id AS product_id", "sku AS parent_sku"),
        "product_id",
    )
    product_rows = products.selectExpr(
        f"'{PRODUCT}' AS entity_type", "sku", "string(NULL) AS parent_sku", *columns
    )
    return product_rows.unionByName(
        variant_rows.selectExpr(
            f"'{VARIANT}' AS entity_type", "sku", "parent_sku", *columns
        )
    )


def _run_sync(spark: SparkSession, data_dir: str, options: SyncOptions) -> Warehouse:
    feed = read_table(spark, data_dir, "feed_rows", strict=True)
    warehouse = Warehouse.trial(spark, data_dir)
    sync_inventory(warehouse, feed, options)
    return warehouse


def _sync_and_get_changes(
    spark: SparkSession, data_dir: str, options: SyncOptions
) -> DataFrame:
    warehouse = Warehouse.trial(spark, data_dir)
    deal_catalog(warehouse)
    sync_inventory(
        warehouse, read_table(spark, data_dir, "feed_rows", strict=True), options
    )
    return catalog_changes(warehouse).drop("revision")


def _preview_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.preview_sync(
        *read_tables(spark, data_dir, "feed_rows", "products", "product_variants")
    )
