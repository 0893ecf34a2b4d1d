"""Queries that plan, run and clean up image uploads."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stockloom.jobs.media import (
    MediaSource,
    deal_pictures,
    ingest_media,
    sweep_orphan_media,
)
from stockloom.operators import media
from stockloom.operators.catalog import OWNER_KEY
from stockloom.operators.joins import lookup_join
from stockloom.plans.clock import SNAPSHOT_TIME
from stockloom.sources.object_store import ObjectStore
from stockloom.sources.tables import read_table, read_tables
from stockloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_trial_store(spark: SparkSession, data_dir: str) -> ObjectStore:
    """Create an object store in the scratch folder, tracked in a trial warehouse over ``data_dir``."""
    warehouse = Warehouse.trial(spark, data_dir)
    return ObjectStore(warehouse, f"{warehouse.root}/objects")


def media_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upload the images in every folder named after a SKU, and return each with its owner and URL."""
    source = MediaSource.table(read_table(spark, data_dir, "media_files"))
    files = ingest_media(
        create_trial_store(spark, data_dir), source, as_of
    ).files.filter("status != 'skipped'")
    return files.select(
        "path",
        "sku",
        *OWNER_KEY,
        "sort_order",
        "is_primary",
        "status",
        "alt_text",
        "url",
    )


def media_ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload plan for each folder, so that misspelt names can be fixed before ingestion."""
    return media.build_folder_plan(
        *read_tables(spark, data_dir, "media_files", "products", "product_variants")
    )


def media_ingest_clean_first(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Replace the images of every owner with an upload folder, and return all resulting image links.

    Retained links include their id, and new links include their source file path.
    """
    return _replace_images_and_get_links(
        create_trial_store(spark, data_dir), data_dir, as_of
    )


def media_replacement_in_parts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Partition the image tables, replace the galleries that have uploads, and return all resulting image links."""
    store = create_trial_store(spark, data_dir)
    deal_pictures(store)
    return _replace_images_and_get_links(store, data_dir, as_of)


def media_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload totals by owner type: folders, stored and skipped images, errors and size."""
    status_expr = "CASE WHEN entity_id IS NULL THEN 'skipped' WHEN readable THEN 'stored' ELSE 'failed' END"
    return media.build_upload_report(
        _read_files_with_owners(spark, data_dir).withColumn("status", expr(status_expr))
    )


def stored_object_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the stored images of SKUs with pending uploads, and report whether each object was kept or deleted."""
    store = create_trial_store(spark, data_dir)
    before_df = store.objects()
    deleted_df = store.delete(
        _read_files_with_owners(spark, data_dir).filter("entity_id IS NOT NULL")
    )
    log.info("deleted %d stored objects", deleted_df.count())
    after_df = store.objects().withColumn("status", lit("kept"))
    return (
        before_df.join(deleted_df, "object_key", "left")
        .join(after_df, "object_key", "left")
        .fillna({"status": "deleted"})
    )


def orphan_media_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete images not linked to an existing owner, and report whether each one's file is still referenced."""
    return sweep_orphan_media(Warehouse.trial(spark, data_dir))


def _replace_images_and_get_links(
    store: ObjectStore, data_dir: str, as_of: datetime
) -> DataFrame:
    source = MediaSource.table(
        read_table(store.warehouse.spark, data_dir, "media_files")
    )
    existing_link_ids = store.warehouse.table("image_entities").selectExpr(
        "id", "id AS kept_link_id"
    )
    files = ingest_media(store, source, as_of, clean_first=True).files.filter(
        "status = 'stored'"
    )
    links = store.warehouse.table("image_entities").join(
        existing_link_ids, "id", "left"
    )
    links_with_paths = lookup_join(
        links,
        files.select(*OWNER_KEY, "sort_order", "path"),
        [*OWNER_KEY, "sort_order"],
    )
    return links_with_paths.select(
        "kept_link_id", "path", *OWNER_KEY, "sort_order", "is_primary", "alt_text"
    )


def _read_files_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    files, products, variants = read_tables(
        spark, data_dir, "media_files", "products", "product_variants"
    )
    file_metadata = files.selectExpr(
        "path", "size_bytes", "content IS NOT NULL AS readable"
    )
    return media.with_owners(
        media.filter_image_files(file_metadata), products, variants
    )
