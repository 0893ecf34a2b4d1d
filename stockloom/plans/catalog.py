"""Catalog queries: listings, documents, images and slugs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json

from stockloom.functions.text import ascii_slug
from stockloom.jobs import export
from stockloom.operators import catalog, slugs
from stockloom.operators.catalog import CATALOG_TABLES, PAGE_SIZE, Catalog
from stockloom.operators.joins import lookup_join
from stockloom.schema import PRICE
from stockloom.sources.tables import read_table, read_tables
from stockloom.sources.warehouse import Warehouse


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalog tables from ``data_dir``."""
    return Catalog(*read_tables(spark, data_dir, *CATALOG_TABLES))


def product_listing_pages(
    spark: SparkSession, data_dir: str, per_page: int = PAGE_SIZE
) -> DataFrame:
    """Return the full paginated listing, with one card per sellable product, newest first."""
    return catalog.build_listing_pages(read_catalog(spark, data_dir), per_page)


def product_listing_page(
    spark: SparkSession, data_dir: str, page: int = 1, per_page: int = PAGE_SIZE
) -> DataFrame:
    """Return a single page of the listing, by default the first."""
    return catalog.get_listing_page(read_catalog(spark, data_dir), page, per_page)


def product_documents(
    spark: SparkSession, data_dir: str, uuids: Iterable[str] | None = None
) -> DataFrame:
    """Return the detail page document for each sellable product, excluding those in ``malformed_product_specs``."""
    return catalog.build_product_documents(read_catalog(spark, data_dir), uuids)


def malformed_product_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellable products with malformed specs. They have no detail page until the specs are fixed."""
    return catalog.find_malformed_specs(read_table(spark, data_dir, "products"))


def product_variant_lists(
    spark: SparkSession, data_dir: str, uuids: Iterable[str] | None = None
) -> DataFrame:
    """Return the variants of each sellable product in display order."""
    return catalog.build_variant_lists(read_catalog(spark, data_dir), uuids)


def catalog_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product documents as JSON Lines, then read the files back and summarize each record."""
    warehouse = Warehouse.trial(spark)
    export.export_documents(warehouse, read_catalog(spark, data_dir))
    schema = f"""data struct<sku: string, name: string, price: {PRICE}, original_price: {PRICE},
        full_desc: string, images: array<string>, specs: array<string>, variants: array<string>>"""
    json_lines = export.read_export(spark, warehouse.root).toDF("document")
    return json_lines.withColumn(
        "data", from_json("document", schema)["data"]
    ).selectExpr(
        "data.sku",
        "document",
        "data.name",
        "data.price",
        "data.original_price",
        "data.full_desc",
        "size(data.images) AS image_count",
        "size(data.specs) AS spec_count",
        "size(data.variants) AS variant_count",
        "size(json_object_keys(get_json_object(document, '$.data'))) AS data_keys",
    )


def product_specs_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each product's specs into ordered name/value rows, flagging malformed specs."""
    return catalog.spec_rows(read_table(spark, data_dir, "products"))


def primary_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary image of each product and variant."""
    return catalog.get_primary_images(
        *read_tables(spark, data_dir, "image_entities", "images")
    )


def entity_galleries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images of each product and variant in display order."""
    return catalog.build_galleries(
        *read_tables(spark, data_dir, "image_entities", "images")
    )


def image_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellable products and variants with no images, no primary image or multiple primary images."""
    return catalog.find_image_coverage_issues(read_catalog(spark, data_dir))


def unique_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a unique URL slug for each product. On a collision, the lowest id keeps the unsuffixed slug."""
    names = read_table(spark, data_dir, "products").selectExpr(
        "id AS product_id", "name"
    )
    return slugs.generate_unique_slugs(names, order="product_id")


def ascii_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ASCII slug and the number of products that share it."""
    products = read_table(spark, data_dir, "products")
    product_slugs = products.select(
        col("id").alias("product_id"), ascii_slug("name").alias("slug")
    )
    slug_counts = product_slugs.groupBy("slug").agg(count("*").alias("shared_by"))
    return lookup_join(product_slugs, slug_counts, "slug").select(
        "product_id", "slug", "shared_by"
    )
