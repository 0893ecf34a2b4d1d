"""Match image files to products and variants, and build the corresponding catalog rows.

Planning uses only paths and sizes, so file contents are neither read nor shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from stockloom.operators.catalog import OWNER_KEY, Catalog, union_image_owners
from stockloom.operators.joins import lookup_join, semi_join, anti_join
from stockloom.operators.keys import (
    FILE_ID_LENGTH,
    assign_ids,
    assign_public_ids,
    get_max_id,
)
from stockloom.operators.merge import update_rows, with_defaults
from stockloom.operators.ordering import find_hot_groups, build_ordered_groups
from stockloom.runtime import materialize
from stockloom.schema import IMAGE_ENTITIES, IMAGES, PRODUCT, VARIANT

# File extensions recognized as images (case-insensitive).
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp")
UNMATCHED = "unmatched"

# NUL never appears in a file name and sorts first, so this orders paths folder by folder.
_PATH_SORT_KEY = "replace(path, '/', chr(0))"
# The text before a SKU's last hyphen. Only a folder name with such a prefix can match a variant.
_PARENT_SKU = "nullif(regexp_extract(sku, '(?s)^(.*)-', 1), '')"


@dataclass(frozen=True)
class ImageRows:
    """Related rows of the ``images`` and ``image_entities`` tables."""

    images: DataFrame
    links: DataFrame

    def as_tables(self) -> dict[str, DataFrame]:
        return {IMAGES.name: self.images, IMAGE_ENTITIES.name: self.links}


def filter_image_files(files: DataFrame) -> DataFrame:
    """Keep the non-empty images inside a folder, adding the folder name as ``sku`` and the file ``extension``."""
    is_image = rf"path RLIKE r'(?i)\.({'|'.join(IMAGE_EXTENSIONS)})\z'"
    return files.filter(
        f"size_bytes > 0 AND contains(path, '/') AND {is_image}"
    ).selectExpr(
        "*",
        "substring_index(substring_index(path, '/', -2), '/', 1) AS sku",
        "substring_index(path, '.', -1) AS extension",
    )


def with_owners(rows: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Add each ``sku``'s owner: a matching variant if the SKU has a parent prefix, else a product, else unmatched."""
    variant_ids = variants.filter(f"{_PARENT_SKU} IS NOT NULL").selectExpr(
        "sku", "id AS variant_id"
    )
    joined = lookup_join(
        lookup_join(rows, variant_ids, "sku"),
        products.selectExpr("sku", "id AS product_id"),
        "sku",
    )
    return joined.selectExpr(
        *rows.columns,
        f"""CASE WHEN variant_id IS NOT NULL THEN '{VARIANT}' WHEN product_id IS NOT NULL THEN '{PRODUCT}'
            ELSE '{UNMATCHED}' END AS entity_type""",
        "coalesce(variant_id, product_id) AS entity_id",
    )


def build_folder_plan(
    files: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return one row per folder name with its owner, image count, total size and planned primary image."""
    folders = (
        filter_image_files(files)
        .groupBy("sku")
        .agg(
            count("*").alias("images"),
            F.sum("size_bytes").alias("total_bytes"),
            expr(f"min_by(path, {_PATH_SORT_KEY}) AS first_path"),
        )
    )
    folders_with_owners = with_owners(folders, products, variants)
    return folders_with_owners.selectExpr(
        "sku",
        f"{_PARENT_SKU} AS parent_sku",
        *OWNER_KEY,
        "images",
        "total_bytes",
        "first_path",
    )


def build_upload_plan(
    files: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return every image with its owner, sort order, alt text and ``object_key``.

    The key is derived from the file's path, size and modification time. A repeated upload therefore
    reuses the same object keys, while a modified file gets a new one.
    """
    images = filter_image_files(files.select("path", "size_bytes", "modified_at"))
    images_with_owners = with_owners(images, products, variants)
    folders = build_ordered_groups(
        images_with_owners,
        ["sku"],
        [expr(_PATH_SORT_KEY)],
        find_hot_groups(images, ["sku"]),
    )
    version = expr("concat_ws(':', path, size_bytes, unix_micros(modified_at))")
    numbered = materialize(folders.numbered("place").result()).withColumn(
        "version", version
    )
    return assign_public_ids(
        numbered, "version", FILE_ID_LENGTH, name="file_id"
    ).selectExpr(
        "path",
        "sku",
        *OWNER_KEY,
        "int(place - 1) AS sort_order",
        "place = 1 AS is_primary",
        f"concat(if(entity_type = '{VARIANT}', 'Product Variant', 'Product'), ' image for ', sku) AS alt_text",
        "concat(sku, '/', file_id, '.', extension) AS object_key",
        "size_bytes",
    )


def build_upload_report(outcomes: DataFrame) -> DataFrame:
    """Aggregate files that have an ``entity_type`` and a ``status`` into one row per owner type."""
    entity_types = outcomes.sparkSession.range(1).selectExpr(
        f"explode(array('{PRODUCT}', '{VARIANT}', '{UNMATCHED}')) AS entity_type"
    )
    matched_bytes = (
        f"coalesce(sum(size_bytes) FILTER (WHERE entity_type != '{UNMATCHED}'), 0)"
    )
    return (
        outcomes.unionByName(entity_types, allowMissingColumns=True)
        .groupBy("entity_type")
        .agg(
            expr("count(DISTINCT sku) AS folders"),
            expr("count_if(status IN ('stored', 'planned')) AS stored_images"),
            expr("count_if(status IN ('failed', 'skipped')) AS skipped_images"),
            expr("count_if(status = 'failed') AS errors"),
            expr(f"{matched_bytes} AS total_bytes"),
            expr(
                f"CAST(CAST({matched_bytes} AS decimal(20,0)) / {2**20} AS decimal(18,2)) AS total_mib"
            ),
        )
    )


def build_image_rows(
    entries: DataFrame, stored: ImageRows, created_at: Column | datetime
) -> ImageRows:
    """Build an image and a link from each entry's owner, ``url``, ``alt_text``, ``is_primary`` and ``sort_order``."""
    last_id = get_max_id(
        stored.images.select("id"), stored.links.selectExpr("greatest(id, image_id)")
    )
    numbered = assign_ids(entries, [*OWNER_KEY, "sort_order"], last_id).selectExpr(
        "*", "id AS image_id"
    )
    return ImageRows(
        with_defaults(numbered, IMAGES, created_at),
        with_defaults(numbered, IMAGE_ENTITIES, created_at),
    )


def get_linked_image_ids(links: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of each image linked to ``owners``, whether or not the image exists."""
    return (
        semi_join(links, owners.select(*OWNER_KEY).distinct())
        .selectExpr("image_id AS id")
        .distinct()
    )


def find_orphan_links(catalog: Catalog) -> DataFrame:
    """Return the links whose owner no longer exists."""
    return anti_join(
        catalog.links,
        union_image_owners(catalog.products, catalog.variants).select(*OWNER_KEY),
    )


def purge_owner_images(stored: ImageRows, owners: DataFrame) -> ImageRows:
    """Delete the links and images of ``owners``, and other owners' links to those images."""
    owners = materialize(owners.select(*OWNER_KEY).distinct())
    ids_to_delete = materialize(
        semi_join(
            stored.images.select("id"), get_linked_image_ids(stored.links, owners)
        )
    )
    links = anti_join(anti_join(stored.links, owners), ids_to_delete.toDF("image_id"))
    return ImageRows(anti_join(stored.images, ids_to_delete), links)


def drop_images(
    stored: ImageRows, ids_to_delete: DataFrame, as_of: datetime
) -> tuple[ImageRows, DataFrame]:
    """Delete images by ``id``, returning the remaining rows and a report on each affected owner.

    If an owner loses all of its primary images, its first remaining image is promoted. The report has ``lost_links``,
    ``remaining_links`` and ``promoted_link_id``. Links to unknown images are kept but excluded from the counts.
    """
    flagged = stored.images.select("id").join(
        ids_to_delete.select("id", lit(True).alias("lost")), "id", "left"
    )
    links = materialize(
        lookup_join(
            stored.links,
            flagged.selectExpr("id AS image_id", "lost <=> true AS lost"),
            "image_id",
        )
    )
    needs_new_primary = (
        "count_if(is_primary AND lost) > 0 AND count_if(is_primary AND NOT lost) = 0"
    )
    first_remaining_id = (
        "min_by(id, struct(sort_order IS NULL, sort_order, id)) FILTER (WHERE NOT lost)"
    )
    per_owner = links.groupBy(*OWNER_KEY).agg(
        expr("count_if(lost) AS lost_links"),
        expr("count_if(NOT lost) AS remaining_links"),
        expr(
            f"if({needs_new_primary}, {first_remaining_id}, NULL) AS promoted_link_id"
        ),
    )
    report = materialize(per_owner.filter("lost_links > 0"))
    promoted = report.selectExpr(
        "promoted_link_id AS id", "true AS is_primary"
    ).dropna()
    remaining_links = links.filter("lost IS NOT true").select(*stored.links.columns)
    remaining_links = update_rows(
        remaining_links, promoted.withColumn("updated_at", lit(as_of)), "id"
    )
    return (
        ImageRows(
            anti_join(stored.images, ids_to_delete.select("id")), remaining_links
        ),
        report,
    )


def remap_owner_ids(
    uploads: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """Replace each upload's ``entity_id`` with another catalog's id for the same type and SKU, or null."""
    return lookup_join(
        uploads.drop("entity_id"),
        union_image_owners(products, variants, "sku"),
        ["sku", "entity_type"],
    )


def remove_orphans(catalog: Catalog) -> tuple[ImageRows, DataFrame]:
    """Delete orphaned links and unused images, returning the remaining rows and a report on each deleted image."""
    existing_owners = union_image_owners(catalog.products, catalog.variants).withColumn(
        "live", lit(True)
    )
    links = materialize(lookup_join(catalog.links, existing_owners, OWNER_KEY))
    usage = links.groupBy(expr("image_id AS id")).agg(
        count("*").alias("links"), F.max("live").alias("used")
    )
    images = materialize(catalog.images.join(usage, "id", "left"))
    remaining = ImageRows(
        images.filter("used").select(*catalog.images.columns),
        links.filter("live").select(*catalog.links.columns),
    )
    urls_in_use = (
        remaining.images.select("url").distinct().withColumn("in_use", lit(True))
    )
    return remaining, lookup_join(
        images.filter("used IS NULL"), urls_in_use, "url"
    ).selectExpr(
        "id AS image_id",
        "url",
        "if(links IS NULL, 'unlinked', 'owner_gone') AS reason",
        "coalesce(links, 0) AS dead_links",
        "in_use IS NOT NULL AS url_in_use",
    )


def filter_hosted_images(images: DataFrame, url_prefix: str) -> DataFrame:
    """Keep the images whose URL starts with ``url_prefix``, adding the rest of the URL as ``object_key``."""
    hosted = images.filter(col("url").startswith(url_prefix))
    return hosted.withColumn(
        "object_key", expr(f"substring(url, {len(url_prefix) + 1})")
    )


def reconcile_files(files: DataFrame, images: DataFrame, links: DataFrame) -> DataFrame:
    """Reconcile stored files with ``filter_hosted_images`` output, giving size, image and link counts per ``object_key``.

    ``status`` is missing if there is no file, unregistered if there is no image, and otherwise ok. Links and images
    are pre-aggregated to avoid skew, so an image shared by the whole catalog is a single row in each join.
    """
    per_image = links.groupBy(col("image_id").alias("id")).agg(
        count("*").alias("links")
    )
    per_key = images.join(per_image, "id", "left").groupBy("object_key")
    usage = per_key.agg(count("*").alias("images"), F.sum("links").alias("links"))
    return files.join(usage, "object_key", "full").selectExpr(
        "object_key",
        "CASE WHEN size_bytes IS NULL THEN 'missing' WHEN images IS NULL THEN 'unregistered' ELSE 'ok' END AS status",
        "size_bytes",
        "coalesce(images, 0) AS image_count",
        "coalesce(links, 0) AS link_count",
    )
