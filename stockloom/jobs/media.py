"""Jobs that upload folders of product images, and clean up images that are orphaned or missing their file.

After ``deal_pictures``, each of these jobs rewrites only the buckets of the image tables in which it changes a row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stockloom.functions.text import ascii_lower
from stockloom.operators import media
from stockloom.operators.catalog import CATALOG_TABLES, Catalog
from stockloom.operators.joins import semi_join, not_yet_in, anti_join
from stockloom.operators.media import ImageRows
from stockloom.runtime import materialize, get_shuffle_partitions
from stockloom.sources import media_tree
from stockloom.sources.listings import Listing
from stockloom.sources.object_store import FOLDER_EXPR, OBJECTS_TABLE, ObjectStore
from stockloom.sources.parts import BucketSpec
from stockloom.sources.warehouse import Warehouse

REPORTS = "media_upload_reports"

# If a larger share of hosted images has no file, the storage is more likely misconfigured or partially restored.
MAX_MISSING_RATIO = 0.05

# Approximate number of contiguous image id ranges per bucket. More ranges reduce skew, fewer make uploads cheaper.
_RANGES_PER_PARTITION = 8


class TooManyMissingImagesError(RuntimeError):
    """Too many images are missing their file, so the catalog was left unchanged."""


@dataclass(frozen=True)
class MediaSource:
    """A file listing, and a function that adds the file ``content`` to rows that have a ``path``."""

    listing: DataFrame
    with_content: Callable[[DataFrame], DataFrame]

    @classmethod
    def table(cls, files: DataFrame) -> MediaSource:
        """Create a source from files stored in a table like ``media_files``.

        Upload time depends on file count rather than size, so the files are repartitioned across all tasks.
        """
        contents = files.select("path", "content")
        num_partitions = get_shuffle_partitions(files.sparkSession)
        return cls(
            files,
            lambda df: contents.join(df, "path").repartition(num_partitions, "path"),
        )

    @classmethod
    def tree(
        cls, spark: SparkSession, root: str, paged_listing: Listing | None = None
    ) -> MediaSource:
        """Create a source from a directory tree. File contents go directly to the store and are never shuffled.

        ``paged_listing`` is a paginated listing of the same root, for a remote tree with very large directories.
        """
        files = media_tree.list_files(spark, paged_listing or root)
        return cls(files, lambda df: media_tree.read_files(df, root, tolerant=True))


@dataclass(frozen=True)
class UploadResult:
    """The result of an upload.

    ``files`` gives every image a ``status``: stored, failed (see ``error``), skipped because it has no
    owner, or planned in a dry run. ``replicated`` holds the stored images with the replica catalog's
    ``entity_id``, which is null if the replica has no matching owner.
    """

    files: DataFrame
    replicated: DataFrame | None = None

    def report(self) -> DataFrame:
        """Count folders, stored and skipped images, errors, bytes and replica misses by entity type."""
        replicated = self.files.limit(0) if self.replicated is None else self.replicated
        misses = replicated.groupBy("entity_type").agg(
            expr("count_if(entity_id IS NULL) AS replica_misses")
        )
        return (
            media.build_upload_report(self.files)
            .join(misses, "entity_type", "left")
            .fillna({"replica_misses": 0})
        )


def scan_images(
    spark: SparkSession, root: str, paged_listing: Listing | None = None
) -> DataFrame:
    """Return the usable images in a ``MediaSource.tree``, with their size and SHA-256. Other files are not read."""
    images = media_tree.read_files(
        media.filter_image_files(media_tree.list_files(spark, paged_listing or root)),
        root,
    )
    return images.withColumn("extension", ascii_lower("extension")).selectExpr(
        "path",
        "sku",
        "extension",
        "bigint(octet_length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
    )


def deal_pictures(store: ObjectStore) -> None:
    """Bucket the image, link and object tables according to their size. Uploads preserve the bucketing.

    An upload assigns consecutive ids to each owner's images, so images and links are bucketed by image id range: a
    gallery then spans one or two buckets, and new rows land in only a few. Objects are bucketed by SKU folder.
    """
    stored = ImageRows(*store.warehouse.require("images", "image_entities"))
    objects = store.objects()
    num_images = stored.images.count()
    num_buckets = BucketSpec.fitting("id", num_images).count
    range_size = max(num_images // (_RANGES_PER_PARTITION * num_buckets), 1)
    buckets = {
        "images": BucketSpec(f"id DIV {range_size}", num_buckets),
        "image_entities": BucketSpec(f"image_id DIV {range_size}", num_buckets),
        OBJECTS_TABLE: BucketSpec.fitting(FOLDER_EXPR, objects.count()),
    }
    store.warehouse.publish(
        stored.as_tables() | {OBJECTS_TABLE: objects}, parts=buckets
    )


def ingest_media(
    store: ObjectStore,
    source: MediaSource,
    as_of: datetime,
    dry_run: bool = False,
    clean_first: bool = False,
    replica: Warehouse | None = None,
) -> UploadResult:
    """Upload the images in every folder named after a SKU and register them in the store's warehouse.

    ``clean_first`` deletes those owners' existing objects and then re-uploads every file; otherwise files
    that are already registered are skipped. ``replica`` gets links to the same URLs. An interrupted job is
    safe to rerun.
    """
    warehouse = store.warehouse
    plan = media.build_upload_plan(
        source.listing, *warehouse.require("products", "product_variants")
    )
    plan = materialize(plan).withColumn("url", store.url())
    if dry_run:
        return UploadResult(
            _with_status(
                plan.withColumn("error", lit(None).cast("string")), success="planned"
            )
        )

    matched = plan.filter("entity_id IS NOT NULL")
    stored = ImageRows(*warehouse.tables("images", "image_entities"))
    if clean_first:
        store.delete(matched)
    to_upload = matched if clean_first else _filter_unregistered(matched, stored)
    attempts = store.put(
        source.with_content(to_upload.select("path", "object_key")),
        overwrite=clean_first,
    )
    uploaded_keys = attempts.filter("error IS NULL").select("object_key")
    files = _with_status(plan.join(attempts, "object_key", "left"), success="stored")
    result = UploadResult(
        files,
        (
            _match_replica_owners(replica, files.filter("status = 'stored'"))
            if replica
            else None
        ),
    )

    replaced, appended = store.list_changes(added=uploaded_keys)
    buckets = {}
    if clean_first:
        replaced |= media.purge_owner_images(stored, matched).as_tables()
        buckets = _get_image_partitions(
            warehouse, media.get_linked_image_ids(stored.links, matched)
        )
    appended |= media.build_image_rows(
        matched.join(uploaded_keys, "object_key"), stored, as_of
    ).as_tables()
    appended[REPORTS] = result.report().withColumn("uploaded_at", lit(as_of))
    warehouse.publish(replaced, appended, parts=buckets)
    if replica:
        _register_in_replica(
            replica, result.replicated, matched if clean_first else None, as_of
        )
    if any(map(warehouse.has_outgrown, ("images", OBJECTS_TABLE))):
        deal_pictures(store)
    return result


def sweep_orphan_media(warehouse: Warehouse) -> DataFrame:
    """Delete orphaned links and then unreferenced images, and return a report of the deleted images."""
    catalog = Catalog(*warehouse.require(*CATALOG_TABLES))
    remaining, report = media.remove_orphans(catalog)
    affected_ids = report.select("image_id").union(
        media.find_orphan_links(catalog).select("image_id")
    )
    warehouse.publish(
        remaining.as_tables(), parts=_get_image_partitions(warehouse, affected_ids)
    )
    return report


def repair_missing_images(
    store: ObjectStore,
    as_of: datetime,
    dry_run: bool = False,
    max_lost_share: float = MAX_MISSING_RATIO,
    files: DataFrame | None = None,
) -> DataFrame:
    """Remove images whose file is missing from storage, and return the report from ``drop_images``.

    Keys without a file are dropped from the objects table in the same commit. No file is modified. ``files`` is an
    optional precomputed listing; it must be newer than the last upload, whose images would otherwise count as missing.
    """
    stored = ImageRows(*store.warehouse.require("images", "image_entities"))
    existing_keys = (store.files() if files is None else files).select("object_key")
    missing_ids = materialize(anti_join(store.hosted(), existing_keys).select("id"))
    remaining, report = media.drop_images(stored, missing_ids, as_of)
    if dry_run:
        return report
    num_missing = missing_ids.count()
    num_hosted = store.hosted().count()
    if num_missing > max_lost_share * num_hosted:
        raise TooManyMissingImagesError(
            f"{num_missing} of {num_hosted} images have no file in {store.root}"
        )
    replaced = remaining.as_tables() if num_missing else {}
    missing_objects = anti_join(store.objects(), existing_keys)
    if not missing_objects.isEmpty():
        replaced[OBJECTS_TABLE] = semi_join(store.objects(), existing_keys)
    if replaced:
        buckets = _get_image_partitions(
            store.warehouse,
            missing_ids.union(media.get_linked_image_ids(stored.links, report)),
        )
        store.warehouse.publish(
            replaced,
            parts=buckets
            | store.warehouse.parts_holding({OBJECTS_TABLE: missing_objects}),
        )
    return report


def request_removals(
    store: ObjectStore, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Write the pending keys of ``store.removals`` to a new folder as a bulk-delete manifest, and return all removals.

    The files have one percent-encoded key per line. A later call detects which keys were deleted, and requests only
    the remaining ones.
    """
    removals = materialize(store.removals(files))
    encoded_key = expr(
        "replace(replace(url_encode(object_key), '+', '%20'), '%2F', '/')"
    )
    removals.filter("status = 'pending'").select(encoded_key).write.text(folder)
    return removals


def _get_image_partitions(
    warehouse: Warehouse, image_ids: DataFrame
) -> dict[str, BucketSpec]:
    """Return the buckets that contain the given images and all links to them. Unbucketed tables are omitted."""
    return warehouse.parts_holding(
        ImageRows(image_ids.toDF("id"), image_ids.toDF("image_id")).as_tables()
    )


def _with_status(files: DataFrame, success: str) -> DataFrame:
    status = f"CASE WHEN entity_id IS NULL THEN 'skipped' WHEN error IS NULL THEN '{success}' ELSE 'failed' END"
    return files.withColumn("status", expr(status)).withColumn(
        "url", expr(f"if(status = '{success}', url, NULL)")
    )


def _filter_unregistered(files: DataFrame, stored: ImageRows) -> DataFrame:
    return not_yet_in(files, stored.images.select("url"))


def _match_replica_owners(replica: Warehouse, files: DataFrame) -> DataFrame:
    return materialize(
        media.remap_owner_ids(files, *replica.require("products", "product_variants"))
    )


def _register_in_replica(
    replica: Warehouse, uploads: DataFrame, purged: DataFrame | None, as_of: datetime
) -> None:
    """Link the uploads in the replica catalog. Images purged from the primary must be removed there too."""
    stored = ImageRows(*replica.tables("images", "image_entities"))
    to_register = uploads.filter("entity_id IS NOT NULL")
    replaced = {}
    buckets = {}
    if purged is None:
        to_register = _filter_unregistered(to_register, stored)
    else:
        purged = _match_replica_owners(replica, purged)
        replaced = media.purge_owner_images(stored, purged).as_tables()
        buckets = _get_image_partitions(
            replica, media.get_linked_image_ids(stored.links, purged)
        )
    replica.publish(
        replaced,
        media.build_image_rows(to_register, stored, as_of).as_tables(),
        parts=buckets,
    )
