"""Public image store: objects keyed by ``<sku>/<id>.<extension>`` and tracked in a manifest table.

The manifest, rather than a storage listing, is the source of truth. Objects are added to it in the same commit as
the catalog rows that reference them. Deletes are soft: the object is removed from the manifest and logged. Physical
deletion is left to storage lifecycle rules or bulk deletes driven by ``reclaimable``, so a failed job can never
leave the live catalog referencing a missing file. ``reconcile`` checks the catalog and manifest against storage,
and ``removals`` reports the storage status of deleted objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit

from stockloom.operators.joins import semi_join, not_yet_in, anti_join
from stockloom.operators.media import filter_hosted_images, reconcile_files
from stockloom.runtime import materialize, ship_package
from stockloom.sources.files import to_arrow_uri, write_atomically
from stockloom.sources.listings import Listing
from stockloom.sources.media_tree import list_files
from stockloom.sources.warehouse import Warehouse

OBJECTS_TABLE = "stored_objects"
DELETED_OBJECTS_TABLE = "deleted_objects"
DEFAULT_BASE_URL = "https://media.example/products/"

# Extracts the SKU prefix from an object key.
FOLDER_EXPR = "substring_index(object_key, '/', 1)"


@dataclass(frozen=True)
class ObjectStore:
    """Objects stored under ``root``, served from ``base_url`` and tracked in ``warehouse``.

    ``listing`` is an optional paginated listing of ``root``, for remote storage with large directories.
    """

    warehouse: Warehouse
    root: str
    base_url: str = DEFAULT_BASE_URL
    listing: Listing | None = None

    @property
    def _url_prefix(self) -> str:
        return f"{self.base_url.rstrip('/')}/"

    def url(self, object_key: str = "object_key") -> Column:
        """Build the public URL from an object key column."""
        return concat(lit(self._url_prefix), object_key)

    def objects(self) -> DataFrame:
        """Return every ``object_key`` in the manifest, or those the catalog references if no manifest exists yet."""
        if self.warehouse.has(OBJECTS_TABLE):
            return self.warehouse.table(OBJECTS_TABLE)
        return self._shown()

    def objects_of(self, skus: DataFrame) -> DataFrame:
        """Return ``object_key, sku`` for the given SKUs. If the manifest is bucketed, only their buckets are read."""
        buckets = self.warehouse.parts_holding(
            {OBJECTS_TABLE: skus.selectExpr("concat(sku, '/') AS object_key")}
        )
        return _filter_by_sku_prefix(
            (
                self.warehouse.rows_in(OBJECTS_TABLE, buckets[OBJECTS_TABLE])
                if buckets
                else self.objects()
            ),
            skus,
        )

    def files(self, skus: DataFrame | None = None) -> DataFrame:
        """List ``object_key, size_bytes`` directly from storage, optionally restricted to the given SKUs."""
        subfolders = None if skus is None else skus.select("sku")
        storage_files = list_files(
            self.warehouse.spark, self.listing or self.root, subfolders
        )
        return storage_files.selectExpr("path AS object_key", "size_bytes")

    def reconcile(
        self, skus: DataFrame | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        """Compare storage with the catalog and manifest, optionally restricted to the given SKUs. Read-only.

        Returns the columns of ``reconcile_files`` plus ``listed_as``: ``held``, ``deleted``, or null if the key was
        never in the manifest. A deleted key therefore appears until its file is physically removed. Pass ``files``
        to reuse an existing storage listing, such as the provider's inventory report.
        """
        held_label = lit("held").alias("listed_as")
        deleted_label = lit("deleted").alias("listed_as")
        inputs = [
            self.files(skus) if files is None else files,
            self.hosted(),
            self.objects()
            .select("*", held_label)
            .union(self._deleted().select("*", deleted_label)),
        ]
        if skus is not None:
            inputs = [_filter_by_sku_prefix(df, skus).drop("sku") for df in inputs]
        storage_files, images, manifest = inputs
        joined = reconcile_files(
            storage_files, images, self.warehouse.table("image_entities")
        ).join(manifest, "object_key", "full")
        current = joined.filter("status IS NOT NULL OR listed_as = 'held'")
        return current.fillna({"status": "missing", "image_count": 0, "link_count": 0})

    def delete(self, skus: DataFrame, dry_run: bool = False) -> DataFrame:
        """Soft-delete and return the given SKUs' objects. With ``dry_run``, return them without deleting."""
        to_delete = materialize(self.objects_of(skus))
        if not dry_run:
            buckets = self.warehouse.parts_holding({OBJECTS_TABLE: to_delete})
            self.warehouse.publish(*self.list_changes(deleted=to_delete), parts=buckets)
        return to_delete

    def list_changes(
        self, deleted: DataFrame | None = None, added: DataFrame | None = None
    ) -> tuple[dict, dict]:
        """Return the table overwrites and appends that remove ``deleted`` from the manifest and insert ``added``."""
        manifest, appends = self.objects(), {}
        if deleted is not None:
            manifest, appends[DELETED_OBJECTS_TABLE] = (
                anti_join(manifest, deleted.select("object_key")),
                deleted,
            )
        if added is not None:
            appends[OBJECTS_TABLE] = not_yet_in(added, manifest)
        needs_rewrite = deleted is not None or not self.warehouse.has(OBJECTS_TABLE)
        return {OBJECTS_TABLE: manifest} if needs_rewrite else {}, appends

    def reclaimable(self) -> DataFrame:
        """Return the keys that are safe to purge: deleted, not re-added, and not referenced by any image."""
        return anti_join(self._deleted(), self._shown())

    def removals(self, files: DataFrame | None = None) -> DataFrame:
        """Return the storage ``status`` and ``size_bytes`` of each deleted object that has not been re-added.

        The status is ``gone`` if the file does not exist, ``in_use`` if an image still references it, and ``pending``
        otherwise. Lists only the directories of deleted objects, or uses ``files`` if given, as in ``reconcile``.
        """
        deleted = materialize(self._deleted())
        if files is None:
            files = self.files(deleted.selectExpr(f"{FOLDER_EXPR} AS sku"))
        referenced = self._shown().withColumn("shown", lit(True))
        status = "CASE WHEN size_bytes IS NULL THEN 'gone' WHEN shown THEN 'in_use' ELSE 'pending' END AS status"
        joined = deleted.join(files, "object_key", "left").join(
            referenced, "object_key", "left"
        )
        return joined.selectExpr("object_key", status, "size_bytes")

    def hosted(self) -> DataFrame:
        """Return the catalog images served by this store, each with its ``object_key``."""
        return filter_hosted_images(self.warehouse.table("images"), self._url_prefix)

    def _deleted(self) -> DataFrame:
        deletion_log = self.warehouse.table(DELETED_OBJECTS_TABLE, "object_key string")
        return anti_join(deletion_log.select("object_key").distinct(), self.objects())

    def _shown(self) -> DataFrame:
        return self.hosted().select("object_key").distinct()

    def put(self, objects: DataFrame, overwrite: bool = False) -> DataFrame:
        """Write ``(object_key, content)`` rows from the executors and return ``(object_key, error)`` for each.

        A failed write does not stop the others. Existing objects are skipped unless ``overwrite`` is set. Writes are
        idempotent, so task retries and job restarts are safe. The caller must add new objects to the manifest.
        """
        uri = to_arrow_uri(objects.sparkSession, self.root)
        ship_package(objects.sparkSession)

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, base = fs.FileSystem.from_uri(uri)

            def try_write_object(key: str, content: bytes | None) -> str | None:
                if content is None:
                    return "the file cannot be read"
                if {"", ".", ".."} & set(key.split("/")):
                    return "the key leads outside its folder"
                try:
                    if (
                        overwrite
                        or not file_system.get_file_info(f"{base}/{key}").is_file
                    ):
                        write_atomically(file_system, f"{base}/{key}", content)
                except OSError as exc:
                    return str(exc)
                return None

            for batch in batches:
                pairs = zip(batch["object_key"].to_pylist(), batch["content"])
                errors = [
                    try_write_object(key, content.as_py()) for key, content in pairs
                ]
                yield batch.select(["object_key"]).append_column(
                    "error", pa.array(errors, pa.string())
                )

        return materialize(
            objects.select("object_key", "content").mapInArrow(
                write_batches, "object_key string, error string"
            )
        )


def _filter_by_sku_prefix(objects: DataFrame, skus: DataFrame) -> DataFrame:
    """Keep rows whose ``object_key`` is under one of the given SKU prefixes, and add the ``sku`` column."""
    with_sku = objects.filter("contains(object_key, '/')").withColumn(
        "sku", expr(FOLDER_EXPR)
    )
    return semi_join(with_sku, skus.select("sku").distinct())
