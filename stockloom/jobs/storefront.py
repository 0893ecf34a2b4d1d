"""Incrementally refresh the storefront's rendered product pages from the catalog.

An export renders the whole catalog every time. This job buckets the pages by public id, and afterwards re-renders
only those made stale by any job since its last run. The pages, their change log and the version that they reflect
are published atomically, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockloom.operators.catalog import CATALOG_TABLES, Catalog
from stockloom.operators.joins import semi_join, anti_join
from stockloom.operators.pages import diff_pages, render_pages, find_stale_uuids
from stockloom.runtime import materialize, scratch_scope
from stockloom.sources.parts import BucketSpec
from stockloom.sources.warehouse import Warehouse

PAGES = "product_pages"
PAGE_CHANGES = "product_page_changes"

_RENDERED_VERSION = "product_pages_version"
_PAGE_SCHEMA = "uuid string, sku string, document string"
_CHANGE_SCHEMA = "uuid string, sku string, action string, revision int"


def refresh_pages(warehouse: Warehouse) -> DataFrame:
    """Update the stored pages and return the resulting page changes. The first run reports every page as added."""
    version = warehouse.version
    rendered_version = warehouse.progress(_RENDERED_VERSION)
    catalog = Catalog(*warehouse.require(*CATALOG_TABLES))
    with scratch_scope(warehouse.spark):
        if rendered_version is None:
            _render_all(warehouse, catalog)
        else:
            _render_stale(warehouse, catalog, warehouse.as_of_version(rendered_version))
    return get_page_changes(warehouse, after_version=version)


def get_page_changes(warehouse: Warehouse, after_version: int = 0) -> DataFrame:
    """Return the pages that were added, changed or removed, which a cache or search index needs to refresh.

    ``revision`` is the warehouse version that introduced a change. A consumer passes the last version it read.
    """
    return warehouse.table(PAGE_CHANGES, _CHANGE_SCHEMA).filter(
        col("revision") > after_version
    )


def get_stored_pages(warehouse: Warehouse, uuids: DataFrame) -> DataFrame:
    """Return the pages for the public ids in the ``uuid`` column, reading only the buckets that contain them."""
    distinct_uuids = uuids.select("uuid").distinct()
    return semi_join(_read_page_partitions(warehouse, distinct_uuids), distinct_uuids)


def _read_page_partitions(warehouse: Warehouse, uuids: DataFrame) -> DataFrame:
    """Read all pages in the buckets that contain the given public ids."""
    buckets = warehouse.parts_holding({PAGES: uuids})
    return (
        warehouse.rows_in(PAGES, buckets[PAGES])
        if buckets
        else warehouse.table(PAGES, _PAGE_SCHEMA)
    )


def _render_all(warehouse: Warehouse, catalog: Catalog) -> None:
    revision = warehouse.version + 1
    warehouse.publish(
        {PAGES: render_pages(catalog)},
        progress={_RENDERED_VERSION: revision},
        parts={PAGES: BucketSpec.fitting("uuid", catalog.products.count())},
        derive=lambda after: _build_change_log(
            after.table(PAGES).withColumn("action", lit("added")), revision
        ),
    )


def _render_stale(warehouse: Warehouse, catalog: Catalog, previous: Warehouse) -> None:
    if all(
        previous.folders(name) == warehouse.folders(name) for name in CATALOG_TABLES
    ):
        return
    before, after = zip(
        *(warehouse.rewritten_since(name, previous) for name in CATALOG_TABLES)
    )
    stale = materialize(find_stale_uuids(Catalog(*before), Catalog(*after), catalog))
    changes = materialize(
        diff_pages(
            _read_page_partitions(warehouse, stale), render_pages(catalog, stale), stale
        )
    )
    buckets = warehouse.parts_to_change(PAGES, "uuid", changes)
    revision = warehouse.version + 1
    unchanged = anti_join(warehouse.rows_in(PAGES, buckets), changes.select("uuid"))
    warehouse.publish(
        {
            PAGES: unchanged.unionByName(
                changes.filter("action != 'removed'").drop("action")
            )
        },
        _build_change_log(changes, revision),
        progress={_RENDERED_VERSION: revision},
        parts={PAGES: buckets},
    )


def _build_change_log(changes: DataFrame, revision: int) -> dict[str, DataFrame]:
    return {
        PAGE_CHANGES: changes.select(
            "uuid", "sku", "action", lit(revision).alias("revision")
        )
    }
