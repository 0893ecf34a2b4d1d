"""Test that image jobs produce the same rows in bucketed and unbucketed tables, and rewrite only a few buckets."""

from contextlib import contextmanager

import pytest

from stockloom.jobs.media import (
    MediaSource,
    deal_pictures,
    ingest_media,
    repair_missing_images,
    sweep_orphan_media,
)
from stockloom.sources.object_store import OBJECTS_TABLE, ObjectStore
from stockloom.sources.parts import BucketSpec
from stockloom.sources.warehouse import Warehouse
from tests.support import NOW, at, create_df, collect_sorted_tuples, write_tables
from tests.test_media import BASE_URL, create_file_tree

TABLES = ("images", "image_entities", OBJECTS_TABLE)
PRODUCTS, GALLERY, PARTS = 4200, 4, 16


@pytest.fixture(scope="module")
def seed(tmp_path_factory):
    """Write four images per product, plus three links: to a missing product, a shared image and a missing image."""
    image_ids = range(PRODUCTS * GALLERY)
    links = [(i // GALLERY, i) for i in image_ids] + [
        (-1, 9001),
        (4000, 28),
        (7, 10**6),
    ]
    return write_tables(
        tmp_path_factory.mktemp("seed"),
        products=[{"id": i, "sku": f"p{i}"} for i in range(PRODUCTS)],
        images=[
            {"id": i, "url": f"{BASE_URL}p{i // GALLERY}/{i}.jpg"}
            for i in (*image_ids, -900)
        ],
        image_entities=[
            {
                "id": i,
                "entity_type": "product",
                "entity_id": entity_id,
                "image_id": image_id,
            }
            | {"is_primary": i % GALLERY == 0, "sort_order": i}
            for i, (entity_id, image_id) in enumerate(links)
        ],
    )


@pytest.fixture
def stores(spark, seed, tmp_path):
    """Return two stores with the same seed data: one with unbucketed tables and one with bucketed tables."""
    unbucketed, bucketed = (
        ObjectStore(Warehouse(spark, tmp_path / name, seed), f"{tmp_path}/{name}-files")
        for name in "ab"
    )
    deal_pictures(bucketed)
    assert [len(bucketed.warehouse.folders(name)) for name in TABLES] == [PARTS] * 3
    return unbucketed, bucketed


@contextmanager
def rewriting_at_most(stores, *limits):
    unbucketed, bucketed = (store.warehouse for store in stores)
    folders_before = [set(bucketed.folders(name)) for name in TABLES]
    yield
    for name, folders, limit in zip(TABLES, folders_before, limits):
        assert 0 < len(folders - set(bucketed.folders(name))) <= limit
        assert collect_sorted_tuples(bucketed.table(name)) == collect_sorted_tuples(
            unbucketed.table(name)
        )


def test_gallery_replacement_rewrites_few_buckets_and_resumes_after_crash(
    spark, stores, tmp_path, monkeypatch
):
    source = MediaSource.tree(
        spark,
        create_file_tree(tmp_path / "inbox", {f"p7/{i}.jpg": b"x" for i in range(40)}),
    )
    original_commit = Warehouse._commit

    def fail_commit_after_delete(warehouse, manifest):
        if warehouse.version == 2:
            raise ConnectionError("lost the cluster")
        original_commit(warehouse, manifest)

    with rewriting_at_most(stores, 4, 4, 1):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Warehouse, "_commit", fail_commit_after_delete)
            ingest_media(stores[1], source, NOW, clean_first=True)
        for store in stores:
            ingest_media(store, source, NOW, clean_first=True)
    objects_df = stores[1].objects_of(create_df(spark, "sku string", [("p7",)]))
    assert objects_df.count() == 40 and len(objects_df.inputFiles()) == 1


def test_clean_upload_propagates_to_bucketed_replica(spark, stores, tmp_path):
    source = MediaSource.tree(
        spark, create_file_tree(tmp_path / "inbox", {"p7/new.jpg": b"x"})
    )
    with rewriting_at_most(stores, 3, 3):
        ingest_media(
            stores[0], source, NOW, clean_first=True, replica=stores[1].warehouse
        )


def test_sweep_removes_orphaned_links_to_retained_images(stores):
    with rewriting_at_most(stores, 2, 2):
        for store in stores:
            assert collect_sorted_tuples(
                sweep_orphan_media(store.warehouse), "image_id", "reason"
            ) == [(-900, "unlinked")]


def test_repair_updates_promoted_link_in_another_bucket(stores):
    files_df = stores[0].objects().filter("NOT startswith(object_key, 'p4000/')")
    with rewriting_at_most(stores, 3, 3, 1):
        for store in stores:
            report_df = repair_missing_images(store, at(days=1), files=files_df)
            assert collect_sorted_tuples(
                report_df, "entity_id", "promoted_link_id"
            ) == [(4000, PRODUCTS * GALLERY + 1)]


def test_upload_rebuckets_tables_with_oversized_buckets(
    spark, seed, tmp_path, monkeypatch
):
    store = ObjectStore(Warehouse(spark, tmp_path / "shop", seed), f"{tmp_path}/files")
    with monkeypatch.context() as patch:
        patch.setattr(BucketSpec, "fitting", lambda key, rows: BucketSpec(key, 2))
        deal_pictures(store)
    counts_before = [df.count() for df in store.warehouse.tables(*TABLES)]
    ingest_media(
        store,
        MediaSource.tree(
            spark, create_file_tree(tmp_path / "inbox", {"p7/new.jpg": b"x"})
        ),
        NOW,
    )
    assert [len(store.warehouse.folders(name)) for name in TABLES] == [PARTS] * 3
    assert [df.count() - 1 for df in store.warehouse.tables(*TABLES)] == counts_before
