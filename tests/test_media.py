"""Test image ingestion: stored objects, registered catalog rows, and restart behaviour."""

import re
from hashlib import sha256
from pathlib import Path

import pytest

from stockloom.jobs.media import (
    REPORTS,
    MediaSource,
    TooManyMissingImagesError,
    ingest_media,
    repair_missing_images,
    request_removals,
    scan_images,
    sweep_orphan_media,
)
from stockloom.operators.media import ImageRows, drop_images
from stockloom.plans import media as queries
from stockloom.plans.media_sql import MEDIA_UPLOAD_REPORT, UPLOADS
from stockloom.sources.object_store import ObjectStore
from stockloom.sources.tables import read_table
from stockloom.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    create_df,
    collect_records,
    query_duckdb,
    stored,
    table,
    collect_sorted_tuples,
    write_tables,
)

BASE_URL = "https://media.example/products/"


def create_file_tree(root: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def held(store: ObjectStore) -> dict[str, bytes]:
    files = (path for path in Path(store.root).rglob("*") if path.is_file())
    return {str(path.relative_to(store.root)): path.read_bytes() for path in files}


def collect_image_links(warehouse: Warehouse) -> list[tuple]:
    links_df, images_df = warehouse.tables("image_entities", "images")
    return collect_sorted_tuples(
        links_df.join(images_df.selectExpr("id AS image_id", "url"), "image_id"),
        "entity_id",
        "sort_order",
        "url",
    )


def test_uploaded_files_and_their_urls(spark, data_dir, any_task_size):
    rows = collect_records(queries.media_ingest(spark, data_dir))
    file_ids = []
    for row in rows:
        url = row.pop("url")
        extension = row["path"].rpartition(".")[2]
        assert (url is None) == (row["status"] == "failed")
        if url:
            prefix_pattern = re.escape(f"{BASE_URL}{row['sku']}/")
            file_ids.append(
                re.fullmatch(
                    rf"{prefix_pattern}([A-Za-z0-9_-]{{12}})\.{extension}", url
                )[1]
            )
    assert len(set(file_ids)) == len(file_ids)
    assert_same_rows(rows, query_duckdb(data_dir, UPLOADS))


def test_upload_is_idempotent(spark, odd_data, tmp_path):
    store = ObjectStore(
        Warehouse(spark, tmp_path / "shop", odd_data), str(tmp_path / "objects")
    )
    source = MediaSource.table(read_table(spark, odd_data, "media_files"))
    first_upload = ingest_media(store, source, NOW)
    report_df = store.warehouse.table(REPORTS).drop("replica_misses", "uploaded_at")
    assert_same_rows(report_df, query_duckdb(odd_data, MEDIA_UPLOAD_REPORT))
    assert_same_rows(ingest_media(store, source, NOW).files, first_upload.files)

    content_by_path = {
        file["path"]: file["content"] for file in stored(odd_data, "media_files")
    }
    stored_files = collect_sorted_tuples(
        first_upload.files.filter("status = 'stored'"), "object_key", "path"
    )
    assert held(store) == {key: content_by_path[path] for key, path in stored_files}
    for name in ("images", "image_entities"):
        ids = collect_sorted_tuples(store.warehouse.table(name), "id")
        assert (
            len(set(ids)) == len(ids) == len(stored(odd_data, name)) + len(stored_files)
        )


@pytest.fixture
def store(spark, tmp_path):
    seed = write_tables(
        tmp_path / "seed",
        products=[
            {"id": 1, "sku": "bed"},
            {"id": 2, "sku": "bed-2"},
            {"id": 3, "sku": "mat"},
        ],
        images=[
            {"id": 1, "url": f"{BASE_URL}bed/old.jpg"},
            {"id": 2, "url": f"{BASE_URL}bed-2/old.jpg"},
        ],
        image_entities=[
            {
                "id": i,
                "entity_type": "product",
                "entity_id": entity_id,
                "image_id": image_id,
                "sort_order": i,
            }
            for i, (entity_id, image_id) in enumerate([(1, 1), (2, 1), (2, 2)])
        ],
    )
    return ObjectStore(
        Warehouse(spark, tmp_path / "shop", seed), str(tmp_path / "objects")
    )


def test_dry_run_matches_clean_upload_to_primary_and_replica(spark, store, tmp_path):
    source = MediaSource.tree(
        spark,
        create_file_tree(
            tmp_path / "in box",
            {"bed/2.jpg": b"two", "bed/10.JPG": b"ten", "mat/1.png": b"m"},
        ),
    )
    planned_urls = dict(
        collect_sorted_tuples(
            ingest_media(store, source, NOW, dry_run=True, clean_first=True).files,
            "path",
            "url",
        )
    )
    assert store.warehouse.version == 0 and not held(store)

    replica = Warehouse(
        spark,
        tmp_path / "replica",
        write_tables(tmp_path / "other", products=[{"id": 70, "sku": "bed"}]),
    )
    for _ in range(2):
        upload = ingest_media(store, source, NOW, clean_first=True, replica=replica)
    bed_links = [(0, planned_urls["bed/10.JPG"]), (1, planned_urls["bed/2.jpg"])]
    other_links = [
        (2, 2, f"{BASE_URL}bed-2/old.jpg"),
        (3, 0, planned_urls["mat/1.png"]),
    ]
    assert (
        collect_image_links(store.warehouse)
        == [(1, *link) for link in bed_links] + other_links
    )
    assert collect_image_links(replica) == [(70, *link) for link in bed_links]
    assert len(held(store)) == 3 and store.objects().count() == 4
    assert collect_sorted_tuples(store.reclaimable()) == [("bed/old.jpg",)]
    assert ("product", 3, 1) in collect_sorted_tuples(
        upload.report(), "entity_type", "stored_images", "replica_misses"
    )


def test_failed_write_does_not_block_other_files(spark, store):
    create_file_tree(Path(store.root), {"blocked": b"a file where a folder should be"})
    objects = [
        ("blocked/a.jpg", b"x"),
        ("../escape.jpg", b"x"),
        ("bed/a.jpg", None),
        ("bed/b.jpg", b"x"),
    ]
    results_df = store.put(
        create_df(spark, "object_key string, content binary", objects)
    )
    assert [
        key for key, error in collect_sorted_tuples(results_df) if error is None
    ] == ["bed/b.jpg"]


def test_delete_objects_with_and_without_dry_run(spark, store):
    skus_df = create_df(spark, "sku string", [("bed",), ("bed",), ("BED-2",)])
    assert (
        collect_sorted_tuples(store.delete(skus_df, dry_run=True))
        == collect_sorted_tuples(store.delete(skus_df))
        == [("bed/old.jpg", "bed")]
    )
    assert store.delete(skus_df).isEmpty()
    assert collect_sorted_tuples(store.objects()) == [("bed-2/old.jpg",)]


def test_deleted_image_is_not_reclaimable_while_referenced_by_catalog(spark, store):
    store.delete(create_df(spark, "sku string", [("bed",)]))
    assert store.reclaimable().isEmpty()
    store.warehouse.publish(
        {"images": store.warehouse.table("images").filter("id != 1")}
    )
    assert collect_sorted_tuples(store.reclaimable()) == [("bed/old.jpg",)]


def test_reconcile_finds_missing_unregistered_and_unreclaimed_files(spark, store):
    with pytest.raises(NotADirectoryError):
        store.reconcile()
    files = {
        "bed/old.jpg": b"old",
        "bed/deep/_.x": b"",
        "BED/.y": b"y",
        "mat/gone.jpg": b"gone",
        "top": b"t",
    }
    create_file_tree(Path(store.root), files)
    registered_df = create_df(
        spark,
        "object_key string",
        [("mat/gone.jpg",), ("mat/reclaimed.jpg",), ("rug/lost.jpg",)],
    )
    store.warehouse.publish(*store.list_changes(added=registered_df))
    store.delete(create_df(spark, "sku string", [("mat",)]))
    version = store.warehouse.version

    expected_bed_rows = [
        ("bed/deep/_.x", "unregistered", 0, 0, 0, None),
        ("bed/old.jpg", "ok", 3, 1, 2, "held"),
    ]
    assert collect_sorted_tuples(store.reconcile()) == [
        ("BED/.y", "unregistered", 1, 0, 0, None),
        ("bed-2/old.jpg", "missing", None, 1, 1, "held"),
        *expected_bed_rows,
        ("mat/gone.jpg", "unregistered", 4, 0, 0, "deleted"),
        ("rug/lost.jpg", "missing", None, 0, 0, "held"),
        ("top", "unregistered", 1, 0, 0, None),
    ]
    skus_df = create_df(
        spark,
        "sku string",
        [(sku,) for sku in ("bed", "bed", "top", "absent", "..", "", "bed/deep", None)],
    )
    assert collect_sorted_tuples(store.reconcile(skus_df)) == expected_bed_rows
    assert held(store) == files and store.warehouse.version == version


def test_removal_status_reflects_storage_and_only_pending_removals_are_requested(
    spark, store, tmp_path
):
    files = {
        "bed/old.jpg": b"old",
        "mat/a b+貓\n.jpg": b"",
        "mat/again.jpg": b"again",
        "bed-2/old.jpg": b"other",
    }
    create_file_tree(Path(store.root), files)
    registered_df = create_df(
        spark, "object_key string", [(key,) for key in (*files, "mat/removed.jpg")]
    )
    store.warehouse.publish(*store.list_changes(added=registered_df))
    assert store.removals().isEmpty()
    store.delete(create_df(spark, "sku string", [("bed",), ("mat",)]))
    store.warehouse.publish(
        *store.list_changes(added=registered_df.filter("object_key = 'mat/again.jpg'"))
    )

    assert collect_sorted_tuples(request_removals(store, f"{tmp_path}/request")) == [
        ("bed/old.jpg", "in_use", 3),
        ("mat/a b+貓\n.jpg", "pending", 0),
        ("mat/removed.jpg", "gone", None),
    ]
    assert collect_sorted_tuples(spark.read.text(f"{tmp_path}/request")) == [
        ("mat/a%20b%2B%E8%B2%93%0A.jpg",)
    ]
    assert held(store) == files


def test_repair_drops_missing_images_unless_threshold_is_exceeded(store):
    create_file_tree(Path(store.root), {"bed-2/old.jpg": b"x"})
    expected_report = [("product", 1, 1, 0, None), ("product", 2, 1, 1, None)]
    assert (
        collect_sorted_tuples(repair_missing_images(store, NOW, dry_run=True))
        == expected_report
    )
    with pytest.raises(TooManyMissingImagesError, match="1 of 2"):
        repair_missing_images(store, NOW)
    assert store.warehouse.version == 0

    assert (
        collect_sorted_tuples(repair_missing_images(store, NOW, max_lost_share=0.5))
        == expected_report
    )
    assert collect_image_links(store.warehouse) == [(2, 2, f"{BASE_URL}bed-2/old.jpg")]
    assert collect_sorted_tuples(
        store.reconcile(), "object_key", "status", "listed_as"
    ) == [("bed-2/old.jpg", "ok", "held")]
    assert repair_missing_images(store, NOW).isEmpty() and store.warehouse.version == 1


def test_first_remaining_image_is_promoted_only_when_last_primary_is_dropped(spark):
    # Image 1 is missing, image 2 is valid, and image 9 is not in the images table.
    galleries = {
        1: [(1, True, 0), (2, False, None), (2, False, 5), (2, False, 5), (9, True, 1)],
        2: [(1, True, 0), (2, False, 1), (2, True, 2)],
        3: [(1, False, 0), (2, False, 1)],
        4: [(1, True, 0)],
        5: [(2, False, 0)],
    }
    links = [
        {
            "id": 10 * entity_id + i,
            "entity_id": entity_id,
            "image_id": image_id,
            "is_primary": is_primary,
            "sort_order": order,
        }
        for entity_id, gallery in galleries.items()
        for i, (image_id, is_primary, order) in enumerate(gallery)
    ]
    before = ImageRows(
        table(spark, "images", [{"id": 1}, {"id": 2}]),
        table(spark, "image_entities", links),
    )
    after, report_df = drop_images(
        before, create_df(spark, "id bigint", [(1,)]), at(days=1)
    )
    assert collect_sorted_tuples(report_df.drop("entity_type")) == [
        (1, 1, 3, 12),
        (2, 1, 2, None),
        (3, 1, 1, None),
        (4, 1, 0, None),
    ]
    assert collect_sorted_tuples(
        after.links.exceptAll(before.links), "id", "is_primary", "updated_at"
    ) == [(12, True, at(days=1))]
    assert (
        collect_sorted_tuples(after.images, "id") == [(2,)]
        and after.links.count() == len(links) - 4
    )


def test_orphan_sweep_is_idempotent(spark, odd_data):
    warehouse = Warehouse.trial(spark, odd_data)
    deleted_count = sweep_orphan_media(warehouse).count()
    assert (
        warehouse.table("images").count()
        == len(stored(odd_data, "images")) - deleted_count
    )
    assert sweep_orphan_media(warehouse).isEmpty()


def test_scan_finds_hidden_images_and_unusual_filenames(spark, odd_data, tmp_path):
    files = {
        file["path"]: file["content"] or b"" for file in stored(odd_data, "media_files")
    }
    expected = [
        (
            path,
            path.split("/")[-2],
            path.rpartition(".")[2].lower(),
            len(content),
            sha256(content).hexdigest(),
        )
        for path, content in files.items()
        if content
        and "/" in path
        and path.lower().endswith((".jpg", ".jpeg", ".png", ".webp"))
    ]
    assert collect_sorted_tuples(
        scan_images(spark, create_file_tree(tmp_path / "上傳 100%", files))
    ) == sorted(expected)


def test_scan_root_must_be_a_directory(spark, tmp_path):
    assert scan_images(spark, str(tmp_path)).isEmpty()
    create_file_tree(tmp_path, {"file": b"x"})
    for name in ("file", "missing"):
        with pytest.raises(NotADirectoryError):
            scan_images(spark, str(tmp_path / name))
