"""Test the inventory sync against a sequential reference implementation, and its restart behaviour."""

import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from stockloom.jobs import inventory as job
from stockloom.jobs.inventory import SyncOptions, sync_inventory, get_patched_sheets
from stockloom.jobs.maintenance import (
    backfill_variant_ids,
    delete_unsellable_products,
    repair_parent_stock,
)
from stockloom.operators import inventory
from stockloom.plans import inventory as queries
from stockloom.sources.tables import read_table, read_tables
from stockloom.sources.warehouse import Warehouse
from tests.sequential import InventorySync
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    only,
    collect_records,
    stored,
    table,
    collect_sorted_tuples,
    write_tables,
)

ROW_KEY = ("run_at", "sheet", "row_no")


def expected_sync(data_dir, *sheets) -> InventorySync:
    tables = (
        stored(data_dir, name) for name in ("feed_rows", "products", "product_variants")
    )
    return InventorySync(*tables, sheets or ("products", "variants"))


def expected_stock_list(expected: InventorySync) -> list[dict]:
    rows = [row | {"entity_type": "product"} for row in expected.products.values()]
    rows += [
        row | {"entity_type": "product_variant"} for row in expected.variants.values()
    ]
    return only(
        rows,
        "entity_type",
        "sku",
        "parent_sku",
        "name",
        "price",
        "stock_count",
        "updated_at",
    )


def expected_log(expected: InventorySync) -> list[dict]:
    return only(
        expected.rows, *ROW_KEY, "sku", "outcome", "stock_before", "stock_after"
    )


def expected_patches(expected: InventorySync) -> list[dict]:
    patches = (
        row | {"letter": letter, "value": value}
        for row in expected.rows
        for letter, value in row["patches"].items()
    )
    return only(patches, *ROW_KEY, "letter", "value")


def expected_sheets(expected: InventorySync) -> list[dict]:
    patched_rows = []
    for row in expected.rows:
        cells = list(row["cells"])
        for letter, value in row["patches"].items():
            index = ord(letter) - ord("A")
            cells += [""] * (index + 1 - len(cells))
            cells[index] = value
        patched_rows.append(row | {"cells": cells})
    return only(patched_rows, *ROW_KEY, "cells")


def assert_merged(rows, expected: dict, id_length: int):
    """Assert that existing rows keep their id and uuid, and inserted rows get unique ones."""
    inserted_rows = [row for row in rows if "id" not in expected[row["sku"]]]
    assert inserted_rows and all(
        re.fullmatch(f"[A-Za-z0-9_-]{{{id_length}}}", row["uuid"])
        for row in inserted_rows
    )
    for key in ("id", "uuid"):
        key_counts = Counter(row[key] for row in rows)
        assert all(key_counts[row[key]] == 1 for row in inserted_rows)
    for row in inserted_rows:
        row.update(id=None, uuid=None)
    assert_same_rows(rows, only(expected.values(), *rows[0]))


def test_product_sync(spark, odd_data):
    assert_merged(
        collect_records(queries.product_sync(spark, odd_data)),
        expected_sync(odd_data, "products").products,
        16,
    )


def test_variant_sync(spark, odd_data):
    assert_merged(
        collect_records(queries.variant_sync(spark, odd_data)),
        expected_sync(odd_data, "variants").variants,
        12,
    )


def test_sync_resumes_after_crash_and_is_idempotent(
    spark, data_dir, tmp_path, monkeypatch
):
    feed_df = read_table(spark, data_dir, "feed_rows")
    original_commit = Warehouse._commit

    def fail_second_commit(warehouse, manifest):
        if warehouse.version == 1:
            raise ConnectionError("lost the cluster")
        original_commit(warehouse, manifest)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_commit", fail_second_commit)
        sync_inventory(Warehouse(spark, tmp_path, data_dir), feed_df)
    warehouse = Warehouse(spark, tmp_path)
    assert sync_inventory(warehouse, feed_df) == inventory.list_run_times(feed_df)[1:]
    assert sync_inventory(warehouse, feed_df) == []

    expected = expected_sync(data_dir)
    assert_same_rows(queries.get_stock_list(warehouse), expected_stock_list(expected))
    assert_same_rows(warehouse.table(job.CHANGE_LOG), expected_log(expected))
    assert_same_rows(
        warehouse.table(job.PATCHES).drop("revision"), expected_patches(expected)
    )
    assert_same_rows(get_patched_sheets(warehouse), expected_sheets(expected))
    quarantined_rows = (
        row | {"reason": row["outcome"]}
        for row in expected.rows
        if row["outcome"] not in ("inserted", "updated", "superseded")
    )
    assert_same_rows(
        warehouse.table(job.QUARANTINE),
        only(quarantined_rows, *ROW_KEY, "reason", "cells"),
    )


@pytest.mark.parametrize(
    ("query", "expectation"),
    [
        (queries.sync_row_outcomes, expected_log),
        (queries.feed_cell_patches, expected_patches),
        (queries.feed_write_back, expected_sheets),
    ],
)
def test_previews_match_job_output(spark, odd_data, query, expectation):
    assert_same_rows(query(spark, odd_data), expectation(expected_sync(odd_data)))


def test_evaluates_500_runs_in_multiple_passes(spark, tmp_path):
    rng, feed = random.Random(4), []
    for run_at in (at(minutes=30 * run) for run in range(500)):
        for row_no in range(2, 5):
            product_sku = f"p{rng.randrange(1 + len(feed) // 200)}"
            variant_sku = f"v{rng.randrange(4)}"
            delta = str(rng.randint(-6, 5))
            price = rng.choice(["0", "3", "7.5", "-1"])
            feed.append(
                (
                    run_at,
                    "products",
                    row_no,
                    [product_sku, "Bed", "Y", "", "", "", delta, "", "", "", "", price],
                )
            )
            feed.append(
                (
                    run_at,
                    "variants",
                    row_no,
                    [f"p{rng.randrange(16)}", variant_sku, "S", delta, "", "0"],
                )
            )
    data_dir = write_tables(
        tmp_path, feed_rows=feed, products=[{"id": 1, "sku": "p0", "stock_count": 3}]
    )
    tables = read_tables(spark, data_dir, "feed_rows", "products", "product_variants")
    expected = expected_sync(data_dir)
    ledger_df = inventory.build_ledger(
        tables[0], inventory.evaluate_feed(*tables, runs_per_pass=200)
    )
    assert_same_rows(inventory.build_change_log(ledger_df), expected_log(expected))
    assert_same_rows(
        inventory.extract_cell_patches(ledger_df), expected_patches(expected)
    )


def test_rollups(spark, odd_data):
    assert collect_sorted_tuples(
        queries.parent_stock_rollups(spark, odd_data)
    ) == sorted(expected_sync(odd_data).rollups)


def test_run_counts(spark, odd_data):
    counts = collect_records(queries.sync_run_counts(spark, odd_data))
    expected = expected_sync(odd_data)
    assert len(counts) == 2 * len(
        {row["run_at"] for row in stored(odd_data, "feed_rows")}
    )
    for run in counts:
        rows = [
            row
            for row in expected.rows
            if (row["run_at"], row["sheet"]) == (run["run_at"], run["sheet"])
        ]
        outcomes = Counter(row["outcome"] for row in rows)
        assert run == {
            "run_at": run["run_at"],
            "sheet": run["sheet"],
            "rows_read": len(rows),
            "inserted": outcomes["inserted"],
            "updated": outcomes["updated"],
            "total": outcomes["inserted"] + outcomes["updated"],
            "skipped": outcomes["orphan"],
            "superseded": outcomes["superseded"],
            "rejected": sum(
                outcomes[reason]
                for reason in ("blank", "too_long", "bad_price", "bad_stock")
            ),
            "net_delta": sum(
                row["delta"] for row in rows if row["stock_after"] is not None
            ),
        }


def test_new_products_get_consecutive_ids_and_defaults(spark, data_dir):
    rows = collect_records(queries.new_product_rows(spark, data_dir))
    first_id = max(product["id"] for product in stored(data_dir, "products")) + 1
    expected = [
        row
        | {
            "id": new_id,
            "stock_count": row["delta"],
            "created_at": row["run_at"],
            "reserved_count": 0,
            "specs": "[]",
        }
        for new_id, row in enumerate(
            expected_sync(data_dir, "products").created, first_id
        )
    ]
    columns = [column for column in rows[0] if column != "uuid"]
    assert_same_rows(only(rows, *columns), only(expected, *columns))

    feed_df, products_df = read_tables(spark, data_dir, "feed_rows", "products")
    assert_same_rows(
        inventory.get_first_insertions(feed_df.repartition(5), products_df).select(
            *rows[0]
        ),
        rows,
    )


@pytest.fixture
def shop(spark, tmp_path):
    products = [
        {"id": 1, "sku": "bed", "stock_count": 10, "price": Decimal("20.50")},
        {"id": 2, "sku": "mat", "stock_count": 4},
    ]
    variants = [
        {"id": 1, "product_id": 1, "sku": "bed-s", "stock_count": 2},
        {"id": 2, "product_id": 2, "sku": "bed-m", "stock_count": 4},
        {"id": 3, "product_id": 1, "sku": "bed-l", "stock_count": 9},
    ]
    return Warehouse(
        spark,
        tmp_path / "shop",
        write_tables(tmp_path / "seed", products=products, product_variants=variants),
    )


@pytest.fixture
def export(spark):
    rows = [
        (
            NOW,
            "products",
            2,
            ["bed", "Bed", "Y", "", "", "", "5", "", "", "", "", "20.50"],
        ),
        (NOW, "variants", 2, ["bed", "bed-s", "S", "1"]),
        (NOW, "variants", 3, ["bed", "bed-m", "M"]),
    ]
    return table(spark, "feed_rows", rows)


def test_roll_up_all_variants_includes_unlisted_variants_and_former_parents(
    shop, export
):
    sync_inventory(
        shop, export, SyncOptions(sheets=("variants",), roll_up_all_variants=True)
    )
    assert collect_sorted_tuples(shop.table("products"), "sku", "stock_count") == [
        ("bed", 16),
        ("mat", 0),
    ]


def test_sheets_can_be_synced_by_separate_jobs(shop, export):
    sync_inventory(shop, export, SyncOptions(sheets=("products",)))
    sync_inventory(shop, export)
    assert collect_sorted_tuples(shop.table("products"), "sku", "stock_count") == [
        ("bed", 7),
        ("mat", 4),
    ]
    assert collect_sorted_tuples(get_patched_sheets(shop), "sheet", "cells") == [
        ("products", ["bed", "Bed", "Y", "", "", "", "0", "7", "", "", "", "20.50"]),
        ("variants", ["bed", "bed-m", "M", "0", "4", "20.5"]),
        ("variants", ["bed", "bed-s", "S", "0", "3", "20.5"]),
    ]
    resync_df = inventory.preview_sync(
        get_patched_sheets(shop), *shop.tables("products", "product_variants")
    )
    assert all(
        before == after
        for before, after in collect_sorted_tuples(
            resync_df, "stock_before", "stock_after"
        )
    )


def test_deleted_product_ids_are_not_reused(spark, shop):
    delete_unsellable_products(shop)
    sync_inventory(shop, table(spark, "feed_rows", [(NOW, "products", 2, ["lead"])]))
    assert collect_sorted_tuples(shop.table("products"), "id", "sku") == [(3, "lead")]


def test_empty_feed_is_noop_and_missing_feed_raises(spark, shop, tmp_path):
    assert sync_inventory(shop, table(spark, "feed_rows")) == [] and shop.version == 0
    with pytest.raises(AnalysisException):
        queries.product_sync(spark, str(tmp_path / "nowhere"))


def test_slug_uniqueness_can_be_scoped_to_batch(spark):
    feed_df = table(
        spark,
        "feed_rows",
        [(NOW, "products", row_no, [f"s{row_no}", "Bed"]) for row_no in range(2, 7)],
    )
    slugs_df = inventory.generate_run_slugs(
        inventory.get_listed_products(feed_df), batch_size=2
    )
    assert [
        slug for _, slug in collect_sorted_tuples(slugs_df, "first_row_no", "slug")
    ] == ["Bed", "Bed-1", "Bed", "Bed-1", "Bed"]


def test_stock_repair_is_committed_and_idempotent(shop):
    repair_parent_stock(shop, at(days=1))
    assert collect_sorted_tuples(
        shop.table("products"), "sku", "stock_count", "updated_at"
    ) == [("bed", 11, at(days=1)), ("mat", 4, NOW)]
    assert repair_parent_stock(shop, at(days=2)).isEmpty()


def test_backfill_fills_only_missing_ids_and_is_idempotent(spark, odd_data):
    rows = collect_records(queries.variant_public_id_backfill(spark, odd_data))
    uuid_counts = Counter(row["uuid"] for row in rows)
    assert len(rows) == len(stored(odd_data, "product_variants"))
    for row in rows:
        assert row["assigned"] == (row["stored_uuid"] is None)
        if row["assigned"]:
            assert (
                re.fullmatch("[A-Za-z0-9_-]{12}", row["uuid"])
                and uuid_counts[row["uuid"]] == 1
            )
        else:
            assert row["uuid"] == row["stored_uuid"]

    warehouse = Warehouse.trial(spark, odd_data)
    backfill_variant_ids(warehouse)
    backfill_variant_ids(warehouse)
    assert_same_rows(
        warehouse.table("product_variants").select("sku", "uuid"),
        only(rows, "sku", "uuid"),
    )
