"""Tests that jobs rewrite only affected buckets and that the inventory sync emits a change feed."""

from decimal import Decimal
from functools import reduce
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stockloom.jobs import chat, maintenance
from stockloom.jobs.inventory import (
    RUNS,
    SyncOptions,
    catalog_changes,
    deal_catalog,
    sync_inventory,
)
from stockloom.operators.inventory import TRACKED_FIELDS
from stockloom.operators.merge import with_defaults
from stockloom.plans import inventory as queries
from stockloom.schema import PRODUCT_VARIANTS, PRODUCTS, USER_SESSIONS
from stockloom.sources.parts import BucketSpec
from stockloom.sources.tables import read_table
from stockloom.sources.warehouse import Warehouse
from tests.sequential import InventorySync
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    only,
    stored,
    table,
    collect_sorted_tuples,
)
from tests.test_chat import simulate_chat
from tests.test_inventory import expected_stock_list, expected_sync

CHANGE_FEED_OPTIONS = SyncOptions(change_feed=True)


def expected_changes(data_dir) -> list[tuple]:
    """Build the expected change feed by diffing the reference sync's tables before and after each run."""
    feed, *tables = (
        stored(data_dir, name) for name in ("feed_rows", "products", "product_variants")
    )
    tables = [[row | {"updated_at": None} for row in rows] for rows in tables]
    before, changes = InventorySync([], *tables), []
    for run_at in sorted({row["run_at"] for row in feed}):
        after = InventorySync([row for row in feed if row["run_at"] <= run_at], *tables)
        snapshots = {
            "product": (before.products, after.products),
            "product_variant": (before.variants, after.variants),
        }
        for entity_type, (old_rows, new_rows) in snapshots.items():
            for new in (
                row for row in new_rows.values() if row["updated_at"] == run_at
            ):
                old = old_rows.get(new["sku"], {})
                # The reference sync assigns no ids to new products, so identify a variant's parent by SKU.
                fields = {
                    field: field.replace("product_id", "parent_sku")
                    for field in TRACKED_FIELDS
                }
                changed_fields = [
                    name
                    for name, field in fields.items()
                    if old and old.get(field) != new.get(field)
                ]
                values = (
                    record.get(field)
                    for field in ("price", "stock_count")
                    for record in (old, new)
                )
                action = "updated" if old else "inserted"
                changes.append(
                    (
                        run_at,
                        entity_type,
                        new["sku"],
                        action,
                        ",".join(changed_fields),
                        *values,
                    )
                )
        before = after
    return sorted(changes)


def make_product_row(run_at, row_no, sku, delta):
    return (
        run_at,
        "products",
        row_no,
        [sku, sku, "Y", "", "", "", str(delta), "", "", "", "", "2"],
    )


def create_seeded_warehouse(spark, root, row_count) -> Warehouse:
    columns = (
        "concat('p', id) AS sku",
        "md5(string(id)) AS uuid",
        "'Bed' AS name",
        "1 AS price",
        "5 AS stock_count",
    )
    warehouse = Warehouse(spark, root)
    warehouse.publish(
        {
            "products": with_defaults(
                spark.range(row_count).selectExpr("id", *columns), PRODUCTS, NOW
            )
        }
    )
    return warehouse


def get_directory_size(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*") if path.is_file())


def test_change_feed_matches_reference_sync(spark, sample_data):
    assert collect_sorted_tuples(
        queries.catalog_change_feed(spark, sample_data)
    ) == expected_changes(sample_data)


def test_restart_with_small_buckets_does_not_duplicate_changes_or_lose_rows(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(BucketSpec, "fitting", lambda key, rows: BucketSpec(key, 16))
    feed_df = read_table(spark, odd_data, "feed_rows")
    original_commit = Warehouse._commit

    def fail_second_commit(warehouse, manifest):
        if warehouse.version == 1:
            raise ConnectionError("lost the cluster")
        original_commit(warehouse, manifest)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_commit", fail_second_commit)
        sync_inventory(
            Warehouse(spark, tmp_path, odd_data), feed_df, CHANGE_FEED_OPTIONS
        )
    warehouse = Warehouse(spark, tmp_path)
    expected = expected_changes(odd_data)
    first_run = [change for change in expected if change[0] == expected[0][0]]
    assert (
        collect_sorted_tuples(catalog_changes(warehouse).drop("revision")) == first_run
    )
    for _ in range(2):
        sync_inventory(warehouse, feed_df, CHANGE_FEED_OPTIONS)
    assert (
        first_run
        + collect_sorted_tuples(
            catalog_changes(warehouse, after_version=1).drop("revision")
        )
        == expected
    )
    assert_same_rows(
        queries.get_stock_list(warehouse), expected_stock_list(expected_sync(odd_data))
    )


def test_small_upsert_into_large_table_has_low_write_amplification(spark, tmp_path):
    warehouse = create_seeded_warehouse(spark, tmp_path, 1_000_000)
    initial_size = get_directory_size(tmp_path)
    deal_catalog(warehouse)
    size_after_bucketing = get_directory_size(tmp_path)
    folders = set(warehouse.folders("products"))

    rows = [
        make_product_row(at(hours=1), 2 + number, f"p{number * 99_991}", 3)
        for number in range(8)
    ]
    rows += [
        make_product_row(at(hours=1), 10, "new", 1),
        (at(hours=1), "variants", 2, ["p7", "p7-s", "S", "9"]),
    ]
    sync_inventory(warehouse, table(spark, "feed_rows", rows), CHANGE_FEED_OPTIONS)

    assert get_directory_size(tmp_path) - size_after_bucketing < 0.05 * (
        size_after_bucketing - initial_size
    )
    assert (
        len(folders) == 256 and len(folders - set(warehouse.folders("products"))) <= 10
    )
    totals_df = warehouse.table("products").selectExpr(
        "count(*)", "max(id)", "sum(stock_count)"
    )
    assert collect_sorted_tuples(totals_df) == [
        (1_000_001, 1_000_000, 5_000_000 + 8 * 3 + 1 + 4)
    ]
    changes = collect_sorted_tuples(
        catalog_changes(warehouse),
        "sku",
        "action",
        "changed_fields",
        "new_price",
        "old_stock",
    )
    assert len(changes) == 11
    assert {
        ("p7", "updated", "stock_count", Decimal(1), 5),
        ("p7-s", "inserted", "", Decimal(1), None),
    } < set(changes)


def test_noop_run_rewrites_nothing_and_oversized_table_is_rebucketed(spark, tmp_path):
    warehouse = create_seeded_warehouse(spark, tmp_path, 9000)
    warehouse.publish(
        {"products": warehouse.table("products")},
        parts={"products": BucketSpec("sku", 2)},
    )
    folders = warehouse.folders("products")
    version = warehouse.version
    negative_stock_row = make_product_row(at(hours=1), 2, "p1", -6)
    valid_row = make_product_row(at(hours=2), 2, "p1", -5)
    sync_inventory(
        warehouse,
        table(spark, "feed_rows", [negative_stock_row, valid_row]),
        CHANGE_FEED_OPTIONS,
    )
    assert warehouse.as_of_version(version + 1).folders("products") == folders
    assert not warehouse.has("product_variants") and warehouse.parts(
        "products"
    ) == BucketSpec("sku", 8)
    assert collect_sorted_tuples(
        catalog_changes(warehouse), "run_at", "old_stock", "new_stock"
    ) == [(at(hours=2), 5, 0)]
    assert warehouse.table("products").count() == 9000


def test_full_snapshot_feed_rewrites_only_changed_buckets(spark, tmp_path):
    warehouse = create_seeded_warehouse(spark, tmp_path, 20_000)
    options = SyncOptions(change_feed=True, skip_unchanged=True)
    feed_columns = {
        "name": col("sku"),
        "slug": col("sku"),
        "short_desc": lit(""),
        "ready_for_sale": lit(True),
    }
    warehouse.publish(
        {"products": warehouse.table("products").withColumns(feed_columns)}
    )
    deal_catalog(warehouse)
    folders = set(warehouse.folders("products"))
    version = warehouse.version

    def build_snapshot(run_at, p7_price):
        cells = f"array(sku, sku, 'Y', '', '', '', '0', '', '', '', '', if(sku = 'p7', '{p7_price}', '1'))"
        feed_df = warehouse.table("products").selectExpr(
            "'products' AS sheet", "id + 2 AS row_no", f"{cells} AS cells"
        )
        return feed_df.select(lit(run_at).alias("run_at"), "*")

    # The last run restores the original price, which is still a change relative to the previous run.
    snapshots = [
        build_snapshot(at(hours=hour), price)
        for hour, price in enumerate([1, 3, 3, 1], 1)
    ]
    sync_inventory(warehouse, reduce(DataFrame.union, snapshots), options)
    folders_by_version = [
        folders,
        *(
            set(warehouse.as_of_version(version + run).folders("products"))
            for run in range(1, 5)
        ),
    ]
    assert [len(after - before) for before, after in pairwise(folders_by_version)] == [
        0,
        1,
        0,
        1,
    ]
    changes = collect_sorted_tuples(
        catalog_changes(warehouse), "run_at", "sku", "changed_fields", "new_price"
    )
    assert changes == [(at(hours=2), "p7", "price", 3), (at(hours=4), "p7", "price", 1)]
    assert collect_sorted_tuples(
        warehouse.table("products").groupBy("updated_at").count()
    ) == [(NOW, 19_999), (at(hours=4), 1)]
    assert (
        collect_sorted_tuples(
            warehouse.table(RUNS).filter("sheet = 'products'"), "updated"
        )
        == [(20_000,)] * 4
    )


def test_skip_unchanged_matches_reference_with_one_run_per_pass(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(BucketSpec, "fitting", lambda key, rows: BucketSpec(key, 16))
    monkeypatch.setattr("stockloom.jobs.inventory.RUNS_PER_PASS", 1)
    warehouse = Warehouse(spark, tmp_path, odd_data)
    expected = expected_stock_list(expected_sync(odd_data))
    sync_inventory(
        warehouse,
        read_table(spark, odd_data, "feed_rows"),
        SyncOptions(skip_unchanged=True),
    )
    actual_df = queries.get_stock_list(warehouse).drop("updated_at")
    assert_same_rows(actual_df, only(expected, *actual_df.columns))


def test_delete_and_backfill_rewrite_only_affected_buckets(spark, tmp_path):
    warehouse = create_seeded_warehouse(spark, tmp_path, 9000)
    id_columns = {"product_id": col("id"), "uuid": expr("if(id = 5, NULL, uuid)")}
    variants_df = with_defaults(
        warehouse.table("products").withColumns(id_columns), PRODUCT_VARIANTS, NOW
    )
    warehouse.publish({"product_variants": variants_df})
    deal_catalog(warehouse)

    def count_rewritten_buckets(job, *args):
        before = {
            name: set(warehouse.folders(name))
            for name in ("products", "product_variants")
        }
        job(warehouse, *args)
        return [
            len(folders - set(warehouse.folders(name)))
            for name, folders in before.items()
        ]

    assert count_rewritten_buckets(
        maintenance.delete_rows, "products", expr("id = 3")
    ) == [1, 1]
    assert count_rewritten_buckets(maintenance.backfill_variant_ids) == [0, 1]
    assert count_rewritten_buckets(maintenance.backfill_variant_ids) == [0, 0]
    for df in warehouse.tables("products", "product_variants"):
        assert collect_sorted_tuples(
            df.selectExpr("count(*)", "count(uuid)", "count_if(id = 3)")
        ) == [(8999, 8999, 0)]


def test_append_and_overwrite_preserve_bucketing(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    bucket_spec = BucketSpec("id", 8)
    with pytest.raises(ValueError, match="not dealt"):
        warehouse.publish(
            {"numbers": spark.range(100)}, parts={"numbers": bucket_spec.only([1])}
        )
    warehouse.publish({"numbers": spark.range(100)}, parts={"numbers": bucket_spec})
    folders = set(warehouse.folders("numbers"))

    warehouse.publish(append={"numbers": spark.range(100, 101)})
    assert len(folders - set(warehouse.folders("numbers"))) == 1
    assert collect_sorted_tuples(warehouse.table("numbers")) == [
        (number,) for number in range(101)
    ]
    bucket_df = warehouse.rows_in("numbers", bucket_spec.holding(spark.range(100, 101)))
    assert len(bucket_df.inputFiles()) == 1 and (100,) in collect_sorted_tuples(
        bucket_df
    )

    warehouse.publish({"numbers": spark.range(0)})
    assert (
        warehouse.parts("numbers") == bucket_spec
        and collect_sorted_tuples(warehouse.table("numbers")) == []
    )


@pytest.mark.parametrize("whole_table", [False, True])
def test_append_with_partial_overwrite_writes_rows_to_correct_buckets(
    spark, tmp_path, whole_table
):
    warehouse = Warehouse(spark, tmp_path)
    bucket_spec = BucketSpec("id", 16)
    warehouse.publish({"numbers": spark.range(200)}, parts={"numbers": bucket_spec})
    folders = set(warehouse.folders("numbers"))
    target_buckets = bucket_spec.holding(spark.range(1))
    replacement_df = warehouse.rows_in(
        "numbers", bucket_spec if whole_table else target_buckets
    ).filter("id != 0")

    warehouse.publish(
        {"numbers": replacement_df},
        {"numbers": spark.range(200, 204)},
        parts={"numbers": target_buckets},
    )
    assert collect_sorted_tuples(warehouse.table("numbers")) == [
        (number,) for number in range(1, 204)
    ]
    assert 1 < len(folders - set(warehouse.folders("numbers"))) <= 5


def test_single_user_chat_rewrites_one_session_bucket(spark, tmp_path):
    columns = (
        "id",
        "id AS chat_id",
        "id + 2 AS user_id",
        "'add_product' AS session_type",
        "'{}' AS state",
    )
    existing_df = with_defaults(
        spark.range(20_000).selectExpr(*columns), USER_SESSIONS, NOW
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(
        {chat.SESSIONS: existing_df}, parts={chat.SESSIONS: BucketSpec("user_id", 16)}
    )
    folders = set(warehouse.folders(chat.SESSIONS))

    chat.continue_product_entry(warehouse, simulate_chat(spark, ["/add", "a-1"]))
    assert len(folders - set(warehouse.folders(chat.SESSIONS))) == 1
    assert collect_sorted_tuples(
        warehouse.table(chat.SESSIONS).subtract(existing_df), "id", "user_id"
    ) == [(20_000, 1)]
    assert warehouse.table(chat.SESSIONS).count() == 20_001

    folders = set(warehouse.folders(chat.SESSIONS))
    chat.clean_sessions(warehouse, simulate_chat(spark, ["[cancel]"], start=2))
    assert len(folders - set(warehouse.folders(chat.SESSIONS))) == 1
    assert collect_sorted_tuples(
        warehouse.table(chat.SESSIONS), "id"
    ) == collect_sorted_tuples(existing_df, "id")
