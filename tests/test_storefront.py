"""Incremental page refreshes match a full recompute and only process the partitions that changed."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from stockloom.jobs.inventory import deal_catalog, sync_inventory
from stockloom.jobs.storefront import (
    PAGES,
    get_page_changes,
    refresh_pages,
    get_stored_pages,
)
from stockloom.operators.catalog import CATALOG_TABLES, Catalog
from stockloom.operators.pages import diff_pages, render_pages, find_stale_uuids
from stockloom.runtime import materialize
from stockloom.sources.parts import BucketSpec
from stockloom.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    at,
    get_final_plan,
    create_df,
    table,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_catalog_parts import (
    get_directory_size,
    make_product_row,
    create_seeded_warehouse,
)

# Product n has variant 9 - n, so product and variant IDs overlap. Image 1 is shared, and image 4 does not exist.
SHOP_TABLES = {
    "products": [
        {"id": n, "uuid": f"u{n}", "sku": f"p{n}", "ready_for_sale": n != 9}
        for n in range(10)
    ],
    "product_variants": [
        {"id": 9 - n, "product_id": n, "sku": f"v{n}"} for n in range(10)
    ],
    "image_entities": [
        {
            "id": link_id,
            "entity_type": entity_type,
            "entity_id": entity_id,
            "image_id": image_id,
            "is_primary": True,
        }
        for link_id, (entity_type, entity_id, image_id) in enumerate(
            [
                ("product", 1, 1),
                ("product_variant", 1, 1),
                ("product", 2, 2),
                ("product", 3, 3),
                ("product", 4, 4),
            ]
        )
    ],
    "images": [{"id": n, "url": f"{n}.jpg"} for n in range(4)],
}

# Each case is (table name, row ID, new values or None to delete the row, products whose pages become stale).
EDITS = {
    "price": ("products", 0, {"price": Decimal(3)}, [0]),
    "put on sale": ("products", 9, {"ready_for_sale": True}, [9]),
    "new public id": ("products", 5, {"uuid": "u55"}, [5, 55]),
    "malformed specs": ("products", 6, {"specs": "{}"}, [6]),
    "deleted product": ("products", 7, None, [7]),
    "hidden columns": (
        "products",
        1,
        {"updated_at": at(days=1), "reserved_count": 2},
        [],
    ),
    "moved variant": ("product_variants", 9, {"product_id": 2}, [0, 2]),
    "orphan variant": ("product_variants", 20, {"product_id": 99, "sku": "lost"}, []),
    "moved link": ("image_entities", 2, {"entity_type": "product_variant"}, [2, 7]),
    "shared picture": ("images", 1, {"url": "new.jpg"}, [1, 8]),
    "deleted picture": ("images", 3, None, [3]),
    "awaited picture": ("images", 4, {"url": "4.jpg"}, [4]),
    "unlinked picture": ("images", 0, {"url": "other.jpg"}, []),
}


def apply_edit(tables, table_name, row_id, values):
    rows_by_id = {row["id"]: row for row in tables[table_name]}
    row = rows_by_id.pop(row_id, {"id": row_id})
    return tables | {
        table_name: [*rows_by_id.values(), *([] if values is None else [row | values])]
    }


def build_catalog(spark, tables) -> Catalog:
    return Catalog(*(table(spark, name, tables[name]) for name in CATALOG_TABLES))


def recompute_pages(warehouse) -> list[tuple]:
    return collect_sorted_tuples(
        render_pages(Catalog(*warehouse.tables(*CATALOG_TABLES)))
    )


@pytest.mark.parametrize("edit", EDITS)
def test_edit_marks_only_affected_pages_stale(spark, edit):
    *edit_args, expected_stale = EDITS[edit]
    after = build_catalog(spark, apply_edit(SHOP_TABLES, *edit_args))
    assert collect_sorted_tuples(
        find_stale_uuids(build_catalog(spark, SHOP_TABLES), after, after)
    ) == [(f"u{number}",) for number in expected_stale]


def test_moving_value_to_adjacent_column_marks_page_stale(spark):
    snapshots = (
        apply_edit(SHOP_TABLES, "products", 1, {column: "mat"})
        for column in ("short_desc", "slug")
    )
    before, after = (build_catalog(spark, tables) for tables in snapshots)
    assert collect_sorted_tuples(find_stale_uuids(before, after, after)) == [("u1",)]


def test_rendering_stale_pages_does_not_repeat_json_parsing_or_semi_joins(spark):
    catalog = build_catalog(spark, SHOP_TABLES)
    pages_df = render_pages(
        catalog, create_df(spark, "uuid string", [("u1",), ("u8",), ("u9",)])
    )
    plan = get_final_plan(pages_df)
    assert "from_json" not in plan and "LeftSemi" not in plan
    assert collect_sorted_tuples(pages_df) == [
        page
        for page in collect_sorted_tuples(render_pages(catalog))
        if page[0] in ("u1", "u8")
    ]


def test_diff_pages_hashes_old_pages_before_join(spark):
    schema = "uuid string, sku string, document string"
    old_df = materialize(
        create_df(spark, schema, [(uuid, "p", "old") for uuid in "abcd"])
    )
    new_df = create_df(
        spark, schema, [("a", "p", "old"), ("b", "p", "new"), ("e", "p", "new")]
    )
    changes_df = diff_pages(
        old_df, new_df, create_df(spark, "uuid string", [(uuid,) for uuid in "abce"])
    )
    assert collect_sorted_tuples(changes_df, "uuid", "action") == [
        ("b", "changed"),
        ("c", "removed"),
        ("e", "added"),
    ]
    assert "sha2" in get_final_plan(changes_df).partition("Inner")[2]


def test_refresh_applies_multiple_commits_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BucketSpec, "fitting", lambda key, rows: BucketSpec(key, 8))
    warehouse = Warehouse(
        spark, tmp_path / "shop", write_tables(tmp_path / "seed", **SHOP_TABLES)
    )
    tables = SHOP_TABLES
    assert get_stored_pages(
        warehouse, create_df(spark, "uuid string", [("u1",)])
    ).isEmpty()
    assert collect_sorted_tuples(refresh_pages(warehouse), "sku", "action") == [
        (f"p{number}", "added") for number in range(9)
    ]
    for *edit_args, _ in EDITS.values():
        tables = apply_edit(tables, *edit_args)
    for name in CATALOG_TABLES:
        warehouse.publish({name: table(spark, name, tables[name])})

    def fail_commit(*_):
        raise ConnectionError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_commit", fail_commit)
        refresh_pages(warehouse)
    restarted = Warehouse(spark, warehouse.root)
    actions = {"added": [9, 55], "changed": [0, 1, 2, 3, 4, 8], "removed": [5, 6, 7]}
    expected = sorted(
        (f"u{number}", action)
        for action, numbers in actions.items()
        for number in numbers
    )
    assert collect_sorted_tuples(refresh_pages(restarted), "uuid", "action") == expected
    assert collect_sorted_tuples(restarted.table(PAGES)) == recompute_pages(restarted)

    version = restarted.version
    assert refresh_pages(restarted).isEmpty() and restarted.version == version
    assert (
        collect_sorted_tuples(
            get_page_changes(restarted, after_version=1), "uuid", "action"
        )
        == expected
    )

    folders = restarted.folders(PAGES)
    deal_catalog(restarted)
    assert refresh_pages(restarted).isEmpty() and restarted.folders(PAGES) == folders


def test_small_sync_rewrites_small_fraction_of_pages(spark, tmp_path):
    warehouse = create_seeded_warehouse(spark, tmp_path, 33_000)
    warehouse.publish(
        {
            "products": warehouse.table("products").withColumn(
                "ready_for_sale", lit(True)
            )
        }
    )
    deal_catalog(warehouse)
    refresh_pages(warehouse)
    initial_size = get_directory_size(tmp_path / PAGES)
    snapshot = warehouse.as_of_version(warehouse.version)
    sync_inventory(
        warehouse,
        table(
            spark,
            "feed_rows",
            [make_product_row(NOW, 2, "p7", 3), make_product_row(NOW, 3, "new", 1)],
        ),
    )
    assert all(
        len(df.inputFiles()) <= 2
        for df in warehouse.rewritten_since("products", snapshot)
    )

    changes_df = refresh_pages(warehouse)
    assert collect_sorted_tuples(changes_df, "sku", "action") == [
        ("new", "added"),
        ("p7", "changed"),
    ]
    assert get_directory_size(tmp_path / PAGES) - initial_size < initial_size / 10
    pages_df = get_stored_pages(warehouse, changes_df)
    assert collect_sorted_tuples(
        pages_df.selectExpr("get_json_object(document, '$.data.stock_count') AS stock")
    ) == [("1",), ("8",)]
    assert sum(f"/{PAGES}/" in file for file in pages_df.inputFiles()) <= 2
    assert collect_sorted_tuples(warehouse.table(PAGES)) == recompute_pages(warehouse)


def test_refresh_from_empty_warehouse_reads_only_appended_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert refresh_pages(warehouse).isEmpty()
    for product in SHOP_TABLES["products"][:2]:
        snapshot = warehouse.as_of_version(warehouse.version)
        warehouse.publish(append={"products": table(spark, "products", [product])})
        assert [
            df.count() for df in warehouse.rewritten_since("products", snapshot)
        ] == [0, 1]
        assert collect_sorted_tuples(refresh_pages(warehouse), "sku", "action") == [
            (product["sku"], "added")
        ]
