"""Test column defaults, constraints, keys, delete rules and schema migrations."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from stockloom.jobs import maintenance
from stockloom.jobs.fulfilment import delete_with_findings, load_fulfilment
from stockloom.operators import integrity
from stockloom.operators.keys import assign_public_ids
from stockloom.operators.merge import with_defaults
from stockloom.operators.upgrades import upgrade_table
from stockloom.schema import IMAGE_ENTITIES, PRODUCTS, STORED_TABLES, USER_SESSIONS
from stockloom.sources.tables import read_table
from stockloom.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    create_df,
    stored,
    table,
    collect_sorted_tuples,
    write_tables,
)


def test_tables_are_in_foreign_key_dependency_order():
    names = list(STORED_TABLES)
    assert all(
        names.index(key.parent) < names.index(name)
        for name in names
        for key in STORED_TABLES[name].foreign_keys
    )


def test_defaults_apply_only_to_missing_columns(spark):
    df = create_df(
        spark,
        "id int, chat_id int, user_id int, state string, other int",
        [(1, 2, 3, None, 4)],
    )
    assert collect_sorted_tuples(with_defaults(df, USER_SESSIONS, NOW)) == [
        (1, 2, 3, "add_product", None, NOW, NOW, at(hours=24), None)
    ]
    with pytest.raises(ValueError, match="user_id"):
        with_defaults(df.drop("user_id"), USER_SESSIONS, NOW)


def test_quarantine_reports_violations_and_cascades_to_child_rows(spark):
    products = [
        {"id": 1, "sku": "a", "uuid": "1", "name": "🐾" * 255},
        {"id": 2, "sku": "a", "uuid": "2"},
        {
            "id": 3,
            "sku": "c",
            "uuid": "3",
            "name": "n" * 256,
            "original_price": Decimal(-1),
        },
        {"id": None, "sku": "d", "uuid": "4"},
        {"id": 5, "sku": "e", "uuid": "5"},
        {"id": 5, "sku": "f", "uuid": "6"},
    ]
    items = [
        {"id": 1, "product_id": 1, "quantity": 1},
        {"id": 2, "product_id": 1, "variant_id": 1, "quantity": 0},
    ]
    rows_by_table = {
        "order_items": items,
        "product_variants": [{"id": 1, "product_id": 3}],
        "products": products,
    }
    result = integrity.validate(
        {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    )
    assert {
        name: collect_sorted_tuples(df, "id", "broken_rules")
        for name, df in result.quarantined.items()
    } == {
        "products": [
            (None, ["id_missing"]),
            (2, ["sku_repeated"]),
            (3, ["name_too_long", "original_price_too_low"]),
            (5, ["id_repeated"]),
            (5, ["id_repeated"]),
        ],
        "product_variants": [(1, ["product_id_dangling"])],
        "order_items": [(2, ["quantity_too_low", "variant_id_dangling"])],
    }
    assert (
        collect_sorted_tuples(result.sound["products"], "id")
        == collect_sorted_tuples(result.sound["order_items"], "id")
        == [(1,)]
    )


def test_deletes_reconcile_row_counts_and_preserve_order_line_references(
    spark, odd_data
):
    warehouse = Warehouse.trial(spark, odd_data)

    def find_order_line_violations():
        return integrity.find_broken_references(
            {name: warehouse.table(name) for name in STORED_TABLES}
        ).filter("rule LIKE 'item%'")

    initial_violations = find_order_line_violations()
    statuses = collect_sorted_tuples(
        maintenance.delete_unsellable_products(warehouse), "status", "variants_deleted"
    )
    assert {status for status, _ in statuses} == {"blocked", "deleted"}
    assert warehouse.table("product_variants").count() + sum(
        n for _, n in statuses
    ) == len(stored(odd_data, "product_variants"))
    assert_same_rows(find_order_line_violations(), initial_violations)

    purged = collect_sorted_tuples(
        maintenance.purge_abandoned_orders(warehouse, NOW), "lines_deleted"
    )
    assert warehouse.table("shop_orders").count() + len(purged) == len(
        stored(odd_data, "shop_orders")
    )
    assert warehouse.table("order_items").count() + sum(
        line_count for (line_count,) in purged
    ) == len(stored(odd_data, "order_items"))
    assert maintenance.purge_abandoned_orders(warehouse, NOW).isEmpty()


def test_fulfilment_rules(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        tmp_path / "shop",
        write_tables(tmp_path / "seed", shop_orders=[{"id": 1}, {"id": 2}]),
    )
    addresses = [
        {"id": 1, "kind": "shipping"},
        {"id": 2, "kind": "billing"},
        {"id": 3, "kind": "pickup"},
    ]
    shipments = [
        {
            "id": shipment_id,
            "order_id": order,
            "address_id": address,
            "tracking_number": tracking,
        }
        for shipment_id, (order, address, tracking) in enumerate(
            [(1, 1, "T"), (1, 1, "T"), (2, 2, None), (2, 3, None)], 1
        )
    ]
    incoming = {
        "addresses": table(spark, "addresses", addresses).drop("country"),
        "payments": table(
            spark, "payments", [{"id": 1, "order_id": 1}, {"id": 2, "order_id": 9}]
        ).drop("status"),
        "shipments": table(spark, "shipments", shipments).drop("status"),
    }
    assert collect_sorted_tuples(load_fulfilment(warehouse, incoming, NOW)) == [
        ("addresses", 3, "kind_invalid"),
        ("payments", 2, "order_id_unknown"),
        ("shipments", 2, "tracking_number_repeated"),
        ("shipments", 4, "address_id_unknown"),
    ]
    assert collect_sorted_tuples(warehouse.table("addresses"), "country") == [
        ("TW",),
        ("TW",),
    ]
    assert collect_sorted_tuples(warehouse.table("payments"), "status") == [
        ("initiated",)
    ]
    assert collect_sorted_tuples(
        delete_with_findings(warehouse, "shop_orders", col("id") == 1)
    ) == [
        ("payments", 1, "deleted"),
        ("shipments", 1, "deleted"),
    ]
    assert collect_sorted_tuples(
        delete_with_findings(warehouse, "addresses", lit(True))
    ) == [
        ("addresses", 1, "deleted"),
        ("addresses", 2, "delete_blocked"),
    ]


def test_migrates_legacy_schemas(spark, odd_data):
    products = read_table(spark, odd_data, "products")
    assert_same_rows(upgrade_table("products", products, NOW)["products"], products)
    legacy_products = products.withColumnsRenamed(
        {
            "short_desc": "description",
            "full_desc": "full_description",
            "ready_for_sale": "is_active",
        }
    )
    upgraded = upgrade_table(
        "products", legacy_products.drop("reserved_count", "slug"), NOW
    )["products"]
    assert upgraded.columns == PRODUCTS.columns
    assert_same_rows(
        upgraded,
        products.withColumns(
            {"ready_for_sale": lit(False), "slug": lit(None).cast("string")}
        ),
    )

    variants = table(spark, "product_variants", [{"id": 1}]).drop("price", "uuid")
    assert collect_sorted_tuples(
        upgrade_table("product_variant", variants, NOW)["product_variants"],
        "price",
        "uuid",
    ) == [(0, None)]

    image_tables = upgrade_table(
        "product_images",
        create_df(
            spark,
            "id int, product_id int, url string, sort_order int",
            [(4, 7, "u", None)],
        ),
        NOW,
    )
    assert collect_sorted_tuples(image_tables["images"], "id", "url") == [(4, "u")]
    assert collect_sorted_tuples(
        image_tables["image_entities"], *IMAGE_ENTITIES.columns
    ) == [(4, 7, None, False, None, NOW, NOW, 4, "product")]


def test_public_ids_are_regenerated_on_collision(spark):
    df = spark.range(150)
    existing_ids = assign_public_ids(df, "id", length=2).select("uuid")
    new_ids = assign_public_ids(df, "id", length=2, taken=existing_ids)
    assert (
        len(
            set(
                collect_sorted_tuples(existing_ids)
                + collect_sorted_tuples(new_ids, "uuid")
            )
        )
        == 300
    )
    with pytest.raises(ValueError, match="does not identify"):
        assign_public_ids(df.union(df), "id", length=12)
