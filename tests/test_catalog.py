"""Tests for pagination, UUID lookups, the best-seller fallback and the JSON export."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from stockloom.jobs import export
from stockloom.operators import catalog
from stockloom.operators.catalog import Catalog
from stockloom.plans import catalog as queries
from stockloom.plans import catalog_sql, sales
from stockloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_records,
    query_duckdb,
    table,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(("page", "per_page"), [(2, 7), (12, 100), (13, 100)])
def test_listing_returns_requested_page(spark, page, per_page):
    products = [
        {
            "id": n,
            "sku": str(n),
            "created_at": at(days=-(n // 2)),
            "ready_for_sale": True,
        }
        for n in range(1130)
    ]
    shop_catalog = Catalog(
        table(spark, "products", products),
        *(table(spark, name) for name in catalog.CATALOG_TABLES[1:]),
    )
    actual = [
        (row["page"], row["position"], row["sku"])
        for row in collect_records(
            catalog.get_listing_page(shop_catalog, page, per_page)
        )
    ]
    expected = products[(page - 1) * per_page : page * per_page]
    assert actual == [
        (page, position, product["sku"]) for position, product in enumerate(expected, 1)
    ]


@pytest.mark.parametrize(("page", "per_page"), [(0, 15), (1, 0), (1, 101)])
def test_rejects_invalid_pagination_arguments(spark, odd_data, page, per_page):
    with pytest.raises(ValueError):
        queries.product_listing_page(spark, odd_data, page, per_page)


def test_uuid_lookup_excludes_unknown_and_unsellable_products(spark, odd_data):
    uuids = ["u1", "u1", "u5", "unknown"]
    documents = query_duckdb(
        odd_data, f"FROM ({catalog_sql.PRODUCT_DOCUMENTS}) WHERE uuid = 'u1'"
    )
    assert_same_rows(queries.product_documents(spark, odd_data, uuids), documents)
    variants = query_duckdb(
        odd_data,
        f"FROM ({catalog_sql.PRODUCT_VARIANT_LISTS}) WHERE product_uuid = 'u1'",
    )
    uuids_df = create_df(spark, "uuid string", [(uuid,) for uuid in uuids])
    assert_same_rows(queries.product_variant_lists(spark, odd_data, uuids_df), variants)


def test_child_positions_are_correct_for_skewed_parent_keys(
    spark, odd_data, small_tasks
):
    assert_same_rows(
        queries.entity_galleries(spark, odd_data),
        query_duckdb(odd_data, catalog_sql.ENTITY_GALLERIES),
    )
    variants = [
        {"id": number, "product_id": 1, "sku": str(number), "name": "ba"[number % 2]}
        for number in range(90)
    ]
    shop_catalog = replace(
        queries.read_catalog(spark, odd_data),
        variants=table(spark, "product_variants", variants),
    )
    actual = [
        int(sku)
        for _, sku in collect_sorted_tuples(
            catalog.build_variant_lists(shop_catalog), "position", "sku"
        )
    ]
    assert actual == [*range(1, 90, 2), *range(0, 90, 2)]


def test_best_sellers_fall_back_to_newest_products_without_sales(spark, odd_data):
    expected = collect_sorted_tuples(
        queries.product_listing_page(spark, odd_data, per_page=6), "position", "sku"
    )
    assert (
        collect_sorted_tuples(
            sales.hot_selling_products(spark, odd_data, as_of=at(days=400)),
            "position",
            "sku",
        )
        == expected
    )


def test_json_export_preserves_all_documents(spark, data_dir):
    documents = []
    for row in collect_records(queries.catalog_json_export(spark, data_dir)):
        response = json.loads(row.pop("document"), parse_float=Decimal)
        document = response.pop("data")
        counts = {
            f"{child}_count": len(document[f"{child}s"])
            for child in ("image", "spec", "variant")
        }
        assert response == {"errors": None}
        assert row.items() <= (document | counts | {"data_keys": 12}).items()
        documents.append(document)
    assert_same_rows(documents, query_duckdb(data_dir, catalog_sql.PRODUCT_DOCUMENTS))


def test_export_overwrites_previous_output(spark, odd_data, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    shop_catalog = queries.read_catalog(spark, odd_data)
    export.export_documents(warehouse, shop_catalog)
    assert not warehouse.table(export.SKIPPED).isEmpty()
    output_dir = export.export_documents(warehouse, shop_catalog.with_uuids(["u1"]))
    assert (
        warehouse.table(export.DOCUMENTS).count()
        == spark.read.text(output_dir).count()
        == 1
    )
