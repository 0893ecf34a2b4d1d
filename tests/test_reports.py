"""Test reports against hand-calculated results for a small shop dataset. Email addresses are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from stockloom.plans import feeds, fulfilment, fulfilment_sql, sales
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    query_duckdb,
    collect_sorted_tuples,
    write_tables,
)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    shipped_at = at(days=-10)
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        products=rows(
            "id sku name category stock_count ready_for_sale price",
            (1, "bed", "Bed", "beds", 10, True, 100),
            (2, "toy", "Toy", None, 99, True, 10),
            (3, "old", "Old", "beds", 5, False, 1),
        ),
        product_variants=rows(
            "id product_id sku stock_count", (1, 2, "toy-s", 8), (2, 2, "toy-l", 3)
        ),
        shop_orders=rows(
            "id status currency subtotal shipping_total email created_at",
            (1, "paid", "TWD", 240, 60, " A@x.example", at(days=-30)),
            (2, "delivered", "TWD", 101, 0, "a@x.example", at(days=-31)),
            (3, "canceled", "TWD", 900, 0, "a@x.example", at(days=-1)),
            (4, "shipped", "USD", 300, 0, "a@x.example", at(days=-1)),
        ),
        order_items=rows(
            "id order_id product_id variant_id unit_price quantity",
            (1, 1, 1, None, 100, 2),
            (2, 1, 2, 1, 10, 4),
            (3, 2, 1, None, 100, 1),
            (4, 2, 3, None, 1, 1),
            (5, 3, 1, None, 100, 9),
            (6, 4, 1, None, 100, 3),
        ),
        shop_users=rows(
            "id email deleted_at",
            (1, "a@X.example", None),
            (2, None, None),
            (3, "a@x.example", NOW),
        ),
        feed_rows=[
            (at(hours=-1), "products", 2, ["bed", "Cot", "N"]),
            (NOW, "products", 2, [" bed", "Bed", "Y", *[""] * 8, "100"]),
            (NOW, "products", 3, ["toy", "Ball", "Y", *[""] * 8, "12.5"]),
            (NOW, "products", 4, ["new"]),
        ],
        payments=rows(
            "id order_id status currency amount_captured",
            (1, 1, "captured", "TWD", 100),
            (2, 1, "captured", "TWD", 200),
            (3, 2, "failed", "USD", 101),
            (4, 3, "captured", "TWD", 900),
            (5, 4, "captured", None, 300),
        ),
        shipments=rows(
            "id carrier status shipped_at delivered_at eta",
            (1, "post", "delivered", shipped_at, at(days=-9), at(days=-9)),
            (2, "post", "delivered", shipped_at, at(days=-8, minutes=30), at(days=-9)),
            (3, "post", "delivered", shipped_at, at(days=-11), None),
            (4, "post", "in_transit", shipped_at, None, at(days=-1)),
            (5, None, "returned", shipped_at, None, None),
            (6, "post", "in_transit", None, None, at(days=-1)),
        ),
    )


def test_stock_cover(spark, shop):
    cover = collect_sorted_tuples(
        sales.stock_cover(spark, shop), "sku", "units_sold", "days_of_cover"
    )
    assert cover == [("bed", 5, 60.0), ("toy-l", 0, None), ("toy-s", 4, 60.0)]


def test_daily_history(spark, shop):
    assert collect_sorted_tuples(
        sales.hot_selling_daily_history(spark, shop),
        "day",
        "position",
        "product_id",
        "units_sold",
    ) == [
        (date(2025, 5, 31), 1, 1, 1),
        (date(2025, 6, 1), 1, 2, 4),
        (date(2025, 6, 1), 2, 1, 3),
        (date(2025, 6, 30), 1, 1, 5),
        (date(2025, 6, 30), 2, 2, 4),
    ]


def test_user_order_summary(spark, shop):
    summary = collect_sorted_tuples(sales.user_order_summary(spark, shop))
    assert summary == [(1, 3, at(days=-31), at(days=-1), 401), (2, 0, None, None, 0)]


def test_catalog_drift(spark, shop):
    assert collect_sorted_tuples(feeds.feed_catalog_drift(spark, shop)) == [
        ("bed", "same", "", 100, 100),
        ("new", "feed_only", "", None, 0),
        ("old", "catalog_only", "", 1, None),
        ("toy", "changed", "name,price", 10, Decimal("12.5")),
    ]


def test_revenue_rollup(spark, shop):
    assert collect_sorted_tuples(
        sales.category_revenue_rollup(spark, shop)
        .filter("currency = 'TWD'")
        .drop("currency")
    ) == [
        ("category", "2025-05", "beds", 1, 2, 101),
        ("category", "2025-06", "", 1, 4, 40),
        ("category", "2025-06", "beds", 1, 2, 200),
        ("currency", "", "", 2, 8, 341),
        ("month", "2025-05", "", 1, 2, 101),
        ("month", "2025-06", "", 1, 6, 240),
    ]


def test_payment_reconciliation(spark, shop):
    assert collect_sorted_tuples(
        fulfilment.payment_reconciliation(spark, shop).drop("status", "currency")
    ) == [
        (1, 300, 2, 300, 0, "balanced"),
        (2, 101, 0, 0, -101, "unpaid"),
        (3, 0, 1, 900, 900, "overpaid"),
        (4, 300, 1, 0, -300, "wrong_currency"),
    ]


def test_delivery_performance(spark, shop):
    assert collect_sorted_tuples(
        fulfilment.carrier_delivery_performance(spark, shop)
    ) == [
        ("", "", "2025-06", 1, 0, 0, 1, 0, None, None),
        ("post", "", "2025-06", 4, 2, 1, 0, 1, 24.0, 48.5),
    ]


def test_transit_times_are_exact_when_carrier_is_split_across_tasks(
    spark, odd_data, small_tasks
):
    expected = query_duckdb(odd_data, fulfilment_sql.CARRIER_DELIVERY_PERFORMANCE)
    assert_same_rows(fulfilment.carrier_delivery_performance(spark, odd_data), expected)
