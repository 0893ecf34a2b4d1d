"""Test that a run whose sheets arrive separately is applied atomically and exactly once, with no silent data loss."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stockloom.jobs.inventory import QUARANTINE, RUNS, LateRowsError, sync_inventory
from stockloom.jobs.storefront import get_page_changes, refresh_pages
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming.base import read_parquet_stream
from stockloom.streaming.inventory import (
    COMPLETION_MARKER_SUFFIX,
    backlog,
    get_sheet_arrival_status,
    start_inventory_sync,
    read_pending_rows,
    add_completion_markers,
)
from tests.support import NOW, at, table, collect_sorted_tuples, write_rows


def product(run_at, delta, sku="bed", row_no=2):
    return (run_at, "products", row_no, [sku, "Bed", "Y", "", "", "", str(delta)])


def variant(run_at, delta):
    return (run_at, "variants", 2, ["bed", "bed-s", "S", str(delta)])


def make_completion_marker(run_at, sheet, row_count):
    return (run_at, sheet + COMPLETION_MARKER_SUFFIX, row_count, [])


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the inbox as one file and runs the stream until all input is processed."""

    def write_and_sync(*rows, **options) -> Warehouse:
        inbox = tmp_path / "inbox"
        warehouse = Warehouse(spark, tmp_path)
        write_rows(inbox / f"{len(list(inbox.glob('*')))}.parquet", "feed_rows", rows)
        start_inventory_sync(
            read_parquet_stream(spark, inbox, "feed_rows"), warehouse, **options
        ).awaitTermination()
        return warehouse

    return write_and_sync


def stock(warehouse):
    return collect_sorted_tuples(warehouse.table("products"), "sku", "stock_count")


def test_missing_sheet_blocks_current_and_later_runs(deliver):
    later_run_rows = [product(at(minutes=30), 0), variant(at(minutes=30), -2)]
    warehouse = deliver(product(NOW, 50), *later_run_rows)
    assert stock(warehouse) == [] and read_pending_rows(warehouse).count() == 3
    assert collect_sorted_tuples(backlog(warehouse).filter("status != 'complete'")) == [
        (NOW, "variants", 0, None, "absent")
    ]

    # Once the product has a variant, its own delta is ignored. The later run then decrements the variant's stock.
    warehouse = deliver(variant(NOW, 7), product(NOW, 50))
    assert stock(warehouse) == [("bed", 5)] and read_pending_rows(warehouse).isEmpty()

    warehouse = deliver(variant(NOW, 7))
    assert (
        collect_sorted_tuples(warehouse.table(RUNS), "rows_read", "rejected")
        == [(1, 0)] * 4
        and read_pending_rows(warehouse).isEmpty()
    )


def test_completion_markers_allow_multi_file_and_empty_sheets(deliver):
    assert (
        stock(
            deliver(
                product(NOW, 1),
                make_completion_marker(NOW, "variants", 0),
                require_seals=True,
            )
        )
        == []
    )
    assert (
        stock(
            deliver(
                make_completion_marker(NOW, "products", 2),
                product(NOW, 1),
                require_seals=True,
            )
        )
        == []
    )
    assert stock(deliver(product(NOW, 4, "mat", row_no=3), require_seals=True)) == [
        ("bed", 1),
        ("mat", 4),
    ]


def test_overdue_sheet_fails_stream_until_completion_marker_arrives(deliver):
    later_run_rows = [
        product(at(hours=1), 2),
        make_completion_marker(at(hours=1), "variants", 0),
    ]
    with pytest.raises(StreamingQueryException, match="lacks its variants sheet"):
        deliver(product(NOW, 1), *later_run_rows, patience=timedelta(minutes=59))
    assert stock(
        deliver(
            make_completion_marker(NOW, "variants", 0), patience=timedelta(minutes=59)
        )
    ) == [("bed", 3)]


def test_late_rows_are_quarantined_and_reported_once(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    sync_inventory(warehouse, table(spark, "feed_rows", [product(NOW, 1)]))
    feed = table(
        spark, "feed_rows", [product(NOW, 1), variant(NOW, 7), product(at(hours=1), 2)]
    )
    with pytest.raises(LateRowsError):
        sync_inventory(warehouse, feed)
    assert sync_inventory(warehouse, feed) == [] and stock(warehouse) == [("bed", 3)]
    assert collect_sorted_tuples(warehouse.table(QUARANTINE), "reason", "cells") == [
        ("late", variant(NOW, 7)[3])
    ]


def test_completion_markers_record_row_counts_for_both_sheets(spark):
    result = add_completion_markers(table(spark, "feed_rows", [product(NOW, 1)]))
    assert collect_sorted_tuples(result) == [
        product(NOW, 1),
        make_completion_marker(NOW, "products", 1),
        make_completion_marker(NOW, "variants", 0),
    ]


@pytest.mark.parametrize(
    "require_seals, without_seal", [(False, "complete"), (True, "unsealed")]
)
def test_arrival_status_distinguishes_empty_from_absent_sheets(
    spark, require_seals, without_seal
):
    second_run, third_run = at(hours=1), at(hours=2)
    rows = [
        product(NOW, 1),
        product(second_run, 1),
        make_completion_marker(second_run, "products", 2),
        make_completion_marker(second_run, "variants", 0),
    ]
    rows += [
        make_completion_marker(third_run, "products", 1),
        variant(third_run, 1),
        make_completion_marker(third_run, "variants", 1),
    ]
    assert collect_sorted_tuples(
        get_sheet_arrival_status(table(spark, "feed_rows", rows), require_seals)
    ) == [
        (NOW, "products", 1, None, without_seal),
        (NOW, "variants", 0, None, "absent"),
        (second_run, "products", 1, 2, "partial"),
        (second_run, "variants", 0, 0, "complete"),
        (third_run, "products", 0, 1, "absent"),
        (third_run, "variants", 1, 1, "complete"),
    ]


def test_stream_updates_rendered_pages_only_for_complete_runs(spark, tmp_path, deliver):
    refresh_pages(Warehouse(spark, tmp_path))
    assert get_page_changes(deliver(product(NOW, 5))).isEmpty()
    assert collect_sorted_tuples(
        get_page_changes(deliver(variant(NOW, 3))), "sku", "action"
    ) == [("bed", "added")]
