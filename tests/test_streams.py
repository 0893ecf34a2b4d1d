"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from stockloom.jobs.inventory import RUNS
from stockloom.jobs.signups import get_created_users
from stockloom.plans import streams, streams_sql
from stockloom.plans.inventory import get_stock_list
from stockloom.sources.tables import read_table
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming import chat, inventory, sales, signups
from stockloom.streaming.base import read_parquet_stream
from tests.sequential import DAY, build_draft_rows
from tests.support import (
    assert_same_rows,
    at,
    collect_records,
    query_duckdb,
    stored,
    collect_sorted_tuples,
    write_rows,
)
from tests.test_inventory import expected_stock_list, expected_sync
from tests.test_signups import assert_created_users


@pytest.fixture
def feed_stream(spark, odd_data, tmp_path, monkeypatch):
    """Run a streaming job one batch at a time, with a crash and restart after the second batch's first commit."""
    original_commit = Warehouse._commit

    def commit_then_fail(warehouse, manifest):
        original_commit(warehouse, manifest)
        raise ConnectionError("lost the cluster")

    def run_batches(start_stream, table_name, batches) -> Warehouse:
        def run_stream():
            start_stream(
                read_parquet_stream(spark, tmp_path / "inbox", table_name),
                Warehouse(spark, tmp_path, odd_data),
            ).awaitTermination()

        for batch_index, rows in enumerate(batches):
            write_rows(tmp_path / "inbox" / f"{batch_index}.parquet", table_name, rows)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="lost the cluster"
                ):
                    patch.setattr(Warehouse, "_commit", commit_then_fail)
                    run_stream()
            run_stream()
        return Warehouse(spark, tmp_path)

    return run_batches


def split_into_overlapping_batches(rows, *sort_keys):
    """Sort the rows and split them into three batches, with consecutive batches overlapping by one row."""
    rows, batch_size = sorted(rows, key=itemgetter(*sort_keys)), len(rows) // 3
    return [
        rows[: batch_size + 1],
        rows[batch_size : 2 * batch_size + 1],
        rows[2 * batch_size :],
    ]


def test_inventory_sync_ignores_redelivered_export(spark, odd_data, feed_stream):
    rows = collect_records(
        inventory.add_completion_markers(read_table(spark, odd_data, "feed_rows"))
    )
    oldest_export = [
        row for row in rows if row["run_at"] == min(other["run_at"] for other in rows)
    ]
    warehouse = feed_stream(
        inventory.start_inventory_sync,
        "feed_rows",
        [oldest_export, rows, oldest_export],
    )
    assert_same_rows(
        get_stock_list(warehouse), expected_stock_list(expected_sync(odd_data))
    )
    assert warehouse.table(RUNS).count() == 2 * len({row["run_at"] for row in rows})


def test_signups_ignore_late_duplicates(odd_data, feed_stream):
    first, second, third = split_into_overlapping_batches(
        stored(odd_data, "user_events"), "received_at", "delivery_id"
    )
    warehouse = feed_stream(
        signups.start_signups, "user_events", [first, second, third + first]
    )
    assert_created_users(collect_records(get_created_users(warehouse)), odd_data)


def test_backfills_match_batch_jobs(spark, odd_data):
    assert_same_rows(
        streams.stream_inventory_sync(spark, odd_data),
        expected_stock_list(expected_sync(odd_data)),
    )
    assert_created_users(
        collect_records(streams.stream_user_signups(spark, odd_data)), odd_data
    )


@pytest.mark.parametrize("direction", [1, -1], ids=["in order", "late"])
def test_webhook_health(odd_data, feed_stream, direction):
    batches = split_into_overlapping_batches(
        stored(odd_data, "user_events"), "received_at"
    )[::direction]
    warehouse = feed_stream(signups.start_webhook_health, "user_events", batches)
    assert_same_rows(
        signups.webhook_health(warehouse),
        query_duckdb(odd_data, streams_sql.STREAM_WEBHOOK_HEALTH),
    )


def test_replies_are_emitted_exactly_once_regardless_of_arrival_order(
    odd_data, feed_stream
):
    updates = stored(odd_data, "chat_updates")
    warehouse = feed_stream(
        chat.start_reply_matching,
        "chat_updates",
        [updates[1::2], updates[::3], updates],
    )
    assert_same_rows(
        chat.read_matched_replies(warehouse),
        query_duckdb(odd_data, streams_sql.STREAM_REPLY_MATCHING),
    )


def test_daily_units(odd_data, feed_stream, monkeypatch):
    monkeypatch.setattr(sales, "BATCHES_PER_REWRITE", 2)
    order_items = stored(odd_data, "order_items")
    warehouse = feed_stream(
        sales.start_daily_units,
        "order_items",
        [order_items[::3], order_items[1::3], order_items[2::3]],
    )
    assert_same_rows(
        sales.daily_units(warehouse),
        query_duckdb(odd_data, streams_sql.STREAM_DAILY_UNITS_SOLD),
    )


def get_late_update_ids(updates) -> set[int]:
    return {
        update["update_id"]
        for update in updates
        if update["received_at"] - update["sent_at"] >= DAY
    }


def test_draft_updates_are_applied_in_event_time_order(odd_data, feed_stream):
    updates = stored(odd_data, "chat_updates")
    warehouse = feed_stream(
        chat.start_draft_workflow,
        "chat_updates",
        split_into_overlapping_batches(updates, "received_at"),
    )
    late_ids = get_late_update_ids(updates)
    assert_same_rows(
        chat.current_drafts(warehouse),
        build_draft_rows(row for row in updates if row["update_id"] not in late_ids),
    )
    assert chat.DRAFT_STREAM.arrivals(warehouse).late_updates == len(late_ids) > 0
    assert [
        update_id
        for update_id, _ in collect_sorted_tuples(chat.DRAFT_STREAM.late(warehouse))
    ] == sorted(late_ids)
    assert chat.DRAFT_STREAM.unsettled(warehouse).count() < len(updates) / 4


def test_session_expiry(odd_data, feed_stream):
    updates = stored(odd_data, "chat_updates")
    warehouse = feed_stream(
        chat.start_session_expiry,
        "chat_updates",
        split_into_overlapping_batches(updates, "received_at"),
    )
    assert_same_rows(
        chat.tracked_sessions(warehouse),
        query_duckdb(odd_data, streams_sql.STREAM_SESSION_EXPIRY),
    )
    assert chat.SESSION_STREAM.arrivals(warehouse).late_updates == len(
        get_late_update_ids(updates)
    )
    active_sessions_sql = f"SELECT * EXCLUDE (expired) FROM ({streams_sql.STREAM_SESSION_EXPIRY}) WHERE NOT expired"
    assert_same_rows(
        chat.get_active_sessions(warehouse), query_duckdb(odd_data, active_sessions_sql)
    )
    assert (
        warehouse.table(chat.SESSION_VERSIONS_TABLE).count()
        < warehouse.table(chat.EXPIRED_SESSIONS_TABLE).count()
    )


def test_session_expiry_deduplicates_updates_and_counts_late_arrivals(feed_stream):
    def make_callback_update(update_id, timestamp):
        base_fields = {
            "kind": "callback",
            "button": "skip",
            "user_id": 1,
            "chat_id": 1,
            "bot_id": 9,
        }
        return base_fields | {
            "update_id": update_id,
            "sent_at": timestamp,
            "received_at": timestamp,
        }

    first = make_callback_update(1, at())
    recent = make_callback_update(3, at(days=5))
    late = make_callback_update(2, at(hours=1))
    batches = [[first, *[recent] * 500], [recent] * 500, [late] * 2]
    warehouse = feed_stream(chat.start_session_expiry, "chat_updates", batches)
    assert collect_sorted_tuples(
        chat.tracked_sessions(warehouse), "opened_at", "events"
    ) == [(at(), 1), (at(days=5), 1)]
    assert (
        chat.SESSION_STREAM.arrivals(warehouse).late_updates
        == chat.SESSION_STREAM.late(warehouse).count()
        == 1
    )
    assert collect_sorted_tuples(
        chat.SESSION_STREAM.unsettled(warehouse), "update_id"
    ) == [(3,)]
