"""Queries that backfill a streaming job from a stored log and return its final state.

The log is replayed in ``num_batches`` batches, and the job restarts from its checkpoint for each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockloom.jobs.signups import get_created_users
from stockloom.plans.inventory import get_stock_list
from stockloom.sources.tables import read_table
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming import chat, inventory, sales, signups
from stockloom.streaming.replay import replay

DEFAULT_NUM_BATCHES = 2

# SQL expression that defines the arrival order of each log table.
_ARRIVAL_ORDER_EXPRS = {
    "user_events": "unix_micros(received_at)",
    "chat_updates": "unix_micros(received_at)",
    "order_items": "id",
}


def stream_inventory_sync(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream the sheet exports, each with a completion marker, and return all products and variants."""
    warehouse = Warehouse.trial(spark, data_dir)
    exports_df = inventory.add_completion_markers(
        read_table(spark, data_dir, "feed_rows")
    )
    replay(
        exports_df,
        "unix_micros(run_at)",
        lambda df: inventory.start_inventory_sync(df, warehouse),
        num_batches,
    )
    return get_stock_list(warehouse)


def stream_user_signups(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the users created from the sign-up webhook stream."""
    users_df = get_created_users(
        _backfill(spark, data_dir, "user_events", signups.start_signups, num_batches)
    )
    return users_df.select(
        "auth_provider_id", "id", "name", "email", "created_at", "delivery_id"
    )


def stream_webhook_health(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return hourly counts of accepted and rejected deliveries from the webhook stream."""
    return signups.webhook_health(
        _backfill(
            spark, data_dir, "user_events", signups.start_webhook_health, num_batches
        )
    )


def stream_draft_workflow(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return all product drafts, built from chat updates that may arrive out of order."""
    return chat.current_drafts(
        _backfill(
            spark, data_dir, "chat_updates", chat.start_draft_workflow, num_batches
        )
    )


def stream_session_expiry(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return each chat session seen in the stream with its expiry status."""
    return chat.tracked_sessions(
        _backfill(
            spark, data_dir, "chat_updates", chat.start_session_expiry, num_batches
        )
    )


def stream_late_updates(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the chat updates excluded from the session stream for arriving at least a day late."""
    return chat.SESSION_STREAM.late(
        _backfill(
            spark, data_dir, "chat_updates", chat.start_session_expiry, num_batches
        )
    )


def stream_reply_matching(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the chat replies that match an active session's pending prompt."""
    return chat.read_matched_replies(
        _backfill(
            spark, data_dir, "chat_updates", chat.start_reply_matching, num_batches
        )
    )


def stream_daily_units_sold(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return units sold per day and product, aggregated from the order line stream."""
    return sales.daily_units(
        _backfill(spark, data_dir, "order_items", sales.start_daily_units, num_batches)
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    num_batches: int,
) -> Warehouse:
    warehouse = Warehouse.trial(spark, data_dir)
    replay(
        read_table(spark, data_dir, table),
        _ARRIVAL_ORDER_EXPRS[table],
        lambda df: start_query(df, warehouse),
        num_batches,
    )
    return warehouse
