"""Route the updates received by the product-entry bot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockloom.operators.workflow import BUTTONS

# The bot's only command. It starts the product-entry workflow.
ADD_COMMAND = "add"

SEND_ORDER = ("sent_at", "update_id")
EVENT_COLUMNS = (
    "user_id",
    *SEND_ORDER,
    "chat_id",
    "event",
    "text",
    "file_id",
    "reply_to_message_id",
    "prompt_id",
)


def route_updates(updates: DataFrame) -> DataFrame:
    """Add each update's ``route`` and its workflow ``event``, if any. Supports streaming DataFrames."""
    route_sql = f"""CASE
        WHEN kind != 'message' THEN 'no_message'
        WHEN reply_to_user_id = bot_id THEN 'reply'
        WHEN command = '{ADD_COMMAND}' THEN 'command'
        WHEN command IS NOT NULL THEN 'unknown_command'
        ELSE 'ignored' END"""
    event_sql = f"""CASE
        WHEN user_id IS NULL THEN NULL
        WHEN route = 'reply' THEN 'next'
        WHEN route = 'command' THEN 'start'
        WHEN kind = 'callback' AND button IN {BUTTONS} THEN button END"""
    return updates.withColumn("route", expr(route_sql)).withColumn(
        "event", expr(event_sql)
    )


def extract_draft_events(updates: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (default ``EVENT_COLUMNS``) from updates with a workflow event. Does not deduplicate."""
    return (
        route_updates(updates)
        .filter("event IS NOT NULL")
        .selectExpr(*columns or EVENT_COLUMNS)
    )
