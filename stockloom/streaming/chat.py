"""Streaming jobs for the bot's updates: drafts, sessions and awaited replies.

``send_order`` emits each finalized event exactly once. The events are processed by the batch operators, so skew from
a very active user is handled exactly as in the batch jobs. A micro-batch only appends new versions of the drafts or
sessions it changes. Both expire after a day of inactivity, so it reads only the last day of those version logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from stockloom.functions.instants import add_duration
from stockloom.operators import drafts, sessions
from stockloom.operators.chat import EVENT_COLUMNS, SEND_ORDER
from stockloom.operators.drafts import DRAFT_COLUMNS, DRAFT_SCHEMA
from stockloom.operators.joins import (
    build_range_filter,
    lookup_join,
    semi_join,
    not_yet_in,
)
from stockloom.operators.ordering import build_ordered_groups, top_n_per_group
from stockloom.operators.sessions import SESSION_TTL
from stockloom.runtime import materialize
from stockloom.sources.warehouse import Tables, Warehouse
from stockloom.streaming.base import start_foreach_batch
from stockloom.streaming.send_order import (
    SESSION_LIFETIME_MICROS,
    UNTIL_COLUMN,
    OrderedEventStream,
)

DRAFT_STREAM = OrderedEventStream("draft_workflow", EVENT_COLUMNS)
DRAFT_VERSIONS_TABLE = "draft_versions"

SESSION_STREAM = OrderedEventStream(
    "session_expiry", ("user_id", *SEND_ORDER, "chat_id", "event")
)
SESSION_VERSIONS_TABLE = "chat_session_versions"
EXPIRED_SESSIONS_TABLE = "expired_chat_sessions"

REPLIES_TABLE = "awaited_replies"

# A user who returns after their last draft has expired starts a new ``series``, in which draft numbers restart at 1.
_DRAFT_VERSION_SCHEMA = (
    f"{DRAFT_SCHEMA}, series int, revision int, {UNTIL_COLUMN} bigint"
)
_SESSION_SCHEMA = (
    "user_id bigint, opened_at timestamp, "
    f"last struct<sent_at: timestamp, update_id: bigint, chat_id: bigint>, events bigint, {UNTIL_COLUMN} bigint"
)


def start_draft_workflow(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply finalized events to each user's latest draft, and append new versions of the affected drafts."""

    def apply_events(events_df: DataFrame, _: int) -> Tables:
        return (
            {}
            if events_df.isEmpty()
            else {
                DRAFT_VERSIONS_TABLE: _build_next_draft_versions(warehouse, events_df)
            }
        )

    return DRAFT_STREAM.start(updates, warehouse, apply_events, every)


def current_drafts(warehouse: Warehouse) -> DataFrame:
    """Return all drafts with buffered events applied to their finalized state, as if no more updates will arrive."""
    history_df = warehouse.table(DRAFT_VERSIONS_TABLE, _DRAFT_VERSION_SCHEMA)
    versions_df = history_df.unionByName(
        _build_next_draft_versions(warehouse, DRAFT_STREAM.unsettled(warehouse))
    )
    latest_df = materialize(
        top_n_per_group(
            versions_df, ["user_id", "series", "draft_no"], [desc("revision")], 1
        )
    )
    numbered_df = (
        build_ordered_groups(latest_df, ["user_id"], ["series", "draft_no"])
        .numbered("number")
        .result()
    )
    return numbered_df.withColumn("draft_no", col("number").cast("int")).select(
        *DRAFT_COLUMNS
    )


def start_session_expiry(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Extend the sessions of users with finalized events, and archive sessions that have expired by the horizon."""

    def update_sessions(events_df: DataFrame, horizon: int) -> Tables:
        activity_df = sessions.aggregate_daily_activity(events_df)
        is_expired = col(UNTIL_COLUMN) <= horizon
        recent_df = _read_recent_session_versions(warehouse)
        affected_users_df = (
            activity_df.select("user_id")
            .union(recent_df.filter(is_expired).select("user_id"))
            .distinct()
        )
        merged_df = materialize(
            _extended(semi_join(recent_df, affected_users_df), activity_df)
        )
        has_new_events = (
            unix_micros("last.sent_at") > SESSION_STREAM.published(warehouse).horizon
        )
        return {
            SESSION_VERSIONS_TABLE: merged_df.filter(has_new_events & ~is_expired),
            EXPIRED_SESSIONS_TABLE: merged_df.filter(is_expired),
        }

    return SESSION_STREAM.start(updates, warehouse, update_sessions, every)


def tracked_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions seen so far, with their expiry status as of the latest update's arrival."""
    return _shown(
        warehouse,
        _get_unarchived_sessions(warehouse).unionByName(
            warehouse.table(EXPIRED_SESSIONS_TABLE, _SESSION_SCHEMA)
        ),
    )


def get_active_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the sessions still active when the latest update arrived, without reading older history."""
    return (
        _shown(warehouse, _get_unarchived_sessions(warehouse))
        .filter("NOT expired")
        .drop("expired")
    )


def start_reply_matching(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the replies that the stored sessions are waiting for.

    Updates may arrive out of order and arbitrarily late, so replies are deduplicated against the output table and
    Spark keeps no state. Each micro-batch runs as a batch job, which splits skewed prompts with very many replies.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        matches_df = sessions.awaited_replies(
            batch_df, warehouse.table("user_sessions")
        ).distinct()
        append_new_replies(warehouse, materialize(matches_df, warehouse.spark))

    return start_foreach_batch(updates, warehouse, REPLIES_TABLE, process_batch, every)


def append_new_replies(warehouse: Warehouse, replies_df: DataFrame) -> None:
    """Append the replies that are not yet in the table. ``replies_df`` must already be deduplicated.

    The table is sorted by ID and scanned only around the new IDs, so the cost does not grow with its history.
    """
    existing_ids_df = (
        read_matched_replies(warehouse)
        .filter(build_range_filter(replies_df, "update_id"))
        .select("update_id")
    )
    warehouse.publish(
        append={REPLIES_TABLE: not_yet_in(replies_df, existing_ids_df)},
        sort_by={REPLIES_TABLE: "update_id"},
    )


def read_matched_replies(warehouse: Warehouse) -> DataFrame:
    """Read the replies written by ``start_reply_matching``."""
    schema_ddl = "update_id bigint, session_id bigint, user_id bigint, sent_at timestamp, text string"
    return warehouse.table(REPLIES_TABLE, schema_ddl)


def _build_next_draft_versions(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Build the next version of each draft that the events update or create."""
    history_df = warehouse.table(DRAFT_VERSIONS_TABLE, _DRAFT_VERSION_SCHEMA)
    revision = lit(warehouse.version + 1)
    recent_df = history_df.filter(
        col(UNTIL_COLUMN) > DRAFT_STREAM.published(warehouse).horizon
    )
    sender_drafts_df = semi_join(recent_df, events_df.select("user_id").distinct())
    latest_df = materialize(
        top_n_per_group(
            sender_drafts_df, ["user_id"], [desc("revision"), desc("draft_no")], 1
        )
    )
    updated_df = lookup_join(
        drafts.replay(events_df, latest_df),
        latest_df.select("user_id", "series"),
        "user_id",
    )
    version_columns = {
        "series": coalesce("series", revision),
        "revision": revision,
        UNTIL_COLUMN: unix_micros("last_at") + SESSION_LIFETIME_MICROS,
    }
    return updated_df.withColumns(version_columns).select(*history_df.columns)


def _shown(warehouse: Warehouse, sessions_df: DataFrame) -> DataFrame:
    is_expired = col(UNTIL_COLUMN) <= SESSION_STREAM.published(warehouse).latest
    expires_at = add_duration("last.sent_at", SESSION_TTL)
    return sessions_df.select(
        "user_id",
        "opened_at",
        expires_at.alias("expires_at"),
        "events",
        is_expired.alias("expired"),
    )


def _get_unarchived_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the sessions that were open at the horizon or started after it, with buffered events applied."""
    return _extended(
        _read_recent_session_versions(warehouse),
        sessions.aggregate_daily_activity(SESSION_STREAM.unsettled(warehouse)),
    )


def _read_recent_session_versions(warehouse: Warehouse) -> DataFrame:
    """Read versions of the sessions that were open at the horizon, including the latest version of each."""
    history_df = warehouse.table(SESSION_VERSIONS_TABLE, _SESSION_SCHEMA)
    return history_df.filter(
        col(UNTIL_COLUMN) > SESSION_STREAM.published(warehouse).horizon
    )


def _extended(versions_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Sessionize each user's latest session version together with later activity, into one or more sessions."""
    latest_df = top_n_per_group(
        versions_df, ["user_id"], [desc(UNTIL_COLUMN)], 1
    ).select(*activity_df.columns)
    merged_df = sessions.sessionize_activity(latest_df.unionByName(activity_df)).drop(
        "session_no"
    )
    return merged_df.withColumn(
        UNTIL_COLUMN, unix_micros("last.sent_at") + SESSION_LIFETIME_MICROS
    )
