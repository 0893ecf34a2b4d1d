"""Product-entry bot queries: chat updates, sessions and drafts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from stockloom.jobs import chat as jobs
from stockloom.jobs.chat import SESSIONS
from stockloom.operators import drafts, sessions
from stockloom.operators.catalog import join_links_to_images, nest_children
from stockloom.operators.chat import extract_draft_events, route_updates
from stockloom.operators.joins import semi_join
from stockloom.operators.sessions import SESSION_KEY
from stockloom.plans.clock import SNAPSHOT_TIME
from stockloom.runtime import scratch_scope
from stockloom.schema import PRODUCT
from stockloom.sources.tables import read_table
from stockloom.sources.warehouse import Warehouse

LOG_SPLIT_OFFSETS = (timedelta(minutes=30), timedelta(hours=1))

_CONFIRMATION_COLUMNS = (
    "user_id",
    "completed_at",
    "status",
    "sku",
    "name",
    "category",
    "if(status = 'invalid', NULL, price) AS price",
    "if(status = 'invalid', NULL, stock_count) AS stock_count",
    "size(spec_lines) AS spec_count",
    "size(file_ids) AS image_count",
)


def chat_update_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route and workflow event for each chat update."""
    routed = route_updates(_read_chat_updates(spark, data_dir))
    return routed.selectExpr(
        "update_id", "user_id", "route", "event AS draft_event"
    ).distinct()


def draft_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the chat log and return each product draft with its final state and entered values."""
    return drafts.replay(
        extract_draft_events(_read_chat_updates(spark, data_dir))
    ).selectExpr(*drafts.DRAFT_COLUMNS)


def draft_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drafts that reach each workflow step and those that end there."""
    return drafts.compute_funnel(
        drafts.label_events(extract_draft_events(_read_chat_updates(spark, data_dir)))
    )


def chat_product_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full product-entry job on the chat log and return the outcome of each confirmed draft."""
    outcomes = jobs.enter_products(
        Warehouse.trial(spark, data_dir), _read_chat_updates(spark, data_dir)
    )
    return outcomes.selectExpr("update_id", *_CONFIRMATION_COLUMNS)


def incremental_product_entry(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    cuts: Sequence[timedelta] = LOG_SPLIT_OFFSETS,
) -> DataFrame:
    """Publish the stored drafts that are complete at ``as_of``, then process the chat log in incremental batches.

    ``cuts`` gives the batch boundaries as offsets from ``as_of``. Returns the outcome of each draft confirmed
    by an event, along with the stored session that it resumed.
    """
    warehouse = Warehouse.trial(spark, data_dir)
    pending_updates = _read_chat_updates(spark, data_dir)
    with scratch_scope(spark):
        jobs.publish_stored_drafts(warehouse, as_of)
        for is_before_cutoff in (
            col("sent_at") < as_of + offset for offset in sorted(cuts)
        ):
            jobs.continue_product_entry(
                warehouse, pending_updates.filter(is_before_cutoff)
            )
            pending_updates = pending_updates.filter(~is_before_cutoff)
        jobs.continue_product_entry(warehouse, pending_updates)
    return warehouse.table(jobs.CONFIRMED_DRAFTS).selectExpr(
        "update_id", "session_id", *_CONFIRMATION_COLUMNS
    )


def publish_drafts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the completed drafts stored in sessions and return each draft's status and any product written."""
    warehouse = Warehouse.trial(spark, data_dir)
    outcomes = jobs.publish_stored_drafts(warehouse, as_of)
    products, specs, links, images = warehouse.tables(
        "products", "product_specs", "image_entities", "images"
    )
    product_columns = ("sku", "name", "category", "price", "stock_count", "full_desc")
    accepted = outcomes.filter("status = 'published'").select(
        "session_id", "status", "sku"
    )
    new_products = accepted.join(
        products.selectExpr("id AS product_id", *product_columns), "sku"
    )
    links = semi_join(
        links.filter(col("entity_type") == PRODUCT),
        new_products.selectExpr("product_id AS entity_id"),
    )
    specs = semi_join(specs, new_products.select("product_id"))
    linked_images = join_links_to_images(links, images)
    spec_lists = nest_children(
        specs, "product_id", "sort_order", "spec_name AS name, spec_value AS value"
    )
    image_lists = nest_children(
        linked_images, "entity_id", "sort_order", "url, alt_text, is_primary"
    )
    published = (
        new_products.join(spec_lists.toDF("product_id", "specs"), "product_id", "left")
        .join(image_lists.toDF("product_id", "images"), "product_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("specs", "images")})
        .select(
            "session_id", "status", "product_id", *product_columns, "specs", "images"
        )
    )
    rejected = outcomes.filter("status != 'published'").select("session_id", "status")
    return published.unionByName(rejected, allowMissingColumns=True)


def resume_stored_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply subsequent chat events to the drafts in active sessions and return each draft's resulting state."""
    return jobs.resume_drafts(
        Warehouse.trial(spark, data_dir), _read_chat_updates(spark, data_dir)
    ).selectExpr(
        "session_id",
        "stored_state",
        "state",
        "events",
        "last_at",
        "sku",
        "name",
        "size(specs) AS spec_count",
        "size(file_ids) AS image_count",
    )


def active_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the sessions that are active at ``as_of``, with their draft progress."""
    active = sessions.filter_active_sessions(
        read_table(spark, data_dir, SESSIONS), as_of
    )
    return sessions.with_state_fields(active).selectExpr(
        "id AS session_id",
        *SESSION_KEY,
        "expires_at",
        "fsm_state",
        "sku",
        "size(specs) AS spec_count",
        "size(file_ids) AS image_count",
    )


def chat_session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's chat activity using a 24-hour inactivity gap."""
    return sessions.compute_session_spans(_read_chat_updates(spark, data_dir))


def session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sessions resumed, opened or renewed by chat activity and return the sessions table."""
    warehouse = Warehouse.trial(spark, data_dir)
    open_counts = jobs.record_activity(warehouse, _read_chat_updates(spark, data_dir))
    updated_sessions = sessions.with_state_fields(warehouse.table(SESSIONS))
    return updated_sessions.join(open_counts, list(SESSION_KEY), "left").selectExpr(
        *SESSION_KEY,
        "id",
        "chat_id",
        "fsm_state",
        "created_at",
        "updated_at",
        "expires_at",
        "expected_reply_message_id",
        "coalesce(times_opened, 0) AS times_opened",
    )


def expected_reply_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each session with the prompt awaiting a reply and return all sessions."""
    warehouse = Warehouse.trial(spark, data_dir)
    join_keys = [*SESSION_KEY, "chat_id"]
    prompted = jobs.record_prompts(
        warehouse, _read_chat_updates(spark, data_dir)
    ).selectExpr(*join_keys, "true AS prompted")
    return (
        warehouse.table(SESSIONS)
        .join(prompted, join_keys, "left")
        .selectExpr(
            "id AS session_id",
            "expected_reply_message_id",
            "updated_at",
            "expires_at",
            "prompted IS NOT NULL AS prompted",
        )
    )


def session_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the sessions of completed or cancelled drafts and return the remaining sessions."""
    warehouse = Warehouse.trial(spark, data_dir)
    jobs.clean_sessions(warehouse, _read_chat_updates(spark, data_dir))
    return warehouse.table(SESSIONS).selectExpr(
        "id AS session_id", *SESSION_KEY, "state", "expires_at"
    )


def _read_chat_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_updates")
