"""Jobs that maintain the product-entry bot's sessions and publish finished drafts.

Publishing a draft claims its SKU, so reruns never publish it twice. Sessions and cursors are partitioned
by user, and a job reads and rewrites only the partitions of the users in its update log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from stockloom.operators import drafts, publishing, sessions
from stockloom.operators.chat import extract_draft_events
from stockloom.operators.joins import (
    lookup_join,
    semi_join,
    force_shuffle_join,
    anti_join,
)
from stockloom.operators.keys import get_max_id
from stockloom.operators.merge import update_rows, upsert_rows
from stockloom.operators.ordering import top_n_per_group
from stockloom.operators.sessions import SESSION_KEY
from stockloom.operators.workflow import FINAL_STATES
from stockloom.runtime import run_concurrently, materialize
from stockloom.schema import DRAFT_SESSION
from stockloom.sources.parts import BucketSpec
from stockloom.sources.warehouse import Warehouse

SESSIONS = "user_sessions"
CURSORS = "chat_cursors"
FINISHED_DRAFTS = "finished_drafts"
CONFIRMED_DRAFTS = "confirmed_drafts"

_IS_FINISHED_SQL = f"state IN {FINAL_STATES}"
_IS_NEW_UPDATE_SQL = (
    "last_event IS NULL OR array(unix_micros(sent_at), update_id) > last_event"
)
_CONFIRMATION_ORDER = ("completed_at", "update_id")


def continue_product_entry(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Process the next batch of bot updates, resuming from the stored sessions, including paused ones.

    Atomically publishes and logs confirmed drafts, saves unfinished drafts and deletes the sessions of finished
    ones. Batches must arrive in send order; batch boundaries do not affect the result, and already applied
    events are skipped. Returns the confirmed drafts with their ``status``. Their ``session_id`` is null unless
    they were in the sessions table before this job first ran.
    """
    (products,), (stored_sessions, partitions) = warehouse.require(
        "products"
    ), _read_user_partitions(warehouse, updates)
    cursors, cursor_partitions = _read_user_partitions(
        warehouse, updates, CURSORS, sessions.CURSOR_SCHEMA
    )
    affected_sessions = materialize(
        semi_join(
            stored_sessions,
            force_shuffle_join(extract_draft_events(updates, "user_id").distinct()),
        )
    )
    current_cursors, open_drafts = run_concurrently(
        warehouse.spark,
        lambda: materialize(sessions.get_current_cursors(affected_sessions, cursors)),
        lambda: materialize(sessions.get_open_drafts(affected_sessions)),
    )
    cursor_lookup = current_cursors.selectExpr(
        "user_id", "last_event", "prompt_id AS earlier_prompt"
    )
    events = materialize(
        lookup_join(
            extract_draft_events(updates), force_shuffle_join(cursor_lookup), "user_id"
        )
        .filter(_IS_NEW_UPDATE_SQL)
        .drop("last_event")
    )
    session_lookup = current_cursors.filter("NOT began_afresh").selectExpr(
        "user_id", "0 AS draft_no", "session_id"
    )
    replayed_drafts = drafts.replay(events, open_drafts, awaited_only=True)
    user_drafts = materialize(
        lookup_join(
            replayed_drafts, force_shuffle_join(session_lookup), ["user_id", "draft_no"]
        )
    )
    submissions = publishing.get_chat_submissions(user_drafts, "session_id")
    validated, advanced_cursors = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            publishing.validate_submissions(submissions, products, _CONFIRMATION_ORDER)
        ),
        lambda: materialize(
            sessions.advance_cursors(events, current_cursors, user_drafts)
        ),
    )
    updated_sessions, catalog_rows = run_concurrently(
        warehouse.spark,
        lambda: _merge_latest_drafts(
            stored_sessions, user_drafts, _get_max_session_id(warehouse)
        ),
        lambda: _build_catalog_rows(warehouse, validated, col("completed_at")),
    )
    # An unexpected reply does not renew the session, but the prompt sent in response becomes the next one to answer.
    prompts = advanced_cursors.selectExpr(
        "user_id",
        f"'{DRAFT_SESSION}' session_type",
        "prompt_id expected_reply_message_id",
    )
    replacements = {
        SESSIONS: update_rows(
            updated_sessions, force_shuffle_join(prompts), SESSION_KEY
        ),
        CURSORS: upsert_rows(force_shuffle_join(cursors), advanced_cursors, "user_id"),
    }
    warehouse.publish(
        replacements,
        append=catalog_rows | {CONFIRMED_DRAFTS: validated},
        parts=partitions | cursor_partitions,
    )
    return validated


def enter_products(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Replay the full update history, publishing confirmed drafts and saving each user's unfinished draft.

    Stored drafts are ignored; use ``continue_product_entry`` for subsequent batches. Returns the confirmed
    drafts with their ``status``.
    """
    (products,) = warehouse.require("products")
    user_drafts, (stored_sessions, partitions) = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            drafts.replay(extract_draft_events(updates), awaited_only=True)
        ),
        lambda: _read_user_partitions(warehouse, updates),
    )
    submissions = publishing.get_chat_submissions(user_drafts)
    validated = materialize(
        publishing.validate_submissions(submissions, products, _CONFIRMATION_ORDER)
    )
    updated_sessions, catalog_rows = run_concurrently(
        warehouse.spark,
        lambda: _merge_latest_drafts(
            stored_sessions, user_drafts, _get_max_session_id(warehouse)
        ),
        lambda: _build_catalog_rows(warehouse, validated, col("completed_at")),
    )
    warehouse.publish(
        replace={SESSIONS: updated_sessions}, append=catalog_rows, parts=partitions
    )
    return validated


def publish_stored_drafts(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Publish the completed drafts in the sessions table, and return each with its ``status``."""
    products, stored_sessions = warehouse.require("products", SESSIONS)
    submissions = materialize(publishing.get_stored_submissions(stored_sessions))
    validated = materialize(
        publishing.validate_submissions(submissions, products, ["session_id"])
    )
    warehouse.publish(append=_build_catalog_rows(warehouse, validated, lit(as_of)))
    return validated


def resume_drafts(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Apply unprocessed events to the stored drafts and return the drafts that advanced.

    Finished drafts are deleted from the sessions table and logged in ``finished_drafts``. Confirmed drafts
    are published in the same commit.
    """
    stored_sessions, partitions = _read_user_partitions(warehouse, updates)
    resumable_drafts = materialize(sessions.get_resumable_drafts(stored_sessions))
    events = lookup_join(
        extract_draft_events(updates),
        resumable_drafts.select("user_id", "last_event"),
        "user_id",
        "inner",
    )
    new_events = events.filter(_IS_NEW_UPDATE_SQL)
    resumed_drafts = drafts.replay(
        new_events.drop("last_event"), resumable_drafts
    ).filter("draft_no = 0")
    session_lookup = resumable_drafts.selectExpr(
        "user_id", "session_id", "state AS stored_state", "prompt_id AS stored_prompt"
    )
    resumed_drafts = resumed_drafts.join(session_lookup, "user_id").withColumn(
        "prompt_id", coalesce("prompt_id", "stored_prompt")
    )
    resumed_drafts = materialize(resumed_drafts.drop("stored_prompt"))

    finished_drafts = resumed_drafts.filter(_IS_FINISHED_SQL)
    remaining_sessions = sessions.delete_sessions(
        stored_sessions, sessions.build_draft_writes(finished_drafts)
    )
    updated_sessions = sessions.update_sessions(
        remaining_sessions, sessions.build_draft_writes(resumed_drafts)
    )
    validated = publishing.validate_submissions(
        publishing.get_chat_submissions(finished_drafts),
        warehouse.table("products"),
        _CONFIRMATION_ORDER,
    )
    catalog_rows = _build_catalog_rows(
        warehouse, materialize(validated), col("completed_at")
    )
    warehouse.publish(
        replace={SESSIONS: updated_sessions},
        append=catalog_rows | {FINISHED_DRAFTS: finished_drafts},
        parts=partitions,
    )
    return resumed_drafts


def record_activity(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Resume or open each active user's draft session and return the number of times each was opened."""
    stored_sessions, partitions = _read_user_partitions(warehouse, updates)
    writes = materialize(sessions.build_activity_writes(stored_sessions, updates))
    warehouse.publish(
        {
            SESSIONS: sessions.upsert_sessions(
                stored_sessions, writes, _get_max_session_id(warehouse)
            )
        },
        parts=partitions,
    )
    return writes.select(*SESSION_KEY, "times_opened")


def record_prompts(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Update each draft session with the latest prompt sent in its chat, and return those prompts."""
    prompts = materialize(sessions.get_latest_prompts(updates))
    stored_sessions, partitions = _read_user_partitions(warehouse, prompts)
    warehouse.publish(
        {SESSIONS: update_rows(stored_sessions, prompts, [*SESSION_KEY, "chat_id"])},
        parts=partitions,
    )
    return prompts


def clean_sessions(warehouse: Warehouse, updates: DataFrame) -> None:
    """Delete sessions whose draft is finished or was cancelled in the chat, rewriting only the affected partitions."""
    stored_sessions = warehouse.table(SESSIONS)
    remaining_sessions = sessions.drop_finished_drafts(stored_sessions, updates)
    if partitions := warehouse.parts_holding(
        {SESSIONS: anti_join(stored_sessions, remaining_sessions.select("id"))}
    ):
        remaining_sessions = sessions.drop_finished_drafts(
            warehouse.rows_in(SESSIONS, partitions[SESSIONS]), updates
        )
    warehouse.publish({SESSIONS: remaining_sessions}, parts=partitions)


def _read_user_partitions(
    warehouse: Warehouse,
    updates: DataFrame,
    table_name: str = SESSIONS,
    schema: str | None = None,
) -> tuple[DataFrame, dict[str, BucketSpec]]:
    """Read the partitions containing the users in ``updates``. Returns the rows and the spec for ``publish``."""
    partitions = warehouse.parts_to_change(
        table_name, "user_id", updates.selectExpr("bigint(user_id) AS user_id").dropna()
    )
    return warehouse.rows_in(table_name, partitions, schema), {table_name: partitions}


def _get_max_session_id(warehouse: Warehouse) -> int:
    return get_max_id(warehouse.table(SESSIONS).select("id"))


def _merge_latest_drafts(
    stored_sessions: DataFrame, user_drafts: DataFrame, max_session_id: int
) -> DataFrame:
    """Upsert each user's latest draft into the sessions, or delete the user's session if that draft is finished."""
    latest_drafts = materialize(
        top_n_per_group(user_drafts, ["user_id"], [desc("draft_no")], 1)
    )
    updated_sessions = sessions.upsert_sessions(
        stored_sessions,
        sessions.build_draft_writes(latest_drafts.filter(f"NOT {_IS_FINISHED_SQL}")),
        max_session_id,
    )
    return sessions.delete_sessions(
        updated_sessions,
        sessions.build_draft_writes(latest_drafts.filter(_IS_FINISHED_SQL)),
    )


def _build_catalog_rows(
    warehouse: Warehouse, validated: DataFrame, published_at: Column
) -> dict[str, DataFrame]:
    catalog_tables = {
        name: warehouse.table(name)
        for name in ("products", "product_specs", "images", "image_entities")
    }
    published = validated.filter("status = 'published'").withColumn(
        "published_at", published_at
    )
    return publishing.build_catalog_rows(published, catalog_tables)
