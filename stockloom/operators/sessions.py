"""Chat sessions: one JSON state per user and session type, expiring 24 hours after the last write."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, when

from stockloom.functions.instants import period_index, add_duration
from stockloom.functions.json_shapes import (
    ANY,
    TEXT,
    JsonShape,
    decode_json,
    get_json_string,
    get_json_string_array,
)
from stockloom.operators.chat import SEND_ORDER, extract_draft_events
from stockloom.operators.joins import lookup_join, force_shuffle_join, anti_join
from stockloom.operators.keys import assign_ids
from stockloom.operators.merge import update_rows, with_defaults
from stockloom.operators.workflow import INPUT_STATES, FINAL_STATES, PAUSED
from stockloom.schema import DRAFT_SESSION, USER_SESSIONS

SESSION_TTL = timedelta(hours=24)
SESSION_KEY = ("user_id", "session_type")

# A cursor tracks a user's last applied event and last prompt. Unlike a session, it persists after the draft ends.
CURSOR_SCHEMA = (
    "user_id bigint, last_event array<bigint>, prompt_id bigint, began_afresh boolean"
)

EMPTY_DRAFT = '{"product":{},"specs":[],"image_file_ids":[],"fsm_state":"init"}'

_STATE_JSON_SCHEMA = dict.fromkeys(
    ("product", "specs", "image_file_ids", "fsm_state", "last_event"), ANY
)
_DRAFT_TEXT_FIELDS = ("sku", "name", "category", "description")
_IS_DRAFT = f"session_type = '{DRAFT_SESSION}'"


def draft_json_schema(stock: JsonShape) -> dict[str, JsonShape]:
    """Return the expected JSON schema of a stored draft."""
    product_schema = dict.fromkeys(_DRAFT_TEXT_FIELDS, TEXT) | {
        "price": ANY,
        "stock": stock,
    }
    return {"product": product_schema, "specs": [TEXT], "image_file_ids": [TEXT]}


def with_state_fields(sessions: DataFrame) -> DataFrame:
    """Add the draft fields parsed from ``state``. A field with the wrong JSON type is treated as missing."""
    fields = {
        "fsm_state": get_json_string("saved.fsm_state"),
        **{
            field: get_json_string("saved.product", f"$.{field}")
            for field in _DRAFT_TEXT_FIELDS
        },
        "price": expr("try_variant_get(saved.product, '$.price', 'string')"),
        "stock": expr("try_variant_get(saved.product, '$.stock', 'string')"),
        "specs": get_json_string_array("saved.specs"),
        "file_ids": get_json_string_array("saved.image_file_ids"),
        "last_event": expr("try_variant_get(saved.last_event, '$', 'array<bigint>')"),
    }
    return (
        decode_json(sessions, "state", _STATE_JSON_SCHEMA, "saved")
        .withColumns(fields)
        .drop("saved", "well_formed")
    )


def serialize_draft_state() -> Column:
    """Serialize a draft row as JSON session state, including its last event so that no event is applied twice."""
    # JSON numbers allow neither a plus sign nor leading zeros. Decimal places that cannot affect validation
    # are truncated so that the number round-trips exactly.
    normalize_template = (
        r"regexp_replace({0}, r'^\+?(-?)0*(?=[0-9])|(?<=\.[0-9]{{6}})[0-9]+\z', '$1')"
    )
    number_template = f"try_parse_json(if(abs(try_cast({{0}} AS double)) >= 1e30, '1e30', {normalize_template}))"
    price = number_template.format("price")
    stock = number_template.format("stock")
    return expr(f"""to_json(struct(
            struct(sku, name, category, {price} AS price, {stock} AS stock, description) AS product,
            specs, file_ids AS image_file_ids, state AS fsm_state, paused_from,
            array(unix_micros(last_at), last_update_id) AS last_event))""")


def filter_active_sessions(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the sessions active at ``as_of``. Expired sessions are only filtered out, never deleted."""
    return sessions.filter(col("expires_at") > as_of)


def get_resumable_drafts(sessions: DataFrame) -> DataFrame:
    """Return stored drafts awaiting input, as rows with ``draft_no`` 0 that expire with their session."""
    awaiting_input = with_state_fields(sessions.filter(_IS_DRAFT)).filter(
        col("fsm_state").isin(*INPUT_STATES)
    )
    return awaiting_input.withColumn(
        "last_at", add_duration("expires_at", -SESSION_TTL)
    ).selectExpr(
        "id AS session_id",
        "user_id",
        "0 AS draft_no",
        "created_at AS first_at",
        "last_at",
        "fsm_state AS state",
        "string(NULL) AS paused_from",
        "expected_reply_message_id AS prompt_id",
        *(f"nullif({field}, '') AS {field}" for field in _DRAFT_TEXT_FIELDS),
        "price",
        "stock",
        "specs",
        "file_ids",
        "last_event",
    )


def get_open_drafts(sessions: DataFrame) -> DataFrame:
    """Like ``get_resumable_drafts``, but include paused drafts and exclude drafts with a JSON type mismatch.

    A paused draft without a valid ``paused_from`` resumes at its first empty required text field, or else at the price.
    """
    schema = draft_json_schema(stock=ANY) | dict.fromkeys(
        ("fsm_state", "paused_from"), ANY
    )
    decoded = decode_json(sessions.filter(_IS_DRAFT), "state", schema, "saved")
    state_columns = {
        "state": get_json_string("saved.fsm_state"),
        "step": get_json_string("saved.paused_from"),
    }
    drafts = decoded.withColumns(
        state_columns | {"last_at": add_duration("expires_at", -SESSION_TTL)}
    )
    is_number = (
        "coalesce(schema_of_variant({}), 'VOID') RLIKE '^(VOID|BIGINT|DECIMAL|DOUBLE)'"
    )
    # An integer beyond 64 bits is parsed as another numeric type. Treat it as out of range, not as a type mismatch.
    is_integer = f"schema_of_variant(stock) IN ('VOID', 'BIGINT') OR abs(try_cast(stock AS double)) >= {2**63}"
    has_valid_types = f"{is_number.format('price')} AND {is_number.format('stock')} AND (stock IS NULL OR {is_integer})"
    empty_field_cases = " ".join(
        f"WHEN coalesce({field}, '') = '' THEN '{field}'"
        for field in ("sku", "name", "category")
    )
    resume_state = f"CASE WHEN step IN {INPUT_STATES} THEN step {empty_field_cases} ELSE 'price' END"
    open_drafts = drafts.select("*", "saved.product.*").filter(
        f"state IN {(*INPUT_STATES, PAUSED)} AND {has_valid_types}"
    )
    return open_drafts.selectExpr(
        "user_id",
        "0 AS draft_no",
        "created_at AS first_at",
        "last_at",
        "state",
        f"if(state = '{PAUSED}', {resume_state}, NULL) AS paused_from",
        *_DRAFT_TEXT_FIELDS,
        *(f"try_cast({field} AS string) AS {field}" for field in ("price", "stock")),
        "coalesce(saved.specs, array()) AS specs",
        "coalesce(saved.image_file_ids, array()) AS file_ids",
    )


def get_current_cursors(sessions: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the current cursor and draft ``session_id`` for every user with a cursor or a draft session.

    Sessions saved by other jobs also record their last event, and a session's prompt is always current.
    """
    session_cursors = with_state_fields(sessions.filter(_IS_DRAFT)).selectExpr(
        "user_id",
        "id AS session_id",
        "last_event AS saved_event",
        "expected_reply_message_id",
    )
    return session_cursors.join(cursors, "user_id", "full").selectExpr(
        "user_id",
        "greatest(last_event, saved_event) AS last_event",
        "coalesce(expected_reply_message_id, prompt_id) AS prompt_id",
        "coalesce(began_afresh, false) AS began_afresh",
        "session_id",
    )


def advance_cursors(
    events: DataFrame, current_cursors: DataFrame, drafts: DataFrame
) -> DataFrame:
    """Return updated cursors for the users in ``events``, given ``get_current_cursors`` output and affected drafts."""
    event_offset = "array(unix_micros(sent_at), update_id)"
    events_and_drafts = events.selectExpr(
        "user_id", f"{event_offset} AS turn", "prompt_id"
    ).unionByName(drafts.select("user_id", "draft_no"), allowMissingColumns=True)
    cursor_updates = events_and_drafts.groupBy("user_id").agg(
        expr("max(turn) AS turn"),
        expr("max_by(prompt_id, turn) FILTER (WHERE prompt_id IS NOT NULL) AS prompt"),
        expr("count_if(draft_no > 0) > 0 AS began"),
    )
    return cursor_updates.join(
        force_shuffle_join(current_cursors), "user_id", "left"
    ).selectExpr(
        "user_id",
        "turn AS last_event",
        "coalesce(prompt, prompt_id) AS prompt_id",
        "began OR coalesce(began_afresh, false) AS began_afresh",
    )


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate each user's deduplicated events into 24-hour buckets. Events in a bucket always share a session."""
    per_period = events.groupBy(
        "user_id", period_index("sent_at", SESSION_TTL).alias("period")
    )
    return per_period.agg(
        F.min("sent_at").alias("opened_at"),
        expr(f"max(struct({', '.join(SEND_ORDER)}, chat_id)) AS last"),
        count("*").alias("events"),
    ).drop("period")


def sessionize_activity(activity: DataFrame) -> DataFrame:
    """Merge activity intervals separated by less than the session TTL into numbered sessions.

    A user has at most about one interval per day regardless of event volume, so window partitions stay small.
    """
    user_window = Window.partitionBy("user_id").orderBy("opened_at", "last")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_expiry = add_duration(
        F.max("last.sent_at").over(preceding_window), SESSION_TTL
    )
    flagged = activity.withColumn(
        "opens", when(col("opened_at") < previous_expiry, 0).otherwise(1)
    )
    numbered = flagged.withColumn(
        "session_no", F.sum("opens").over(user_window).cast("int")
    )
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("opened_at").alias("opened_at"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
    )


def compute_session_spans(updates: DataFrame) -> DataFrame:
    """Sessionize each user's draft events. An inactivity gap of 24 hours or more ends a session."""
    events = extract_draft_events(updates, "user_id", *SEND_ORDER, "chat_id").distinct()
    return sessionize_activity(aggregate_daily_activity(events)).select(
        "user_id",
        "session_no",
        "opened_at",
        col("last.sent_at").alias("last_at"),
        add_duration("last.sent_at", SESSION_TTL).alias("expires_at"),
        "events",
        "last.chat_id",
    )


def build_activity_writes(sessions: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate each user's events into one draft session write, with a count of newly opened sessions."""
    per_user = (
        compute_session_spans(updates)
        .groupBy("user_id")
        .agg(
            F.min("opened_at").alias("created_at"),
            F.max("last_at").alias("updated_at"),
            max_by("chat_id", "session_no").alias("chat_id"),
            count("*").alias("spans"),
        )
    )
    existing_sessions = sessions.filter(_IS_DRAFT).select(
        "user_id", "state", "expires_at"
    )
    return per_user.join(existing_sessions, "user_id", "left").selectExpr(
        "user_id",
        f"'{DRAFT_SESSION}' AS session_type",
        "chat_id",
        "created_at",
        "updated_at",
        "spans - if(expires_at > created_at, 1, 0) AS times_opened",
        f"if(times_opened > 0, '{EMPTY_DRAFT}', state) AS state",
    )


def build_draft_writes(drafts: DataFrame) -> DataFrame:
    """Convert drafts, one per user, into draft session writes."""
    return drafts.withColumn("state", serialize_draft_state()).selectExpr(
        "user_id",
        f"'{DRAFT_SESSION}' AS session_type",
        "chat_id",
        "state",
        "first_at AS created_at",
        "last_at AS updated_at",
        "prompt_id AS expected_reply_message_id",
    )


def update_sessions(sessions: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply one write per key to existing sessions and renew their expiry, preserving ``id`` and ``created_at``."""
    update_columns = [
        column
        for column in writes.columns
        if column in sessions.columns and column != "created_at"
    ]
    renewed = writes.select(
        *update_columns, add_duration("updated_at", SESSION_TTL).alias("expires_at")
    )
    return update_rows(sessions, force_shuffle_join(renewed), SESSION_KEY)


def upsert_sessions(sessions: DataFrame, writes: DataFrame, last_id: int) -> DataFrame:
    """Apply ``update_sessions`` and insert unmatched writes as new sessions with ids after ``last_id``."""
    unmatched = writes.join(
        force_shuffle_join(sessions), list(SESSION_KEY), "left_anti"
    )
    inserts = assign_ids(unmatched, SESSION_KEY, last_id)
    return update_sessions(sessions, writes).unionByName(
        with_defaults(inserts, USER_SESSIONS, col("updated_at"))
    )


def get_latest_prompts(updates: DataFrame) -> DataFrame:
    """Return the latest prompt for each user and chat, as writes to the user's draft session."""
    per_chat = updates.filter("prompt_id IS NOT NULL AND user_id IS NOT NULL").groupBy(
        "user_id", "chat_id"
    )
    return per_chat.agg(
        expr(f"max(struct({', '.join(SEND_ORDER)}, prompt_id)) AS prompt")
    ).selectExpr(
        "user_id",
        f"'{DRAFT_SESSION}' AS session_type",
        "chat_id",
        "prompt.prompt_id AS expected_reply_message_id",
        "prompt.sent_at AS updated_at",
    )


def awaited_replies(updates: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the replies that match the pending prompt of an active draft session."""
    pending_prompts = sessions.filter(_IS_DRAFT).selectExpr(
        "id AS session_id",
        "user_id",
        "expected_reply_message_id AS reply_to_message_id",
        "expires_at",
    )
    replies = updates.filter("kind = 'message' AND reply_to_user_id = bot_id")
    matched = lookup_join(
        replies, pending_prompts, ["user_id", "reply_to_message_id"], "inner"
    ).filter("expires_at > sent_at")
    return matched.select("update_id", "session_id", "user_id", "sent_at", "text")


def delete_sessions(sessions: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the sessions whose user and session type appear in ``keys``."""
    return anti_join(sessions, force_shuffle_join(keys.select(*SESSION_KEY).distinct()))


def drop_finished_drafts(sessions: DataFrame, updates: DataFrame) -> DataFrame:
    """Remove draft sessions that are in a final state or whose user pressed cancel."""
    unfinished = with_state_fields(sessions).filter(
        f"NOT coalesce(fsm_state IN {FINAL_STATES}, false)"
    )
    cancellations = updates.filter(
        "kind = 'callback' AND button = 'cancel'"
    ).withColumn("session_type", lit(DRAFT_SESSION))
    return delete_sessions(unfinished.selectExpr(*sessions.columns), cancellations)
