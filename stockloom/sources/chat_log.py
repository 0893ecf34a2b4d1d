"""Flatten the chat service's raw update JSON into the ``chat_updates`` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockloom.functions.json_shapes import INTEGER, TEXT, decode_json

_SENDER_SCHEMA = {"id": INTEGER}
_MESSAGE_SCHEMA = {
    "message_id": INTEGER,
    "date": INTEGER,
    "from": _SENDER_SCHEMA,
    "chat": {"id": INTEGER},
    "text": TEXT,
    "entities": [{"type": TEXT, "offset": INTEGER, "length": INTEGER}],
    "photo": [{"file_id": TEXT}],
    "reply_to_message": {"message_id": INTEGER, "from": _SENDER_SCHEMA},
}
UPDATE_SCHEMA = {
    "update_id": INTEGER,
    "message": _MESSAGE_SCHEMA,
    "edited_message": _MESSAGE_SCHEMA,
    "channel_post": _MESSAGE_SCHEMA,
    "callback_query": {
        "from": _SENDER_SCHEMA,
        "data": TEXT,
        "message": {"chat": {"id": INTEGER}},
    },
}


def flatten_updates(requests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``(received_at, bot_id, body)`` request log into flattened chat updates and other requests.

    Supports streaming input. The log may also include the ``prompt_id`` of the bot's response.
    Button callbacks have no timestamp, so ``sent_at`` falls back to ``received_at``. For photos,
    only the last size variant, which is the largest, is kept.
    """
    kind_expr = """CASE
        WHEN parsed.message IS NOT NULL THEN 'message'
        WHEN parsed.edited_message IS NOT NULL THEN 'edited_message'
        WHEN parsed.channel_post IS NOT NULL THEN 'channel_post'
        WHEN parsed.callback_query IS NOT NULL THEN 'callback' END"""
    decoded_df = decode_json(requests_df, "body", UPDATE_SCHEMA, "parsed").selectExpr(
        *requests_df.columns,
        "parsed.update_id",
        f"{kind_expr} AS kind",
        "coalesce(parsed.message, parsed.edited_message, parsed.channel_post) AS post",
        "parsed.callback_query AS press",
        "coalesce(post.chat.id, press.message.chat.id) AS chat_id",
    )
    is_update = "update_id IS NOT NULL AND chat_id IS NOT NULL"
    first_entity = "get(post.entities, 0)"
    command_expr = f"substring_index(substring(post.text, 2, try_cast({first_entity}.length AS int) - 1), '@', 1)"
    updates_df = decoded_df.filter(is_update).selectExpr(
        "update_id",
        "coalesce(try_cast(post.date AS timestamp), received_at) AS sent_at",
        "received_at",
        "kind",
        "coalesce(post.`from`.id, press.`from`.id) AS user_id",
        "chat_id",
        "post.message_id",
        "post.text",
        f"if({first_entity}.type = 'bot_command' AND {first_entity}.offset = 0, {command_expr}, NULL) AS command",
        "press.data AS button",
        "try_element_at(post.photo, -1).file_id AS file_id",
        "post.reply_to_message.message_id AS reply_to_message_id",
        "post.reply_to_message.`from`.id AS reply_to_user_id",
        (
            "prompt_id"
            if "prompt_id" in requests_df.columns
            else "bigint(NULL) AS prompt_id"
        ),
        "bot_id",
    )
    return updates_df, decoded_df.filter(f"NOT ({is_update})").select(
        *requests_df.columns
    )
