"""DuckDB reference SQL for the session and draft queries. Expects views named after the source tables."""

ROUTED_UPDATES = """
SELECT *,
    CASE WHEN kind != 'message' THEN 'no_message' WHEN reply_to_user_id = bot_id THEN 'reply'
        WHEN command = 'add' THEN 'command' WHEN command IS NOT NULL THEN 'unknown_command' ELSE 'ignored' END AS route,
    CASE WHEN user_id IS NULL THEN NULL WHEN route = 'reply' THEN 'next' WHEN route = 'command' THEN 'start'
        WHEN kind = 'callback'
            AND button IN ('skip', 'done', 'confirm', 'reject', 'cancel', 'restart', 'pause', 'resume') THEN button
    END AS draft_event
FROM (SELECT DISTINCT * FROM chat_updates)
"""

CHAT_UPDATE_ROUTING = (
    f"SELECT update_id, user_id, route, draft_event FROM ({ROUTED_UPDATES})"
)

# Sessionizes the rows of the ``counted`` CTE.
SESSION_SPANS_SELECT = """
SELECT user_id, session_no::INT AS session_no, min(sent_at) AS opened_at, max(sent_at) AS last_at,
    max(sent_at) + INTERVAL 24 HOURS AS expires_at, count(*) AS events,
    arg_max(chat_id, (sent_at, update_id)) AS chat_id
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY sent_at, update_id) AS session_no
    FROM (
        SELECT *, if(sent_at < lag(sent_at) OVER in_order + INTERVAL 24 HOURS, 0, 1) AS opens
        FROM counted WHERE draft_event IS NOT NULL
        WINDOW in_order AS (PARTITION BY user_id ORDER BY sent_at, update_id)
    )
) GROUP BY user_id, session_no
"""

CHAT_SESSION_SPANS = f"WITH counted AS ({ROUTED_UPDATES}) {SESSION_SPANS_SELECT}"

SESSION_STATES = """
SELECT *, TRY_CAST(state AS JSON) AS j,
    if(json_type(j, '$.fsm_state') = 'VARCHAR', j ->> '$.fsm_state', NULL) AS fsm_state
FROM user_sessions
"""

ACTIVE_SESSIONS = f"""
SELECT id AS session_id, user_id, session_type, expires_at, fsm_state,
    if(json_type(j, '$.product.sku') = 'VARCHAR', j ->> '$.product.sku', NULL) AS sku,
    coalesce(json_array_length(j, '$.specs'), 0)::INT AS spec_count,
    coalesce(json_array_length(j, '$.image_file_ids'), 0)::INT AS image_count
FROM ({SESSION_STATES}) WHERE expires_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

EXPECTED_REPLY_UPDATE = """
SELECT DISTINCT ON (s.id) s.id AS session_id,
    coalesce(prompt_id, expected_reply_message_id) AS expected_reply_message_id,
    coalesce(sent_at, updated_at) AS updated_at, expires_at, prompt_id IS NOT NULL AS prompted
FROM user_sessions s LEFT JOIN chat_updates u
    ON u.user_id = s.user_id AND u.chat_id = s.chat_id AND session_type = 'add_product' AND prompt_id IS NOT NULL
ORDER BY s.id, sent_at DESC, update_id DESC
"""

SESSION_CLEANUP = f"""
SELECT id AS session_id, user_id, session_type, state, expires_at
FROM ({SESSION_STATES}) s
WHERE coalesce(fsm_state, '') NOT IN ('completed', 'cancelled') AND NOT (session_type = 'add_product'
    AND EXISTS (FROM chat_updates u WHERE u.user_id = s.user_id AND kind = 'callback' AND button = 'cancel'))
"""

# Replays ``counted`` one event per recursive step, recording each event's prior state and the resulting draft.
DRAFT_STEP_CTES = r"""
turns AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sent_at, update_id) AS turn
    FROM counted WHERE draft_event IS NOT NULL
), steps AS (
    SELECT DISTINCT user_id, 0::BIGINT AS turn, NULL::TIMESTAMPTZ AS sent_at, 0 AS draft_no, '' AS met,
        'cancelled' AS state, '' AS resumes, []::STRUCT(field VARCHAR, value VARCHAR)[] AS entries
    FROM turns
    UNION ALL
    SELECT user_id, turn, sent_at, draft_no, met,
        CASE WHEN takes THEN coalesce(MAP {'sku': 'name', 'name': 'category', 'category': 'price', 'price': 'stock',
                'stock': 'description', 'description': 'specs'}[met], met)
            ELSE coalesce(
                MAP {'cancel': 'cancelled', 'pause': 'paused', 'restart': 'sku'}[draft_event],
                MAP {'start init': 'sku', 'skip description': 'specs', 'skip specs': 'images', 'skip images': 'confirm',
                    'done specs': 'images', 'done images': 'confirm', 'confirm confirm': 'completed',
                    'reject confirm': 'cancelled', 'resume paused': resumes}[draft_event || ' ' || met],
                met) END,
        if(met = 'paused', resumes, met),
        CASE WHEN opens OR draft_event = 'restart' THEN []
            WHEN takes THEN list_append(entries, {'field': met, 'value': if(met = 'images', file_id, text)})
            ELSE entries END
    FROM (
        SELECT t.*, resumes, entries,
            s.state IN ('completed', 'cancelled') OR t.sent_at >= s.sent_at + INTERVAL 24 HOURS AS opens,
            s.draft_no + opens::INT AS draft_no, if(opens, 'init', s.state) AS met,
            draft_event = 'next' AND CASE
                WHEN met IN ('sku', 'name', 'category', 'description', 'specs') THEN text != ''
                WHEN met = 'price' THEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
                WHEN met = 'stock' THEN regexp_full_match(text, '[+-]?[0-9]+')
                WHEN met = 'images' THEN file_id IS NOT NULL AND entries[-5].field IS DISTINCT FROM 'images'
            END AS takes
        FROM (SELECT * EXCLUDE (met) FROM steps) s JOIN turns t ON t.user_id = s.user_id AND t.turn = s.turn + 1
    )
)
"""

_ENTERED_FIELD_COLUMNS = ", ".join(
    f"list_filter(entries, lambda e: e.field = '{field}')[1].value AS {field}"
    for field in ("sku", "name", "category", "price", "stock", "description")
)

DRAFTS_QUERY_BODY = f"""
{DRAFT_STEP_CTES}
SELECT * EXCLUDE (entries), {_ENTERED_FIELD_COLUMNS},
    [e.value FOR e IN entries IF e.field = 'specs'] AS specs,
    [e.value FOR e IN entries IF e.field = 'images'] AS file_ids
FROM (
    SELECT user_id, draft_no, min(sent_at) AS first_at, max(sent_at) AS last_at, arg_max(state, turn) AS state,
        arg_max(entries, turn) AS entries
    FROM steps WHERE turn > 0 GROUP BY user_id, draft_no
)
"""

DRAFT_WORKFLOW = f"WITH RECURSIVE counted AS ({ROUTED_UPDATES}), {DRAFTS_QUERY_BODY}"

DRAFT_FUNNEL = f"""
WITH RECURSIVE counted AS ({ROUTED_UPDATES}), {DRAFT_STEP_CTES}, names AS (
    SELECT ['init', 'sku', 'name', 'category', 'price', 'stock', 'description', 'specs', 'images', 'confirm',
        'completed', 'cancelled', 'paused'] AS names
), drafts AS (
    SELECT list(met) AS met, arg_max(state, turn) AS final FROM steps WHERE turn > 0 GROUP BY user_id, draft_no
)
SELECT state, position::INT AS position,
    (SELECT count(*) FROM drafts WHERE list_contains(met, state) OR final = state) AS reached,
    (SELECT count(*) FROM drafts WHERE final = state) AS ended,
    (SELECT count(*) FROM steps WHERE met = n.state) AS events
FROM (SELECT unnest(names) AS state, generate_subscripts(names, 1) AS position FROM names) n
"""
