"""DuckDB reference SQL for each stream's final state, run against views named after the tables."""

from stockloom.plans.chat_sql import (
    DRAFTS_QUERY_BODY,
    ROUTED_UPDATES,
    SESSION_SPANS_SELECT,
)
from stockloom.plans.inventory_sql import INVENTORY_SYNC_CYCLE
from stockloom.plans.sales_sql import DAILY_UNITS_SOLD
from stockloom.plans.signups_sql import DELIVERIES, USER_SIGNUP_INGEST

STREAM_INVENTORY_SYNC = INVENTORY_SYNC_CYCLE

STREAM_USER_SIGNUPS = f"SELECT * EXCLUDE (auth_provider) FROM ({USER_SIGNUP_INGEST})"

STREAM_DAILY_UNITS_SOLD = DAILY_UNITS_SOLD

STREAM_WEBHOOK_HEALTH = f"""
SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(received_at))))) AS hour_start,
    outcome, count(*) AS deliveries
FROM ({DELIVERIES}) GROUP BY ALL
"""

ON_TIME_UPDATES = (
    f"SELECT * FROM ({ROUTED_UPDATES}) WHERE received_at < sent_at + INTERVAL 24 HOURS"
)

STREAM_DRAFT_WORKFLOW = (
    f"WITH RECURSIVE counted AS ({ON_TIME_UPDATES}), {DRAFTS_QUERY_BODY}"
)

STREAM_SESSION_EXPIRY = f"""
WITH counted AS ({ON_TIME_UPDATES})
SELECT user_id, opened_at, expires_at, events, expires_at <= (SELECT max(received_at) FROM chat_updates) AS expired
FROM ({SESSION_SPANS_SELECT})
"""

STREAM_LATE_UPDATES = """
SELECT DISTINCT update_id, received_at FROM chat_updates WHERE received_at >= sent_at + INTERVAL 24 HOURS
"""

STREAM_REPLY_MATCHING = """
SELECT DISTINCT update_id, s.id AS session_id, user_id, sent_at, text
FROM chat_updates JOIN user_sessions s USING (user_id)
WHERE kind = 'message' AND reply_to_user_id = bot_id AND session_type = 'add_product'
    AND expires_at > sent_at AND expected_reply_message_id = reply_to_message_id
"""
