"""DuckDB reference SQL for the webhook queries, run against views named after the tables."""

# Expected JSON type of each webhook body field. Missing and null fields are allowed.
_JSON_FIELDS_BY_TYPE = {
    "VARCHAR": (
        "type",
        "object",
        "instance_id",
        "data.id",
        "data.first_name",
        "data.last_name",
        "data.image_url",
        "data.external_id",
    ),
    "OBJECT": ("data",),
    "ARRAY": ("data.email_addresses",),
}
_INTEGER_JSON_FIELDS = ("timestamp", "data.created_at", "data.updated_at")

_JSON_TYPE_CHECKS = " AND ".join(
    [
        *(
            f"coalesce(json_type(j, '$.{path}'), 'NULL') IN ('NULL', '{expected_type}')"
            for expected_type, paths in _JSON_FIELDS_BY_TYPE.items()
            for path in paths
        ),
        *(
            f"""((j ->> '$.{path}') IS NULL OR json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(j ->> '$.{path}' AS BIGINT) IS NOT NULL)"""
            for path in _INTEGER_JSON_FIELDS
        ),
    ]
)

DELIVERIES = f"""
SELECT *, CASE WHEN NOT well_formed THEN 'FAILED_TO_DECODE_WEBHOOK'
    WHEN (j ->> '$.type') IS DISTINCT FROM 'user.created' THEN 'UNSUPPORTED_EVENT_TYPE'
    WHEN coalesce(j ->> '$.data.id', '') = '' THEN 'INVALID_WEBHOOK_PAYLOAD' ELSE 'ACCEPTED' END AS outcome
FROM (
    SELECT *, json_extract(j, '$.data.email_addresses[*]') AS entries,
        coalesce(json_type(j) = 'OBJECT' AND {_JSON_TYPE_CHECKS} AND len(list_filter(entries, lambda e:
            json_type(e) NOT IN ('NULL', 'OBJECT')
            OR json_type(e, '$.id') NOT IN ('NULL', 'VARCHAR')
            OR json_type(e, '$.email_address') NOT IN ('NULL', 'VARCHAR')
            OR json_type(e, '$.verification') NOT IN ('NULL', 'OBJECT')
            OR json_type(e, '$.verification.status') NOT IN ('NULL', 'VARCHAR')
            OR json_type(e, '$.verification.strategy') NOT IN ('NULL', 'VARCHAR'))) = 0, false) AS well_formed
    FROM (SELECT DISTINCT delivery_id, received_at, TRY_CAST(body AS JSON) AS j FROM user_events)
)
"""

USER_EVENT_ROUTING = f"""
SELECT delivery_id, outcome, if(well_formed, coalesce(j ->> '$.type', ''), NULL) AS event_type,
    if(well_formed, coalesce(j ->> '$.data.id', ''), NULL) AS auth_provider_id
FROM ({DELIVERIES})
"""

_PROFILES = f"""
SELECT received_at, outcome, delivery_id, auth_provider_id,
    coalesce(nullif(concat(first, if(first != '' AND last IS NOT NULL, ' ', ''), last), ''), 'User') AS name,
    CASE WHEN len(entries) > 0
        THEN coalesce(if(len(verified) > 0, verified[1], entries[1]) ->> '$.email_address', '')
    END AS email,
    len(verified) > 0 AS email_verified,
    make_timestamptz(if(created BETWEEN -62135596800000 AND 253402300799999, created, NULL) * 1000) AS created_at,
    make_timestamptz(if(updated BETWEEN -62135596800000 AND 253402300799999, updated, NULL) * 1000) AS updated_at
FROM (
    SELECT received_at, outcome, delivery_id, entries, j ->> '$.data.id' AS auth_provider_id,
        j ->> '$.data.first_name' AS first, j ->> '$.data.last_name' AS last,
        coalesce(TRY_CAST(j ->> '$.data.created_at' AS BIGINT), 0) AS created,
        coalesce(TRY_CAST(j ->> '$.data.updated_at' AS BIGINT), 0) AS updated,
        list_filter(entries, lambda e: (e ->> '$.verification.status') = 'verified') AS verified
    FROM ({DELIVERIES}) WHERE well_formed
) WHERE auth_provider_id != ''
"""

USER_EVENT_PROFILES = f"SELECT * EXCLUDE (received_at, outcome) FROM ({_PROFILES})"

# Recursive CTEs that compute the ``created`` users. A sign-up claim is granted once no earlier pending claim has
# the same provider ID or email. Later claims that conflict with a granted claim are then dropped.
_SIGNUP_CTES = f"""
applied AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY received_at, delivery_id) AS place
    FROM ({_PROFILES}) ANTI JOIN (FROM shop_users WHERE auth_provider = 'clerk') USING (auth_provider_id)
    WHERE outcome = 'ACCEPTED'
), claims AS (
    SELECT place, auth_provider_id, email, false AS granted FROM applied ANTI JOIN shop_users USING (email)
    UNION ALL
    SELECT place, auth_provider_id, email, place = min(place) OVER (PARTITION BY auth_provider_id)
        AND (email IS NULL OR place = min(place) OVER (PARTITION BY email))
    FROM claims
    ANTI JOIN (FROM claims WHERE granted) USING (auth_provider_id) ANTI JOIN (FROM claims WHERE granted) USING (email)
), created AS (
    SELECT auth_provider_id, 'clerk' AS auth_provider,
        (SELECT coalesce(max(id), 0) FROM shop_users) + row_number() OVER (ORDER BY place) AS id,
        name, email, received_at AS created_at, delivery_id
    FROM applied SEMI JOIN (FROM claims WHERE granted) USING (place)
)
"""

USER_SIGNUP_INGEST = f"WITH RECURSIVE {_SIGNUP_CTES} SELECT * FROM created"

LOCKED_OUT_SIGNUPS = f"""
WITH RECURSIVE {_SIGNUP_CTES}, holders AS (
    (SELECT DISTINCT ON (email) email, auth_provider_id AS holder_provider_id, false AS holder_is_new,
        deleted_at IS NOT NULL AS holder_deleted
    FROM shop_users ORDER BY id)
    UNION ALL SELECT email, auth_provider_id, true, false FROM created
)
SELECT * FROM (
    SELECT auth_provider_id, count(*) AS attempts, min(received_at) AS first_at, max(received_at) AS last_at,
        arg_max(email, place) AS email
    FROM applied ANTI JOIN created USING (auth_provider_id) GROUP BY auth_provider_id
) JOIN holders USING (email)
"""
