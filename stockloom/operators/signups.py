"""Sign-up webhook processing: payload decoding, idempotent user creation and duplicate account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from stockloom.functions.instants import from_epoch_millis
from stockloom.functions.json_shapes import INTEGER, TEXT, decode_json
from stockloom.functions.text import ascii_lower
from stockloom.operators.components import connected_components
from stockloom.operators.joins import lookup_join, not_yet_in, anti_join
from stockloom.operators.matching import grant_requests
from stockloom.runtime import materialize
from stockloom.schema import SIGN_IN_PROVIDER

SIGN_UP_EVENT = "user.created"

# Delivery outcome codes, plus the rejection reason for an accepted delivery whose email is already in use.
DECODE_ERROR = "FAILED_TO_DECODE_WEBHOOK"
UNSUPPORTED_EVENT_ERROR = "UNSUPPORTED_EVENT_TYPE"
MISSING_ID_ERROR = "INVALID_WEBHOOK_PAYLOAD"
ACCEPTED = "ACCEPTED"
EMAIL_TAKEN = "EMAIL_TAKEN"

EVENT_JSON_SCHEMA = {
    "type": TEXT,
    "object": TEXT,
    "instance_id": TEXT,
    "timestamp": INTEGER,
    "data": {
        "id": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "image_url": TEXT,
        "external_id": TEXT,
        "created_at": INTEGER,
        "updated_at": INTEGER,
        "email_addresses": [
            {
                "id": TEXT,
                "email_address": TEXT,
                "verification": {"status": TEXT, "strategy": TEXT},
            }
        ],
    },
}

ARRIVAL_ORDER = ("received_at", "delivery_id")


def decode_deliveries(events: DataFrame) -> DataFrame:
    """Add each delivery's ``outcome`` and decoded user fields. Supports streaming; does not deduplicate."""
    decoded = decode_json(events, "body", EVENT_JSON_SCHEMA, "event").selectExpr(
        *events.columns,
        "well_formed",
        "event.type",
        "event.data AS person",
        "filter(event.data.email_addresses, entry -> entry.verification.status = 'verified') AS verified",
    )
    outcome_expr = f"""CASE
        WHEN NOT well_formed THEN '{DECODE_ERROR}'
        WHEN NOT type <=> '{SIGN_UP_EVENT}' THEN '{UNSUPPORTED_EVENT_ERROR}'
        WHEN coalesce(person.id, '') = '' THEN '{MISSING_ID_ERROR}'
        ELSE '{ACCEPTED}' END"""
    full_name_expr = "concat_ws(' ', nullif(person.first_name, ''), person.last_name)"
    email_expr = (
        "coalesce(get(verified, 0), get(person.email_addresses, 0)).email_address"
    )
    flattened = decoded.selectExpr(
        *events.columns,
        f"{outcome_expr} AS outcome",
        "if(well_formed, coalesce(type, ''), NULL) AS event_type",
        "if(well_formed, coalesce(person.id, ''), NULL) AS auth_provider_id",
        f"coalesce(nullif({full_name_expr}, ''), 'User') AS name",
        f"if(size(person.email_addresses) > 0, coalesce({email_expr}, ''), NULL) AS email",
        "coalesce(size(verified) > 0, false) AS email_verified",
        "person.email_addresses.email_address AS all_emails",
        "person.created_at",
        "person.updated_at",
    )
    return flattened.withColumns(
        {name: from_epoch_millis(col(name)) for name in ("created_at", "updated_at")}
    )


def route_deliveries(events: DataFrame) -> DataFrame:
    """Return one row per delivery with the fields needed to create a user. Only rejected rows keep ``body``."""
    columns = (
        *ARRIVAL_ORDER,
        "outcome",
        "event_type",
        "auth_provider_id",
        "name",
        "email",
    )
    return (
        decode_deliveries(events)
        .selectExpr(*columns, f"if(outcome = '{ACCEPTED}', NULL, body) AS body")
        .distinct()
    )


def extract_profiles(events: DataFrame) -> DataFrame:
    """Extract the user profile from each well-formed delivery with a user id, regardless of event type."""
    decoded = decode_deliveries(events).filter("auth_provider_id != ''")
    columns = (
        "delivery_id",
        "auth_provider_id",
        "name",
        "email",
        "email_verified",
        "created_at",
        "updated_at",
    )
    return decoded.selectExpr(*columns).distinct()


def get_signup_requests(deliveries: DataFrame, users: DataFrame) -> DataFrame:
    """Return accepted deliveries for identities with no existing user. Soft-deleted users count as existing."""
    accepted = deliveries.filter(f"outcome = '{ACCEPTED}'").select(
        *ARRIVAL_ORDER, "auth_provider_id", "name", "email"
    )
    return not_yet_in(
        accepted,
        users.filter(f"auth_provider = '{SIGN_IN_PROVIDER}'").select(
            "auth_provider_id"
        ),
    )


def get_successful_signups(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the requests that create a user: those whose id and email are both unused, checked in arrival order."""
    return grant_requests(
        not_yet_in(requests, users.select("email")),
        ("auth_provider_id", "email"),
        ARRIVAL_ORDER,
    )


def get_rejected_deliveries(
    deliveries: DataFrame, requests: DataFrame, new_users: DataFrame
) -> DataFrame:
    """Return failed deliveries with a ``reason``. A sign-up whose user already exists on arrival is not a failure."""
    creation_order = new_users.selectExpr(
        "auth_provider_id", "struct(received_at, delivery_id) AS creation"
    )
    conflicts = lookup_join(requests, creation_order, "auth_provider_id").filter(
        "creation IS NULL OR struct(received_at, delivery_id) < creation"
    )
    columns = (*ARRIVAL_ORDER, "auth_provider_id", "email")
    invalid = deliveries.filter(f"outcome != '{ACCEPTED}'").selectExpr(
        *columns, "outcome AS reason", "body"
    )
    return invalid.unionByName(
        conflicts.selectExpr(*columns, f"'{EMAIL_TAKEN}' AS reason"),
        allowMissingColumns=True,
    )


def find_locked_out_identities(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return identities whose sign-ups all failed on an email conflict, with the owner of the last email tried."""
    requests = materialize(
        get_signup_requests(materialize(route_deliveries(events).drop("body")), users)
    )
    new_users = get_successful_signups(requests, users)
    failed_attempts = (
        anti_join(requests, new_users.select("auth_provider_id"))
        .groupBy("auth_provider_id")
        .agg(
            count("*").alias("attempts"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            max_by("email", struct(*ARRIVAL_ORDER)).alias("email"),
        )
    )
    existing_owner_expr = "struct(auth_provider_id AS id, false AS is_new, deleted_at IS NOT NULL AS deleted)"
    new_owner_expr = "struct(auth_provider_id AS id, true AS is_new, false AS deleted)"
    email_owners = users.groupBy("email").agg(
        expr(f"min_by({existing_owner_expr}, id) AS holder")
    )
    email_owners = email_owners.unionByName(
        new_users.selectExpr("email", f"{new_owner_expr} AS holder")
    )
    return lookup_join(failed_attempts, email_owners, "email").selectExpr(
        *failed_attempts.columns,
        "holder.id AS holder_provider_id",
        "holder.is_new AS holder_is_new",
        "holder.deleted AS holder_deleted",
    )


def link_identities(events: DataFrame, users: DataFrame) -> DataFrame:
    """Group identities into connected components by shared email, using the minimum id as the group id.

    Each identity is linked only to the minimum id that shares its email, so a widely shared address adds
    one edge per identity rather than one per pair.
    """
    event_emails = decode_deliveries(events).selectExpr(
        "auth_provider_id", "explode_outer(all_emails) AS email"
    )
    pairs = event_emails.unionByName(users.select("auth_provider_id", "email")).filter(
        "auth_provider_id != ''"
    )
    pairs = materialize(
        pairs.withColumn("email", ascii_lower("email")).toDF("node", "email").distinct()
    )
    with_email = pairs.filter("email != ''")
    per_email = with_email.groupBy("email").agg(
        F.min("node").alias("lowest"), count("*").alias("users")
    )
    labels = connected_components(
        lookup_join(pairs, per_email.filter("users > 1"), "email", "inner").select(
            "node", "lowest"
        )
    )
    groups = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("members")
    )
    grouped = (
        pairs.select("node")
        .distinct()
        .join(lookup_join(labels, groups, "component"), "node", "left")
    )
    return grouped.selectExpr(
        "node AS auth_provider_id",
        "coalesce(lowest, node) AS group_id",
        "coalesce(members, 1) AS group_size",
    )
