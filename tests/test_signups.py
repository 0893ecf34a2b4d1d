"""Test user creation from webhooks against a sequential reference implementation."""

import json
from collections import defaultdict
from operator import itemgetter
from unittest.mock import Mock

from stockloom.jobs.signups import QUARANTINE, ingest_signups
from stockloom.operators import signups
from stockloom.operators.joins import not_yet_in
from stockloom.plans import signups as queries
from stockloom.plans.signups_sql import DELIVERIES, USER_EVENT_PROFILES
from stockloom.sources.warehouse import Warehouse
from tests import sequential
from tests.support import (
    assert_same_rows,
    at,
    only,
    collect_records,
    query_duckdb,
    stored,
    table,
    collect_sorted_tuples,
)
from tests.test_stream_growth import count_scanned_rows

CREATED_COLUMNS = ("auth_provider_id", "name", "email", "created_at", "delivery_id")


def query_accepted_events(data_dir) -> list[dict]:
    return query_duckdb(
        data_dir,
        f"""SELECT delivery_id, received_at AS created_at, auth_provider_id, name, email
        FROM ({USER_EVENT_PROFILES}) JOIN ({DELIVERIES}) USING (delivery_id)
        WHERE outcome = 'ACCEPTED' ORDER BY received_at, delivery_id""",
    )


def expected_users(data_dir) -> list[dict]:
    users = stored(data_dir, "shop_users")
    requests = [
        (event["auth_provider_id"], event["email"], event)
        for event in query_accepted_events(data_dir)
    ]
    existing_identities = [
        user["auth_provider_id"] for user in users if user["auth_provider"] == "clerk"
    ]
    return [
        event
        for _, _, event in sequential.match_greedily(
            requests, existing_identities, [user["email"] for user in users]
        )
    ]


def assert_created_users(rows, data_dir):
    assert_same_rows(only(rows, *CREATED_COLUMNS), expected_users(data_dir))
    ids = [user["id"] for user in rows + stored(data_dir, "shop_users")]
    assert len(set(ids)) == len(ids)


def test_created_users(spark, data_dir):
    rows = collect_records(queries.user_signup_ingest(spark, data_dir))
    assert_created_users(rows, data_dir)
    assert {row["auth_provider"] for row in rows} == {"clerk"}


def test_locked_out_signups(spark, data_dir):
    created_users = [
        user | {"auth_provider": "clerk", "deleted_at": None}
        for user in expected_users(data_dir)
    ]
    users = stored(data_dir, "shop_users") + created_users
    existing_identities = {
        user["auth_provider_id"] for user in users if user["auth_provider"] == "clerk"
    }
    users_by_email = {user["email"]: user for user in users}
    attempts = defaultdict(list)
    for event in query_accepted_events(data_dir):
        if event["auth_provider_id"] not in existing_identities:
            attempts[event["auth_provider_id"]].append(event)
    expected = []
    for identity, events in attempts.items():
        owner = users_by_email[events[-1]["email"]]
        attempt_times = (events[0]["created_at"], events[-1]["created_at"])
        owner_fields = (
            owner["auth_provider_id"],
            "id" not in owner,
            owner["deleted_at"] is not None,
        )
        expected.append(
            (identity, len(events), *attempt_times, owner["email"], *owner_fields)
        )
    assert expected and collect_sorted_tuples(
        queries.locked_out_signups(spark, data_dir)
    ) == sorted(expected, key=itemgetter(0))


def test_linked_identities(spark, data_dir):
    identity_emails = [
        (user["auth_provider_id"], user["email"])
        for user in stored(data_dir, "shop_users")
    ]
    for delivery in query_duckdb(
        data_dir, f"SELECT j::VARCHAR AS body FROM ({DELIVERIES}) WHERE well_formed"
    ):
        profile = json.loads(delivery["body"]).get("data") or {}
        identity_emails += [
            (profile.get("id"), (entry or {}).get("email_address"))
            for entry in profile.get("email_addresses") or [{}]
        ]
    first_identity_by_email = {}
    edges = [
        (
            identity,
            (
                first_identity_by_email.setdefault(email.encode().lower(), identity)
                if email
                else identity
            ),
        )
        for identity, email in identity_emails
        if identity
    ]
    expected = sorted(
        (identity, min(component), len(component))
        for identity, component in sequential.find_connected_components(edges).items()
    )
    assert collect_sorted_tuples(queries.linked_identities(spark, data_dir)) == expected


def make_signup_event(delivery_id, identity, email=None, **name_fields):
    # The users and email addresses in these deliveries are synthetic.
    profile = {
        "id": identity,
        "email_addresses": [{"email_address": email}] if email else [],
        **name_fields,
    }
    return (
        delivery_id,
        at(seconds=delivery_id),
        json.dumps({"type": "user.created", "data": profile}),
    )


def test_display_names(spark):
    names = [
        ("John", "Doe"),
        (None, "Doe"),
        ("", "Doe"),
        ("John", ""),
        ("John", None),
        ("", ""),
        (None, None),
    ]
    events = [
        make_signup_event(index, "u", first_name=first, last_name=last)
        for index, (first, last) in enumerate(names)
    ]
    display_names = collect_sorted_tuples(
        signups.extract_profiles(table(spark, "user_events", events)),
        "delivery_id",
        "name",
    )
    assert [name for _, name in display_names] == [
        "John Doe",
        "Doe",
        "Doe",
        "John ",
        "John",
        "User",
        "User",
    ]


def test_duplicate_json_key_uses_last_value(spark):
    body = '{"type": "user.updated", "type": "user.created", "x": {"a": 1, "a": 2}, "data": {"id": "u"}}'
    assert collect_sorted_tuples(
        signups.route_deliveries(table(spark, "user_events", [(1, at(), body)])),
        "outcome",
    ) == [("ACCEPTED",)]


def test_failures_are_quarantined_and_replay_is_idempotent(spark, tmp_path):
    deliveries = [
        make_signup_event(1, "A", "x"),
        make_signup_event(2, "B", "x"),
        make_signup_event(3, "B", "y"),
        make_signup_event(4, "B", "x"),
        make_signup_event(5, ""),
    ]
    events = table(spark, "user_events", [*deliveries, (6, at(), "{"), (7, at(), "{}")])
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        ingest_signups(warehouse, events)
        assert collect_sorted_tuples(
            warehouse.table("shop_users"), "id", "auth_provider_id", "email"
        ) == [(1, "A", "x"), (2, "B", "y")]
        assert collect_sorted_tuples(
            warehouse.table(QUARANTINE), "delivery_id", "reason"
        ) == [
            (2, "EMAIL_TAKEN"),
            (5, "INVALID_WEBHOOK_PAYLOAD"),
            (6, "FAILED_TO_DECODE_WEBHOOK"),
            (7, "UNSUPPORTED_EVENT_TYPE"),
        ]


def test_quarantine_scan_is_pruned_by_new_failure_ids(spark, tmp_path, monkeypatch):
    def ingest_malformed_events(*delivery_ids):
        # The JSON bodies are synthetic and deliberately truncated.
        ingest_signups(
            warehouse,
            table(
                spark,
                "user_events",
                [(delivery_id, at(), "{") for delivery_id in delivery_ids],
            ),
        )

    warehouse = Warehouse(spark, tmp_path)
    anti_join_spy = Mock(wraps=not_yet_in)
    ingest_malformed_events(*range(10))
    ingest_malformed_events(*range(1000, 6000))
    monkeypatch.setattr("stockloom.jobs.signups.not_yet_in", anti_join_spy)
    ingest_malformed_events(3, 6000)
    assert 0 < count_scanned_rows(anti_join_spy.call_args.args[1]) <= 10
    assert warehouse.table(QUARANTINE).count() == 5011
