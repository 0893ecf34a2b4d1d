"""Compare incremental product entry across chat logs with one uninterrupted conversation. All chats are synthetic."""

import json
import re
from datetime import timedelta
from decimal import Decimal
from operator import itemgetter

import pytest
from pyspark.sql import DataFrameWriter

from stockloom.jobs import chat as jobs
from stockloom.plans import chat as queries
from stockloom.sources.warehouse import Warehouse
from tests.sequential import STEPS, Draft, group_events_by_user
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    get_final_plan,
    only,
    stored,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_chat import (
    simulate_chat,
    saved_draft,
    expected_status,
    parse_submission,
)


def expected_strict_status(product: dict | None, taken_skus: set) -> str:
    return (
        expected_status(product | {"spec_rows": product["specs"]}, taken_skus)
        if product
        else "invalid"
    )


def restore_draft(session: dict | None, first_event: dict) -> Draft | None:
    state = (
        saved_draft(session)
        if session and session["expires_at"] > first_event["sent_at"]
        else {}
    )
    if state.get("fsm_state") not in ("init", *STEPS, "paused") or not parse_submission(
        state
    ):
        return None
    list_fields = {
        "specs": state.get("specs") or [],
        "file_ids": state.get("image_file_ids") or [],
    }
    draft = Draft(state["fsm_state"], **(state.get("product") or {}), **list_fields)
    draft.before_pause = next(
        (field for field in ("sku", "name", "category") if not draft.content[field]),
        "price",
    )
    return draft


def confirmed_drafts(data_dir: str) -> list[dict]:
    sessions = sorted(stored(data_dir, "user_sessions"), key=itemgetter("id"))
    confirmed = []
    taken_skus = {product["sku"] for product in stored(data_dir, "products")}
    for state in map(saved_draft, sessions):
        if state.get("fsm_state") == "completed":
            expected_strict_status(parse_submission(state), taken_skus)

    sessions_by_user = {
        session["user_id"]: session
        for session in sessions
        if session["session_type"] == "add_product"
    }
    for user_id, events in group_events_by_user(
        stored(data_dir, "chat_updates")
    ).items():
        session, draft = sessions_by_user.get(user_id), None
        expected_reply_id = session and session["expected_reply_message_id"]
        for event in events:
            if (
                event["event"] != "next"
                or expected_reply_id is not None
                and event["reply_to_message_id"] == expected_reply_id
            ):
                if not draft and (draft := restore_draft(session, event)):
                    session_id = session["id"]
                elif not draft or draft.is_over_at(event):
                    draft, session_id = Draft(), None
                draft.take(event)
                if draft.state == "completed":
                    confirmed.append(
                        event
                        | draft.content
                        | {"session_id": session_id, "completed_at": event["sent_at"]}
                    )
            expected_reply_id = (
                expected_reply_id if event["prompt_id"] is None else event["prompt_id"]
            )

    for row in sorted(confirmed, key=itemgetter("sent_at", "update_id")):
        typed_row = row | {
            "price": Decimal(row["price"] or 0),
            "stock": int(row["stock"] or 0),
        }
        product = parse_submission(
            {
                "product": typed_row,
                "specs": row["specs"],
                "image_file_ids": row["file_ids"],
            }
        )
        row.update(
            product, spec_count=len(row["specs"]), image_count=len(row["file_ids"])
        )
        row["status"] = expected_strict_status(product, taken_skus)
        if row["status"] == "invalid":
            row.update(price=None, stock_count=None)
    return confirmed


@pytest.mark.parametrize(
    "cuts",
    [queries.LOG_SPLIT_OFFSETS, [timedelta(hours=30)]],
    ids=["early cuts", "a late cut"],
)
def test_incremental_runs_match_uninterrupted_conversation(spark, data_dir, cuts):
    result = queries.incremental_product_entry(spark, data_dir, cuts=cuts)
    assert_same_rows(result, only(confirmed_drafts(data_dir), *result.columns))


def test_conversation_split_at_any_event_creates_product_exactly_once(spark, tmp_path):
    steps = [
        "/add",
        "sku",
        "Mat",
        "[pause]",
        "ignored",
        "[resume]",
        "beds",
        "+07.0049999999",
        "4",
        "soft",
        "size:S",
    ]
    steps += [
        "[done]",
        *(f"<f{n}>" for n in range(4)),
        "[pause]",
        "[resume]",
        "<f4>",
        "<f5>",
        "[done]",
        "[confirm]",
    ]
    num_splits = len(steps) + 1
    updates = (
        simulate_chat(spark, steps)
        .selectExpr("*", f"explode(sequence(0L, {num_splits - 1})) AS cut")
        .selectExpr(
            "* EXCEPT (update_id, user_id, text)",
            "update_id < cut AS early",
            "update_id + 100 * cut AS update_id",
            "cut AS user_id",
            "if(text = 'sku', concat('m-', cut), text) AS text",
        )
    )
    warehouse = Warehouse(spark, tmp_path)
    for batch_df in (updates.filter("early"), updates.filter("NOT early"), updates):
        jobs.continue_product_entry(Warehouse(spark, tmp_path), batch_df)
    warehouse.refresh()
    expected = sorted(
        (f"m-{split}", Decimal(7), 4, "soft") for split in range(num_splits)
    )
    assert (
        collect_sorted_tuples(
            warehouse.table("products"), "sku", "price", "stock_count", "full_desc"
        )
        == expected
    )
    counts = [
        table.count()
        for table in warehouse.tables(jobs.CONFIRMED_DRAFTS, "product_specs", "images")
    ]
    assert counts == [num_splits, num_splits, 5 * num_splits]
    assert warehouse.table(jobs.SESSIONS).isEmpty()


def test_user_and_sku_tables_are_not_broadcast(spark, tmp_path, monkeypatch):
    state = json.dumps({"product": {}, "fsm_state": "sku"})
    session = {"session_type": "add_product", "state": state, "expires_at": at(days=1)}
    sessions = [session | {"id": user_id, "user_id": user_id} for user_id in range(20)]
    seed_dir = write_tables(
        tmp_path, user_sessions=sessions, products=[{"id": 1, "sku": "old"}]
    )
    steps = [
        "[restart]",
        "m-1",
        "Mat",
        "beds",
        "7",
        "4",
        "soft",
        "[done]",
        "[done]",
        "[confirm]",
        "/add",
    ]
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_final_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    updates = simulate_chat(spark, steps).selectExpr(
        "* EXCEPT (user_id)", "explode(array(3L, 4L)) AS user_id"
    )
    updates = updates.filter(f"user_id = 3 OR update_id < {len(steps) - 1}")
    updates = updates.selectExpr(
        "* EXCEPT (update_id)", "update_id + 100 * user_id AS update_id"
    )
    result = jobs.continue_product_entry(Warehouse.trial(spark, seed_dir), updates)
    assert collect_sorted_tuples(result, "session_id", "status") == [
        (3, "published"),
        (4, "sku_taken"),
    ]
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) == {"place"}


def test_overlong_values_invalidate_stored_draft_only_if_they_would_be_written(
    spark, tmp_path
):
    cases = [
        ({"specs": ["n" * 101 + ":v"]}, "invalid"),
        ({"specs": ["n:" + "v" * 256]}, "invalid"),
        ({"specs": ["n:v", "n:" + "v" * 256, "n" * 100]}, "published"),
        ({"image_file_ids": ["f"] * 10}, "invalid"),
        ({"image_file_ids": ["f"] * 9}, "published"),
    ]
    sessions = []
    for index, (list_fields, _) in enumerate(cases):
        state = {
            "product": {"sku": f"s{index}", "name": "n" * 247, "category": "c"},
            "fsm_state": "completed",
        }
        sessions.append(
            {
                "id": index,
                "user_id": index,
                "state": json.dumps(state | list_fields),
                "expires_at": at(days=1),
            }
        )
    result = jobs.publish_stored_drafts(
        Warehouse.trial(spark, write_tables(tmp_path, user_sessions=sessions)), NOW
    )
    assert [
        status for _, status in collect_sorted_tuples(result, "session_id", "status")
    ] == [status for _, status in cases]
