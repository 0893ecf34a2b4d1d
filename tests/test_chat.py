"""Test draft and session processing against a sequential reference implementation."""

import json
from collections import Counter
from decimal import Decimal
from operator import itemgetter

from stockloom.jobs import chat as jobs
from stockloom.operators import sessions, workflow
from stockloom.operators.chat import extract_draft_events
from stockloom.operators.drafts import label_events, replay
from stockloom.plans import chat as queries
from stockloom.sources.tables import read_table
from stockloom.sources.warehouse import Warehouse
from tests.sequential import (
    DAY,
    STEPS,
    Draft,
    parse_price,
    build_draft_rows,
    build_drafts,
    group_events_by_user,
)
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    only,
    collect_records,
    stored,
    table,
    collect_sorted_tuples,
)


def saved_draft(session) -> dict:
    try:
        state = json.loads(session["state"], parse_float=Decimal)
    except ValueError:
        return {}
    return state if isinstance(state, dict) else {}


def expected_status(product: dict, used_skus: set) -> str:
    lengths_valid = all(
        0 < len(product[field]) <= limit
        for field, limit in (("sku", 100), ("name", 255), ("category", 100))
    )
    if (
        not lengths_valid
        or product["price"] is None
        or not 0 <= product["stock_count"] < 2**31
    ):
        return "invalid"
    if any(
        len(spec["name"]) > 100 or len(spec["value"]) > 255
        for spec in product.get("spec_rows", ())
    ):
        return "invalid"
    if any(len(image["alt_text"]) > 255 for image in product.get("images", ())):
        return "invalid"
    status = "sku_taken" if product["sku"] in used_skus else "published"
    used_skus.add(product["sku"])
    return status


def test_transitions_cover_exactly_the_workflow_states():
    active_states = [
        node
        for node in workflow.WORKFLOW_STATES
        if node.state not in workflow.FINAL_STATES
    ]
    assert {
        workflow.apply_transition(node, signal)[0]
        for node in active_states
        for signal in workflow.SIGNALS
    } == set(workflow.WORKFLOW_STATES)


def test_draft_workflow_matches_reference(spark, data_dir, any_task_size):
    assert_same_rows(
        queries.draft_workflow(spark, data_dir),
        build_draft_rows(stored(data_dir, "chat_updates")),
    )


def test_restart_discards_earlier_specs_for_high_volume_user(spark, small_tasks):
    def build_attempt(specs):
        answers = ["SKU-1", "Leash", "dogs", "9.50", "3", "Long and red", *specs]
        replies = [
            {"kind": "message", "reply_to_user_id": 9, "text": text} for text in answers
        ]
        return [{"kind": "callback", "button": "restart"}, *replies]

    dialogue = build_attempt([f"old {i}" for i in range(200)]) + build_attempt(
        ["new 1", "new 2"]
    )
    updates = [
        update
        | {
            "update_id": i,
            "sent_at": at(seconds=i),
            "user_id": 1,
            "chat_id": 1,
            "bot_id": 9,
        }
        for i, update in enumerate(dialogue)
    ]
    events = extract_draft_events(table(spark, "chat_updates", updates))
    assert collect_sorted_tuples(
        label_events(events).filter("fills = 'specs'"), "text"
    ) == [("new 1",), ("new 2",)]
    assert collect_sorted_tuples(replay(events), "sku", "specs", "events") == [
        ("SKU-1", ["new 1", "new 2"], len(updates))
    ]


def test_draft_funnel_matches_reference(spark, data_dir):
    drafts = [
        draft
        for events in group_events_by_user(stored(data_dir, "chat_updates")).values()
        for draft in build_drafts(events)
    ]
    reached_counts = Counter(
        state for draft in drafts for state in {*draft.met, draft.state}
    )
    final_counts = Counter(draft.state for draft in drafts)
    event_counts = Counter(state for draft in drafts for state in draft.met)
    states = enumerate(("init", *STEPS, "completed", "cancelled", "paused"), 1)
    expected = [
        (
            state,
            position,
            reached_counts[state],
            final_counts[state],
            event_counts[state],
        )
        for position, state in states
    ]
    assert collect_sorted_tuples(queries.draft_funnel(spark, data_dir)) == sorted(
        expected
    )


def test_product_entry_accepts_only_replies_to_latest_prompt(
    spark, odd_data, any_task_size
):
    completed = []
    for events in group_events_by_user(stored(odd_data, "chat_updates")).values():
        accepted_events, last_prompt_id = [], None
        for event in events:
            if (
                event["event"] != "next"
                or last_prompt_id is not None
                and event["reply_to_message_id"] == last_prompt_id
            ):
                accepted_events.append(event)
            last_prompt_id = (
                last_prompt_id if event["prompt_id"] is None else event["prompt_id"]
            )
        completed += [
            draft.events[-1] | draft.content
            for draft in build_drafts(accepted_events)
            if draft.state == "completed"
        ]
    used_skus = {product["sku"] for product in stored(odd_data, "products")}
    for draft in sorted(completed, key=itemgetter("sent_at", "update_id")):
        draft.update(
            price=parse_price(draft["price"]),
            stock_count=int(draft["stock"]),
            completed_at=draft["sent_at"],
        )
        details = parse_submission(
            draft
            | {"product": {"name": draft["name"]}, "image_file_ids": draft["file_ids"]}
        )
        draft.update(spec_rows=details["specs"], images=details["images"])
        draft.update(
            status=expected_status(draft, used_skus),
            spec_count=len(draft["specs"]),
            image_count=len(draft["file_ids"]),
        )
        if draft["status"] == "invalid":
            draft.update(price=None, stock_count=None)
    result = queries.chat_product_entry(spark, odd_data)
    assert {draft["status"] for draft in completed} == {
        "invalid",
        "sku_taken",
        "published",
    }
    assert_same_rows(result, only(completed, *result.columns))


def parse_submission(state: dict) -> dict | None:
    """Parse a stored draft into a product, or return None if a field has the wrong type."""

    def validate_or_default(value, default, *other_types):
        if value is not None and type(value) not in (type(default), *other_types):
            raise TypeError
        return default if value is None else value

    try:
        product = validate_or_default(state.get("product"), {})
        sku, name, category, description = (
            validate_or_default(product.get(field), "")
            for field in ("sku", "name", "category", "description")
        )
        price = parse_price(validate_or_default(product.get("price"), 0, Decimal))
        stock = validate_or_default(product.get("stock"), 0)
        spec_lines, file_ids = (
            [
                validate_or_default(text, "")
                for text in validate_or_default(state.get(key), [])
            ]
            for key in ("specs", "image_file_ids")
        )
    except TypeError:
        return None
    specs = {}
    for line in spec_lines:
        specs.setdefault(*line.split(":", 1) if ":" in line else (line, line))
    return {
        "sku": sku,
        "name": name,
        "category": category,
        "price": price,
        "stock_count": stock,
    } | {
        "full_desc": description,
        "specs": [{"name": label, "value": value} for label, value in specs.items()],
        "images": [
            {
                "url": f"telegram_file://{file_id}",
                "alt_text": f"{name} image {position}",
                "is_primary": position == 1,
            }
            for position, file_id in enumerate(file_ids, 1)
        ],
    }


def test_publish_stored_drafts(spark, data_dir):
    products = stored(data_dir, "products")
    expected = []
    used_skus = {product["sku"] for product in products}
    for session in sorted(stored(data_dir, "user_sessions"), key=itemgetter("id")):
        if saved_draft(session).get("fsm_state") == "completed":
            product = parse_submission(saved_draft(session))
            status = (
                expected_status(product | {"spec_rows": product["specs"]}, used_skus)
                if product
                else "invalid"
            )
            expected.append(
                {"session_id": session["id"], "status": status}
                | (product if status == "published" else {})
            )
    rows = collect_records(queries.publish_drafts(spark, data_dir))
    new_ids = {row.pop("product_id") for row in rows} - {
        None,
        *(product["id"] for product in products),
    }
    assert len(new_ids) == len(used_skus) - len(products) > 0
    assert_same_rows(rows, only(expected, *rows[0]))


def test_resume_stored_drafts(spark, data_dir, any_task_size):
    events_by_user = group_events_by_user(stored(data_dir, "chat_updates"))
    expected = []
    for session in stored(data_dir, "user_sessions"):
        state, events = saved_draft(session), events_by_user.get(session["user_id"])
        is_active = (
            events
            and session["session_type"] == "add_product"
            and session["expires_at"] > events[0]["sent_at"]
        )
        if not is_active or state.get("fsm_state") not in ("init", *STEPS):
            continue
        text_fields = {
            key: text
            for key, text in state.get("product", {}).items()
            if text and isinstance(text, str)
        }
        specs, file_ids = (
            value if isinstance(value := state.get(key), list) else []
            for key in ("specs", "image_file_ids")
        )
        draft = Draft(state["fsm_state"], **text_fields, specs=specs, file_ids=file_ids)
        for event in events:
            if draft.is_over_at(event):
                break
            draft.take(event)
        sku, name, specs, file_ids = itemgetter("sku", "name", "specs", "file_ids")(
            draft.content
        )
        progress = (
            state["fsm_state"],
            draft.state,
            len(draft.events),
            draft.events[-1]["sent_at"],
        )
        expected.append(
            (session["id"], *progress, sku, name, len(specs), len(file_ids))
        )
    assert expected and collect_sorted_tuples(
        queries.resume_stored_drafts(spark, data_dir)
    ) == sorted(expected)


def test_session_upsert(spark, data_dir):
    expected = {}
    for session in stored(data_dir, "user_sessions"):
        fsm_state = saved_draft(session).get("fsm_state")
        derived_fields = {
            "fsm_state": fsm_state if isinstance(fsm_state, str) else None,
            "times_opened": 0,
        }
        expected[session["user_id"], session["session_type"]] = session | derived_fields
    for user_id, events in group_events_by_user(
        stored(data_dir, "chat_updates")
    ).items():
        defaults = {
            "created_at": events[0]["sent_at"],
            "expires_at": events[0]["sent_at"],
            "times_opened": 0,
        }
        session = expected.setdefault(
            (user_id, "add_product"),
            defaults | {"user_id": user_id, "session_type": "add_product"},
        )
        for event in events:
            if session["expires_at"] <= event["sent_at"]:
                session.update(
                    fsm_state="init", times_opened=session["times_opened"] + 1
                )
            session.update(
                chat_id=event["chat_id"],
                updated_at=event["sent_at"],
                expires_at=event["sent_at"] + DAY,
            )
    rows = collect_records(queries.session_upsert(spark, data_dir))
    assert len({row["id"] for row in rows} - {None}) == len(rows)
    for row in rows:
        expected[row["user_id"], row["session_type"]].setdefault("id", row["id"])
    assert_same_rows(rows, only(expected.values(), *rows[0]))


def simulate_chat(spark, steps, start=0):
    """Build one user's chat updates from ``/add``, ``[button]``, ``<photo>`` or text steps, each replying to the last prompt."""
    updates = []
    for update_id, step in enumerate(steps, start):
        update = {
            "update_id": update_id,
            "sent_at": at(minutes=update_id),
            "user_id": 1,
            "chat_id": 1,
            "bot_id": 9,
        }
        update |= {
            "kind": "message",
            "prompt_id": update_id,
            "reply_to_message_id": update_id - 1,
        }
        if step == "/add":
            update |= {"command": "add"}
        elif step.startswith("["):
            update |= {"kind": "callback", "button": step[1:-1]}
        else:
            update |= {"reply_to_user_id": 9} | (
                {"file_id": step[1:-1]} if step.startswith("<") else {"text": step}
            )
        updates.append(update)
    return table(spark, "chat_updates", updates)


def test_saving_and_resuming_drafts_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    first_draft_steps = [
        "/add",
        "a-1",
        "Lead",
        "walking",
        "abc",
        "29.995",
        "3",
        "[skip]",
        "k:v:w",
        "k:x",
        "plain",
        "[done]",
        "<f1>",
        "<f2>",
    ]
    updates = simulate_chat(
        spark,
        [
            *first_draft_steps,
            "[done]",
            "[confirm]",
            "/add",
            "a-2",
            "Mat",
            "beds",
            "+007.50",
            "4",
            "soft",
        ],
    )
    for _ in range(2):
        jobs.enter_products(warehouse, updates)
    assert collect_sorted_tuples(
        warehouse.table("products"), "id", "sku", "price", "ready_for_sale"
    ) == [(1, "a-1", Decimal("30.00"), False)]
    specs = collect_sorted_tuples(
        warehouse.table("product_specs"), "sort_order", "spec_name", "spec_value"
    )
    assert specs == [(0, "k", "v:w"), (1, "plain", "plain")]
    assert collect_sorted_tuples(
        warehouse.table("image_entities"), "entity_id", "sort_order", "is_primary"
    ) == [(1, 0, True), (1, 1, False)]

    for expected_count in (1, 0):
        assert (
            jobs.resume_drafts(
                warehouse, simulate_chat(spark, ["size:S"], start=100)
            ).count()
            == expected_count
        )
    (session,) = collect_records(warehouse.table("user_sessions"))
    assert saved_draft(session)["specs"] == ["size:S"]
    assert saved_draft(session)["product"]["price"] == Decimal("7.5")
    assert (session["expires_at"], session["expected_reply_message_id"]) == (
        at(minutes=100) + DAY,
        100,
    )

    jobs.resume_drafts(
        warehouse, simulate_chat(spark, ["[done]", "[skip]", "[confirm]"], start=101)
    )
    assert warehouse.table("user_sessions").isEmpty()
    assert collect_sorted_tuples(
        warehouse.table(jobs.FINISHED_DRAFTS), "state", "sku", "stock"
    ) == [("completed", "a-2", "4")]
    assert collect_sorted_tuples(warehouse.table("products"), "sku", "stock_count") == [
        ("a-1", 3),
        ("a-2", 4),
    ]


def test_draft_with_overlong_spec_is_invalid_and_does_not_reserve_sku(spark, tmp_path):
    def build_steps(spec):
        return [
            "/add",
            "a-1",
            "Lead",
            "walking",
            "5",
            "3",
            "[skip]",
            spec,
            "[done]",
            "[skip]",
            "[confirm]",
        ]

    result = jobs.enter_products(
        Warehouse(spark, tmp_path),
        simulate_chat(spark, build_steps("n" * 101) + build_steps("n" * 100)),
    )
    assert collect_sorted_tuples(result, "update_id", "status") == [
        (10, "invalid"),
        (21, "published"),
    ]


def test_publishing_and_session_cleanup_are_idempotent(spark, odd_data):
    warehouse = Warehouse.trial(spark, odd_data)
    updates = read_table(spark, odd_data, "chat_updates")
    jobs.publish_stored_drafts(warehouse, NOW)
    assert (
        jobs.publish_stored_drafts(warehouse, NOW)
        .filter("status = 'published'")
        .isEmpty()
    )
    jobs.clean_sessions(warehouse, updates)
    remaining = warehouse.table("user_sessions")
    assert_same_rows(sessions.drop_finished_drafts(remaining, updates), remaining)
