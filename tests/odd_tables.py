"""Edge-case shop data: nulls, ties, skewed keys, overflows, malformed JSON and orphaned foreign keys.

All data, including the emails, chat messages and malformed strings, is synthetic.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal

from stockloom.schema import ORDER_STATUSES, PAYMENT_STATUSES, SHIPPING_STATUSES
from tests.support import NOW, at

INT_MAX = 2**31 - 1
BOT_ID = 9
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

NAMES = [
    "Bowl",
    "Bowl",
    "Bowl 1",
    "bowl",
    "Bowl/2",
    "",
    "%",
    f"貓{IDEOGRAPHIC_SPACE}砂 🐾",
    'a "b"\n\\c',
    "🐾" * 255,
]
DELTAS = [
    "1",
    "2",
    "+7",
    "-1",
    "-3.9",
    "-40",
    "12abc",
    "1,200",
    "1e3",
    "0x10",
    "-0X0a",
    "0x",
    "$5",
    "",
    None,
    "-0.9",
    "- 4",
    "\N{MINUS SIGN}4",
    "４",
    str(INT_MAX),
    str(-INT_MAX - 1),
    "-" + "9" * 400,
    "0x" + "f" * 30,
]
PRICES = [
    "20.50",
    "200",
    "0",
    "",
    None,
    ".5",
    "5.",
    "1e3",
    "1.005",
    "1,200",
    "$5",
    "-0.004",
    "-0.005",
    "499e",
    "99999999.994",
    "99999999.995",
    "-1e30",
    "1e999",
    "0e999",
    "1e-999999999",
    "0.00001e7",
]
SPECS = [
    None,
    "null",
    "[]",
    "[null]",
    "[{}]",
    '[{"spec_name": "12", "spec_value": "{true}"}]',
    '[{"spec_name": "a", "spec_value": " b ", "unit": 1}, {"spec_name": null}]',
    "",
    "{}",
    "7",
    '"x"',
    '["a:b"]',
    '[{"spec_value": 5}]',
    '[{"spec_name": ["a"]}]',
    "[[]]",
    "[{",
    "[] []",
    "[]}",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "7",
    '{"type": "user.created"',
    "{'type': 'user.created'}",
    "{} {}",
    '{}, "x": {}',
    '{"type": true}',
    '{"object": -1.5e3}',
    '{"data": {"last_name": {}}}',
    '{"type": 5}',
    '{"data": "x"}',
    '{"data": ""}',
    '{"data": []}',
    '{"data": {"id": 7}}',
    '{"timestamp": "5"}',
    '{"timestamp": 1.0}',
    '{"timestamp": 9223372036854775808}',
    '{"data": {"email_addresses": {}}}',
    '{"data": {"email_addresses": ["a"]}}',
    '{"data": {"email_addresses": [{"verification": {"status": true}}]}}',
    "{}",
    ' {"type": "user.created", "data": null} ',
    '{"type": "user.created", "extra": [1, {"a": "b"}]}',
]
TEXT_REPLIES = {
    "sku": ["p-1", "new-1", "new-2", "new-3", " new-4", "new-5", "new-6", "s" * 101],
    "name": ["Lead", "牽繩", " "],
    "category": ["walking", "toys"],
    "price": ["29.99", "+5", "007", "1.005", "-0.004", "-1", "99999999.995"],
    "stock": ["3", "0", "+12", "40", "-0", "-1", "9" * 45],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = _generate_catalog_tables(rng)
    skus = [row["sku"] for row in tables["products"]]
    variant_skus = [row["sku"] for row in tables["product_variants"]]
    tables |= (
        _generate_order_tables(rng)
        | _generate_account_tables(rng)
        | _generate_chat_tables(rng)
        | {
            "feed_rows": _generate_feed_rows(rng, skus, variant_skus),
            "media_files": _files(
                rng, skus[:8] + skus[-3:] + variant_skus[:6] + variant_skus[-3:]
            ),
        }
    )
    return tables | _generate_fulfilment_tables(rng)


def _generate_catalog_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    skus = [f"p-{number}" for number in range(1, 58)] + ["P-1", "plain", "-lead"]
    products = [
        {
            "id": product_id,
            "uuid": f"u{product_id}",
            "sku": sku,
            "name": choice(NAMES),
            "price": Decimal(choice(["0", "20.50", "200"])),
            "original_price": choice([None, Decimal("99999999.99")]),
            "category": choice([None, "", "toys", "Toys", "beds"]),
            "stock_count": choice([0, 3, 10, INT_MAX]),
            "specs": (
                SPECS[product_id % len(SPECS)] if product_id > 20 else choice(SPECS[:7])
            ),
            "created_at": at(days=-choice([1, 2, 45, 200, 400])),
            "ready_for_sale": product_id % 5 != 0,
            "full_desc": choice([None, "long\r\ntext \N{LINE SEPARATOR}" * 900]),
            "short_desc": choice([None, "", "short"]),
            "slug": choice([None, "", "old"]),
        }
        for product_id, sku in enumerate(skus, 1)
    ]
    variants = [
        {
            "id": variant_id,
            "product_id": choice([1, 1, 61, 63, *range(2, 16), 55, 60]),
            "sku": sku,
            "name": choice(
                ["S", "s", "", "🐾", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"]
            ),
            "stock_count": choice([0, 1, 4, 4, 9, INT_MAX]),
            "price": Decimal(choice(["0", "9.90"])),
            "uuid": choice([None, "", "same", f"v{variant_id}"]),
            "created_at": at(days=-choice([1, 400])),
        }
        for variant_id, sku in enumerate(
            [f"v-{number}" for number in range(47)] + ["p-2", "plain", "-lead"], 1
        )
    ]
    folders = ["p-1", "P-1", "p-1-s", "p-2", "v-1", "other"]
    urls = [
        f"https://media.example/products/{folder}/{file}.jpg"
        for folder in folders
        for file in "abcd"
    ]
    urls += [
        "https://elsewhere.example/p-1/a.jpg",
        "https://media.example/products/p-1",
    ]
    image_links = [
        {
            "id": link_id,
            "entity_type": choice(["product", "product_variant"]),
            "entity_id": choice([1, 1, 1, 61, 62, *range(2, 14)]),
            "image_id": rng.randint(1, 75),
            "is_primary": rng.random() < 0.4,
            "sort_order": choice([None, -1, 0, 0, 1, INT_MAX]),
            "alt_text": choice([None, "alt"]),
        }
        for link_id in range(1, 130)
    ]
    images = [{"id": image_id, "url": choice(urls)} for image_id in range(1, 70)]
    return {
        "products": products,
        "product_variants": variants,
        "images": images,
        "image_entities": image_links,
    }


def _generate_order_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    times = [
        None,
        at(days=-30),
        at(days=-30, microseconds=-1),
        at(days=2),
        at(days=-59),
        at(days=-60),
        at(days=-21000),
    ]
    orders = [
        {
            "id": order_id,
            "order_number": order_id // 2 if order_id < 6 else order_id,
            "status": choice(ORDER_STATUSES),
            "currency": choice(["TWD", "TWD", "USD", ""]),
            "subtotal": Decimal(choice(["0", "120.50", "9999999999.99"])),
            "discount_total": Decimal(choice(["0", "500"])),
            "shipping_total": Decimal(choice(["0", "0", "60"])),
            "email": choice(
                [
                    "a@x.example",
                    " A@x.example ",
                    "É@x.example",
                    "é@x.example",
                    "b@x.example\t",
                    "a@b",
                ]
            ),
            "created_at": choice([*times, at(hours=-rng.randrange(3000))]),
        }
        for order_id in range(1, 120)
    ]
    items = [
        {
            "id": item_id,
            "order_id": choice([7, rng.randint(1, 125), rng.randint(1, 125)]),
            "product_id": choice([1, 99, *(rng.randint(1, 30) for _ in range(4))]),
            "variant_id": choice([None, 999, rng.randint(1, 20), rng.randint(1, 20)]),
            "unit_price": Decimal(choice(["0", "0.01", "35.90", "99999999.99"])),
            "quantity": choice([1, 1, 2, 3]) if item_id > 3 else INT_MAX,
        }
        for item_id in range(1, 600)
    ]
    return {"shop_orders": orders, "order_items": items}


def _generate_fulfilment_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    payloads = [
        *MALFORMED_BODIES,
        "[1,]",
        "NaN",
        "01",
        '"\t"',
        '"a,]"',
        '{"a": 1, "a": 2}',
        " ",
        *[None] * 80,
    ]
    timestamps = [
        None,
        NOW,
        at(microseconds=-1),
        *(at(minutes=-50 * step) for step in range(1, 9)),
    ]
    addresses = [
        {
            "id": address_id,
            "kind": choice(["shipping", "billing", "shipping", "Billing", None]),
            "updated_at": updated_at,
        }
        for address_id, updated_at in enumerate(
            [None, at(days=-90), at(days=-91), at(days=-300)] * 10
        )
    ]
    payments = [
        {
            "id": payment_id,
            "order_id": choice([None, 7, *(rng.randint(1, 125) for _ in range(4))]),
            "status": choice([None, "Captured", *PAYMENT_STATUSES, *["captured"] * 6]),
            "currency": choice([None, "USD", *["TWD"] * 6]),
            "amount_captured": choice(
                [None, *map(Decimal, ["120.50", "-120.50", "60", "9999999999.99"])]
            ),
            "raw_response": payloads[payment_id % len(payloads)],
        }
        for payment_id in range(300)
    ]
    shipments = [
        {
            "id": shipment_id,
            "order_id": rng.randint(1, 125),
            "address_id": choice([None, 99, *range(30)]),
            "status": choice([None, "lost", *SHIPPING_STATUSES, *["delivered"] * 9]),
            "carrier": choice([None, "", "Post", *["post"] * 6]),
            "tracking_number": choice(
                [None, "N/A", f"T{shipment_id}", f"T{shipment_id}"]
            ),
            "carrier_payload": choice(payloads),
            **{
                column: choice(timestamps)
                for column in ("eta", "shipped_at", "delivered_at")
            },
        }
        for shipment_id in range(400)
    ]
    return {"addresses": addresses, "payments": payments, "shipments": shipments}


def _generate_feed_rows(
    rng: random.Random, skus: list[str], variant_skus: list[str]
) -> list[dict]:
    choice = rng.choice
    feed_skus = [
        *skus[:25],
        *(f"n-{number}" for number in range(12)),
        "",
        None,
        f"{IDEOGRAPHIC_SPACE}p-3\n",
        "x" * 101,
        "🐾" * 100,
    ]
    feed_variant_skus = [
        *variant_skus[:25],
        *(f"w-{number}" for number in range(12)),
        "",
        " v-1 ",
        "y" * 101,
    ]
    names = [*NAMES, "n" * 256]

    def sample_delta_and_price():
        return choice([choice(DELTAS), choice(DELTAS[:5])]), choice(
            [choice(PRICES), choice(PRICES[:4])]
        )

    def make_product_cells():
        delta, price = sample_delta_and_price()
        cells = [
            choice(feed_skus),
            choice(names),
            choice(["Y", " Y", "y", None]),
            choice(["short", "", "a,b\r"]),
            "",
            None,
        ]
        return [
            *cells,
            delta,
            "007",
            "",
            "",
            "",
            price,
            *["note"] * choice([0, 1, 300]),
        ]

    def make_variant_cells():
        delta, price = sample_delta_and_price()
        return [
            choice([*feed_skus[:6], *feed_skus[25:29], "gone", ""]),
            choice(feed_variant_skus),
            choice(names),
            delta,
            "1",
            price,
            "note",
        ]

    sheets = [
        (30, "products"),
        (30, "variants"),
        (60, "products"),
        (60, "variants"),
        (90, "variants"),
        (120, "notes"),
    ]
    return [
        {
            "run_at": at(minutes=minutes),
            "sheet": sheet,
            "row_no": row_no,
            "cells": (
                make_variant_cells() if sheet == "variants" else make_product_cells()
            )[: choice([0, 1, 2, *[400] * 14])],
        }
        for minutes, sheet in sheets
        for row_no in range(2, 110)
    ]


def _files(rng: random.Random, skus: list[str]) -> list[dict]:
    folders = [
        *skus,
        "shoot/p-1",
        "shoot 2/p-1",
        "shoot-1/p-1",
        "_old/.修圖/v-1",
        "p-1/raw",
        "gone-",
        "a%20b [1]*",
    ]
    names = [
        "2.jpg",
        "10.jpg",
        "A.PNG",
        "_3.Jpeg",
        ".webp",
        "主圖 1.webp",
        "notes.txt",
        "x.jpg\n",
        "jpg",
    ]
    paths = [
        "root.jpg",
        *(
            f"{folder}/{name}"
            for folder in sorted(set(folders))
            for name in rng.sample(names, 4)
        ),
    ]
    files = []
    for path in paths:
        content = rng.choice([b"", b"same", rng.randbytes(40), rng.randbytes(9000)])
        is_readable = rng.random() < 0.85
        files.append(
            {
                "path": path,
                "size_bytes": len(content),
                "modified_at": NOW,
                "content": content if is_readable else None,
            }
        )
    return files


def _generate_account_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    emails = [
        "a@x.example",
        "A@X.example",
        "",
        "É@x.example",
        *(f"m{number}@x.example" for number in range(70)),
    ]
    users = [
        {
            "id": user_id,
            "email": choice([email, email, email, None]),
            "deleted_at": choice([None, None, NOW]),
            "auth_provider": choice(["clerk", "clerk", None]),
            "auth_provider_id": choice(
                [None, "", "user_1", f"user_{user_id}", f"user_{user_id}"]
            ),
        }
        for user_id, email in enumerate(emails[:16], 1)
    ]

    def make_email_address():
        verification = choice(
            [None, {}, {"status": "verified"}, {"status": "Verified"}]
        )
        return choice(
            [
                None,
                {},
                *[{"email_address": choice(emails), "verification": verification}] * 9,
            ]
        )

    def make_event_body():
        user_data = {
            "id": choice([None, "", *[f"user_{rng.randrange(110)}"] * 12]),
            "first_name": choice([None, "", "Aru"]),
            "last_name": choice([None, "", "歐"]),
            "created_at": choice(
                [None, 0, -1, 1751328000123, 2**63 - 1, 253402300800000]
            ),
            "updated_at": choice(
                [None, -62135596800000, -62135596800001, 253402300799999]
            ),
            "email_addresses": choice(
                [
                    None,
                    [],
                    *[[make_email_address()]] * 6,
                    [make_email_address(), make_email_address()],
                ]
            ),
        }
        return json.dumps(
            {
                "type": choice(["user.updated", None, *["user.created"] * 9]),
                "data": user_data,
            }
        )

    bodies = [*MALFORMED_BODIES, *(make_event_body() for _ in range(170))]
    events = [
        {
            "delivery_id": delivery_id,
            "received_at": at(minutes=20 * rng.randrange(40)),
            "body": body,
        }
        for delivery_id, body in enumerate(bodies)
    ]
    return {"shop_users": users, "user_events": events + rng.sample(events, 25)}


def _generate_chat_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    noise_updates = [
        *(
            {"kind": "callback", "button": button}
            for button in ("pause", "pause", "resume", "restart", "cancel", "Done")
        ),
        *(
            {"kind": "message", "reply_to_user_id": BOT_ID, "text": text}
            for text in (None, "", "abc", "5\n", "٣", "1.")
        ),
        {"kind": "edited_message", "command": "add", "reply_to_user_id": BOT_ID},
        {"kind": "message", "command": "Add", "button": "cancel"},
        {
            "kind": "message",
            "command": "add",
            "reply_to_user_id": BOT_ID,
            "text": "/add",
        },
        {"kind": "message", "reply_to_user_id": 77, "text": "hello"},
    ]

    def make_reply(**content):
        return {"kind": "message", "reply_to_user_id": BOT_ID, **content}

    def make_callback(*buttons):
        return {"kind": "callback", "button": choice(buttons)}

    def generate_dialogue():
        yield {"kind": "message", "command": "add"}
        yield from (
            make_reply(text=choice(answers + answers[:3] * 2))
            for answers in TEXT_REPLIES.values()
        )
        yield choice([make_reply(text="soft"), make_callback("skip")])
        yield from (
            make_reply(text=choice(["a:1", "a:2", "b:1:2", "whole", ":"]))
            for _ in range(rng.randrange(4))
        )
        yield make_callback("done", "skip")
        yield from (
            make_reply(file_id=choice([None, "", "f1", "f2", "f3"]))
            for _ in range(choice([0, 2, 8]))
        )
        yield make_callback("done", "skip")
        yield make_callback("confirm", "confirm", "confirm", "reject")

    updates = []
    for user_id, dialogue_count in [
        (1, 14),
        (None, 1),
        *((user_id, 3) for user_id in range(2, 24)),
    ]:
        seconds = choice([0, 60, 90_000])
        last_prompt_id = 500
        for step in [
            step for _ in range(dialogue_count) for step in generate_dialogue()
        ][choice([0, 0, 3, 7]) : choice([None, -2, -9])]:
            for content in choice(
                [
                    *[[step]] * 16,
                    [choice(noise_updates), step],
                    [make_callback("pause"), make_callback("resume"), step],
                ]
            ):
                seconds += choice([*[0, 5, 900] * 20, 86_399, 86_400])
                delay = choice([*[0] * 30, -7200, 4000, 50_000, 86_399, 86_400])
                reply_to_id = choice([*[last_prompt_id] * 40, None, 1])
                prompt_id = choice([*[len(updates)] * 9, None])
                last_prompt_id = last_prompt_id if prompt_id is None else prompt_id
                timestamps = {
                    "sent_at": at(seconds=seconds),
                    "received_at": at(seconds=seconds + delay),
                }
                sender = {
                    "user_id": user_id,
                    "chat_id": choice([user_id or 0, user_id or 0, -5]),
                    "bot_id": BOT_ID,
                }
                message_ids = {
                    "reply_to_message_id": reply_to_id,
                    "prompt_id": prompt_id,
                }
                updates.append(
                    {
                        "update_id": len(updates),
                        **timestamps,
                        **sender,
                        **message_ids,
                        **content,
                    }
                )

    def make_session_state(fsm_state):
        product = {
            "sku": choice([*TEXT_REPLIES["sku"], *TEXT_REPLIES["sku"], "", 5]),
            "name": choice([*TEXT_REPLIES["name"] * 4, None]),
            "category": "toys",
            "description": choice([None, "", "soft"]),
            "price": choice(
                [None, 1.005, 1.005, 12, 30.5, 1e-9, -0.004, -1, 1e40, "5"]
            ),
            "stock": choice([None, 0, 3, 3, 7, 8, 9, -1, 2.0, 2**31]),
        }
        specs = choice(
            [None, *[["a:1", "b", "a:2", None, "c:1:2", ":x"]] * 5, [], [1], "a:1"]
        )
        file_ids = choice(
            [
                None,
                [],
                ["f1", "f1", None],
                [f"f{number}" for number in range(4)],
                ["f"] * 7,
            ]
        )
        return json.dumps(
            {
                "product": product,
                "specs": specs,
                "image_file_ids": file_ids,
                "fsm_state": fsm_state,
            }
        )

    incomplete_states = [
        "init",
        "sku",
        "category",
        "price",
        "specs",
        "specs",
        "images",
        "images",
        "confirm",
        "paused",
        "cancelled",
        5,
    ]
    states = [
        *(make_session_state(choice(incomplete_states)) for _ in range(20)),
        "{}",
        "[]",
        "oops",
        '"completed"',
        '{"product": 1, "specs": {}}',
    ]
    states += [make_session_state("completed") for _ in range(50)]
    sessions = [
        {
            "id": 2 * user_id,
            "user_id": user_id,
            "chat_id": user_id,
            "session_type": "other" if user_id % 7 == 0 else "add_product",
            "state": state_json,
            "expires_at": at(seconds=choice([0, 60, 86_400, 200_000, 200_000])),
            "expected_reply_message_id": choice([None, 500, 500, 1]),
        }
        for user_id, state_json in enumerate(states, 1)
    ]
    return {
        "chat_updates": updates + rng.sample(updates, 40),
        "user_sessions": sessions,
    }
