"""Row-by-row Python reference implementations of the order-dependent rules, used to verify the Spark plans."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import chain, count
from operator import itemgetter

WHITESPACE_CHARS = "".join(
    char
    for char in map(chr, range(sys.maxunicode))
    if unicodedata.category(char) in ("Zs", "Zl", "Zp")
    or char in "\t\n\v\f\r\N{ZERO WIDTH NO-BREAK SPACE}"
)


def base_slug(name: str) -> str:
    hyphenated = ("-" if char in WHITESPACE_CHARS + "/" else char for char in name)
    valid_chars = (
        x
        for x in hyphenated
        if x not in "<>\"'`%{}|\\^[]" and unicodedata.category(x) != "Cc"
    )
    return "-".join(re.findall("[^-]+", "".join(valid_chars)))


def assign_unique_slugs(names: list[str]) -> list[str]:
    used_slugs = {}
    for base in map(base_slug, names):
        candidates = chain([base], (f"{base}-{suffix}" for suffix in count(1)))
        used_slugs[next(slug for slug in candidates if slug not in used_slugs)] = True
    return list(used_slugs)


def find_connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def match_greedily(requests, used_left=(), used_right=()) -> list:
    """Accept ``(left_key, right_key, ...)`` requests in order, skipping any that reuse a key.

    A null right key never conflicts.
    """
    used_left = set(used_left)
    used_right = set(used_right)
    accepted = []
    for request in requests:
        if request[0] not in used_left and (
            request[1] is None or request[1] not in used_right
        ):
            used_left.add(request[0])
            used_right.add(request[1])
            accepted.append(request)
    return accepted


def parse_price(text: str) -> Decimal | None:
    """Parse a price, rounding half away from zero. Return None if it is out of range for a price column."""
    if not 1e-9 < abs(float(text)) < 1e9:
        return Decimal(0) if abs(float(text)) < 1 else None
    rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return abs(rounded) if 0 <= rounded < 10**8 else None


def parse_row(row: dict) -> dict:
    a, b, c, d, _, f, g, *_, last = (
        (text or "").strip(WHITESPACE_CHARS) for text in (row["cells"] + [""] * 12)[:12]
    )
    fields = {"sku": b, "parent_sku": a, "name": c}
    delta = d
    price = f
    if row["sheet"] == "products":
        fields = {"sku": a, "name": b, "ready_for_sale": c == "Y", "short_desc": d}
        delta = g
        price = last
    hex_match = re.match("[+-]?0[xX][0-9a-fA-F]+", delta)
    decimal_match = re.match("[+-]?[0-9]+", delta)
    price_match = re.match(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", price)
    delta = (
        int(hex_match[0], 16)
        if hex_match
        else int(decimal_match[0]) if decimal_match else 0
    )
    return (
        row
        | fields
        | {"delta": delta, "price": parse_price(price_match[0] if price_match else "0")}
    )


class InventorySync:
    """Reference inventory sync. Records each row's outcome, stock before and after, and cell patches in ``rows``."""

    def __init__(self, feed, products, variants, sheets=("products", "variants")):
        self.products = {product["sku"]: dict(product) for product in products}
        self.variants = {variant["sku"]: dict(variant) for variant in variants}
        sku_by_id = {product["id"]: product["sku"] for product in products}
        for variant in self.variants.values():
            variant["parent_sku"] = sku_by_id.get(variant["product_id"])
        defaults = {"outcome": "blank", "stock_before": None, "stock_after": None}
        sheet_rows = (row for row in feed if row["sheet"] in ("products", "variants"))
        self.rows = [
            parse_row(row) | defaults | {"patches": {}}
            for row in sorted(sheet_rows, key=itemgetter("row_no"))
        ]
        self.created, self.rollups = [], []
        for run_at in sorted({row["run_at"] for row in feed}):
            rows_with_sku = [
                row for row in self.rows if row["run_at"] == run_at and row["sku"]
            ]
            product_rows = [row for row in rows_with_sku if row["sheet"] == "products"]
            if "products" in sheets:
                self._products(
                    product_rows,
                    {
                        row.get("parent_sku")
                        for row in self.rows
                        if row["run_at"] == run_at
                    },
                )
            if "variants" in sheets:
                self._variants(
                    [row for row in rows_with_sku if row["sheet"] == "variants"],
                    product_rows,
                    run_at,
                )

    def _products(self, rows, parent_skus):
        latest_by_sku = {row["sku"]: row for row in rows}
        for row, slug in zip(
            latest_by_sku.values(),
            assign_unique_slugs([row["name"] for row in latest_by_sku.values()]),
        ):
            row.update(
                slug=slug, delta=0 if row["sku"] in parent_skus else row["delta"]
            )
        for row, merged in self._merge(
            self.products,
            rows,
            ("name", "ready_for_sale", "short_desc", "price", "slug"),
        ):
            row["patches"] = {"G": "0", "H": str(merged["stock_after"])}
        self.created += [
            row for row in latest_by_sku.values() if row["outcome"] == "inserted"
        ]

    def _variants(self, rows, product_rows, run_at):
        for row in rows:
            if parent := self.products.get(row["parent_sku"]):
                row.update(
                    product_id=parent.get("id"),
                    price=parent["price"] if row["price"] == 0 else row["price"],
                )
            else:
                row["outcome"] = "orphan"
        totals = Counter()
        for row, merged in self._merge(
            self.variants, rows, ("name", "price", "parent_sku", "product_id")
        ):
            row["patches"] = {
                "D": "0",
                "E": str(merged["stock_after"]),
                "F": f"{merged['price'].normalize():f}",
            }
            if row is merged:
                totals[row["parent_sku"]] += row["stock_after"]
        totals = {sku: total for sku, total in totals.items() if total < 2**31}
        for sku, total in totals.items():
            self.products[sku].update(stock_count=total, updated_at=run_at)
            self.rollups.append((run_at, sku, total))
        for row in product_rows:
            if row["sku"] in totals:
                row["patches"]["H"] = str(totals[row["sku"]])

    @staticmethod
    def _merge(table, rows, fields):
        non_orphan_rows = [row for row in rows if row["outcome"] != "orphan"]
        latest_by_sku = {row["sku"]: row for row in non_orphan_rows}
        for row in non_orphan_rows:
            stock_before = table.get(row["sku"], {}).get("stock_count", 0)
            if row is not latest_by_sku[row["sku"]]:
                row["outcome"] = "superseded"
            elif len(row["sku"]) > 100 or len(row["name"]) > 255:
                row["outcome"] = "too_long"
            elif row["price"] is None:
                row["outcome"] = "bad_price"
            elif not 0 <= stock_before + row["delta"] < 2**31:
                row["outcome"] = "bad_stock"
            else:
                outcome = "updated" if row["sku"] in table else "inserted"
                row.update(
                    outcome=outcome,
                    stock_before=stock_before,
                    stock_after=stock_before + row["delta"],
                )
                values = {field: row[field] for field in ("sku", *fields)}
                table.setdefault(row["sku"], {}).update(
                    values, stock_count=row["stock_after"], updated_at=row["run_at"]
                )
        merged = {
            sku: row
            for sku, row in latest_by_sku.items()
            if row["stock_after"] is not None
        }
        return [(row, merged[row["sku"]]) for row in rows if row["sku"] in merged]


DAY = timedelta(hours=24)
PROMPTED_FIELDS = ("sku", "name", "category", "price", "stock", "description")
BUTTONS = ("skip", "done", "confirm", "reject", "cancel", "restart", "pause", "resume")
STEPS = (*PROMPTED_FIELDS, "specs", "images", "confirm")


def group_events_by_user(updates) -> dict[int, list[dict]]:
    """Group deduplicated workflow events by user, ordered by send time."""
    by_user = defaultdict(list)
    for update in sorted(
        {row["update_id"]: row for row in updates}.values(),
        key=itemgetter("sent_at", "update_id"),
    ):
        event = None
        if update["kind"] == "message":
            is_reply = update["reply_to_user_id"] == update["bot_id"]
            event = "next" if is_reply else {"add": "start"}.get(update["command"])
        elif update["kind"] == "callback" and update["button"] in BUTTONS:
            event = update["button"]
        if event and update["user_id"] is not None:
            by_user[update["user_id"]].append(update | {"event": event})
    return by_user


class Draft:
    def __init__(self, state="init", **content):
        self.state = state
        self.before_pause = None
        self.events = []
        self.met = []
        self.content = (
            dict.fromkeys(PROMPTED_FIELDS) | {"specs": [], "file_ids": []} | content
        )

    def is_over_at(self, event) -> bool:
        expired = self.events and event["sent_at"] - self.events[-1]["sent_at"] >= DAY
        return expired or self.state in ("completed", "cancelled")

    def take(self, event) -> None:
        self.events.append(event)
        self.met.append(self.state)
        text = event["text"]
        patterns = {"price": r"[+-]?[0-9]+(\.[0-9]+)?", "stock": "[+-]?[0-9]+"}
        match event["event"], self.state:
            case "start", "init":
                self.state = "sku"
            case "next", "specs" if text:
                self.content["specs"].append(text)
            case "next", "images" if (
                event["file_id"] is not None and len(self.content["file_ids"]) < 5
            ):
                self.content["file_ids"].append(event["file_id"])
            case "next", field if field in PROMPTED_FIELDS and re.fullmatch(
                patterns.get(field, "(?s).+"), text or ""
            ):
                self.content[field], self.state = text, STEPS[STEPS.index(field) + 1]
            case ("skip", "description") | ("skip" | "done", "specs" | "images"):
                self.state = STEPS[STEPS.index(self.state) + 1]
            case "confirm", "confirm":
                self.state = "completed"
            case ("reject", "confirm") | ("cancel", _):
                self.state = "cancelled"
            case "restart", _:
                self.state, self.content = "sku", Draft().content
            case "pause", state if state != "paused":
                self.state, self.before_pause = "paused", state
            case "resume", "paused":
                self.state = self.before_pause


def build_drafts(events) -> list[Draft]:
    drafts = []
    for event in events:
        if not drafts or drafts[-1].is_over_at(event):
            drafts.append(Draft())
        drafts[-1].take(event)
    return drafts


def build_draft_rows(updates) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "draft_no": draft_no,
            "state": draft.state,
            **draft.content,
        }
        | {
            "first_at": draft.events[0]["sent_at"],
            "last_at": draft.events[-1]["sent_at"],
        }
        for user_id, events in group_events_by_user(updates).items()
        for draft_no, draft in enumerate(build_drafts(events), 1)
    ]
