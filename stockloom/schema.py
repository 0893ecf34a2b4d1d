"""Single source of truth for the shop's tables: columns, defaults, checks, unique keys and foreign keys.

Reader schemas and all ``operators.integrity`` rules are derived from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

PRODUCT = "product"
VARIANT = "product_variant"
SIGN_IN_PROVIDER = "clerk"
DRAFT_SESSION = "add_product"

# Allowed values for enum columns.
ADDRESS_KINDS = ("shipping", "billing")
ENTITY_TYPES = (PRODUCT, VARIANT)
ORDER_STATUSES = (
    "pending_payment",
    "paid",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "refunded",
)
PAYMENT_STATUSES = ("initiated", "authorized", "captured", "failed", "refunded")
SHIPPING_STATUSES = (
    "pending_label",
    "label_purchased",
    "in_transit",
    "out_for_delivery",
    "delivered",
    "delivery_failed",
    "returned",
)

PRICE = "decimal(10,2)"
AMOUNT = "decimal(12,2)"
MAX_SKU_LENGTH = 100
MAX_NAME_LENGTH = 255

# Default expressions that read the write timestamp from the ``written_at`` column.
WRITE_TIME_EXPR = "written_at"
ONE_DAY_AFTER_WRITE_EXPR = (
    "timestamp_micros(unix_micros(written_at) + 24 * 3600 * 1000000L)"
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL expression; ``pattern`` must match the whole value."""

    name: str
    type: str
    required: bool = False
    default: str | None = None
    max_length: int | None = None
    minimum: int | None = None
    allowed: tuple[str, ...] = ()
    pattern: str | None = None
    is_json: bool = False


@dataclass(frozen=True)
class DerivedField:
    """A column computed from other columns in the same row. It is not stored, but must fit its declared type."""

    name: str
    type: str
    formula: str


@dataclass(frozen=True)
class ForeignKey:
    """A column referencing the ``id`` of ``parent``. Deleting a parent row either cascades or is restricted."""

    column: str
    parent: str
    cascade: bool = False


@dataclass(frozen=True)
class Table:
    """A table schema and its constraints. Stored tables have the primary key ``id`` in addition to ``unique``."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    derived: tuple[DerivedField, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def max_length(self, column: str) -> int | None:
        return self.fields[self.columns.index(column)].max_length

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _make_audit_fields(required: bool) -> tuple[Field, Field]:
    return (
        Field("created_at", "timestamp", required, default=WRITE_TIME_EXPR),
        Field("updated_at", "timestamp", required, default=WRITE_TIME_EXPR),
    )


_ID = Field("id", "bigint", required=True)
_SKU = Field("sku", "string", required=True, max_length=MAX_SKU_LENGTH)
_NAME = Field("name", "string", required=True, max_length=MAX_NAME_LENGTH)
_STOCK = Field("stock_count", "int", required=True, default="0", minimum=0)
_RESERVED = Field("reserved_count", "int", required=True, default="0", minimum=0)

LINE_TOTAL = DerivedField("line_total", PRICE, "unit_price * quantity")
GRAND_TOTAL = DerivedField(
    "grand_total", AMOUNT, "subtotal - discount_total + shipping_total + tax_total"
)

PRODUCTS = Table(
    "products",
    (
        _ID,
        Field("uuid", "string", required=True),
        _SKU,
        _NAME,
        Field("price", PRICE, required=True, minimum=0),
        Field("original_price", PRICE, minimum=0),
        Field("category", "string", max_length=100),
        _STOCK,
        Field("specs", "string", default="'[]'", is_json=True),
        *_make_audit_fields(required=True),
        Field("ready_for_sale", "boolean", required=True, default="false"),
        Field("full_desc", "string"),
        _RESERVED,
        Field("short_desc", "string"),
        Field("slug", "string"),
    ),
    unique=(("sku",), ("uuid",)),
)

PRODUCT_VARIANTS = Table(
    "product_variants",
    (
        _ID,
        Field("product_id", "bigint", required=True),
        _NAME,
        _STOCK,
        _RESERVED,
        _SKU,
        *_make_audit_fields(required=True),
        Field("price", PRICE, required=True, default="0", minimum=0),
        Field("uuid", "string"),
    ),
    unique=(("sku",),),
    foreign_keys=(ForeignKey("product_id", "products", cascade=True),),
)

PRODUCT_SPECS = Table(
    "product_specs",
    (
        _ID,
        Field("product_id", "bigint", required=True),
        Field("spec_name", "string", required=True, max_length=100),
        Field("spec_value", "string", required=True, max_length=255),
        Field("sort_order", "int", default="0"),
        *_make_audit_fields(required=True),
    ),
    unique=(("product_id", "spec_name"),),
    foreign_keys=(ForeignKey("product_id", "products", cascade=True),),
)

IMAGES = Table(
    "images",
    (_ID, Field("url", "string", required=True), *_make_audit_fields(required=True)),
)

IMAGE_ENTITIES = Table(
    "image_entities",
    (
        _ID,
        Field("entity_id", "bigint", required=True),
        Field("alt_text", "string", max_length=255),
        Field("is_primary", "boolean", required=True, default="false"),
        Field("sort_order", "int", default="0"),
        *_make_audit_fields(required=True),
        Field("image_id", "bigint", required=True),
        Field(
            "entity_type",
            "string",
            required=True,
            default=f"'{PRODUCT}'",
            allowed=ENTITY_TYPES,
        ),
    ),
    foreign_keys=(ForeignKey("image_id", "images", cascade=True),),
)

SHOP_ORDERS = Table(
    "shop_orders",
    (
        _ID,
        Field("order_number", "bigint", required=True),
        Field(
            "status",
            "string",
            required=True,
            default="'pending_payment'",
            allowed=ORDER_STATUSES,
        ),
        Field("currency", "string", required=True, default="'TWD'"),
        Field("subtotal", AMOUNT, required=True),
        Field("discount_total", AMOUNT, required=True, default="0"),
        Field("shipping_total", AMOUNT, required=True, default="0"),
        Field("tax_total", AMOUNT, required=True, default="0"),
        Field("email", "string", required=True, pattern=r"[^@]+@[^@]+\.[^@]+"),
        *_make_audit_fields(required=False),
    ),
    derived=(GRAND_TOTAL,),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        _ID,
        Field("order_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("variant_id", "bigint"),
        Field("name", "string", required=True),
        Field("image_url", "string"),
        Field("unit_price", PRICE, required=True),
        Field("quantity", "int", required=True, minimum=1),
        Field("metadata", "string", is_json=True),
    ),
    foreign_keys=(
        ForeignKey("order_id", "shop_orders", cascade=True),
        ForeignKey("product_id", "products"),
        ForeignKey("variant_id", "product_variants"),
    ),
    derived=(LINE_TOTAL,),
)

ADDRESSES = Table(
    "addresses",
    (
        _ID,
        Field("kind", "string", required=True, allowed=ADDRESS_KINDS),
        Field("name", "string", required=True),
        Field("phone", "string"),
        Field("address_line_1", "string", required=True),
        Field("address_line_2", "string"),
        Field("city", "string", required=True),
        Field("state_province", "string"),
        Field("postal_code", "string", required=True),
        Field("country", "string", required=True, default="'TW'"),
        *_make_audit_fields(required=False),
    ),
)

PAYMENTS = Table(
    "payments",
    (
        _ID,
        Field("order_id", "bigint", required=True),
        Field("provider", "string", required=True),
        Field("provider_txn_id", "string"),
        Field(
            "status",
            "string",
            required=True,
            default="'initiated'",
            allowed=PAYMENT_STATUSES,
        ),
        Field("currency", "string", required=True),
        Field("amount_authorized", AMOUNT),
        Field("amount_captured", AMOUNT),
        Field("captured_at", "timestamp"),
        Field("raw_response", "string", is_json=True),
        *_make_audit_fields(required=False),
    ),
    foreign_keys=(ForeignKey("order_id", "shop_orders", cascade=True),),
)

SHIPMENTS = Table(
    "shipments",
    (
        _ID,
        Field("order_id", "bigint", required=True),
        Field("address_id", "bigint", required=True),
        Field(
            "status",
            "string",
            required=True,
            default="'pending_label'",
            allowed=SHIPPING_STATUSES,
        ),
        Field("carrier", "string", required=True),
        Field("service_level", "string", required=True),
        Field("tracking_number", "string"),
        Field("tracking_url", "string"),
        Field("shipping_cost", AMOUNT, required=True),
        Field("insurance_cost", AMOUNT, default="0"),
        Field("weight_kg", "decimal(8,3)", default="0"),
        Field("dimensions_cm", "string", is_json=True),
        Field("eta", "timestamp"),
        Field("shipped_at", "timestamp"),
        Field("delivered_at", "timestamp"),
        Field("carrier_payload", "string", is_json=True),
        *_make_audit_fields(required=False),
    ),
    unique=(("tracking_number",),),
    foreign_keys=(
        ForeignKey("order_id", "shop_orders", cascade=True),
        ForeignKey("address_id", "addresses"),
    ),
)

SHOP_USERS = Table(
    "shop_users",
    (
        _ID,
        Field("name", "string", required=True),
        Field("email", "string"),
        *_make_audit_fields(required=False),
        Field("deleted_at", "timestamp"),
        Field(
            "auth_provider",
            "string",
            default=f"'{SIGN_IN_PROVIDER}'",
            allowed=(SIGN_IN_PROVIDER,),
        ),
        Field("auth_provider_id", "string"),
    ),
    unique=(("email",),),
)

USER_SESSIONS = Table(
    "user_sessions",
    (
        _ID,
        Field("chat_id", "bigint", required=True),
        Field("user_id", "bigint", required=True),
        Field(
            "session_type",
            "string",
            required=True,
            default=f"'{DRAFT_SESSION}'",
            max_length=50,
        ),
        Field("state", "string", required=True, default="'{}'", is_json=True),
        *_make_audit_fields(required=True),
        Field(
            "expires_at", "timestamp", required=True, default=ONE_DAY_AFTER_WRITE_EXPR
        ),
        Field("expected_reply_message_id", "bigint"),
    ),
    unique=(("user_id", "session_type"),),
)

# Listed in dependency order: each table comes after the tables it references.
STORED_TABLES = {
    table.name: table
    for table in (
        PRODUCTS,
        PRODUCT_VARIANTS,
        PRODUCT_SPECS,
        IMAGES,
        IMAGE_ENTITIES,
        SHOP_ORDERS,
        ORDER_ITEMS,
        ADDRESSES,
        PAYMENTS,
        SHIPMENTS,
        SHOP_USERS,
        USER_SESSIONS,
    )
}

# Raw inputs that have not been ingested yet. They have schemas but no constraints.
INPUT_SCHEMAS = {
    "feed_rows": "run_at timestamp, sheet string, row_no bigint, cells array<string>",
    "media_files": "path string, size_bytes bigint, modified_at timestamp, content binary",
    "user_events": "delivery_id bigint, received_at timestamp, body string",
    "chat_updates": (
        "update_id bigint, sent_at timestamp, received_at timestamp, kind string, user_id bigint, "
        "chat_id bigint, message_id bigint, text string, command string, button string, file_id string, "
        "reply_to_message_id bigint, reply_to_user_id bigint, prompt_id bigint, bot_id bigint"
    ),
}

TABLE_SCHEMAS = {
    name: table.ddl for name, table in STORED_TABLES.items()
} | INPUT_SCHEMAS
