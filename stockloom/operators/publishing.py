"""Publish completed drafts as products with their spec rows, images and image links."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stockloom.functions.json_shapes import INTEGER, decode_json, get_json_number
from stockloom.operators.integrity import build_column_rules
from stockloom.operators.joins import lookup_join, force_shuffle_join
from stockloom.operators.keys import (
    PRODUCT_ID_LENGTH,
    assign_ids,
    assign_public_ids,
    get_max_id,
)
from stockloom.operators.media import ImageRows, build_image_rows
from stockloom.operators.merge import with_defaults
from stockloom.operators.ordering import build_ordered_groups
from stockloom.operators.sessions import draft_json_schema, with_state_fields
from stockloom.runtime import run_concurrently, materialize
from stockloom.schema import IMAGE_ENTITIES, PRICE, PRODUCT, PRODUCT_SPECS, PRODUCTS

# A photo sent in the chat only has a file id, so its URL is this prefix followed by that id.
CHAT_FILE_PREFIX = "telegram_file://"

_USER_INPUT_COLUMNS = ("sku", "name", "category", "price", "stock_count")

# A spec line is split at its first colon, or used whole as both name and value. Duplicate names keep the first line.
_SPEC_NAME = "substring_index(line, ':', 1)"
_SPEC_VALUE = "substring(line, instr(line, ':') + 1)"
_ALT_TEXT = "concat(name, ' image ', {number})"

_DETAIL_RULES = {
    "spec_name_too_long": f"exists(spec_lines, line -> length({_SPEC_NAME}) > {PRODUCT_SPECS.max_length('spec_name')})",
    "spec_value_too_long": f"""size(filter(spec_lines, (line, index) ->
        length({_SPEC_VALUE}) > {PRODUCT_SPECS.max_length("spec_value")}
        AND array_position(transform(spec_lines, line -> {_SPEC_NAME}), {_SPEC_NAME}) = index + 1)) > 0""",
    "alt_text_too_long": f"""size(file_ids) > 0
        AND length({_ALT_TEXT.format(number="size(file_ids)")}) > {IMAGE_ENTITIES.max_length("alt_text")}""",
}


def get_stored_submissions(sessions: DataFrame) -> DataFrame:
    """Return completed drafts from the sessions table. A JSON type mismatch yields an empty, invalid draft."""
    completed = (
        with_state_fields(sessions)
        .filter("fsm_state = 'completed'")
        .select("id", "state")
    )
    decoded = decode_json(completed, "state", draft_json_schema(stock=INTEGER), "draft")
    return decoded.withColumn(
        "price", get_json_number("draft.product.price", PRICE)
    ).selectExpr(
        "id AS session_id",
        *(
            f"coalesce(draft.product.{field}, '') AS {field}"
            for field in ("sku", "name", "category")
        ),
        "price",
        "try_cast(coalesce(draft.product.stock, 0) AS int) AS stock_count",
        "coalesce(draft.product.description, '') AS full_desc",
        "coalesce(transform(draft.specs, text -> coalesce(text, '')), array()) AS spec_lines",
        "coalesce(transform(draft.image_file_ids, text -> coalesce(text, '')), array()) AS file_ids",
    )


def get_chat_submissions(drafts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the completed drafts from a replay, keyed by the update that confirmed them.

    Fields set by neither the stored draft nor an event default to empty or 0, as in ``get_stored_submissions``.
    """
    return drafts.filter("state = 'completed'").selectExpr(
        "last_update_id AS update_id",
        *passthrough_columns,
        "user_id",
        "last_at AS completed_at",
        *(f"coalesce({field}, '') AS {field}" for field in ("sku", "name", "category")),
        f"try_cast(coalesce(price, '0') AS {PRICE}) AS price",
        "try_cast(coalesce(stock, '0') AS int) AS stock_count",
        "coalesce(description, '') AS full_desc",
        "transform(specs, text -> coalesce(text, '')) AS spec_lines",
        "transform(file_ids, text -> coalesce(text, '')) AS file_ids",
    )


def validate_submissions(
    submissions: DataFrame, products: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a ``status`` column: ``invalid``, ``sku_taken`` (by a product or earlier valid draft) or ``published``."""
    rules = build_column_rules(PRODUCTS, _USER_INPUT_COLUMNS) | _DETAIL_RULES
    has_violation = " OR ".join(rules.values())
    validated = submissions.selectExpr(
        "*",
        f"NOT ('' IN (sku, name, category) OR {has_violation}) AS valid",
        f"struct({', '.join(order_by)}) AS turn",
    )
    first_per_sku = (
        validated.filter("valid").groupBy("sku").agg(F.min("turn").alias("first_turn"))
    )
    available_skus = first_per_sku.join(
        force_shuffle_join(products), "sku", "left_anti"
    )
    status_expr = "CASE WHEN NOT valid THEN 'invalid' WHEN turn = first_turn THEN 'published' ELSE 'sku_taken' END"
    return lookup_join(validated, force_shuffle_join(available_skus), "sku").selectExpr(
        *submissions.columns, f"{status_expr} AS status"
    )


def build_catalog_rows(
    published: DataFrame, existing_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build new product, spec, image and image link rows from drafts with unique SKUs and a ``published_at``.

    New products are not ready for sale until staff approve them.
    """
    products = existing_tables[PRODUCTS.name]
    links = existing_tables["image_entities"]
    last_id = get_max_id(
        products.select("id"),
        links.filter(f"entity_type = '{PRODUCT}'").select("entity_id"),
    )
    drafts = assign_ids(published, ["published_at", "sku"], last_id)
    published_at = col("published_at")
    new_products, specs, image_rows = run_concurrently(
        drafts.sparkSession,
        lambda: assign_public_ids(
            drafts, "sku", PRODUCT_ID_LENGTH, products.select("uuid")
        ),
        lambda: _build_spec_rows(
            drafts, get_max_id(existing_tables[PRODUCT_SPECS.name].select("id"))
        ),
        lambda: build_image_rows(
            _build_image_entries(drafts),
            ImageRows(existing_tables["images"], links),
            published_at,
        ),
    )
    return image_rows.as_tables() | {
        PRODUCTS.name: with_defaults(new_products, PRODUCTS, published_at),
        PRODUCT_SPECS.name: with_defaults(specs, PRODUCT_SPECS, published_at),
    }


def _build_spec_rows(drafts: DataFrame, last_id: int) -> DataFrame:
    lines = drafts.selectExpr(
        "id AS product_id", "published_at", "posexplode(spec_lines) AS (line_no, line)"
    )
    per_name = lines.groupBy(
        "product_id", "published_at", expr(f"{_SPEC_NAME} AS spec_name")
    )
    first_value = expr(f"min_by({_SPEC_VALUE}, line_no) AS spec_value")
    deduplicated = materialize(
        per_name.agg(F.min("line_no").alias("line_no"), first_value)
    )
    numbered = (
        build_ordered_groups(deduplicated, ["product_id"], ["line_no"])
        .numbered("place")
        .result()
    )
    return assign_ids(
        numbered.withColumn("sort_order", expr("place - 1")),
        ["product_id", "place"],
        last_id,
    )


def _build_image_entries(drafts: DataFrame) -> DataFrame:
    photos = drafts.selectExpr(
        "id", "name", "published_at", "posexplode(file_ids) AS (sort_order, file_id)"
    )
    return photos.selectExpr(
        f"'{PRODUCT}' AS entity_type",
        "id AS entity_id",
        f"concat('{CHAT_FILE_PREFIX}', file_id) AS url",
        f"{_ALT_TEXT.format(number='sort_order + 1')} AS alt_text",
        "sort_order = 0 AS is_primary",
        "sort_order",
        "published_at",
    )
