"""DuckDB reference SQL for the integrity queries, run against views named after the tables."""

_UNIQUE_KEYS = {
    "products.sku": ("sku", True),
    "products.uuid": ("uuid", True),
    "product_variants.sku": ("sku", True),
    "shop_users.email": ("email", True),
    "products.slug": ("slug", False),
    "product_variants.uuid": ("uuid", False),
    "images.url": ("url", False),
    "shop_orders.order_number": ("order_number", False),
    "shop_users.identity": ("auth_provider, auth_provider_id", False),
    "image_entities.link": ("entity_type, entity_id, image_id", False),
}

UNIQUE_KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS key_name, min(id) AS first_id, max(id) AS last_id, count(*) AS copies, {is_declared} AS declared
    FROM (SELECT id, {columns} FROM {name.partition(".")[0]})
    WHERE COLUMNS(*) IS NOT NULL GROUP BY {columns} HAVING count(*) > 1
    """ for name, (columns, is_declared) in _UNIQUE_KEYS.items())

BROKEN_REFERENCES = """
SELECT 'variant_product' AS rule, id AS row_id, product_id AS target_id
FROM product_variants WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'link_image', id, image_id FROM image_entities WHERE image_id NOT IN (SELECT id FROM images)
UNION ALL SELECT 'link_owner', id, entity_id FROM image_entities
WHERE NOT (entity_type = 'product' AND entity_id IN (SELECT id FROM products)
    OR entity_type = 'product_variant' AND entity_id IN (SELECT id FROM product_variants))
UNION ALL SELECT 'item_order', id, order_id FROM order_items WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'item_product', id, product_id FROM order_items WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'item_variant', id, variant_id FROM order_items
WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM product_variants)
UNION ALL SELECT 'item_variant_parent', i.id, variant_id
FROM order_items i JOIN product_variants v ON v.id = i.variant_id AND v.product_id != i.product_id
"""

PRODUCT_CASCADE_DELETE = """
WITH blocking AS (
    SELECT id, product_id FROM order_items
    UNION SELECT i.id, v.product_id FROM order_items i JOIN product_variants v ON v.id = i.variant_id
), counted AS (
    SELECT id, sku, (SELECT count(*) FROM blocking WHERE product_id = p.id) AS lines,
        (SELECT count(*) FROM product_variants WHERE product_id = p.id) AS variants
    FROM products p WHERE NOT ready_for_sale
)
SELECT id AS product_id, sku, if(lines > 0, 'blocked', 'deleted') AS status, lines AS blocking_lines,
    if(lines > 0, 0, variants) AS variants_deleted
FROM counted
"""

ORDER_CASCADE_DELETE = """
SELECT o.id AS order_id, status, created_at, count(i.id) AS lines_deleted,
    coalesce(sum(quantity), 0)::BIGINT AS units_deleted
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.id
WHERE status IN ('canceled', 'pending_payment') AND created_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
GROUP BY ALL
"""


def json_or_null(column: str) -> str:
    """Build a SQL predicate that is true when ``column`` is valid JSON or null.

    Rejects trailing commas, NaN and Infinity, which DuckDB's ``json_valid`` accepts.
    """
    masked_json = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"coalesce(json_valid({column}) AND NOT regexp_matches({masked_json}, '(?i),\s*[]}}]|nan|inf'), true)"


_VALID_ROW_CONDITIONS = {
    "products": f"""length(sku) <= 100 AND length(name) <= 255 AND length(coalesce(category, '')) <= 100
        AND least(price, original_price, stock_count, reserved_count) >= 0 AND {json_or_null("specs")}
        AND id IN (SELECT min(id) FROM products GROUP BY sku) AND id IN (SELECT min(id) FROM products GROUP BY uuid)""",
    "product_variants": """length(sku) <= 100 AND length(name) <= 255 AND least(price, stock_count, reserved_count) >= 0
        AND id IN (SELECT min(id) FROM product_variants GROUP BY sku) AND product_id IN (FROM sound_products)""",
    "images": "true",
    "image_entities": """entity_type IN ('product', 'product_variant') AND length(coalesce(alt_text, '')) <= 255
        AND image_id IN (FROM sound_images)""",
    "shop_orders": r"""regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')
        AND status IN ('pending_payment', 'paid', 'processing', 'shipped', 'delivered', 'canceled', 'refunded')
        AND abs(subtotal - discount_total + shipping_total + tax_total) < 10000000000""",
    "order_items": f"""quantity > 0 AND abs(unit_price::DECIMAL(20,2) * quantity) < 100000000
        AND order_id IN (FROM sound_shop_orders) AND product_id IN (FROM sound_products)
        AND (variant_id IS NULL OR variant_id IN (FROM sound_product_variants)) AND {json_or_null("metadata")}""",
    "shop_users": """coalesce(auth_provider, 'clerk') = 'clerk'
        AND (email IS NULL OR id IN (SELECT min(id) FROM shop_users GROUP BY email))""",
    "user_sessions": f"""length(session_type) <= 50 AND {json_or_null("state")}
        AND id IN (SELECT min(id) FROM user_sessions GROUP BY user_id, session_type)""",
}

VALIDATED_SNAPSHOT_LOAD = (
    "WITH "
    + ", ".join(
        f"sound_{name} AS (SELECT id FROM {name} WHERE {rules})"
        for name, rules in _VALID_ROW_CONDITIONS.items()
    )
    + " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, count(*) AS rows_read, count(s.id) AS rows_written,
            count(*) - count(s.id) AS rows_quarantined
        FROM {name} t LEFT JOIN sound_{name} s ON s.id = t.id
        """ for name in _VALID_ROW_CONDITIONS)
)
