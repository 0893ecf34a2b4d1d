"""DuckDB reference SQL for the feed queries, run against views named after the tables."""

from stockloom.plans.catalog_sql import WHITESPACE_PATTERN

# Typed rows from both sheets. The approximate ``rough_`` columns keep their sign when the exact ones overflow to null.
TYPED_ROWS = rf"""
WITH trimmed AS (
    SELECT run_at, sheet, row_no, sheet = 'products' AS is_product, list_transform(range(1, 13),
        lambda n: regexp_replace(coalesce(cells[n], ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z', '', 'g')) AS c
    FROM feed_rows WHERE sheet IN ('products', 'variants')
), texts AS (
    SELECT run_at, sheet, row_no, c[1] AS parent_sku, c[if(is_product, 1, 2)] AS sku, c[if(is_product, 2, 3)] AS name,
        c[3] = 'Y' AS ready_for_sale, c[4] AS short_desc, c[if(is_product, 7, 4)] AS delta_cell,
        regexp_extract(delta_cell, '^[+-]?0[xX]0*([0-9a-fA-F]+)', 1) AS hex,
        regexp_extract(c[if(is_product, 12, 6)], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS price_text
    FROM trimmed
)
SELECT *,
    CASE WHEN hex != ''
        THEN if(delta_cell[1] = '-', -1, 1) * coalesce(TRY_CAST('0x' || hex AS UBIGINT)::DOUBLE, 1e30)
        ELSE coalesce(TRY_CAST(regexp_extract(delta_cell, '^[+-]?[0-9]+') AS DOUBLE), 0)
    END AS rough_delta,
    coalesce(TRY_CAST(price_text AS DOUBLE), 0) AS rough_price,
    TRY_CAST(rough_delta AS INT) AS delta,
    TRY_CAST(if(abs(rough_price) < 0.001, '0', price_text) AS DECIMAL(10,2)) AS price
FROM texts
"""

PRODUCT_FEED_TYPED = f"""
SELECT run_at, row_no, sku, name, ready_for_sale, short_desc, delta, price FROM ({TYPED_ROWS}) WHERE sheet = 'products'
"""

VARIANT_FEED_RESOLVED = f"""
SELECT run_at, row_no, parent_sku, r.sku, r.name, delta, p.id AS product_id, p.id IS NULL AS is_orphan,
    if(p.id IS NOT NULL AND r.price = 0, p.price, r.price) AS price,
    coalesce(p.id IS NOT NULL AND r.price = 0, false) AS price_inherited
FROM ({TYPED_ROWS}) r LEFT JOIN products p ON p.sku = r.parent_sku
WHERE sheet = 'variants'
"""

DUPLICATE_FEED_SKUS = f"""
SELECT run_at, sheet, sku, count(*) AS copies, count(*) - 1 AS surplus, min(row_no) AS first_row_no,
    max(row_no) AS last_row_no, coalesce(sum(delta) FILTER (row_no < last), 0)::BIGINT AS dropped_delta
FROM (SELECT *, max(row_no) OVER (PARTITION BY run_at, sheet, sku) AS last FROM ({TYPED_ROWS}) WHERE sku != '')
GROUP BY run_at, sheet, sku HAVING count(*) > 1
"""

NEGATIVE_VARIANT_ADJUSTMENTS = f"""
SELECT run_at, row_no, sku, delta_cell AS cell, delta FROM ({TYPED_ROWS}) WHERE sheet = 'variants' AND rough_delta < 0
"""

SUPPRESSED_PARENT_ADJUSTMENTS = f"""
WITH typed AS ({TYPED_ROWS})
SELECT p.run_at, p.row_no, p.sku, p.delta AS ignored_delta, count(*) AS variant_rows
FROM typed p JOIN typed v ON v.run_at = p.run_at AND v.sheet = 'variants' AND v.parent_sku = p.sku
WHERE p.sheet = 'products' AND p.sku != '' AND p.rough_delta != 0
GROUP BY ALL
"""

STAGED_ROW_VIOLATIONS = f"""
SELECT * FROM (
    SELECT run_at, sheet, row_no, unnest([
        if(sku = '', 'sku_blank', NULL),
        if(length(sku) > 100, 'sku_length', NULL),
        if(length(name) > 255, 'name_length', NULL),
        if(coalesce(price, rough_price) < 0, 'price_negative', NULL),
        if(price IS NULL, 'price_overflow', NULL),
        if(rough_delta < 0, 'stock_negative', NULL),
        if(delta IS NULL, 'stock_overflow', NULL)]) AS rule, sku
    FROM ({TYPED_ROWS})
) WHERE rule IS NOT NULL
"""

FEED_CATALOG_DRIFT = f"""
SELECT sku,
    CASE WHEN id IS NULL THEN 'feed_only' WHEN row_no IS NULL THEN 'catalog_only'
        WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
    if(status = 'changed', differing, '') AS changed_fields, stored_price, feed_price
FROM (
    SELECT sku, id, row_no, p.price AS stored_price, f.price AS feed_price, concat_ws(',',
        if(f.name = p.name, NULL, 'name'),
        if(f.ready_for_sale = p.ready_for_sale, NULL, 'ready_for_sale'),
        if(f.short_desc = coalesce(p.short_desc, ''), NULL, 'short_desc'),
        if(f.price = p.price, NULL, 'price')) AS differing
    FROM (SELECT DISTINCT ON (sku) * FROM ({PRODUCT_FEED_TYPED}) WHERE sku != '' ORDER BY run_at DESC, row_no DESC) f
    FULL JOIN products p USING (sku)
)
"""
