"""DuckDB reference SQL for the catalog queries. Expects views named after the source tables."""

WHITESPACE_PATTERN = r"[\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

RANKED_IMAGE_LINKS = """
SELECT l.*, i.url,
    row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY sort_order NULLS LAST, l.id) AS position
FROM image_entities l JOIN images i ON i.id = l.image_id
"""

PRIMARY_IMAGES = f"""
SELECT DISTINCT ON (entity_type, entity_id) entity_type, entity_id, id AS link_id, image_id, url,
    count(*) OVER (PARTITION BY entity_type, entity_id) AS primaries
FROM ({RANKED_IMAGE_LINKS}) WHERE is_primary
ORDER BY entity_type, entity_id, position
"""

ENTITY_GALLERIES = f"""
SELECT id AS link_id, entity_type, entity_id, position::INT AS position, url, is_primary,
    coalesce(sort_order, 0) AS sort_order
FROM ({RANKED_IMAGE_LINKS})
"""

# Select list for a product card. Expects the products table to be aliased as ``p``.
PRODUCT_CARD_COLUMNS = f"""
p.uuid, p.sku, p.name, coalesce(p.slug, '') AS slug, p.price, p.original_price, p.stock_count, p.short_desc,
(SELECT count(*) FROM product_variants v WHERE v.product_id = p.id) AS variant_count,
(SELECT url FROM ({PRIMARY_IMAGES}) WHERE entity_type = 'product' AND entity_id = p.id) AS primary_image_url,
EXISTS (FROM product_variants v WHERE v.product_id = p.id) AS has_variant
"""

PRODUCT_LISTING_PAGES = f"""
SELECT earlier // 15 + 1 AS page, (earlier % 15 + 1)::INT AS position, {PRODUCT_CARD_COLUMNS}
FROM (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, id) - 1 AS earlier FROM products WHERE ready_for_sale
) p
"""

PRODUCT_LISTING_PAGE = f"SELECT * FROM ({PRODUCT_LISTING_PAGES}) WHERE page = 1"

PRODUCT_VARIANT_LISTS = f"""
SELECT p.uuid AS product_uuid, (row_number() OVER (PARTITION BY p.id ORDER BY v.name, v.id))::INT AS position,
    v.sku, v.name, v.stock_count, v.price, coalesce(v.uuid, '') AS uuid, coalesce(i.url, '') AS image_url
FROM product_variants v
JOIN products p ON p.id = v.product_id AND p.ready_for_sale
LEFT JOIN ({PRIMARY_IMAGES}) i ON i.entity_type = 'product_variant' AND i.entity_id = v.id
"""

PARSED_SPECS = """
SELECT id, coalesce(kind IN ('NULL', 'ARRAY') AND len(list_filter(elements, lambda e:
        coalesce(json_type(e), 'NULL') NOT IN ('NULL', 'OBJECT')
        OR json_type(e, '$.spec_name') NOT IN ('NULL', 'VARCHAR')
        OR json_type(e, '$.spec_value') NOT IN ('NULL', 'VARCHAR'))) = 0, false) AS well_formed,
    list_transform(elements, lambda e:
        {'name': coalesce(e ->> '$.spec_name', ''), 'value': coalesce(e ->> '$.spec_value', '')}) AS pairs
FROM (
    SELECT id, json_type(document) AS kind, json_extract(document, '$[*]') AS elements
    FROM (SELECT id, TRY_CAST(coalesce(specs, 'null') AS JSON) AS document FROM products)
)
"""

PRODUCT_SPECS_PARSED = f"""
WITH parsed AS ({PARSED_SPECS})
SELECT id AS product_id, position::INT AS position, pair.name AS name, pair.value AS value, true AS well_formed
FROM (SELECT id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS position FROM parsed WHERE well_formed)
UNION ALL
SELECT id, 0, NULL, NULL, false FROM parsed WHERE NOT well_formed
"""

MALFORMED_PRODUCT_SPECS = f"""
SELECT id AS product_id, sku, specs AS raw_specs
FROM products JOIN ({PARSED_SPECS}) USING (id) WHERE ready_for_sale AND NOT well_formed
"""

PRODUCT_DOCUMENTS = f"""
SELECT p.uuid, p.sku, p.name, coalesce(p.slug, '') AS slug, p.price, p.original_price,
    coalesce(p.short_desc, '') AS short_desc, coalesce(p.full_desc, '') AS full_desc, p.stock_count,
    coalesce((
        SELECT list(struct_pack(url, is_primary) ORDER BY position)
        FROM ({RANKED_IMAGE_LINKS}) WHERE entity_type = 'product' AND entity_id = p.id
    ), []) AS images,
    s.pairs AS specs,
    coalesce((
        SELECT list(struct_pack(v.name, v.sku, v.stock_count, v.image_url, v.price, v.uuid) ORDER BY position)
        FROM ({PRODUCT_VARIANT_LISTS}) v WHERE v.product_uuid = p.uuid
    ), []) AS variants
FROM products p JOIN ({PARSED_SPECS}) s USING (id)
WHERE p.ready_for_sale AND s.well_formed
"""

IMAGE_COVERAGE_AUDIT = f"""
WITH shown AS (
    SELECT 'product' AS entity_type, id AS entity_id, sku FROM products WHERE ready_for_sale
    UNION ALL
    SELECT 'product_variant', id, sku FROM product_variants
    WHERE product_id IN (SELECT id FROM products WHERE ready_for_sale)
)
SELECT entity_type, entity_id, sku, count(l.id) AS links, count(*) FILTER (l.is_primary) AS primaries,
    CASE WHEN links = 0 THEN 'no_image' WHEN primaries = 0 THEN 'no_primary' ELSE 'several_primaries' END
        AS problem
FROM shown LEFT JOIN ({RANKED_IMAGE_LINKS}) l USING (entity_type, entity_id)
GROUP BY entity_type, entity_id, sku HAVING primaries != 1
"""

ASCII_SLUGS = f"""
SELECT *, count(*) OVER (PARTITION BY slug) AS shared_by
FROM (
    SELECT id AS product_id, trim(regexp_replace(regexp_replace(regexp_replace(
        lower(name), '{WHITESPACE_PATTERN}+', '-', 'g'), '[^a-z0-9_-]', '', 'g'), '-+', '-', 'g'), '-') AS slug
    FROM products
)
"""

# Recursive CTEs that compute ``slugs`` from ``named(scope, place, name)``. Names can collide only if they are
# identical apart from numeric suffixes, so each such family is processed independently.
UNIQUE_SLUG_CTES = rf"""
queued AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY scope, stem ORDER BY place) AS turn
    FROM (
        SELECT scope, place, trim(regexp_replace(regexp_replace(regexp_replace(name, '/|{WHITESPACE_PATTERN}', '-', 'g'),
            '[<>"''`%{{}}|\\^\[\]\p{{Cc}}]', '', 'g'), '-+', '-', 'g'), '-') AS base_slug,
            regexp_replace(base_slug, '(-[0-9]+)+\z', '') AS stem
        FROM named
    )
), slugs AS (
    SELECT *, base_slug AS slug, [base_slug] AS taken FROM queued WHERE turn = 1
    UNION ALL
    SELECT q.*, list_filter([concat(q.base_slug, -nullif(n, 0)) FOR n IN range(q.turn)],
        lambda wish: NOT list_contains(s.taken, wish))[1] AS free, list_append(s.taken, free)
    FROM slugs s JOIN queued q ON q.scope = s.scope AND q.stem = s.stem AND q.turn = s.turn + 1
)
"""

UNIQUE_SLUGS = f"""
WITH RECURSIVE named AS (SELECT 0 AS scope, id AS place, name FROM products), {UNIQUE_SLUG_CTES}
SELECT place AS product_id, base_slug, slug FROM slugs
"""
