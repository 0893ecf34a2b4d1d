"""DuckDB reference SQL for the media queries, run against views named after the tables."""

IMAGE_FILES = r"""
SELECT *, string_split(path, '/')[-2] AS sku
FROM media_files
WHERE size_bytes > 0 AND contains(path, '/') AND regexp_matches(path, '\.(jpg|jpeg|png|webp)\z', 'i')
"""

FILES_WITH_OWNERS = f"""
SELECT f.*, nullif(regexp_extract(f.sku, '(?s)^(.*)-', 1), '') AS parent_sku,
    CASE WHEN v.id IS NOT NULL THEN 'product_variant' WHEN p.id IS NOT NULL THEN 'product' ELSE 'unmatched' END
        AS entity_type,
    coalesce(v.id, p.id) AS entity_id,
    (row_number() OVER (PARTITION BY f.sku ORDER BY string_split(path, '/')) - 1)::INT AS sort_order
FROM ({IMAGE_FILES}) f
LEFT JOIN product_variants v ON v.sku = f.sku AND contains(v.sku[2:], '-')
LEFT JOIN products p ON p.sku = f.sku
"""

# Expected upload rows. URLs are omitted because their ids are non-deterministic.
UPLOADS = f"""
SELECT path, sku, entity_type, entity_id, sort_order, sort_order = 0 AS is_primary,
    CASE WHEN content IS NULL THEN 'failed' ELSE 'stored' END AS status,
    CASE entity_type WHEN 'product' THEN 'Product' ELSE 'Product Variant' END || ' image for ' || sku AS alt_text
FROM ({FILES_WITH_OWNERS}) WHERE entity_id IS NOT NULL
"""

MEDIA_INGEST_DRY_RUN = f"""
SELECT sku, parent_sku, entity_type, entity_id, count(*) AS images, sum(size_bytes)::BIGINT AS total_bytes,
    arg_min(path, sort_order) AS first_path
FROM ({FILES_WITH_OWNERS}) GROUP BY ALL
"""

MEDIA_INGEST_CLEAN_FIRST = f"""
WITH uploads AS ({UPLOADS}), cleaned AS (
    SELECT * FROM image_entities SEMI JOIN uploads USING (entity_type, entity_id)
)
SELECT id AS kept_link_id, NULL::VARCHAR AS path, entity_type, entity_id, sort_order, is_primary, alt_text
FROM image_entities
WHERE id NOT IN (SELECT id FROM cleaned)
    AND image_id NOT IN (SELECT id FROM images WHERE id IN (SELECT image_id FROM cleaned))
UNION ALL
SELECT NULL, path, entity_type, entity_id, sort_order, is_primary, alt_text FROM uploads WHERE status = 'stored'
"""

MEDIA_UPLOAD_REPORT = f"""
SELECT entity_type, count(DISTINCT sku) AS folders,
    count(entity_id) FILTER (content IS NOT NULL) AS stored_images,
    count(path) FILTER (entity_id IS NULL OR content IS NULL) AS skipped_images,
    count(entity_id) FILTER (content IS NULL) AS errors,
    coalesce(sum(size_bytes) FILTER (entity_id IS NOT NULL), 0)::BIGINT AS total_bytes,
    ((total_bytes::HUGEINT * 100 + 524288) // 1048576 * 0.01)::DECIMAL(18,2) AS total_mib
FROM (VALUES ('product'), ('product_variant'), ('unmatched')) types(entity_type)
LEFT JOIN ({FILES_WITH_OWNERS}) USING (entity_type)
GROUP BY entity_type
"""

STORED_OBJECT_CLEANUP = f"""
SELECT object_key, sku, CASE WHEN sku IS NULL THEN 'kept' ELSE 'deleted' END AS status
FROM (
    SELECT DISTINCT url[length('https://media.example/products/') + 1:] AS object_key
    FROM images WHERE starts_with(url, 'https://media.example/products/')
) LEFT JOIN (SELECT DISTINCT sku FROM ({UPLOADS})) ON starts_with(object_key, sku || '/')
"""

ORPHAN_MEDIA_SWEEP = """
WITH kept AS (
    SELECT * FROM images WHERE id IN (
        SELECT image_id FROM image_entities
        WHERE entity_type = 'product' AND entity_id IN (SELECT id FROM products)
            OR entity_type = 'product_variant' AND entity_id IN (SELECT id FROM product_variants))
)
SELECT id AS image_id, url, CASE WHEN links IS NULL THEN 'unlinked' ELSE 'owner_gone' END AS reason,
    coalesce(links, 0) AS dead_links, url IN (SELECT url FROM kept) AS url_in_use
FROM images LEFT JOIN (SELECT image_id AS id, count(*) AS links FROM image_entities GROUP BY ALL) USING (id)
WHERE id NOT IN (SELECT id FROM kept)
"""
