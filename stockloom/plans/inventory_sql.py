"""DuckDB reference SQL for the inventory sync and stock repair, run against views named after the tables."""

from stockloom.plans.catalog_sql import PARSED_SPECS, UNIQUE_SLUG_CTES
from stockloom.plans.feeds_sql import TYPED_ROWS

# Upsert result for a SKU, given its ``old`` values and its deduplicated sheet row. Either may be absent.
_MERGED_COLUMNS = """
run, sheet, sku, row_no, old,
CASE WHEN row_no IS NULL THEN NULL WHEN length(sku) > 100 OR length(name) > 255 THEN 'too_long'
    WHEN coalesce(price, -1) < 0 THEN 'bad_price'
    WHEN coalesce(old.stock_count, 0) + rough_delta NOT BETWEEN 0 AND 2147483647 THEN 'bad_stock'
    WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
if(outcome IN ('inserted', 'updated'), TRY_CAST(coalesce(old.stock_count, 0) + rough_delta AS INT), NULL) stock_after,
if(stock_after IS NULL, old, struct_pack(
    parent_sku, name, ready_for_sale, short_desc, slug, price, stock_count := stock_after, updated_at := run_at)) AS new
"""

# Recursive CTEs where ``history`` holds every SKU's values before and after each run. Run 0 is the stored snapshot.
SYNC_HISTORY_CTES = f"""
runs AS (SELECT run_at, row_number() OVER (ORDER BY run_at) AS run FROM (SELECT DISTINCT run_at FROM feed_rows)),
typed AS MATERIALIZED (SELECT * FROM ({TYPED_ROWS}) JOIN runs USING (run_at)),
named AS MATERIALIZED (
    SELECT *, run AS scope, min(row_no) OVER same AS place FROM typed WHERE sheet = 'products' AND sku != ''
    WINDOW same AS (PARTITION BY run, sku) QUALIFY row_no = max(row_no) OVER same
),
{UNIQUE_SLUG_CTES},
listed AS MATERIALIZED (
    SELECT n.* REPLACE (NULL::TEXT AS parent_sku, if(parent IS NULL, rough_delta, 0) AS rough_delta), slug
    FROM named n JOIN slugs USING (scope, place)
    LEFT JOIN (SELECT DISTINCT run, parent_sku AS parent FROM typed WHERE sheet = 'variants') v
        ON v.run = n.run AND parent = sku
),
stored AS (
    SELECT 'products' AS sheet, sku, struct_pack(
        parent_sku := NULL::TEXT, name, ready_for_sale, short_desc, slug, price, stock_count, updated_at) AS new
    FROM products
    UNION ALL
    SELECT 'variants', v.sku, (p.sku, v.name, NULL, NULL, NULL, v.price, v.stock_count, v.updated_at)
    FROM product_variants v LEFT JOIN products p ON p.id = v.product_id
    UNION ALL SELECT NULL, NULL, NULL
),
history AS (
    SELECT 0::BIGINT AS run, sheet, sku, NULL::BIGINT AS row_no, new AS old, NULL::TEXT AS outcome,
        NULL::INT AS stock_after, new, NULL::INT AS rolled_up
    FROM stored
    UNION ALL (
        WITH due AS (SELECT run FROM runs WHERE run - 1 IN (SELECT run FROM history)),
        found AS (SELECT run + 1 AS run, sheet, sku, new AS old FROM history WHERE new IS NOT NULL),
        parents AS (
            SELECT {_MERGED_COLUMNS}
            FROM (FROM found WHERE sheet = 'products') FULL JOIN (FROM listed JOIN due USING (run))
                USING (run, sheet, sku)
        ),
        placed AS (
            SELECT t.* REPLACE (
                NULL::BOOLEAN AS ready_for_sale, NULL::TEXT AS short_desc, if(price = 0, p.new.price, price) AS price
            ), NULL::TEXT AS slug
            FROM typed t JOIN parents p ON p.run = t.run AND p.sku = t.parent_sku AND p.new IS NOT NULL
            WHERE t.sheet = 'variants' AND t.sku != '' QUALIFY t.row_no = max(t.row_no) OVER (PARTITION BY t.sku)
        ),
        children AS (
            SELECT {_MERGED_COLUMNS} FROM (FROM found WHERE sheet = 'variants') FULL JOIN placed USING (run, sheet, sku)
        ),
        totals AS (
            SELECT new.parent_sku AS sku, new.updated_at AS run_at, TRY_CAST(sum(stock_after) AS INT) AS total
            FROM children WHERE stock_after IS NOT NULL GROUP BY ALL
        )
        SELECT * FROM due LEFT JOIN (
            SELECT parents.* REPLACE (
                if(total IS NULL, new, struct_update(new, stock_count := total, updated_at := run_at)) AS new
            ), total
            FROM parents LEFT JOIN totals USING (sku)
            UNION ALL SELECT *, NULL FROM children
        ) USING (run)
    )
)
"""

_ENTITY_TYPE = "if(sheet = 'products', 'product', 'product_variant') AS entity_type"

INVENTORY_SYNC_CYCLE = f"""
WITH RECURSIVE {SYNC_HISTORY_CTES}
SELECT {_ENTITY_TYPE}, sku, new.parent_sku, new.name, new.price, new.stock_count, new.updated_at
FROM history WHERE new IS NOT NULL AND run = (SELECT count(*) FROM runs)
"""

CATALOG_CHANGE_FEED = f"""
WITH RECURSIVE {SYNC_HISTORY_CTES}
SELECT run_at, {_ENTITY_TYPE}, sku, if(old IS NULL, 'inserted', 'updated') AS action,
    if(old IS NULL, '', concat_ws(',',
        if(old.name = new.name, NULL, 'name'),
        if(old.price = new.price, NULL, 'price'),
        if(old.parent_sku IS DISTINCT FROM new.parent_sku, 'product_id', NULL),
        if(old.ready_for_sale IS DISTINCT FROM new.ready_for_sale, 'ready_for_sale', NULL),
        if(old.short_desc IS DISTINCT FROM new.short_desc, 'short_desc', NULL),
        if(old.slug IS DISTINCT FROM new.slug, 'slug', NULL),
        if(old.stock_count = new.stock_count, NULL, 'stock_count'))) AS changed_fields,
    old.price AS old_price, new.price AS new_price, old.stock_count AS old_stock, new.stock_count AS new_stock
FROM history JOIN runs USING (run) WHERE coalesce(stock_after, rolled_up) IS NOT NULL
"""

CATALOG_NET_CHANGES = f"SELECT * FROM ({CATALOG_CHANGE_FEED}) WHERE action = 'inserted' OR changed_fields != ''"

STOREFRONT_PAGE_CHANGES = f"""
WITH RECURSIVE {SYNC_HISTORY_CTES},
sides AS MATERIALIZED (
    SELECT synced, sheet, sku, new AS item FROM (SELECT *, unnest([false, true]) AS synced FROM history)
    WHERE new IS NOT NULL AND run = if(synced, (SELECT count(*) FROM runs), 0)
),
families AS (
    SELECT synced, item.parent_sku, list((sku, item.name, item.price, item.stock_count) ORDER BY sku) AS variants
    FROM sides WHERE sheet = 'variants' GROUP BY ALL
),
shown AS MATERIALIZED (
    SELECT s.synced, sku, item.price, item.stock_count, coalesce(len(variants), 0)::INT AS variant_count,
        (item.name, coalesce(item.slug, ''), coalesce(item.short_desc, ''), item.price, item.stock_count, variants) page
    FROM sides s LEFT JOIN families f ON f.synced = s.synced AND f.parent_sku = sku
    WHERE sheet = 'products' AND item.ready_for_sale
        AND sku NOT IN (SELECT sku FROM products JOIN ({PARSED_SPECS}) USING (id) WHERE NOT well_formed)
)
SELECT coalesce(a.sku, b.sku) AS sku,
    CASE WHEN a.sku IS NULL THEN 'added' WHEN b.sku IS NULL THEN 'removed' ELSE 'changed' END AS action,
    b.price, b.stock_count, b.variant_count
FROM (FROM shown WHERE NOT synced) a FULL JOIN (FROM shown WHERE synced) b ON a.sku = b.sku
WHERE a.page IS DISTINCT FROM b.page
"""

SYNC_ROW_OUTCOMES = f"""
WITH RECURSIVE {SYNC_HISTORY_CTES}
SELECT run_at, t.sheet, t.row_no, t.sku,
    CASE WHEN t.sku = '' THEN 'blank' WHEN t.sheet = 'variants' AND parent.new IS NULL THEN 'orphan'
        ELSE coalesce(own.outcome, 'superseded') END AS outcome,
    if(own.stock_after IS NULL, NULL, coalesce(own.old.stock_count, 0)) AS stock_before, own.stock_after
FROM typed t
LEFT JOIN history own ON own.run = t.run AND own.sheet = t.sheet AND own.row_no = t.row_no
LEFT JOIN history parent ON parent.run = t.run AND parent.sheet = 'products' AND parent.sku = t.parent_sku
"""

SYNC_RUN_COUNTS = f"""
SELECT run_at, sheet, count(row_no) AS rows_read, count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'updated') AS updated, inserted + updated AS total,
    count(*) FILTER (outcome = 'orphan') AS skipped, count(*) FILTER (outcome = 'superseded') AS superseded,
    rows_read - total - skipped - superseded AS rejected,
    coalesce(sum(stock_after::BIGINT - stock_before), 0)::BIGINT AS net_delta
FROM (SELECT DISTINCT run_at, unnest(['products', 'variants']) AS sheet FROM feed_rows)
LEFT JOIN ({SYNC_ROW_OUTCOMES}) USING (run_at, sheet)
GROUP BY run_at, sheet
"""

FEED_CELL_PATCHES = f"""
WITH RECURSIVE {SYNC_HISTORY_CTES}
SELECT * FROM (
    SELECT run_at, sheet, t.row_no, unnest(if(sheet = 'products', ['G', 'H'], ['D', 'E', 'F'])) AS letter,
        unnest([(0 * stock_after)::TEXT, coalesce(rolled_up, stock_after)::TEXT,
            if(stock_after IS NULL, NULL, rtrim(rtrim(new.price::TEXT, '0'), '.'))]) AS value
    FROM typed t JOIN history USING (run, sheet, sku) WHERE sku != ''
) WHERE letter IS NOT NULL AND value IS NOT NULL
"""

PARENT_STOCK_ROLLUPS = f"""
WITH RECURSIVE {SYNC_HISTORY_CTES}
SELECT run_at, sku, rolled_up AS stock_count FROM history JOIN runs USING (run) WHERE rolled_up IS NOT NULL
"""

PARENT_STOCK_REPAIR = """
SELECT product_id, sku, variant_count, stock_count AS old_stock, variant_stock,
    coalesce(TRY_CAST(variant_stock AS INT), stock_count) AS new_stock,
    if(new_stock = variant_stock, TIMESTAMPTZ '2025-07-01 00:00:00+00', updated_at) AS updated_at
FROM products JOIN (
    SELECT product_id, count(*) AS variant_count, sum(stock_count)::BIGINT AS variant_stock
    FROM product_variants GROUP BY ALL
) ON product_id = id
WHERE stock_count != variant_stock
"""
