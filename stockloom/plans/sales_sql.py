"""DuckDB reference SQL for the sales queries, run against views named after the tables."""

from stockloom.plans.catalog_sql import PRODUCT_CARD_COLUMNS

BUYER_KEY_EXPR = "translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SOLD_ORDERS = f"""
SELECT *, {BUYER_KEY_EXPR} AS buyer, subtotal - discount_total + shipping_total + tax_total AS grand_total,
    make_timestamp(epoch_us(created_at))::DATE AS day, strftime(day, '%Y-%m') AS month
FROM shop_orders WHERE status IN ('paid', 'processing', 'shipped', 'delivered')
"""

SOLD_LINES = f"""
SELECT i.*, o.created_at, o.day, o.month, o.currency, o.buyer, coalesce(p.category, '') AS category,
    coalesce(p.ready_for_sale, false) AS on_sale
FROM order_items i JOIN ({SOLD_ORDERS}) o ON o.id = i.order_id LEFT JOIN products p ON p.id = i.product_id
"""

RECENT_LINES = f"SELECT * FROM ({SOLD_LINES}) WHERE day >= DATE '2025-06-01'"

RECENT_UNITS = f"""
SELECT *, (SELECT coalesce(sum(quantity), 0) FROM ({RECENT_LINES}) WHERE product_id = p.id)::BIGINT AS units_sold
FROM products p WHERE ready_for_sale
"""

BEST_SELLER_ORDER = "greatest(units_sold, 0) DESC, CASE WHEN units_sold <= 0 THEN created_at END DESC, id"

HOT_SELLING_PRODUCTS = f"""
SELECT position::INT AS position, {PRODUCT_CARD_COLUMNS}, units_sold
FROM (SELECT *, row_number() OVER (ORDER BY {BEST_SELLER_ORDER}) AS position FROM ({RECENT_UNITS})) p
WHERE position <= 6
"""

PRODUCT_SALES_RANKING = f"""
SELECT id AS product_id, sku, units_sold, CASE WHEN units_sold > 0 THEN 1 ELSE 2 END AS tier,
    row_number() OVER (ORDER BY {BEST_SELLER_ORDER}) AS position
FROM ({RECENT_UNITS})
"""

HOT_SELLING_BY_CATEGORY = f"""
SELECT coalesce(category, '') AS category,
    (row_number() OVER (PARTITION BY coalesce(category, '') ORDER BY {BEST_SELLER_ORDER}))::INT AS position,
    id AS product_id, sku, units_sold
FROM ({RECENT_UNITS}) QUALIFY position <= 6
"""

DAILY_UNITS_SOLD = f"""
SELECT day, product_id, sum(quantity)::BIGINT AS units_sold, count(*) AS line_count
FROM ({SOLD_LINES}) WHERE day IS NOT NULL GROUP BY ALL
"""

HOT_SELLING_DAILY_HISTORY = f"""
WITH daily AS ({DAILY_UNITS_SOLD}), moving AS (
    SELECT d.day, product_id, sum(units_sold)::BIGINT AS units_sold
    FROM (SELECT DISTINCT day FROM daily) d JOIN daily s ON s.day BETWEEN d.day - 29 AND d.day
    WHERE product_id IN (SELECT id FROM products WHERE ready_for_sale)
    GROUP BY ALL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY units_sold DESC, product_id))::INT AS position,
    product_id, units_sold
FROM moving WHERE units_sold > 0 QUALIFY position <= 6
"""

STOCK_COVER = f"""
WITH recent AS ({RECENT_LINES}), stocked AS (
    SELECT 'product' AS entity_type, id AS entity_id, sku, stock_count,
        (SELECT coalesce(sum(quantity), 0) FROM recent WHERE product_id = p.id)::BIGINT AS units_sold
    FROM products p WHERE ready_for_sale AND id NOT IN (SELECT product_id FROM product_variants)
    UNION ALL
    SELECT 'product_variant', id, sku, stock_count,
        (SELECT coalesce(sum(quantity), 0) FROM recent WHERE variant_id = v.id)::BIGINT
    FROM product_variants v WHERE product_id IN (SELECT id FROM products WHERE ready_for_sale)
)
SELECT *, CASE WHEN units_sold > 0 THEN 30::DOUBLE * stock_count / units_sold END AS days_of_cover FROM stocked
"""

CATEGORY_REVENUE_ROLLUP = f"""
WITH lines AS ({SOLD_LINES}), levels AS (
    SELECT 'category' AS level, * REPLACE (coalesce(month, '') AS month) FROM lines
    UNION ALL SELECT 'month', * REPLACE (coalesce(month, '') AS month, '' AS category) FROM lines
    UNION ALL SELECT 'currency', * REPLACE ('' AS month, '' AS category) FROM lines
)
SELECT level, currency, month, category, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
    sum(unit_price::DECIMAL(20,2) * quantity)::DECIMAL(30,2) AS revenue
FROM levels GROUP BY ALL
"""

BOUGHT_TOGETHER = f"""
WITH contents AS (SELECT DISTINCT order_id, product_id FROM ({SOLD_LINES}) WHERE on_sale), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS orders_together
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id))::INT AS position,
    partner_id, orders_together, orders_together / orders AS share
FROM pairs JOIN (SELECT product_id, count(*) AS orders FROM contents GROUP BY ALL) USING (product_id)
QUALIFY position <= 6
"""

USER_ORDER_SUMMARY = f"""
SELECT u.id AS user_id, count(o.id) AS order_count, min(o.created_at) AS first_order_at,
    max(o.created_at) AS last_order_at,
    coalesce(sum(grand_total) FILTER (currency = 'TWD'), 0)::DECIMAL(30,2) AS spent_twd
FROM (SELECT id, {BUYER_KEY_EXPR} AS buyer FROM shop_users WHERE deleted_at IS NULL) u
LEFT JOIN ({SOLD_ORDERS}) o USING (buyer)
GROUP BY u.id
"""

BUYER_COHORT_RETENTION = f"""
WITH dated AS (FROM ({SOLD_ORDERS}) WHERE day IS NOT NULL),
buyers AS (SELECT buyer, min(month) AS cohort, min(day) AS first_day FROM dated GROUP BY buyer),
sizes AS (SELECT cohort, count(*) AS cohort_buyers FROM buyers GROUP BY cohort)
SELECT *, active_buyers / cohort_buyers AS retention FROM (
    SELECT cohort, month, date_diff('month', date_trunc('month', first_day), day)::INTEGER AS months_since,
        cohort_buyers, count(DISTINCT buyer) AS active_buyers, count(*) AS order_count
    FROM dated JOIN buyers USING (buyer) JOIN sizes USING (cohort) GROUP BY ALL
)
"""

ORDER_LINE_TOTALS = """
SELECT id AS item_id, order_id, unit_price, quantity,
    TRY_CAST(unit_price::DECIMAL(20,2) * quantity AS DECIMAL(10,2)) AS line_total
FROM order_items
"""

ORDER_GRAND_TOTALS = """
SELECT o.id AS order_id, currency,
    TRY_CAST(subtotal - discount_total + shipping_total + tax_total AS DECIMAL(12,2)) AS grand_total,
    coalesce(lines, 0) AS line_count, coalesce(amount, 0)::DECIMAL(30,2) AS lines_total,
    (subtotal - coalesce(amount, 0))::DECIMAL(30,2) AS subtotal_gap
FROM shop_orders o LEFT JOIN (
    SELECT order_id, count(*) AS lines, sum(unit_price::DECIMAL(20,2) * quantity) AS amount
    FROM order_items GROUP BY ALL
) i ON i.order_id = o.id
"""
