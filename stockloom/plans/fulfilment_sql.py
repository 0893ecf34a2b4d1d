"""DuckDB reference SQL for the fulfilment queries."""

from stockloom.plans.integrity_sql import json_or_null

PAYMENT_RECONCILIATION = """
WITH totals AS (
    SELECT o.id AS order_id, o.status, o.currency,
        if(o.status IN ('paid', 'processing', 'shipped', 'delivered'),
            greatest(subtotal - discount_total + shipping_total + tax_total, 0), 0) AS due,
        count(p.id) AS captures, coalesce(sum(amount_captured) FILTER (p.currency = o.currency), 0) AS captured,
        count(p.id) FILTER (p.currency IS DISTINCT FROM o.currency) AS strays
    FROM shop_orders o LEFT JOIN payments p ON p.order_id = o.id AND p.status = 'captured' GROUP BY ALL
)
SELECT * EXCLUDE (strays), captured - due AS balance,
    CASE WHEN strays > 0 THEN 'wrong_currency' WHEN balance = 0 THEN 'balanced' WHEN balance > 0 THEN 'overpaid'
        WHEN captured = 0 THEN 'unpaid' ELSE 'underpaid' END AS outcome
FROM totals
"""

CARRIER_DELIVERY_PERFORMANCE = """
WITH parcels AS (
    SELECT * REPLACE (coalesce(carrier, '') AS carrier, coalesce(service_level, '') AS service_level),
        strftime(make_timestamp(epoch_us(shipped_at)), '%Y-%m') AS month,
        status = 'delivered' AND delivered_at >= shipped_at AS arrived,
        (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6 AS transit
    FROM shipments WHERE shipped_at IS NOT NULL
), grouped AS (
    SELECT carrier, service_level, month, count(*) AS parcels, count(*) FILTER (arrived) AS delivered,
        count(*) FILTER (arrived AND delivered_at > eta) AS late,
        count(*) FILTER (status IN ('delivery_failed', 'returned')) AS failed,
        count(*) FILTER (status IN ('in_transit', 'out_for_delivery') AND eta < TIMESTAMPTZ '2025-07-01 00:00:00+00')
            AS overdue,
        list(transit ORDER BY transit) FILTER (arrived) AS times
    FROM parcels GROUP BY ALL
)
SELECT * EXCLUDE (times), times[(delivered + 1) // 2] AS median_hours, times[(9 * delivered + 9) // 10] AS p90_hours
FROM grouped
"""

ORDER_FULFILMENT_TIMELINE = """
WITH timed AS (
    SELECT o.id AS order_id, o.status, o.created_at AS placed_at,
        (SELECT min(captured_at) FROM payments p WHERE p.order_id = o.id AND p.status IN ('captured', 'refunded'))
            AS paid_at,
        min(s.shipped_at) AS shipped_at, count(s.id) AS parcels,
        count(s.id) FILTER (s.status = 'delivered') AS parcels_delivered,
        if(parcels = parcels_delivered, max(s.delivered_at), NULL) AS delivered_at
    FROM shop_orders o LEFT JOIN shipments s ON s.order_id = o.id GROUP BY o.id, o.status, o.created_at
), listed AS (SELECT *, [epoch_us(time) FOR time IN [placed_at, paid_at, shipped_at, delivered_at]] AS times FROM timed)
SELECT * EXCLUDE (times),
    ['placed', 'paid', 'shipped', 'delivered'][list_max([n FOR n IN [1, 2, 3, 4] IF n = 1 OR times[n] IS NOT NULL])]
        AS stage,
    (times[2] - times[1]) / 3600e6 AS hours_to_pay, (times[3] - times[1]) / 3600e6 AS hours_to_ship,
    (times[4] - times[1]) / 3600e6 AS hours_to_deliver,
    [t FOR t IN times IF t IS NOT NULL] != list_sort([t FOR t IN times IF t IS NOT NULL]) AS out_of_order
FROM listed
"""


def _missing(*columns: str) -> dict[str, str]:
    return {f"{column}_missing": f"{column} IS NULL" for column in columns}


_UNKNOWN_ORDER_RULE = {
    "order_id_unknown": "order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)"
}
_VIOLATION_CONDITIONS = {
    "addresses": {
        **_missing("kind", "name", "address_line_1", "city", "postal_code"),
        "kind_invalid": "kind NOT IN ('shipping', 'billing')",
    },
    "payments": {
        **_missing("order_id", "provider", "currency"),
        **_UNKNOWN_ORDER_RULE,
        "status_invalid": "status NOT IN ('initiated', 'authorized', 'captured', 'failed', 'refunded')",
        "raw_response_invalid": f"NOT {json_or_null('raw_response')}",
    },
    "shipments": {
        **_missing(
            "order_id", "address_id", "carrier", "service_level", "shipping_cost"
        ),
        **_UNKNOWN_ORDER_RULE,
        "address_id_unknown": "address_id IS NOT NULL AND address_id NOT IN (SELECT id FROM sound_addresses)",
        "status_invalid": """status NOT IN ('pending_label', 'label_purchased', 'in_transit', 'out_for_delivery',
            'delivered', 'delivery_failed', 'returned')""",
        "dimensions_cm_invalid": f"NOT {json_or_null('dimensions_cm')}",
        "carrier_payload_invalid": f"NOT {json_or_null('carrier_payload')}",
        "tracking_number_repeated": """tracking_number IS NOT NULL
            AND id NOT IN (SELECT min(id) FROM shipments GROUP BY tracking_number)""",
    },
}
_VALIDATION_CTES = ", ".join(
    f"""refused_{name} AS ({" UNION ALL ".join(
        f"SELECT '{name}' AS table_name, id AS row_id, '{rule}' AS finding FROM {name} WHERE {condition}"
        for rule, condition in rules.items()
    )}), sound_{name} AS (FROM {name} WHERE id NOT IN (SELECT row_id FROM refused_{name}))"""
    for name, rules in _VIOLATION_CONDITIONS.items()
)

FULFILMENT_FINDINGS = f"""
WITH {_VALIDATION_CTES}, cancelled AS (SELECT id FROM shop_orders WHERE status = 'canceled'),
in_use AS (SELECT address_id FROM sound_shipments WHERE order_id NOT IN (FROM cancelled))
FROM refused_addresses UNION ALL FROM refused_payments UNION ALL FROM refused_shipments
UNION ALL SELECT 'payments', id, 'deleted' FROM sound_payments WHERE order_id IN (FROM cancelled)
UNION ALL SELECT 'shipments', id, 'deleted' FROM sound_shipments WHERE order_id IN (FROM cancelled)
UNION ALL SELECT 'addresses', id, if(id IN (FROM in_use), 'delete_blocked', 'deleted') FROM sound_addresses
WHERE updated_at < TIMESTAMPTZ '2025-04-02 00:00:00+00'
"""
