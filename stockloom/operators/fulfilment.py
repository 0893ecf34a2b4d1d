"""Payment and shipment reports. Input records are used as is, even if they violate validation rules."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from stockloom.functions.instants import to_micros, utc_month
from stockloom.operators.joins import lookup_join
from stockloom.operators.ordering import build_ordered_groups
from stockloom.operators.sales import SOLD_STATUSES
from stockloom.schema import GRAND_TOTAL

FAILED_STATUSES = ("delivery_failed", "returned")
IN_TRANSIT_STATUSES = ("in_transit", "out_for_delivery")

# Output column to transit time percentile, computed over each group's delivered shipments.
TRANSIT_PERCENTILES = {"median_hours": 50, "p90_hours": 90}

_TOTAL_TYPE = "decimal(30,2)"
_SERVICE_MONTH_KEYS = ["carrier", "service_level", "month"]
_STAGE_TIMESTAMP_COLUMNS = {
    "pay": "paid_at",
    "ship": "shipped_at",
    "deliver": "delivered_at",
}


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order's amount ``due`` with the amount ``captured`` in its currency and report the ``outcome``.

    Only sold orders have an amount due, so money retained for a cancelled or refunded order shows as overpaid.
    """
    per_currency = payments.filter("status = 'captured'").groupBy(
        "order_id", expr("currency AS paid_in")
    )
    captured_totals = per_currency.agg(
        count("*").alias("payments"), F.sum("amount_captured").alias("amount")
    )
    due_expr = f"CAST(if(status IN {SOLD_STATUSES}, greatest({GRAND_TOTAL.formula}, 0), 0) AS {_TOTAL_TYPE}) AS due"
    amounts_due = orders.selectExpr("id AS order_id", "status", "currency", due_expr)
    per_order = amounts_due.join(captured_totals, "order_id", "left").groupBy(
        *amounts_due.columns
    )
    order_totals = per_order.agg(
        expr("coalesce(sum(payments), 0) AS captures"),
        expr(
            f"CAST(coalesce(sum(amount) FILTER (WHERE paid_in = currency), 0) AS {_TOTAL_TYPE}) AS captured"
        ),
        expr("bool_or(payments IS NOT NULL AND NOT paid_in <=> currency) AS mixed"),
    )
    return order_totals.selectExpr(
        "* EXCEPT (mixed)",
        f"CAST(captured - due AS {_TOTAL_TYPE}) AS balance",
        """CASE WHEN mixed THEN 'wrong_currency' WHEN captured = due THEN 'balanced' WHEN captured > due THEN 'overpaid'
            WHEN captured = 0 THEN 'unpaid' ELSE 'underpaid' END AS outcome""",
    )


def compute_delivery_performance(shipments: DataFrame, as_of: datetime) -> DataFrame:
    """Compute shipment counts and exact ``TRANSIT_PERCENTILES`` per carrier, service level and shipping month.

    A shipment with ``delivered_at`` before ``shipped_at`` does not count as delivered.
    """
    hours_expr = _hours_between("shipped_at", "delivered_at")
    transit_hours = expr(
        f"if(status = 'delivered' AND delivered_at >= shipped_at, {hours_expr}, NULL)"
    )
    shipped = shipments.filter("shipped_at IS NOT NULL").fillna(
        "", ["carrier", "service_level"]
    )
    parcels = shipped.withColumns(
        {"month": utc_month("shipped_at"), "transit": transit_hours}
    )
    counts = parcels.groupBy(*_SERVICE_MONTH_KEYS).agg(
        count("*").alias("parcels"),
        count("transit").alias("delivered"),
        expr("count_if(transit IS NOT NULL AND delivered_at > eta) AS late"),
        count_if(col("status").isin(*FAILED_STATUSES)).alias("failed"),
        count_if(col("status").isin(*IN_TRANSIT_STATUSES) & (col("eta") < as_of)).alias(
            "overdue"
        ),
    )

    # Shipments are heavily skewed toward a few carriers, so rank in slices instead of in an aggregation buffer.
    delivered = parcels.filter("transit IS NOT NULL").select(
        *_SERVICE_MONTH_KEYS, "transit", "id"
    )
    ranked = (
        build_ordered_groups(delivered, _SERVICE_MONTH_KEYS, ["transit", "id"])
        .numbered("rank")
        .result()
    )
    percentile_exprs = (
        expr(
            f"min(transit) FILTER (WHERE 100 * rank >= {percentile} * delivered) AS {name}"
        )
        for name, percentile in TRANSIT_PERCENTILES.items()
    )
    percentiles = (
        lookup_join(ranked, counts, _SERVICE_MONTH_KEYS)
        .groupBy(*_SERVICE_MONTH_KEYS)
        .agg(*percentile_exprs)
    )
    return counts.join(percentiles, _SERVICE_MONTH_KEYS, "left")


def build_order_timeline(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return when each order was placed, first paid, first shipped and fully delivered, with hours since placement.

    ``stage`` is the furthest stage with a timestamp, regardless of order status, and ``out_of_order`` flags
    non-chronological timestamps. Payments and shipments are pre-aggregated, so each join side has one row per order.
    """
    charged_payments = payments.filter("status IN ('captured', 'refunded')")
    first_payments = charged_payments.groupBy("order_id").agg(
        F.min("captured_at").alias("paid_at")
    )
    shipment_summary = shipments.groupBy("order_id").agg(
        count("*").alias("parcels"),
        expr("count_if(status = 'delivered') AS parcels_delivered"),
        F.min("shipped_at").alias("shipped_at"),
        expr(
            "if(bool_and(status <=> 'delivered'), max(delivered_at), NULL) AS delivered_at"
        ),
    )
    placed_orders = orders.selectExpr(
        "id AS order_id", "status", "created_at AS placed_at"
    )
    timestamp_cols = ["placed_at", *_STAGE_TIMESTAMP_COLUMNS.values()]
    out_of_order_expr = " OR ".join(
        f"{later} < {earlier}" for earlier, later in combinations(timestamp_cols, 2)
    )
    return (
        placed_orders.join(first_payments, "order_id", "left")
        .join(shipment_summary, "order_id", "left")
        .selectExpr(
            "order_id",
            "status",
            """CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN shipped_at IS NOT NULL THEN 'shipped'
            WHEN paid_at IS NOT NULL THEN 'paid' ELSE 'placed' END AS stage""",
            *timestamp_cols,
            *(
                f"coalesce({count_col}, 0) AS {count_col}"
                for count_col in ("parcels", "parcels_delivered")
            ),
            *(
                f"{_hours_between('placed_at', column)} AS hours_to_{stage}"
                for stage, column in _STAGE_TIMESTAMP_COLUMNS.items()
            ),
            f"coalesce({out_of_order_expr}, false) AS out_of_order",
        )
    )


def _hours_between(start_col: str, end_col: str) -> str:
    return f"(unix_micros({end_col}) - unix_micros({start_col})) / {to_micros(timedelta(hours=1))}"
