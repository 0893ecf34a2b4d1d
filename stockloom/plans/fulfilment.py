"""Queries on payments, shipments and addresses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockloom.jobs.fulfilment import (
    FULFILMENT_TABLES,
    delete_with_findings,
    load_fulfilment,
)
from stockloom.operators import fulfilment
from stockloom.operators.joins import union_all
from stockloom.plans.clock import SNAPSHOT_TIME
from stockloom.sources.tables import read_table, read_tables
from stockloom.sources.warehouse import Warehouse

ADDRESS_RETENTION = timedelta(days=90)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders against captured payments to find unpaid orders, double charges and refunds owed."""
    return fulfilment.reconcile_payments(
        *read_tables(spark, data_dir, "shop_orders", "payments")
    )


def carrier_delivery_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return delivered, late, failed and overdue parcel counts and transit times by carrier, service and month."""
    return fulfilment.compute_delivery_performance(
        read_table(spark, data_dir, "shipments"), as_of
    )


def order_fulfilment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current stage and its lead times from placement to payment, dispatch and delivery."""
    return fulfilment.build_order_timeline(
        *read_tables(spark, data_dir, "shop_orders", "payments", "shipments")
    )


def fulfilment_integrity_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Validate and load the fulfilment tables, then delete cancelled orders and stale addresses.

    Returns one finding per constraint violation, deleted fulfilment row and blocked address deletion.
    """
    warehouse = Warehouse.trial(spark, data_dir)
    source_tables = {
        name: read_table(spark, data_dir, name, strict=True)
        for name in FULFILMENT_TABLES
    }
    violations = load_fulfilment(warehouse, source_tables, as_of)
    order_findings = delete_with_findings(
        warehouse, "shop_orders", col("status") == "canceled"
    )
    address_findings = delete_with_findings(
        warehouse, "addresses", col("updated_at") < as_of - ADDRESS_RETENTION
    )
    return union_all([violations, order_findings, address_findings])
