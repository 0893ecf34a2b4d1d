"""Load payments, shipments and addresses, enforcing the constraints of the shop's database."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame

from stockloom.jobs.maintenance import delete_rows, quarantine_table_name
from stockloom.operators import integrity
from stockloom.operators.joins import union_all
from stockloom.operators.merge import with_defaults
from stockloom.runtime import scratch_scope
from stockloom.schema import STORED_TABLES
from stockloom.sources.warehouse import Warehouse

FULFILMENT_TABLES = ("addresses", "payments", "shipments")


def load_fulfilment(
    warehouse: Warehouse, source_tables: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Apply defaults, validate the three tables against each other and the stored orders, and publish them.

    Nulls are treated as omitted fields. Returns ``(table_name, row_id, finding)`` for each violation that
    quarantined a row. A finding is the column name followed by ``_missing``, ``_invalid``, ``_repeated``, or
    ``_unknown`` for a dangling foreign key.
    """
    tables_with_defaults = {
        name: with_defaults(
            source_tables[name], STORED_TABLES[name], as_of, fill_nulls=True
        )
        for name in FULFILMENT_TABLES
    }
    with scratch_scope(warehouse.spark):
        validation = integrity.validate(
            tables_with_defaults,
            trusted={"shop_orders": warehouse.table("shop_orders")},
        )
        warehouse.publish(
            validation.sound
            | {
                quarantine_table_name(name): df
                for name, df in validation.quarantined.items()
            }
        )
    finding_sql = "regexp_replace(regexp_replace(rule, '_(unknown|not_json)$', '_invalid'), '_dangling$', '_unknown')"
    explode_findings_sql = f"explode(transform(broken_rules, rule -> {finding_sql}))"
    return union_all(
        _build_findings(
            name, warehouse.table(quarantine_table_name(name)), explode_findings_sql
        )
        for name in FULFILMENT_TABLES
    )


def delete_with_findings(
    warehouse: Warehouse, table_name: str, condition: Column
) -> DataFrame:
    """Delete orders or addresses. Returns a finding for each deleted fulfilment row and each blocked delete.

    Deleting an order cascades to its payments and shipments. An address referenced by a shipment cannot be deleted.
    """
    deletion = delete_rows(warehouse, table_name, condition)
    affected_tables = (
        table for table in FULFILMENT_TABLES if table in deletion.deleted
    )
    deleted_findings = (
        _build_findings(table, deletion.deleted[table], "'deleted'")
        for table in affected_tables
    )
    return union_all(
        [
            _build_findings(
                table_name,
                deletion.requests.filter("blocking_rows > 0"),
                "'delete_blocked'",
            ),
            *deleted_findings,
        ]
    )


def _build_findings(table_name: str, df: DataFrame, finding_sql: str) -> DataFrame:
    return df.selectExpr(
        f"'{table_name}' AS table_name", "id AS row_id", f"{finding_sql} AS finding"
    )
