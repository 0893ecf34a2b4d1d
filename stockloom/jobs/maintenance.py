"""Jobs that load, upgrade, repair and prune the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stockloom.operators import integrity, inventory, upgrades
from stockloom.operators.integrity import DeletionResult
from stockloom.operators.joins import union_all
from stockloom.operators.keys import VARIANT_ID_LENGTH, assign_public_ids, get_max_id
from stockloom.operators.merge import update_rows
from stockloom.runtime import materialize, scratch_scope
from stockloom.schema import STORED_TABLES
from stockloom.sources.warehouse import Warehouse

# Orders in these statuses never became a sale and are kept only for the retention period.
ABANDONED_STATUSES = ("canceled", "pending_payment")
ABANDONED_RETENTION = timedelta(days=30)

_ROW_COUNT_METRICS = ("rows_read", "rows_written", "rows_quarantined")


def quarantine_table_name(name: str) -> str:
    """Return the name of the table that holds the rows rejected while loading ``name``."""
    return f"{name}_quarantine"


def load_snapshot(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Atomically publish the valid and quarantined rows of all tables, and return row counts per table."""
    with scratch_scope(warehouse.spark):
        validated = integrity.validate(tables)
        warehouse.publish(
            validated.sound
            | {
                quarantine_table_name(name): df
                for name, df in validated.quarantined.items()
            }
        )
    counts = union_all(
        df.selectExpr(
            f"'{name}' AS table_name", f"'{metric}' AS role", "count(*) AS rows"
        )
        for name, source_df in tables.items()
        for metric, df in zip(
            _ROW_COUNT_METRICS,
            (source_df, *warehouse.tables(name, quarantine_table_name(name))),
        )
    )
    return counts.groupBy("table_name").agg(
        *(
            expr(f"sum(if(role = '{metric}', rows, 0)) AS {metric}")
            for metric in _ROW_COUNT_METRICS
        )
    )


def upgrade_tables(
    warehouse: Warehouse, old_tables: Mapping[str, DataFrame], as_of: datetime
) -> None:
    """Migrate tables from an earlier schema to the current one, and publish them atomically."""
    upgraded = (
        upgrades.upgrade_table(name, df, as_of) for name, df in old_tables.items()
    )
    warehouse.publish({name: df for tables in upgraded for name, df in tables.items()})


def delete_rows(warehouse: Warehouse, name: str, condition: Column) -> DeletionResult:
    """Delete the rows that match a condition, following the cascade and restrict rules of every table."""
    warehouse.require(name)
    tables = {
        table: warehouse.table(table)
        for table in STORED_TABLES
        if table == name or warehouse.has(table)
    }
    deletion = integrity.cascade_delete(tables, name, tables[name].filter(condition))
    # Image links remain after their owner is deleted, so an owner's id must never be reused.
    id_watermarks = {
        f"{owner}_retired_id": max(
            get_max_id(tables[owner].select("id")), get_max_deleted_id(warehouse, owner)
        )
        for owner in deletion.remaining.keys() & {"products", "product_variants"}
    }
    warehouse.publish(
        deletion.remaining,
        progress=id_watermarks,
        parts=warehouse.parts_holding(deletion.deleted),
    )
    return deletion


def get_max_deleted_id(warehouse: Warehouse, name: str) -> int:
    """Return an upper bound on the ids of the products or variants deleted from the table."""
    return warehouse.progress(f"{name}_retired_id", default=0)


def delete_unsellable_products(warehouse: Warehouse) -> DataFrame:
    """Delete the products that are not for sale and were never ordered, and return the outcome of each request."""
    products, _, _ = warehouse.require("products", "product_variants", "order_items")
    skus = products.filter("NOT ready_for_sale").select("id", "sku")
    deletion = delete_rows(warehouse, "products", ~col("ready_for_sale"))
    variants = deletion.deleted.get(
        "product_variants", warehouse.table("product_variants")
    )
    variant_counts = variants.groupBy(expr("product_id AS id")).count()
    return (
        deletion.requests.join(skus, "id")
        .join(variant_counts, "id", "left")
        .selectExpr(
            "id AS product_id",
            "sku",
            "if(blocking_rows > 0, 'blocked', 'deleted') AS status",
            "blocking_rows AS blocking_lines",
            "coalesce(count, 0) AS variants_deleted",
        )
    )


def purge_abandoned_orders(
    warehouse: Warehouse, as_of: datetime, retention: timedelta = ABANDONED_RETENTION
) -> DataFrame:
    """Delete and report cancelled and unpaid orders past retention, with their line items. Undated orders are kept."""
    is_abandoned = col("status").isin(*ABANDONED_STATUSES) & (
        col("created_at") < as_of - retention
    )
    deleted = delete_rows(warehouse, "shop_orders", is_abandoned).deleted
    items = deleted.get("order_items", warehouse.table("order_items"))
    totals = items.groupBy(expr("order_id AS id")).agg(
        count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    return (
        deleted["shop_orders"]
        .join(totals, "id", "left")
        .selectExpr(
            "id AS order_id",
            "status",
            "created_at",
            "coalesce(lines, 0) AS lines_deleted",
            "coalesce(units, 0) AS units_deleted",
        )
    )


def repair_parent_stock(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Reset each parent's stock to the total of its variants, and return the parents that had drifted."""
    products, variants = warehouse.require("products", "product_variants")
    drift = materialize(inventory.find_stock_drift(products, variants, as_of))
    updates = drift.selectExpr(
        "product_id AS id", "new_stock AS stock_count", "updated_at"
    )
    buckets = warehouse.parts_to_change("products", "sku", drift)
    repaired = update_rows(warehouse.rows_in("products", buckets), updates, "id")
    warehouse.publish({"products": repaired}, parts={"products": buckets})
    return drift


def backfill_variant_ids(warehouse: Warehouse) -> None:
    """Assign a public id to every variant that is missing one."""
    (variants,) = warehouse.require("product_variants")
    with scratch_scope(warehouse.spark):
        with_uuid = variants.filter("uuid IS NOT NULL")
        missing_uuid = variants.filter("uuid IS NULL")
        backfilled = assign_public_ids(
            missing_uuid, "id", VARIANT_ID_LENGTH, with_uuid.select("uuid")
        )
        buckets = warehouse.parts_holding({"product_variants": missing_uuid})
        warehouse.publish(
            {"product_variants": with_uuid.unionByName(backfilled)}, parts=buckets
        )
