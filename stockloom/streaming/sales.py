"""Incrementally update the daily sales table from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockloom.operators import sales
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming.base import is_new, start_foreach_batch

DAILY_UNITS_TABLE = "daily_units_sold"

# Number of batches appended as partial aggregates before the table is re-aggregated and rewritten.
BATCHES_PER_REWRITE = 20


def start_daily_units(
    items: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add each order line to the totals for its order date, looking up the order in the warehouse.

    Lines may arrive arbitrarily late, so no watermark could safely evict a day from Spark's state store. The totals
    are stored in a table instead, and most batches only append their own partial aggregates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new(warehouse, DAILY_UNITS_TABLE, batch_id):
            return
        appends = {
            DAILY_UNITS_TABLE: sales.daily_units(
                batch_df, warehouse.table("shop_orders")
            )
        }
        needs_compaction = (
            len(warehouse.folders(DAILY_UNITS_TABLE)) >= BATCHES_PER_REWRITE
        )
        warehouse.publish(
            {DAILY_UNITS_TABLE: daily_units(warehouse)} if needs_compaction else {},
            appends,
            {DAILY_UNITS_TABLE: batch_id},
        )

    return start_foreach_batch(
        items.select("order_id", "product_id", "quantity"),
        warehouse,
        DAILY_UNITS_TABLE,
        process_batch,
        every,
    )


def daily_units(warehouse: Warehouse) -> DataFrame:
    """Return units sold and line counts per day and product, as of the last batch."""
    partial_sums_df = warehouse.table(
        DAILY_UNITS_TABLE,
        layout="day date, product_id bigint, units_sold bigint, line_count bigint",
    )
    return partial_sums_df.groupBy("day", "product_id").agg(
        *(F.sum(column).alias(column) for column in ("units_sold", "line_count"))
    )
