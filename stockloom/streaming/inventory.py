"""Sync products and variants from a stream of sheet exports.

A run's two sheets depend on each other, but their files may arrive at different times. An incomplete run and all
later runs are therefore buffered in a pending table. Data rows alone cannot distinguish an empty sheet from one that
has not arrived, so an exporter may add a *completion marker*: a row containing the sheet's expected row count.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    expr,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stockloom.functions.instants import from_micros
from stockloom.jobs.inventory import (
    FULL_SYNC,
    SyncOptions,
    get_applied_sheets,
    sync_inventory,
)
from stockloom.jobs.storefront import PAGES, refresh_pages
from stockloom.operators.feeds import SHEETS
from stockloom.runtime import materialize
from stockloom.schema import TABLE_SCHEMAS
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming.base import is_new, start_foreach_batch

log = logging.getLogger(__name__)

STREAM_NAME = "inventory_sync"
PENDING_ROWS_TABLE = "sync_waiting_rows"

# A completion marker uses the sheet name plus this suffix, and stores the expected row count in ``row_no``.
COMPLETION_MARKER_SUFFIX = ":sealed"
MAX_SHEET_DELAY = timedelta(hours=2)


class OverdueSheetError(RuntimeError):
    """Raised when a run is still missing a sheet after much later runs have arrived.

    To recover, deliver the sheet or a completion marker that declares it empty.
    """


def add_completion_markers(feed: DataFrame) -> DataFrame:
    """Add a completion marker for each sheet of each run. All runs in ``feed`` must be complete."""
    row_counts = create_map(
        *(
            column
            for sheet in SHEETS
            for column in (
                lit(sheet + COMPLETION_MARKER_SUFFIX),
                _count_sheet_rows(sheet),
            )
        )
    )
    run_counts_df = feed.groupBy("run_at").agg(row_counts.alias("counts"))
    return feed.unionByName(
        run_counts_df.selectExpr(
            "run_at", "explode(counts) AS (sheet, row_no)", "array() AS cells"
        )
    )


def start_inventory_sync(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    options: SyncOptions = FULL_SYNC,
    require_seals: bool = False,
    patience: timedelta = MAX_SHEET_DELAY,
) -> StreamingQuery:
    """Apply each run in full and exactly once, oldest first, as soon as both of its sheets are complete.

    A sheet with a completion marker is complete once all of its rows have arrived. A sheet without one is complete
    as soon as any rows arrive, which suits exports of one file per sheet; ``require_seals`` makes the marker
    mandatory. The stream fails with ``OverdueSheetError`` when an incomplete run is more than ``patience`` older than
    the latest run. No rows are lost, and a restart continues with the next files.

    The warehouse records applied runs, so an interrupted batch resumes at the next run and a redelivered
    export is a no-op. If the warehouse contains rendered pages, each batch refreshes them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new(warehouse, STREAM_NAME, batch_id):
            return
        feed_df = materialize(
            batch_df.unionByName(read_pending_rows(warehouse)).distinct(),
            warehouse.spark,
        )
        incomplete_sheets = _find_incomplete_sheets(warehouse, feed_df, require_seals)
        blocked_run_at = min(
            (run_at for run_at, sheets in incomplete_sheets.items() if sheets),
            default=None,
        )
        is_ready = col("run_at") < blocked_run_at if blocked_run_at else lit(True)
        sync_inventory(warehouse, feed_df.filter(is_ready), options)
        if warehouse.has(PAGES):
            refresh_pages(warehouse)
        pending = (
            {PENDING_ROWS_TABLE: feed_df.filter(~is_ready)}
            if blocked_run_at or warehouse.has(PENDING_ROWS_TABLE)
            else {}
        )
        warehouse.publish(pending, progress={STREAM_NAME: batch_id})
        if blocked_run_at:
            message = f"the run at {blocked_run_at} lacks its {' and '.join(incomplete_sheets[blocked_run_at])} sheet"
            if max(incomplete_sheets) - blocked_run_at > patience:
                raise OverdueSheetError(message)
            log.warning(message)

    return start_foreach_batch(feed, warehouse, STREAM_NAME, process_batch, every)


def read_pending_rows(warehouse: Warehouse) -> DataFrame:
    """Read the rows and completion markers blocked by an incomplete sheet in their own run or an earlier one."""
    return warehouse.table(PENDING_ROWS_TABLE, TABLE_SCHEMAS["feed_rows"])


def backlog(warehouse: Warehouse, require_seals: bool = False) -> DataFrame:
    """Return ``get_sheet_arrival_status`` for the pending runs. The oldest incomplete sheet blocks all of them."""
    return get_sheet_arrival_status(read_pending_rows(warehouse), require_seals)


def get_sheet_arrival_status(
    feed_df: DataFrame, require_seals: bool = False
) -> DataFrame:
    """Return the actual (``arrived``) and expected (``announced``) row counts for both sheets of each run.

    ``feed_df`` must contain deduplicated rows and completion markers. ``status`` is ``complete``, ``absent``,
    ``partial``, or ``unsealed`` if rows have arrived but a required marker has not.
    """
    sheet_counts = (
        struct(
            lit(sheet).alias("sheet"),
            _count_sheet_rows(sheet).alias("arrived"),
            F.max(
                when(col("sheet") == sheet + COMPLETION_MARKER_SUFFIX, col("row_no"))
            ).alias("announced"),
        )
        for sheet in SHEETS
    )
    status_expr = f"""CASE WHEN arrived >= announced THEN 'complete' WHEN arrived = 0 THEN 'absent'
        WHEN arrived < announced THEN 'partial' ELSE '{"unsealed" if require_seals else "complete"}' END"""
    run_counts_df = feed_df.groupBy("run_at").agg(array(*sheet_counts).alias("sheets"))
    return run_counts_df.select("run_at", inline("sheets")).withColumn(
        "status", expr(status_expr)
    )


def _count_sheet_rows(sheet: str) -> Column:
    return count_if(col("sheet") == sheet)


def _find_incomplete_sheets(
    warehouse: Warehouse, feed_df: DataFrame, require_seals: bool
) -> dict[datetime, list[str]]:
    """Return the incomplete sheets of each run. Collects two rows per run to the driver."""
    incomplete_sheets = defaultdict(list)
    status_df = get_sheet_arrival_status(feed_df, require_seals).select(
        unix_micros("run_at"), "sheet", "status"
    )
    for run_micros, sheet, status in status_df.collect():
        incomplete_sheets[from_micros(run_micros)] += (
            [] if status == "complete" else [sheet]
        )
    # Treat applied runs as complete, since they may be partially redelivered.
    return incomplete_sheets | {
        run_at: []
        for run_at in get_applied_sheets(warehouse, sorted(incomplete_sheets))
    }
