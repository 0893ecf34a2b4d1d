"""The half-hourly inventory job.

Stock deltas are additive, so applying a run twice would corrupt the stock. Each run is therefore published
atomically with its rows in ``sync_runs``, and sheets already recorded there are skipped.

Products and variants are bucketed by SKU. The job reads the buckets that its sheets reference, and each run
rewrites only those in which it touches a row.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, unix_micros

from stockloom.functions.instants import from_micros
from stockloom.jobs.maintenance import get_max_deleted_id
from stockloom.operators import feeds, inventory
from stockloom.operators.feeds import (
    CELL_KEY,
    PRODUCT_SHEET,
    ROW_KEY,
    SHEETS,
    VARIANT_SHEET,
)
from stockloom.operators.joins import semi_join, union_all, anti_join
from stockloom.operators.keys import PRODUCT_ID_LENGTH, VARIANT_ID_LENGTH, get_max_id
from stockloom.runtime import (
    run_concurrently,
    in_background,
    materialize,
    scratch_scope,
    new_intermediate_path,
)
from stockloom.schema import PRICE, PRODUCT, PRODUCT_VARIANTS, PRODUCTS, VARIANT, Table
from stockloom.sources.downloads import read_downloads, write_downloads
from stockloom.sources.parts import BucketSpec
from stockloom.sources.sheets import within_range
from stockloom.sources.warehouse import Tables, Warehouse

log = logging.getLogger(__name__)

RUNS = "sync_runs"
CHANGE_LOG = "sync_change_log"
QUARANTINE = "sync_quarantine"
PATCHES = "sync_cell_patches"
SHEET_REVISIONS = "sync_sheets"
CHANGE_FEED = "catalog_changes"

# A backlog is processed a day at a time, which bounds the fold over each SKU's runs.
RUNS_PER_PASS = 48

# The cells of a download that the sync reads: all rows below the header.
CELL_RANGES = {PRODUCT_SHEET: "A2:L", VARIANT_SHEET: "A2:H"}

_ENTITY_TYPES = {PRODUCTS: PRODUCT, PRODUCT_VARIANTS: VARIANT}
_CHANGE_SCHEMA = (
    "run_at timestamp, entity_type string, sku string, action string, changed_fields string, "
    f"old_price {PRICE}, new_price {PRICE}, old_stock int, new_stock int, revision int"
)


class LateRowsError(RuntimeError):
    """Rows arrived after their sheet was applied. They have been quarantined, so a rerun succeeds."""


@dataclass(frozen=True)
class SyncOptions:
    """Which sheets to apply, and how.

    ``roll_up_all_variants`` sums every stored variant of a parent instead of only those in the run.
    ``slug_batch_size`` keeps slugs unique only within batches of that many SKUs instead of the whole run.
    ``change_feed`` logs the old and new values of every touched row, for ``catalog_changes``.
    ``skip_unchanged`` updates only rows whose values differ. The others keep their ``updated_at`` and trigger no
    write, so a sheet may list the whole catalog in every run. Counts and cell patches are the same either way.
    """

    sheets: tuple[str, ...] = SHEETS
    roll_up_all_variants: bool = False
    slug_batch_size: int | None = None
    change_feed: bool = False
    skip_unchanged: bool = False

    def __post_init__(self) -> None:
        if not set(self.sheets) <= set(SHEETS):
            raise ValueError(f"sheets must be among {SHEETS}")


FULL_SYNC = SyncOptions()


def sync_inventory(
    warehouse: Warehouse, feed: DataFrame, options: SyncOptions = FULL_SYNC
) -> list[datetime]:
    """Apply every unprocessed run in ``feed``, oldest first, and return the run timestamps.

    Each run must be complete, since a sheet without rows counts as empty. If more rows arrive for it in a later
    feed, they are quarantined as ``late``, and the job raises ``LateRowsError`` after applying the new runs.
    """
    warehouse.require(
        PRODUCTS.name,
        *([PRODUCT_VARIANTS.name] if VARIANT_SHEET in options.sheets else []),
    )
    run_times = inventory.list_run_times(feed)
    applied_by_run = get_applied_sheets(warehouse, run_times)
    new_runs = []
    batch_size = 1 if options.roll_up_all_variants else RUNS_PER_PASS
    for applied_sheets, run_group in groupby(
        run_times, key=lambda run_at: applied_by_run.get(run_at, set())
    ):
        sheets = tuple(sheet for sheet in options.sheets if sheet not in applied_sheets)
        if not sheets:
            continue
        runs, source = list(run_group), feed
        if PRODUCT_SHEET in applied_sheets:
            # An earlier job reset the product deltas, so apply the roll-up to the patched sheet that it wrote.
            patched_products = get_patched_sheets(warehouse).filter(
                col("sheet") == PRODUCT_SHEET
            )
            source = feed.filter(col("sheet") == VARIANT_SHEET).unionByName(
                patched_products
            )
        for start in range(0, len(runs), batch_size):
            with scratch_scope(warehouse.spark):
                _apply_runs(
                    warehouse, source, runs[start : start + batch_size], sheets, options
                )
        new_runs += runs
    if applied_by_run:
        with scratch_scope(warehouse.spark):
            _reject_late_rows(warehouse, feed, min(applied_by_run), max(applied_by_run))
    return new_runs


def deal_catalog(warehouse: Warehouse) -> None:
    """Bucket products and variants by SKU up front. Otherwise the first run to touch a table rewrites all of it."""
    names = [table.name for table in _ENTITY_TYPES]
    tables = dict(zip(names, warehouse.require(*names)))
    warehouse.publish(
        tables,
        parts={
            name: BucketSpec.fitting("sku", df.count()) for name, df in tables.items()
        },
    )


def catalog_changes(warehouse: Warehouse, after_version: int = 0) -> DataFrame:
    """Return the change feed: each row that a run touched, with its changed fields and old and new price and stock.

    Only syncs with ``change_feed`` are logged. ``revision`` is the warehouse version that introduced a change, so a
    consumer reads incrementally by passing the last version it read.
    """
    return warehouse.table(CHANGE_FEED, _CHANGE_SCHEMA).filter(
        col("revision") > after_version
    )


def sync_downloads(
    warehouse: Warehouse,
    folder: str,
    patched_folder: str,
    ranges: Mapping[str, str] = CELL_RANGES,
    options: SyncOptions = FULL_SYNC,
) -> list[datetime]:
    """Apply the cell ``ranges`` of the sheets downloaded to ``folder``, and return the timestamps of the new runs.

    Every download is written to the new ``patched_folder``, even if its run was already applied, so an interrupted
    job is safe to rerun. Cells outside the ranges are left unchanged.
    """
    with scratch_scope(warehouse.spark):
        downloads = materialize(read_downloads(warehouse.spark, folder, list(ranges)))
        dfs = (
            within_range(downloads.filter(col("sheet") == sheet), cells)
            for sheet, cells in ranges.items()
        )
        new_runs = sync_inventory(warehouse, union_all(dfs), options)
        if warehouse.has(PATCHES):
            patches = semi_join(
                warehouse.table(PATCHES), downloads.select("run_at").distinct()
            )
            # Repartition by row key so the latest-revision lookup, the per-row grouping and the join share one shuffle.
            latest = (
                patches.repartition(*ROW_KEY)
                .groupBy(*CELL_KEY)
                .agg(max_by("value", "revision").alias("value"))
            )
            downloads = feeds.apply_cell_patches(downloads, latest)
        write_downloads(downloads, patched_folder)
    return new_runs


def get_patched_sheets(warehouse: Warehouse) -> DataFrame:
    """Return the latest revision of each applied run's sheets, as staff will next see them, in the feed schema."""
    revisions = warehouse.table(SHEET_REVISIONS)
    latest = revisions.groupBy("run_at", "sheet").agg(
        F.max("revision").alias("revision")
    )
    return semi_join(revisions, latest).drop("revision")


def get_applied_sheets(
    warehouse: Warehouse, runs: list[datetime]
) -> dict[datetime, set[str]]:
    """Return the applied sheets by run, from the first to the last of ``runs``, which must be sorted ascending."""
    if not runs or not warehouse.has(RUNS):
        return {}
    runs_in_range = warehouse.table(RUNS).filter(
        col("run_at").between(runs[0], runs[-1])
    )
    sheets_by_run = runs_in_range.groupBy(unix_micros("run_at")).agg(
        collect_set("sheet")
    )
    return {from_micros(run): set(sheets) for run, sheets in sheets_by_run.collect()}


def _reject_late_rows(
    warehouse: Warehouse, feed: DataFrame, first_run: datetime, last_run: datetime
) -> None:
    in_range = col("run_at").between(first_run, last_run)
    applied_runs, change_log = (
        warehouse.table(name).filter(in_range) for name in (RUNS, CHANGE_LOG)
    )
    replayed_rows = semi_join(
        feed.filter(in_range), applied_runs.select("run_at", "sheet")
    )
    late_rows = materialize(anti_join(replayed_rows, change_log.select(*ROW_KEY)))
    if count := late_rows.count():
        ledger = inventory.build_late_ledger(late_rows)
        warehouse.publish(
            append={
                CHANGE_LOG: inventory.build_change_log(ledger),
                QUARANTINE: inventory.get_quarantined_rows(ledger),
            }
        )
        raise LateRowsError(
            f"{count} rows came after their sheet was applied; they are in {QUARANTINE} as 'late'"
        )


class _TableChanges:
    """The ``updates`` that a batch of runs applies to ``skus``, over the ``stored`` rows in selected table buckets.

    The row history is built per bucket, and materialized when there are several runs. Each run then copies the
    buckets that it touches from there, without a shuffle.
    """

    def __init__(
        self,
        table: Table,
        parts: BucketSpec,
        stored: DataFrame,
        skus: DataFrame,
        updates: DataFrame,
        num_runs: int,
    ) -> None:
        self._table = table
        self._parts = BucketSpec(parts.key, parts.count, clustered=True)
        self._timeline = inventory.build_row_history(
            stored, table, updates, parts.dealt
        )
        self._skus = skus
        buckets_by_run = self._skus.groupBy(unix_micros("run_at")).agg(
            collect_set(parts.number())
        )
        with in_background(
            stored.sparkSession, buckets_by_run.collect
        ) as buckets_future:
            clustered = replace(parts, clustered=True)
            self._folders = (
                clustered.write(
                    self._timeline, new_intermediate_path(stored.sparkSession)
                )
                if num_runs > 1
                else None
            )
        self._touched = {
            from_micros(run): self._parts.only(bucket_ids)
            for run, bucket_ids in buckets_future.result()
        }

    def touches(self, run_at: datetime) -> bool:
        return run_at in self._touched

    def rewritten(self, warehouse: Warehouse, run_at: datetime) -> BucketSpec:
        """Return the buckets that a run touches, or all buckets if the table does not use this bucket spec yet."""
        return (
            self._touched[run_at]
            if warehouse.parts(self._table.name) == self._parts
            else self._parts
        )

    def rows_after(self, run_at: datetime, parts: BucketSpec) -> DataFrame:
        history = self._timeline
        if self._folders is not None:
            history = history.sparkSession.read.schema(history.schema).parquet(
                *filter(parts.covers, self._folders)
            )
        return inventory.snapshot_as_of(history, self._table, run_at)

    def compared(
        self, run_at: datetime, before: Warehouse, after: Warehouse
    ) -> DataFrame:
        entity_type = lit(_ENTITY_TYPES[self._table]).alias("entity_type")
        skus = self._skus.filter(col("run_at") == run_at).select(
            "run_at", entity_type, "sku"
        )
        snapshots = (
            version.rows_in(self._table.name, self._touched[run_at])
            for version in (before, after)
        )
        return inventory.diff_touched_rows(skus, *snapshots)


def _apply_runs(
    warehouse: Warehouse,
    feed: DataFrame,
    runs: list[datetime],
    sheets: tuple[str, ...],
    options: SyncOptions,
) -> None:
    """Compute the changes for all runs in one pass, then publish each run in order."""
    spark, feed = warehouse.spark, feed.filter(col("run_at").isin(runs))
    sync_products, sync_variants = (sheet in sheets for sheet in SHEETS)
    variant_rows = feeds.variant_rows(feed).filter(lit(sync_variants))
    referenced_skus = {
        PRODUCTS: feeds.product_rows(feed)
        .select("sku")
        .union(variant_rows.select("parent_sku")),
        PRODUCT_VARIANTS: variant_rows.select("sku"),
    }
    # A full roll-up cannot prune buckets: unlisted variants and former parents may be in any of them.
    sku_filters = {
        table: None if options.roll_up_all_variants else skus
        for table, skus in referenced_skus.items()
    }
    feed_products = inventory.get_listed_products(feed)
    listed, product_buckets, variant_buckets = run_concurrently(
        spark,
        lambda: materialize(feed_products) if sync_products else feed_products.limit(0),
        *(
            partial(warehouse.parts_to_change, table.name, "sku", skus)
            for table, skus in sku_filters.items()
        ),
    )
    products = warehouse.rows_in(PRODUCTS.name, product_buckets)
    variants = warehouse.rows_in(PRODUCT_VARIANTS.name, variant_buckets).filter(
        lit(sync_variants)
    )

    def generate_slugs() -> DataFrame:
        if not sync_products:
            return listed.selectExpr("run_at", "first_row_no", "name AS slug")
        return materialize(
            inventory.generate_run_slugs(listed, options.slug_batch_size)
        )

    def generate_keys(
        enabled: bool,
        table: Table,
        decisions: DataFrame,
        length: int,
        *foreign_keys: DataFrame,
    ) -> DataFrame:
        """Generate keys for inserted rows, avoiding the ids of stored, deleted and still-referenced rows."""
        stored = warehouse.table(table.name)
        if not enabled:
            return stored.select("sku", "id", "uuid").limit(0)
        max_id = max(
            get_max_id(stored.select("id"), *foreign_keys),
            get_max_deleted_id(warehouse, table.name),
        )
        return inventory.generate_new_keys(decisions, stored, length, max_id)

    def prepare_changes(
        table: Table,
        parts: BucketSpec,
        stored: DataFrame,
        decisions: DataFrame,
        updates: DataFrame,
    ) -> _TableChanges:
        if not options.skip_unchanged:
            return _TableChanges(
                table,
                parts,
                stored,
                inventory.get_touched_skus(decisions),
                updates,
                len(runs),
            )
        updates = materialize(inventory.drop_noop_changes(updates, stored))
        if parts.chosen is not None:
            parts = parts.holding(updates)
            stored = warehouse.rows_in(table.name, parts)
        return _TableChanges(
            table, parts, stored, updates.select("run_at", "sku"), updates, len(runs)
        )

    with in_background(spark, generate_slugs) as slugs_future:
        decisions = inventory.compute_merge_decisions(
            listed, variant_rows, products, variants, options.roll_up_all_variants
        )
    with in_background(
        spark,
        lambda: _materialize_sorted_by_run(inventory.build_ledger(feed, decisions)),
    ) as ledger_future:
        parent_ids = (
            warehouse.table(PRODUCT_VARIANTS.name)
            .filter(lit(sync_variants))
            .select("product_id")
        )
        product_keys, variant_keys = run_concurrently(
            spark,
            lambda: generate_keys(
                sync_products,
                PRODUCTS,
                decisions.products,
                PRODUCT_ID_LENGTH,
                parent_ids,
            ),
            lambda: generate_keys(
                sync_variants, PRODUCT_VARIANTS, decisions.variants, VARIANT_ID_LENGTH
            ),
        )
        updates = inventory.build_product_changes(
            decisions.products, slugs_future.result(), product_keys
        )
        inputs = {PRODUCTS: (product_buckets, products, decisions.products, updates)}
        if sync_variants:
            parents = products.select(*product_keys.columns).unionByName(product_keys)
            updates = inventory.build_variant_changes(
                decisions.variants, parents, variant_keys
            )
            inputs[PRODUCT_VARIANTS] = (
                variant_buckets,
                variants,
                decisions.variants,
                updates,
            )
        prepared = run_concurrently(
            spark,
            *(partial(prepare_changes, table, *args) for table, args in inputs.items()),
        )
        changes = {
            table.name: change_set for table, change_set in zip(inputs, prepared)
        }

    for run_at in runs:
        _publish_run(
            warehouse,
            run_at,
            sheets,
            changes,
            ledger_future.result(),
            options.change_feed,
        )
        log.info(
            "applied %s of the run at %s as version %d",
            " and ".join(sheets),
            run_at,
            warehouse.version,
        )


def _materialize_sorted_by_run(df: DataFrame) -> DataFrame:
    """Materialize rows sorted by run, so that reading one run skips the Parquet pages of the others."""
    return materialize(df.sortWithinPartitions("run_at"))


def _publish_run(
    warehouse: Warehouse,
    run_at: datetime,
    sheets: tuple[str, ...],
    changes: dict[str, _TableChanges],
    ledger: DataFrame,
    change_feed: bool,
) -> None:
    in_run = col("run_at") == run_at
    revision = lit(warehouse.version + 1)
    rewritten = {
        name: change_set.rewritten(warehouse, run_at)
        for name, change_set in changes.items()
        if change_set.touches(run_at)
    }

    def build_change_feed(after: Warehouse) -> Tables:
        diffs = union_all(
            changes[name].compared(run_at, warehouse, after) for name in rewritten
        )
        return {CHANGE_FEED: diffs.withColumn("revision", revision)}

    # The product sheet is patched by a roll-up even when it is not itself applied.
    patched = ledger.filter(in_run)
    applied = patched.filter(col("sheet").isin(*sheets))
    run_df = warehouse.spark.range(1, numPartitions=1).withColumn("run_at", lit(run_at))
    warehouse.publish(
        replace={
            name: changes[name].rows_after(run_at, buckets)
            for name, buckets in rewritten.items()
        },
        parts=rewritten,
        append={
            RUNS: inventory.count_run_outcomes(applied, run_df, sheets),
            CHANGE_LOG: inventory.build_change_log(applied),
            QUARANTINE: inventory.get_quarantined_rows(applied),
            PATCHES: inventory.extract_cell_patches(patched).withColumn(
                "revision", revision
            ),
            SHEET_REVISIONS: feeds.apply_row_patches(patched).withColumn(
                "revision", revision
            ),
        },
        derive=build_change_feed if change_feed and rewritten else None,
    )
