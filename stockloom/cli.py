"""Command-line interface. See ``python -m stockloom --help``; the same arguments work with ``spark-submit``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockloom import plans
from stockloom.jobs import (
    chat,
    export,
    inventory,
    maintenance,
    media,
    signups,
    storefront,
    transfer,
)
from stockloom.operators.catalog import CATALOG_TABLES, Catalog
from stockloom.operators.feeds import SHEETS
from stockloom.plans.integrity import SNAPSHOT_TABLES
from stockloom.runtime import build_session, scratch_scope
from stockloom.sources import sheets
from stockloom.sources.database import Database
from stockloom.sources.listings import Listing, create_paged_listing
from stockloom.sources.object_store import DEFAULT_BASE_URL, ObjectStore
from stockloom.sources.tables import read_parquet, read_table
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming import chat as chat_streams
from stockloom.streaming.base import read_parquet_stream
from stockloom.streaming.inventory import backlog, start_inventory_sync
from stockloom.streaming.sales import start_daily_units
from stockloom.streaming.signups import start_signups, start_webhook_health

# Stream name -> (start function, input schema name).
STREAMS = {
    "inventory": (start_inventory_sync, "feed_rows"),
    "signups": (start_signups, "user_events"),
    "webhook-health": (start_webhook_health, "user_events"),
    "drafts": (chat_streams.start_draft_workflow, "chat_updates"),
    "sessions": (chat_streams.start_session_expiry, "chat_updates"),
    "replies": (chat_streams.start_reply_matching, "chat_updates"),
    "daily-units": (start_daily_units, "order_items"),
}

CHAT_TASKS = {
    "enter-products": chat.continue_product_entry,
    "replay-history": chat.enter_products,
    "resume-drafts": chat.resume_drafts,
    "record-activity": chat.record_activity,
    "record-prompts": chat.record_prompts,
    "clean-sessions": chat.clean_sessions,
}

MAINTENANCE_TASKS = {
    "repair-parent-stock": maintenance.repair_parent_stock,
    "purge-abandoned-orders": maintenance.purge_abandoned_orders,
    "publish-stored-drafts": chat.publish_stored_drafts,
    "deal-catalog": lambda warehouse, _: inventory.deal_catalog(warehouse),
    "backfill-variant-ids": lambda warehouse, _: maintenance.backfill_variant_ids(
        warehouse
    ),
    "delete-unsellable-products": lambda warehouse, _: maintenance.delete_unsellable_products(
        warehouse
    ),
    "sweep-orphan-media": lambda warehouse, _: media.sweep_orphan_media(warehouse),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it returns a DataFrame, write it to ``--out`` or show its first rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stockloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"stockloom {options.command}"
    )
    with scratch_scope(spark):
        result = options.run(spark, options)
        if result is not None and options.out:
            result.write.parquet(options.out)
        elif result is not None:
            result.show()


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined, read-only query on a directory of tables."""
    query = plans.all_queries()[options.name]
    if options.as_of and "as_of" in inspect.signature(query).parameters:
        return query(spark, options.data, as_of=options.as_of)
    return query(spark, options.data)


def _run_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate a directory of tables and load the valid rows into a warehouse."""
    tables = {
        name: read_table(spark, options.data, name, strict=True)
        for name in options.tables
    }
    return maintenance.load_snapshot(_open_warehouse(spark, options), tables)


def _run_sync(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Apply unprocessed sheet exports to the warehouse."""
    warehouse = _open_warehouse(spark, options)
    sync_options = _build_sync_options(
        options,
        sheets=tuple(options.sheets),
        roll_up_all_variants=options.roll_up_all_variants,
    )
    sync_fn = _sync_downloads if options.downloads else _sync_feed
    if not (runs := sync_fn(warehouse, options, sync_options)):
        return None
    return (
        warehouse.table(inventory.RUNS)
        .filter(col("run_at").isin(runs))
        .orderBy("run_at", "sheet")
    )


def _build_sync_options(options: Namespace, **kwargs: object) -> inventory.SyncOptions:
    return inventory.SyncOptions(
        change_feed=options.change_feed, skip_unchanged=options.skip_unchanged, **kwargs
    )


def _sync_downloads(
    warehouse: Warehouse, options: Namespace, how: inventory.SyncOptions
) -> list[datetime]:
    if not options.write_sheets:
        raise SystemExit("--downloads needs --write-sheets")
    ranges = {sheet: getattr(options, f"{sheet}_range") for sheet in SHEETS}
    return inventory.sync_downloads(
        warehouse, options.feed, options.write_sheets, ranges, how
    )


def _sync_feed(
    warehouse: Warehouse, options: Namespace, how: inventory.SyncOptions
) -> list[datetime]:
    if options.csv:
        feed = sheets.read_sheets(
            warehouse.spark,
            options.feed,
            sheets.get_max_sheet_width(warehouse.spark, options.feed),
        )
    else:
        feed = read_parquet(warehouse.spark, options.feed, "feed_rows")
    runs = inventory.sync_inventory(warehouse, feed, how)
    if runs and options.write_sheets:
        sheets.write_sheets(
            inventory.get_patched_sheets(warehouse).filter(col("run_at").isin(runs)),
            options.write_sheets,
        )
    return runs


def _list_changes(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the products and variants modified by syncs, with their old and new values."""
    return inventory.catalog_changes(
        _open_warehouse(spark, options), options.after_version
    )


def _list_backlog(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the inventory stream's pending runs and the sheets each one is waiting for."""
    return backlog(_open_warehouse(spark, options), options.require_seals).orderBy(
        "run_at", "sheet"
    )


def _upload_images(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upload images from directories named by SKU and link them in the catalog."""
    store = ObjectStore(
        _open_warehouse(spark, options), options.store, options.base_url
    )
    source = media.MediaSource.tree(spark, options.folder, options.list_through)
    replica = Warehouse(spark, options.replica) if options.replica else None
    return media.ingest_media(
        store, source, options.as_of, options.dry_run, options.clean_first, replica
    ).report()


def _reconcile_images(spark: SparkSession, options: Namespace) -> DataFrame:
    """List images whose file is missing and files that are not registered."""
    skus = (
        spark.createDataFrame([(sku,) for sku in options.skus], "sku string")
        if options.skus
        else None
    )
    return _open_object_store(spark, options).reconcile(skus).filter("status != 'ok'")


def _repair_images(spark: SparkSession, options: Namespace) -> DataFrame:
    """Remove images with missing files from the catalog and promote replacement primary images."""
    store = _open_object_store(spark, options)
    return media.repair_missing_images(
        store, options.as_of, options.dry_run, options.max_lost_share
    )


def _list_removals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Say of each deleted picture whether the storage has removed its file."""
    store = _open_object_store(spark, options)
    return (
        media.request_removals(store, options.request)
        if options.request
        else store.removals()
    )


def _partition_image_tables(spark: SparkSession, options: Namespace) -> None:
    """Partition the image tables so that later jobs rewrite only the affected partitions."""
    media.deal_pictures(_open_object_store(spark, options))


def _open_object_store(spark: SparkSession, options: Namespace) -> ObjectStore:
    return ObjectStore(
        _open_warehouse(spark, options),
        options.store,
        options.base_url,
        options.list_through,
    )


def _run_signups(spark: SparkSession, options: Namespace) -> None:
    """Create users from a log of sign-up webhooks."""
    signups.ingest_signups(
        _open_warehouse(spark, options),
        read_parquet(spark, options.events, "user_events"),
    )


def _run_chat(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Process a log of the product-entry bot's updates."""
    warehouse = _open_warehouse(spark, options)
    if options.task == "enter-products" and warehouse.has(chat.SESSIONS):
        # Publish completed drafts first, since a user's next draft overwrites their row in the sessions table.
        chat.publish_stored_drafts(warehouse, options.as_of)
    return CHAT_TASKS[options.task](
        warehouse, read_parquet(spark, options.updates, "chat_updates")
    )


def _run_maintenance(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Repair or prune the warehouse's tables."""
    return MAINTENANCE_TASKS[options.task](
        _open_warehouse(spark, options), options.as_of
    )


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export the product documents as JSON Lines and print the output directory."""
    warehouse = _open_warehouse(spark, options)
    print(
        export.export_documents(warehouse, Catalog(*warehouse.tables(*CATALOG_TABLES)))
    )


def _refresh_pages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Render stale product pages and list the pages that were added, changed or removed."""
    warehouse = _open_warehouse(spark, options)
    latest_changes = storefront.refresh_pages(warehouse)
    return (
        latest_changes
        if options.after_version is None
        else storefront.get_page_changes(warehouse, options.after_version)
    )


def _compact_tables(spark: SparkSession, options: Namespace) -> None:
    """Compact tables that have accumulated small files from repeated appends."""
    _open_warehouse(spark, options).compact(*options.tables)


def _transfer_tables(spark: SparkSession, options: Namespace) -> None:
    """Extract tables from the shop's database, or write back the changes made since the extract."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    database = Database(spark, options.url, properties)
    warehouse = _open_warehouse(spark, options)
    if options.direction == "extract":
        transfer.extract(database, warehouse, options.tables)
    else:
        transfer.write_back(warehouse, database, options.tables, options.as_of)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Stream new files from a directory to keep the warehouse up to date."""
    start_stream, schema_name = STREAMS[options.name]
    if start_stream is start_inventory_sync:
        start_stream = partial(
            start_stream,
            options=_build_sync_options(options),
            require_seals=options.require_seals,
        )
    start_stream(
        read_parquet_stream(spark, options.inbox, schema_name),
        _open_warehouse(spark, options),
        options.every,
    ).awaitTermination()


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.seed)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load_listing(file: str) -> Listing:
    """Create a listing from the URL in ``file``. Using a file keeps the signature out of the process arguments."""
    return create_paged_listing(Path(file).read_text().strip())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stockloom", description="Catalog, inventory and sales jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--out", help="a new folder for the resulting table")
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder of the tables to change"
            )
            subparser.add_argument(
                "--seed", help="a folder of tables that a new warehouse starts from"
            )
            subparser.add_argument(
                "--as-of",
                type=_parse_timestamp,
                default=datetime.now(UTC),
                help="the time to take for now",
            )
        return subparser

    def add_storage_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--store", required=True, help="where the pictures are served from"
        )
        subparser.add_argument("--base-url", default=DEFAULT_BASE_URL)
        subparser.add_argument(
            "--list-through",
            type=_load_listing,
            help="a file with the store's blob or WebHDFS address",
        )
        return subparser

    query = add_command("query", _run_query, needs_warehouse=False)
    query.add_argument("name", choices=sorted(plans.all_queries()), metavar="name")
    query.add_argument(
        "--data", required=True, help="the folder with one <table>.parquet per table"
    )
    query.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="the time to take for now, in queries that need one",
    )

    load = add_command("load", _run_load)
    load.add_argument(
        "--data", required=True, help="the folder with one <table>.parquet per table"
    )
    load.add_argument("--tables", nargs="+", default=SNAPSHOT_TABLES)

    sync = add_command("sync", _run_sync)
    sync.add_argument(
        "--feed", required=True, help="the sheet exports, as Parquet feed rows"
    )
    format_group = sync.add_mutually_exclusive_group()
    format_group.add_argument(
        "--csv",
        action="store_true",
        help="the feed is a folder of CSV files with row numbers",
    )
    format_group.add_argument(
        "--downloads",
        action="store_true",
        help="the feed is a folder of plain CSV downloads",
    )
    for sheet, cell_range in inventory.CELL_RANGES.items():
        sync.add_argument(
            f"--{sheet}-range",
            default=cell_range,
            help=f"the cells to read of a download (default {cell_range})",
        )
    sync.add_argument("--sheets", nargs="+", choices=SHEETS, default=SHEETS)
    sync.add_argument(
        "--roll-up-all-variants",
        action="store_true",
        help="count unlisted variants too",
    )
    sync.add_argument(
        "--change-feed",
        action="store_true",
        help="log old and new values for the changes command",
    )
    sync.add_argument(
        "--skip-unchanged",
        action="store_true",
        help="write only the rows of which a value differs",
    )
    sync.add_argument(
        "--write-sheets",
        help="a new folder for the patched sheets, as CSV; downloads need it",
    )

    changes = add_command("changes", _list_changes)
    changes.add_argument(
        "--after-version",
        type=int,
        default=0,
        help="the last revision that was read before",
    )

    add_command("backlog", _list_backlog).add_argument(
        "--require-seals", action="store_true", help="as the stream has it"
    )

    upload = add_command("upload", _upload_images)
    upload.add_argument("--folder", required=True, help="the tree of picture folders")
    upload.add_argument(
        "--list-through",
        type=_load_listing,
        help="a file with that tree's blob or WebHDFS address",
    )
    upload.add_argument(
        "--store", required=True, help="where the pictures are served from"
    )
    upload.add_argument("--base-url", default=DEFAULT_BASE_URL)
    upload.add_argument(
        "--dry-run", action="store_true", help="only report what would happen"
    )
    upload.add_argument(
        "--clean-first",
        action="store_true",
        help="replace the owners' earlier pictures",
    )
    upload.add_argument("--replica", help="a second warehouse that gets the same links")

    reconcile = add_storage_command("reconcile", _reconcile_images)
    reconcile.add_argument(
        "--skus", nargs="+", help="look only into the folders of these SKUs"
    )

    repair = add_storage_command("repair-pictures", _repair_images)
    repair.add_argument(
        "--dry-run", action="store_true", help="only report what would happen"
    )
    repair.add_argument(
        "--max-lost-share",
        type=float,
        default=media.MAX_MISSING_RATIO,
        help="fail if more are lost",
    )

    add_storage_command("deal-pictures", _partition_image_tables)

    removals = add_storage_command("removals", _list_removals)
    removals.add_argument(
        "--request", help="a new folder for the keys that the storage should remove"
    )

    add_command("signups", _run_signups).add_argument(
        "--events", required=True, help="the webhook log, as Parquet"
    )

    bot = add_command("chat", _run_chat)
    bot.add_argument("task", choices=CHAT_TASKS)
    bot.add_argument("--updates", required=True, help="the bot's log, as Parquet")

    add_command("maintain", _run_maintenance).add_argument(
        "task", choices=MAINTENANCE_TASKS
    )
    add_command("export", _run_export)
    add_command("pages", _refresh_pages).add_argument(
        "--after-version", type=int, help="also list earlier changes after this"
    )
    add_command("compact", _compact_tables).add_argument("tables", nargs="+")

    database = add_command("database", _transfer_tables)
    database.add_argument("direction", choices=("extract", "write-back"))
    database.add_argument("--url", required=True, help="the JDBC URL")
    database.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of connection properties, such as the password",
    )
    database.add_argument("--tables", nargs="+", default=SNAPSHOT_TABLES)

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which new Parquet files appear"
    )
    stream.add_argument(
        "--every",
        help='such as "30 minutes"; without it the stream ends when the inbox is drained',
    )
    stream.add_argument(
        "--change-feed", action="store_true", help="inventory: log old and new values"
    )
    stream.add_argument(
        "--skip-unchanged",
        action="store_true",
        help="inventory: write only the rows that differ",
    )
    stream.add_argument(
        "--require-seals",
        action="store_true",
        help="inventory: wait for each sheet's row count",
    )
    return parser
