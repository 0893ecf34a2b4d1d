"""Shared streaming helpers: file sources, triggers and ``foreachBatch`` writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockloom.runtime import scratch_scope
from stockloom.schema import TABLE_SCHEMAS
from stockloom.sources.warehouse import Warehouse


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, **options: str | int
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(recursiveFileLookup="true", **options)
        .parquet(str(path))
    )


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    handler: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``handler``, checkpointing in the warehouse.

    If ``every`` is a trigger interval, such as ``"30 minutes"``, the query runs until stopped. Otherwise it
    processes all available input and terminates.

    Spark replays the last batch after a failure. To be idempotent, a handler that adds to stored data must
    commit the batch ID as progress under ``stream_name``, and check ``is_new`` first.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        with scratch_scope(warehouse.spark):
            handler(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", get_checkpoint_path(warehouse, stream_name)
    ).start()


def get_checkpoint_path(warehouse: Warehouse, stream_name: str) -> str:
    """Return the checkpoint location for a stream's offsets and state."""
    return f"{warehouse.root}/checkpoints/{stream_name}"


def is_new(warehouse: Warehouse, stream_name: str, batch_id: int) -> bool:
    """Return True if the stream has not yet committed this batch to the warehouse."""
    return batch_id > warehouse.progress(stream_name, default=-1)
