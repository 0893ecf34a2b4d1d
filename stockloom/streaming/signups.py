"""Streaming jobs for the authentication service's webhooks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from stockloom.functions.instants import from_micros, to_micros, period_index
from stockloom.jobs.signups import ingest_signups
from stockloom.operators.joins import not_yet_in
from stockloom.operators.signups import decode_deliveries
from stockloom.runtime import materialize
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming.base import start_foreach_batch

HEALTH_TABLE = "webhook_health"
COUNTED_DELIVERIES_TABLE = "counted_webhook_deliveries"

_HOUR = timedelta(hours=1)


def start_signups(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Insert users as their sign-ups arrive. The users table holds the deduplication state, so it never expires."""
    return start_foreach_batch(
        events,
        warehouse,
        "signups",
        lambda batch_df, _: ingest_signups(warehouse, batch_df),
        every,
    )


def start_webhook_health(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct delivery counts per hour and outcome, including the current hour.

    Deliveries may arrive out of order and arbitrarily late, since they are deduplicated against a table of those
    already counted. A duplicate has the same arrival time as its original, so each batch scans that table only from
    the batch's earliest arrival time onwards.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        decoded_df = decode_deliveries(batch_df).select(
            "delivery_id", "received_at", "outcome"
        )
        deliveries_df = materialize(decoded_df.distinct(), warehouse.spark)
        earliest_micros = deliveries_df.select(
            unix_micros(F.min("received_at"))
        ).first()[0]
        if earliest_micros is None:
            return
        counted_df = warehouse.table(
            COUNTED_DELIVERIES_TABLE, layout="delivery_id bigint, received_at timestamp"
        )
        new_df = not_yet_in(
            deliveries_df,
            counted_df.filter(
                col("received_at") >= from_micros(earliest_micros)
            ).select("delivery_id"),
        )
        hour_start = timestamp_micros(
            period_index("received_at", _HOUR) * to_micros(_HOUR)
        )
        increments_df = new_df.select(
            hour_start.alias("hour_start"), "outcome", lit(1).alias("deliveries")
        )
        hourly_groups = (
            webhook_health(warehouse)
            .unionByName(increments_df)
            .groupBy("hour_start", "outcome")
        )
        totals_df = hourly_groups.agg(F.sum("deliveries").alias("deliveries"))
        warehouse.publish(
            replace={HEALTH_TABLE: totals_df},
            append={COUNTED_DELIVERIES_TABLE: new_df.select(*counted_df.columns)},
        )

    return start_foreach_batch(events, warehouse, HEALTH_TABLE, process_batch, every)


def webhook_health(warehouse: Warehouse) -> DataFrame:
    """Read the hourly delivery counts maintained by ``start_webhook_health``."""
    return warehouse.table(
        HEALTH_TABLE, layout="hour_start timestamp, outcome string, deliveries bigint"
    )
