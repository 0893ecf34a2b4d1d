"""Reorder the bot's updates from arrival order into event-time (send) order.

An update delayed by a full session TTL or more is late and is dropped. Any update still to be accepted was therefore
sent at most one TTL before an update already received. Events up to that cutoff, the *horizon*, are finalized.

Until then, updates are buffered in Spark's state store. An append-mode streaming aggregation stores each update under
its own key, deduplicates it before the shuffle, and emits it exactly once, when the watermark passes it. State is
therefore evenly distributed regardless of user skew, and a batch writes only the keys it adds and removes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from stockloom.functions.instants import to_micros
from stockloom.operators.chat import route_updates
from stockloom.operators.sessions import SESSION_TTL
from stockloom.runtime import materialize
from stockloom.schema import TABLE_SCHEMAS
from stockloom.sources.warehouse import Tables, Warehouse
from stockloom.streaming.base import get_checkpoint_path, is_new, start_foreach_batch

log = logging.getLogger(__name__)

SESSION_LIFETIME_MICROS = to_micros(SESSION_TTL)

# Expiry time of a log row, in epoch microseconds. Log tables are sorted by it so that batches can skip expired rows.
UNTIL_COLUMN = "until"


@dataclass(frozen=True)
class StreamProgress:
    """A stream's progress timestamps, in epoch microseconds, and its count of late updates.

    ``latest`` is the latest arrival time. ``horizon`` is the cutoff up to which the last batch finalized events, and
    ``watermark`` is the cutoff for the next batch.
    """

    latest: int = 0
    horizon: int = 0
    watermark: int = 0
    late_updates: int = 0


@dataclass(frozen=True)
class OrderedEventStream:
    """A stream of finalized draft events with the given ``columns``, identified by ``name``."""

    name: str
    columns: Sequence[str]

    def start(
        self,
        updates_df: DataFrame,
        warehouse: Warehouse,
        handler: Callable[[DataFrame, int], Tables],
        every: str | None,
    ) -> StreamingQuery:
        """Whenever the horizon advances, pass the newly finalized events to ``handler`` and append its output.

        ``handler`` also receives the new horizon, and every table it returns must include ``UNTIL_COLUMN``.
        """
        entries_df = self._entries(updates_df)
        buffered_df = (
            entries_df.withWatermark(
                "due_at", f"{SESSION_LIFETIME_MICROS} microseconds"
            )
            .groupBy(*entries_df.columns)
            .count()
        )
        # Also route incoming rows around the state store, to count those the watermark would silently drop.
        combined_df = buffered_df.selectExpr(
            *entries_df.columns, "true AS released"
        ).unionByName(
            entries_df.selectExpr(
                "update_id", "received_at", "due_at", "false AS released"
            ),
            allowMissingColumns=True,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Consume the batch even if it was already committed, so that the state store advances.
            materialized_df = materialize(batch_df, warehouse.spark)
            if is_new(warehouse, self.name, batch_id):
                self._settle(warehouse, materialized_df, batch_id, handler)

        return start_foreach_batch(
            combined_df, warehouse, self.name, process_batch, every
        )

    def published(self, warehouse: Warehouse) -> StreamProgress:
        """Return the last committed progress, which counts only the late updates before the horizon."""
        return StreamProgress(**warehouse.progress(f"{self.name}_arrivals", default={}))

    def arrivals(self, warehouse: Warehouse) -> StreamProgress:
        """Return the progress including all late updates so far, each counted once."""
        committed = self.published(warehouse)
        return replace(
            committed,
            late_updates=committed.late_updates
            + self._held(warehouse).filter("late").count(),
        )

    def late(self, warehouse: Warehouse) -> DataFrame:
        """Return ``update_id, received_at`` for dropped late updates, so their senders can be asked to resend."""
        late_log_df = warehouse.table(
            f"{self.name}_late", f"update_id bigint, {UNTIL_COLUMN} bigint"
        )
        finalized_df = late_log_df.select(
            "update_id", timestamp_micros(UNTIL_COLUMN).alias("received_at")
        )
        return finalized_df.union(
            self._held(warehouse).filter("late").select(*finalized_df.columns)
        )

    def unsettled(self, warehouse: Warehouse) -> DataFrame:
        """Return buffered events whose order is not yet final, from the state as of the last committed batch."""
        future_dated_df = self._postdated(warehouse).filter(
            col(UNTIL_COLUMN) > self.published(warehouse).horizon
        )
        return materialize(
            self._events(self._held(warehouse))
            .unionByName(future_dated_df)
            .drop(UNTIL_COLUMN)
        )

    def _entries(self, updates_df: DataFrame) -> DataFrame:
        """Add the watermark column ``due_at`` to each update. Only on-time events keep their payload."""
        is_late = expr(
            f"unix_micros(sent_at) <= unix_micros(received_at) - {SESSION_LIFETIME_MICROS}"
        )
        payload_exprs = (
            f"if(late OR event IS NULL, NULL, {column}) AS {column}"
            for column in self.columns
            if column != "update_id"
        )
        # Cap at the arrival time so that sender clock skew cannot advance the watermark.
        due_at_expr = "if(late, received_at, least(sent_at, received_at)) AS due_at"
        flagged_df = route_updates(updates_df).withColumn("late", is_late)
        return flagged_df.selectExpr(
            "update_id", "received_at", due_at_expr, "late", *payload_exprs
        )

    def _events(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.filter("event IS NOT NULL").select(
            *self.columns, unix_micros("sent_at").alias(UNTIL_COLUMN)
        )

    def _no_entries(self, warehouse: Warehouse) -> DataFrame:
        return self._entries(
            warehouse.spark.createDataFrame([], TABLE_SCHEMAS["chat_updates"]).limit(0)
        )

    def _held(self, warehouse: Warehouse) -> DataFrame:
        batch_id = warehouse.progress(self.name)
        if batch_id is None:
            return self._no_entries(warehouse)
        state_df = warehouse.spark.read.load(
            get_checkpoint_path(warehouse, self.name), "statestore", batchId=batch_id
        )
        return state_df.select("key.*")

    def _postdated(self, warehouse: Warehouse) -> DataFrame:
        """Read future-dated events that were evicted from the state before the horizon reached their send time."""
        table_name = f"{self.name}_postdated"
        return (
            warehouse.table(table_name)
            if warehouse.has(table_name)
            else self._events(self._no_entries(warehouse))
        )

    def _settle(
        self,
        warehouse: Warehouse,
        batch_df: DataFrame,
        batch_id: int,
        handler: Callable[[DataFrame, int], Tables],
    ) -> None:
        previous, appends = self.published(warehouse), {}
        flagged_df = _flag_late_updates(batch_df, previous.watermark)
        current, future_dated_count = _advance_progress(flagged_df, previous)
        released_df = self._events(batch_df.filter("released"))
        if current.horizon > previous.horizon:
            is_newly_finalized = col(UNTIL_COLUMN).between(
                previous.horizon + 1, current.horizon
            )
            appends |= handler(
                released_df.unionByName(self._postdated(warehouse))
                .filter(is_newly_finalized)
                .drop(UNTIL_COLUMN),
                current.horizon,
            )
        if future_dated_count:
            appends[f"{self.name}_postdated"] = released_df.filter(
                col(UNTIL_COLUMN) > current.horizon
            )
        if current.late_updates > previous.late_updates:
            appends[f"{self.name}_late"] = flagged_df.filter("late").selectExpr(
                "update_id", f"received_at AS {UNTIL_COLUMN}"
            )
        progress = {self.name: batch_id, f"{self.name}_arrivals": asdict(current)}
        warehouse.publish(
            append=appends,
            progress=progress,
            sort_by=dict.fromkeys(appends, UNTIL_COLUMN),
        )


def _flag_late_updates(batch_df: DataFrame, horizon: int) -> DataFrame:
    """Return one row per update in the batch, with its timestamps in epoch microseconds and a ``late`` flag.

    In an ordered log, nothing arrives behind the watermark. If an update does, it is counted as late, even if it
    is a duplicate, so that finalized results do not change.
    """
    return batch_df.groupBy("update_id").agg(
        *(
            F.max(unix_micros(column)).alias(column)
            for column in ("received_at", "due_at", "sent_at")
        ),
        expr(
            f"if(bool_or(released), bool_or(late), max(unix_micros(due_at)) <= {horizon}) AS late"
        ),
    )


def _advance_progress(
    flagged_df: DataFrame, previous: StreamProgress
) -> tuple[StreamProgress, int]:
    """Return the progress after a batch and the number of released events dated after the new horizon."""
    horizon = previous.watermark
    latest_arrival, watermark, late_count, future_dated_count = flagged_df.selectExpr(
        f"greatest(max(received_at), {previous.latest})",
        # Spark tracks its watermark with millisecond precision.
        f"greatest(max(due_at) DIV 1000 * 1000 - {SESSION_LIFETIME_MICROS}, {horizon})",
        "count_if(late)",
        f"count_if(sent_at > {horizon})",
    ).first()
    if late_count:
        log.info("left out %d late chat updates", late_count)
    return (
        StreamProgress(
            latest_arrival, horizon, watermark, previous.late_updates + late_count
        ),
        future_dated_count,
    )
