"""Chat stream I/O per micro-batch scales with the batch size. The tests use synthetic updates."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockloom.operators.joins import build_range_filter
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming import chat
from stockloom.streaming.base import read_parquet_stream
from tests.sequential import build_draft_rows
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_sorted_tuples,
    write_rows,
)


def press(update_id, user_id, sent_at, received_at=None, button="restart"):
    base_fields = {
        "kind": "callback",
        "button": button,
        "user_id": user_id,
        "chat_id": 1,
        "bot_id": 9,
    }
    return base_fields | {
        "update_id": update_id,
        "sent_at": sent_at,
        "received_at": received_at or sent_at,
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that streams one new file and returns the bytes written to the tables and state store."""

    def get_file_sizes() -> dict[Path, int]:
        # Exclude state store snapshots, which Spark's maintenance thread writes asynchronously.
        return {
            path: path.stat().st_size
            for path in (tmp_path / "shop").rglob("[!.]*.*")
            if path.suffix != ".zip"
        }

    def run_batch(start_stream, updates) -> int:
        input_dir = tmp_path / "inbox"
        existing_files = get_file_sizes()
        write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            "chat_updates",
            updates,
        )
        start_stream(
            read_parquet_stream(spark, input_dir, "chat_updates"),
            Warehouse(spark, tmp_path / "shop"),
        ).awaitTermination()
        return sum(
            size
            for path, size in get_file_sizes().items()
            if path not in existing_files
        )

    return run_batch


@pytest.mark.parametrize(
    ("start", "read", "versions"),
    [
        (chat.start_draft_workflow, chat.current_drafts, chat.DRAFT_VERSIONS_TABLE),
        (chat.start_session_expiry, chat.tracked_sessions, chat.SESSION_VERSIONS_TABLE),
    ],
)
def test_small_batch_writes_few_bytes_despite_large_state(
    spark, tmp_path, deliver, start, read, versions
):
    finalized_updates = [
        press(user_id, user_id, at(milliseconds=user_id)) for user_id in range(30_000)
    ]
    pending_updates = [
        press(30_000 + user_id, user_id, at(hours=12, milliseconds=user_id))
        for user_id in range(30_000)
    ]
    large_batch_bytes = deliver(
        start,
        [
            *finalized_updates,
            *pending_updates,
            press(60_000, 7, at(hours=2)),
            press(60_001, 7, at(hours=25)),
        ],
    )
    small_batch_bytes = deliver(start, [press(60_002, 7, at(hours=27))])

    warehouse = Warehouse(spark, tmp_path / "shop")
    assert small_batch_bytes < large_batch_bytes / 50
    assert (
        warehouse.table(versions).count() == 30_001
        and read(warehouse).count() == 30_000
    )


def test_clock_skew_does_not_advance_watermark_or_reorder_updates(
    spark, tmp_path, deliver
):
    batches = [
        [
            press(1, 1, at()),
            press(2, 1, at(days=4), at(hours=1), "cancel"),
            press(3, 2, at(days=90), at(hours=1)),
        ],
        [press(4, 1, at(hours=2), button="pause"), press(5, 1, at(days=3, hours=23))],
        [press(6, 1, at(days=4, hours=1)), press(7, 2, at(days=6))],
    ]
    for updates in batches:
        deliver(chat.start_draft_workflow, updates)
    warehouse = Warehouse(spark, tmp_path / "shop")
    assert_same_rows(
        chat.current_drafts(warehouse),
        build_draft_rows(pq.read_table(tmp_path / "inbox").to_pylist()),
    )
    assert collect_sorted_tuples(
        chat.DRAFT_STREAM.unsettled(warehouse), "update_id"
    ) == [(3,), (7,)]
    assert chat.DRAFT_STREAM.arrivals(warehouse).late_updates == 0


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the Parquet scans, before Spark's post-scan filter."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def test_replies_scanned_per_batch_do_not_grow_with_table_size(spark, tmp_path):
    def build_replies(ids_df):
        columns = (
            "id AS update_id",
            "id AS session_id",
            "id AS user_id",
            "timestamp(NULL) AS sent_at",
            "'' AS text",
        )
        return ids_df.selectExpr(*columns)

    def count_scanned_replies(batch_df) -> int:
        return count_scanned_rows(
            chat.read_matched_replies(warehouse).filter(
                build_range_filter(batch_df, "update_id")
            )
        )

    warehouse = Warehouse(spark, tmp_path)
    scanned_counts = []
    batch_size = 5000
    for batch_index in range(100):
        batch_df = build_replies(
            spark.range(
                batch_index * batch_size,
                (batch_index + 1) * batch_size,
                numPartitions=1,
            )
        )
        if batch_index % 14 == 1:
            scanned_counts.append(count_scanned_replies(batch_df))
        chat.append_new_replies(warehouse, batch_df)
    assert scanned_counts == [0] * 8

    # An old duplicate only requires scanning its Parquet page, not every row between it and the new IDs.
    with_duplicate_df = build_replies(
        create_df(spark, "id long", [(3,), (100 * batch_size,)])
    )
    assert 0 < count_scanned_replies(with_duplicate_df) <= 5 * batch_size
    chat.append_new_replies(warehouse, with_duplicate_df)
    assert chat.read_matched_replies(warehouse).count() == 100 * batch_size + 1


def test_range_filter_handles_extreme_values_and_empty_input(spark):
    ids_df = create_df(
        spark, "id long", [(-(2**63),), (-1,), (0,), (5,), (2**63 - 1,), (None,)]
    )
    assert ids_df.filter(build_range_filter(ids_df, "id")).count() == 5
    assert ids_df.filter(build_range_filter(ids_df.filter("id = 5"), "id")).count() == 1
    assert ids_df.filter(build_range_filter(ids_df.limit(0), "id")).isEmpty()
