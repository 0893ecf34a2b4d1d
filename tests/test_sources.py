"""Round-trip tests for the warehouse, CSV sheets and a relational database."""

import json
import uuid
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, octet_length
from stockloom.operators.chat import route_updates
from stockloom.operators.feeds import apply_cell_patches
from stockloom.runtime import (
    materialize,
    scratch_scope,
    self_cleaning,
    session_settings,
    shared_folder,
)
from stockloom.sources import sheets
from stockloom.sources.chat_log import flatten_updates
from stockloom.sources.downloads import read_downloads, write_downloads
from stockloom.sources.tables import SchemaMismatchError, read_table
from stockloom.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    create_df,
    table,
    collect_sorted_tuples,
)


def test_tables_are_published_atomically(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(
        {"a": spark.range(1)}, {"b": spark.range(1)}, progress={"step": 1}
    )
    with pytest.raises(PySparkException):
        warehouse.publish(
            {"a": spark.range(9)},
            {"b": spark.range(1).selectExpr("bigint(raise_error('no')) AS id")},
        )
    reopened = Warehouse(spark, tmp_path)
    assert (
        reopened.table("a").count(),
        reopened.table("b").count(),
        reopened.progress("step"),
    ) == (1, 1, 1)


def test_append_compaction_and_time_travel(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for start in range(3):
        warehouse.publish(append={"log": spark.range(start, start + 1)})
    warehouse.compact("log")
    assert len(warehouse.folders("log")) == 1 and collect_sorted_tuples(
        warehouse.table("log")
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(warehouse.as_of_version(2).table("log")) == [
        (0,),
        (1,),
    ]
    with pytest.raises(SchemaMismatchError):
        warehouse.publish(append={"log": spark.range(1).toDF("other")})


def test_missing_seed_table_or_schema_mismatch_fails(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "seed" / "images.parquet"))
    warehouse = Warehouse(spark, tmp_path / "shop", tmp_path / "seed")
    with pytest.raises(FileNotFoundError, match="products"):
        warehouse.require("images", "products")
    with pytest.raises(SchemaMismatchError):
        warehouse.publish({"images": warehouse.table("images")})
    assert warehouse.version == 0


def test_publish_fails_after_concurrent_write(spark, tmp_path):
    first = Warehouse(spark, tmp_path)
    second = Warehouse(spark, tmp_path)
    first.publish(progress={"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        second.publish(progress={"by": "second"})
    assert Warehouse(spark, tmp_path).progress("by") == "first"


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_explicit_settings_override_recommended_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            shared_folder(spark).removeprefix("file:")
        )
    assert not scoped_file.exists() and outer_df.count() == 3


@pytest.mark.parametrize(
    "columns",
    [
        ("id", "url"),
        ("int(id) AS id", "url", "created_at", "updated_at"),
        ("*", "1 AS more"),
    ],
)
def test_strict_read_rejects_schema_mismatch(spark, tmp_path, columns):
    table(spark, "images", [{"id": 1}]).selectExpr(*columns).write.parquet(
        str(tmp_path / "images.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        read_table(spark, tmp_path, "images", strict=True)


def test_sheets_round_trip_through_csv(spark, odd_data, tmp_path):
    # Synthetic cell values that a CSV dialect might drop or alter.
    edge_cases = [
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        " 007 ",
        "#x",
        ",",
        "\0",
        "null",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "y" * 50_000,
    ]
    rows = [
        (at(microseconds=1), "products", row_no, [text, text + "z", *[None] * 9, text])
        for row_no, text in enumerate(edge_cases)
    ]
    feed = read_table(spark, odd_data, "feed_rows").unionByName(
        table(spark, "feed_rows", rows)
    )
    sheets.write_sheets(feed, str(tmp_path / "export"))
    assert_same_rows(
        sheets.cells_to_columns(sheets.read_sheets(spark, str(tmp_path / "export"))),
        sheets.cells_to_columns(feed),
    )


def test_missing_or_corrupt_export_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        sheets.read_sheets(spark, str(tmp_path / "missing"))
    partition_dir = tmp_path / "run_at=0" / "sheet=products"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.csv").write_text("row_no,a\nnot a number,x\n")
    with pytest.raises(PySparkException, match="no row number"):
        sheets.read_sheets(spark, str(tmp_path)).collect()


def download(spark, tmp_path, content: bytes):
    partition_dir = tmp_path / "in" / "run_at=0" / "sheet=products"
    partition_dir.mkdir(parents=True)
    (partition_dir / "Stock list.csv").write_bytes(content)
    return read_downloads(spark, str(tmp_path / "in"), ["products"])


def test_download_row_numbering_and_cell_range_selection(spark, tmp_path):
    feed = download(
        spark,
        tmp_path,
        b'\xef\xbb\xbf"sku",name\r\na,"two\n\nlines",x\r\n,\r\n\r\nb\nc,d\r\n\r\n',
    )
    assert collect_sorted_tuples(
        sheets.within_range(feed, "A2:B5"), "row_no", "cells"
    ) == [(2, ["a", "two\n\nlines"]), (3, []), (4, []), (5, ["b"])]
    assert collect_sorted_tuples(
        sheets.within_range(feed, "A6:A"), "row_no", "cells"
    ) == [(6, ["c"]), (7, [])]


def test_download_preserves_cells_when_file_is_split_across_tasks(
    spark, tmp_path, any_task_size
):
    values = [
        '"',
        '""a"',
        "a,b",
        " \\ ",
        "\r",
        "\r\n",
        "\n\n",
        "\0",
        "貓🐾\u2028",
        "",
        '"\n' * 3000,
    ]
    rows = [
        (
            NOW,
            "products",
            row_no,
            [*values[row_no % 11 :][: row_no % 30], "end"] if row_no % 7 else [],
        )
        for row_no in range(1, 99)
    ]
    write_downloads(
        table(spark, "feed_rows", rows).repartition(5), str(tmp_path / "out")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        assert (
            collect_sorted_tuples(
                read_downloads(spark, str(tmp_path / "out"), ["products"])
            )
            == rows
        )


def test_large_download_is_materialized_once(spark, tmp_path, small_tasks):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        feed = download(
            spark,
            tmp_path,
            b"".join(b"p%d,,x,,\r\n" % row_no for row_no in range(1, 201)),
        )
    assert collect_sorted_tuples(feed, "row_no", "cells") == [
        (row_no, [f"p{row_no}", "", "x"]) for row_no in range(1, 201)
    ]
    assert (
        sum("line" in call.args[0]._df.columns for call in write_spy.call_args_list)
        == 1
    )


def test_multiline_records_can_span_line_counting_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stockloom.sources.downloads._PIECE_BITS", 2)
    cells_by_row = {
        row_no: (
            [str(row_no), 'a"\n' * (row_no % 7), "\n" * (row_no % 3), "end"]
            if row_no % 5
            else []
        )
        for row_no in range(1, 99)
    }
    rows = [(NOW, "products", *row) for row in cells_by_row.items()]
    write_downloads(table(spark, "feed_rows", rows), str(tmp_path / "out"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert (
            collect_sorted_tuples(
                read_downloads(spark, str(tmp_path / "out"), ["products"])
            )
            == rows
        )


def test_download_writer_task_only_concatenates_chunks(spark, tmp_path):
    cells_by_row = {
        row_no: (
            [str(row_no) * (10_000 if 0 < row_no < 200 else 1)] if row_no % 9 else None
        )
        for row_no in range(-5, 18_001)
    }
    feed = table(
        spark,
        "feed_rows",
        [(NOW, "products", row_no, cells) for row_no, cells in cells_by_row.items()],
    )
    with patch.object(
        DataFrameWriter, "text", autospec=True, side_effect=DataFrameWriter.text
    ) as write_spy:
        write_downloads(feed.repartition(5), str(tmp_path / "out"))
    [output_file] = (tmp_path / "out").glob("*/*/part-*")
    assert (
        output_file.read_bytes()
        == "".join(
            f"{cells[0] if cells else ''}\r\n" for cells in cells_by_row.values()
        ).encode()
    )
    chunk_sizes = [
        size
        for size, in write_spy.call_args.args[0]
        ._df.select(octet_length("value"))
        .collect()
    ]
    assert 1 < len(chunk_sizes) < 20
    assert max(chunk_sizes) < 2**21


# Deliberately malformed files.
@pytest.mark.parametrize(
    "content", [b'sku\n"open\nb\n', b'sku\n12" bowl\n5" bowl\n', b"sku\n\xff\n"]
)
def test_malformed_download_fails(spark, tmp_path, content):
    with pytest.raises(PySparkException):
        download(spark, tmp_path, content).collect()


def test_unmatched_quote_fails_before_buffering_rest_of_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stockloom.sources.downloads.MAX_RECORD_BYTES", 100)
    with pytest.raises(ValueError, match="row 3 of the sheet products"):
        download(spark, tmp_path, b'sku\na\n12" bowl\n' + b"b\n" * 50)


def test_missing_download_fails(spark, tmp_path):
    download(spark, tmp_path, b"sku\n")
    with pytest.raises(FileNotFoundError, match="variants"):
        read_downloads(spark, str(tmp_path / "in"))


def test_repeated_appends_are_compacted_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stockloom.sources.warehouse.FOLDERS_PER_MERGE", 3)
    warehouse = Warehouse(spark, tmp_path)
    folder_counts = []
    warehouse.publish({"log": spark.range(1)})
    for row_id in range(1, 11):
        warehouse.publish(append={"log": spark.range(row_id, row_id + 1)})
        folder_counts.append(len(warehouse.folders("log")))
    assert folder_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert collect_sorted_tuples(warehouse.table("log")) == [
        (row_id,) for row_id in range(11)
    ]


def test_self_cleaning_operator_deletes_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stockloom.runtime.shared_folder", lambda _: str(tmp_path))
    result = self_cleaning(lambda df: materialize(df).union(materialize(df)))(
        spark.range(3)
    )
    assert result.count() == 6 and len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_later_patches_take_precedence_and_short_rows_are_padded(spark):
    feed = table(
        spark,
        "feed_rows",
        [(NOW, "products", 2, [" a ", None]), (NOW, "products", 3, [])],
    )
    schema = (
        "run_at timestamp, sheet string, row_no bigint, letter string, value string"
    )
    earlier_patches = create_df(
        spark, schema, [(NOW, "products", 2, "D", "0"), (NOW, "products", 2, "E", "5")]
    )
    patched = apply_cell_patches(
        feed,
        earlier_patches,
        create_df(spark, schema, [(NOW, "products", 2, "E", "9")]),
    )
    assert collect_sorted_tuples(patched, "row_no", "cells") == [
        (2, [" a ", None, "", "0", "9"]),
        (3, []),
    ]


def test_raw_chat_updates_are_flattened(spark):
    # Synthetic requests in the chat service's format.
    message = {
        "message_id": 5,
        "date": int(NOW.timestamp()),
        "from": {"id": 1},
        "chat": {"id": 2},
    }
    command = {
        "text": "/add@shop_bot now",
        "entities": [{"type": "bot_command", "offset": 0, "length": 13}],
    }
    photo = {
        "photo": [{"file_id": "small"}, {"file_id": "large"}],
        "reply_to_message": message | {"from": {"id": 9}},
    }
    bodies = [
        {"update_id": 1, "message": message | command},
        {"update_id": 2, "message": message | photo},
        {
            "update_id": 3,
            "callback_query": {"from": {"id": 1}, "data": "done", "message": message},
        },
        {"update_id": 4, "edited_message": message | {"text": "12"}},
        {"update_id": 5, "poll": {}},
        {"update_id": "6", "message": message},
    ]
    requests = create_df(
        spark,
        "received_at timestamp, body string",
        [(at(hours=1), json.dumps(body)) for body in bodies],
    )
    updates, skipped_requests = flatten_updates(
        requests.withColumn("bot_id", lit(9).cast("bigint"))
    )
    assert (
        updates.dtypes == table(spark, "chat_updates").dtypes
        and skipped_requests.count() == 2
    )
    assert collect_sorted_tuples(
        route_updates(updates),
        "update_id",
        "sent_at",
        "chat_id",
        "route",
        "event",
        "file_id",
    ) == [
        (1, NOW, 2, "command", "start", None),
        (2, NOW, 2, "reply", "next", "large"),
        (3, at(hours=1), 2, "no_message", "done", None),
        (4, NOW, 2, "no_message", None, None),
    ]
