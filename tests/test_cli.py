"""Test running jobs and queries through the CLI."""

import json

import pytest

from stockloom.cli import main
from stockloom.jobs.export import read_export
from stockloom.sources.sheets import cells_to_columns, read_sheets, write_sheets
from tests.support import NOW, at, stored, table, collect_sorted_tuples, write_rows


def test_query_writes_result(spark, odd_data, tmp_path):
    main(
        [
            "query",
            "order_line_totals",
            "--data",
            odd_data,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        stored(odd_data, "order_items")
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "unknown", "--data", "anywhere"])


def test_end_to_end_ingestion_and_storefront_export(spark, tmp_path, capsys):
    row = (
        NOW,
        "products",
        2,
        ["bed", "Big Bed", "Y", "", "", "", "4", *[""] * 22, "note"],
    )
    write_sheets(table(spark, "feed_rows", [row]), f"{tmp_path}/sheets")
    warehouse_args = ["--warehouse", f"{tmp_path}/shop"]
    main(
        [
            "sync",
            *warehouse_args,
            "--feed",
            f"{tmp_path}/sheets",
            "--csv",
            "--write-sheets",
            f"{tmp_path}/patched",
        ]
    )
    patched = cells_to_columns(
        read_sheets(spark, f"{tmp_path}/patched", width=30), width=30
    )
    assert collect_sorted_tuples(patched, "a", "g", "h", "ad") == [
        ("bed", "0", "4", "note")
    ]

    (tmp_path / "photos" / "bed").mkdir(parents=True)
    (tmp_path / "photos" / "bed" / "1.jpg").write_bytes(b"picture")
    main(
        [
            "upload",
            *warehouse_args,
            "--folder",
            f"{tmp_path}/photos",
            "--store",
            f"{tmp_path}/cdn",
            "--base-url",
            "/pictures",
        ]
    )
    main(["compact", *warehouse_args, "images"])
    main(["export", *warehouse_args])
    document = json.loads(
        spark.read.text(capsys.readouterr().out.splitlines()[-1]).first()[0]
    )["data"]
    assert (document["slug"], document["stock_count"]) == ("Big-Bed", 4)
    assert (
        tmp_path / "cdn" / document["images"][0]["url"].removeprefix("/pictures/")
    ).read_bytes() == b"picture"

    (tmp_path / "cdn" / "bed" / "stray.jpg").write_bytes(b"by hand")
    main(
        [
            "reconcile",
            *warehouse_args,
            "--store",
            f"{tmp_path}/cdn",
            "--base-url",
            "/pictures",
            "--out",
            f"{tmp_path}/findings",
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/findings"), "object_key"
    ) == [("bed/stray.jpg",)]

    (tmp_path / "photos" / "bed" / "1.jpg").write_bytes(b"a better picture")
    storage_args = [
        *warehouse_args,
        "--store",
        f"{tmp_path}/cdn",
        "--base-url",
        "/pictures",
    ]
    main(["deal-pictures", *storage_args])
    main(["upload", *storage_args, "--folder", f"{tmp_path}/photos", "--clean-first"])
    main(["removals", *storage_args, "--request", f"{tmp_path}/request"])
    assert collect_sorted_tuples(spark.read.text(f"{tmp_path}/request")) == [
        (document["images"][0]["url"][len("/pictures/") :],)
    ]
    for command, options in {
        "repair-pictures": storage_args,
        "backlog": warehouse_args,
    }.items():
        main([command, *options, "--out", f"{tmp_path}/{command}"])
        assert spark.read.parquet(f"{tmp_path}/{command}").isEmpty()

    write_rows(
        tmp_path / "next.parquet",
        "feed_rows",
        [(at(hours=1), "products", 2, ["bed", "Bed", "Y"])],
    )
    main(
        [
            "sync",
            *warehouse_args,
            "--feed",
            f"{tmp_path}/next.parquet",
            "--change-feed",
            "--skip-unchanged",
        ]
    )
    main(["changes", *warehouse_args, "--out", f"{tmp_path}/changes"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/changes"), "sku", "changed_fields"
    ) == [("bed", "name,slug")]
    main(["export", *warehouse_args])
    assert [
        json.loads(line)["data"]["slug"]
        for (line,) in collect_sorted_tuples(read_export(spark, f"{tmp_path}/shop"))
    ] == ["Bed"]
    main(["pages", *warehouse_args])
    main(
        ["pages", *warehouse_args, "--after-version", "0", "--out", f"{tmp_path}/pages"]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/pages"), "sku", "action"
    ) == [("bed", "added")]


def test_download_sync_preserves_layout_and_is_idempotent(spark, tmp_path):
    files = {
        "products": "SKU,Name\n\nbed,Bed,Y,,,,4,,,,,9,kept\n\nmat,Mat,Y,,,,2\n",
        "variants": "Parent\n",
    }
    for sheet, content in files.items():
        (folder := tmp_path / "in" / "run_at=0" / f"sheet={sheet}").mkdir(parents=True)
        (folder / "download.csv").write_text(content)
    sync_args = [
        "sync",
        "--warehouse",
        f"{tmp_path}/shop",
        "--feed",
        f"{tmp_path}/in",
        "--downloads",
    ]
    for attempt in ("first", "second"):
        main(
            [
                *sync_args,
                "--products-range",
                "A2:L4",
                "--write-sheets",
                f"{tmp_path}/{attempt}",
            ]
        )
        (patched,) = tmp_path.glob(f"{attempt}/run_at=0/sheet=products/part-*")
        assert (
            patched.read_text()
            == "SKU,Name\n\nbed,Bed,Y,,,,0,4,,,,9,kept\n\nmat,Mat,Y,,,,2\n"
        )
