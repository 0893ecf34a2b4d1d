"""Read and write staff sheet downloads: one CSV file per ``run_at=<epoch microseconds>/sheet=<name>`` partition.

The files have no row numbers, so a record's position determines its row and empty lines count. Spark's CSV reader
skips empty lines and cannot split files with multiline cells. This module instead reads each file as text in
parallel: a line starts a record if and only if an even number of quotes precedes it.

Record starts are counted per *split* of consecutive lines, for both possible initial states: inside or outside a
quoted cell. One summary row per split then resolves the state, so the text is shuffled and materialized only once.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from stockloom.operators.feeds import ROW_KEY, SHEETS
from stockloom.runtime import materialize
from stockloom.schema import TABLE_SCHEMAS

_FILE_KEY = ["run_at", "sheet"]
_READ_OPTIONS = {
    "lineSep": "\n",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

# A split (the "piece" column) holds up to 2 ** _PIECE_BITS consecutive lines from one file block.
_SPLIT_KEY = ["piece", "block", *_FILE_KEY]
_PIECE_BITS = 15

# Rows are sorted in ranges of 2 ** _RANGE_BITS row numbers. Each range is divided into parts of about _PART_BYTES.
_RANGE_BITS = 12
_PART_BYTES = 2**20

# Well above any spreadsheet's row size limit. A longer record means an unclosed quote consumed the rest of the file.
MAX_RECORD_BYTES = 2**26

# Matches one RFC 4180 field and its trailing comma, anchored to the end of the previous match.
_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'


def read_downloads(
    spark: SparkSession, folder: str, sheets: Collection[str] = SHEETS
) -> DataFrame:
    """Read the given sheets' downloads as feed rows, dropping trailing empty cells. The header is row 1.

    Fails unless every run has exactly one file per sheet, with valid UTF-8 and well-formed quoting.
    """
    if not spark.read.text(folder).inputFiles():
        return spark.createDataFrame([], TABLE_SCHEMAS["feed_rows"])
    text = (
        spark.read.schema("value string, run_at bigint, sheet string")
        .options(**_READ_OPTIONS)
        .text(folder)
    )
    lines = text.filter(col("sheet").isin(*sheets)).selectExpr(
        *_FILE_KEY,
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "validate_utf8(value) AS line",
    )
    lines = materialize(_add_quote_parity(lines))
    _require_one_file_per_sheet(lines, sheets)

    numbered = _add_row_numbers(lines)
    _require_bounded_records(
        numbered.filter(f"NOT is_record OR octet_length(line) >= {MAX_RECORD_BYTES}")
    )
    joined_lines = expr(
        "array_join(sort_array(collect_list(struct(block, place, line))).line, chr(10)) AS line"
    )
    multiline_records = (
        numbered.filter("NOT is_record").groupBy(*ROW_KEY).agg(joined_lines)
    )
    records = (
        numbered.filter("is_record")
        .select(*ROW_KEY, "line")
        .unionByName(multiline_records)
    )
    parsed = _parse_cells(
        records.withColumn("record", regexp_replace("line", r"\r\z", ""))
    )
    return parsed.select(
        timestamp_micros("run_at").alias("run_at"), "sheet", "row_no", "cells"
    )


def write_downloads(feed: DataFrame, folder: str) -> None:
    """Write feed rows, including headers, to a new directory in ``row_no`` order.

    The parts of each file are sorted and serialized in parallel, so the task writing the file only concatenates them.
    """

    def quote_cell(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)

    record = array_join(transform("cells", quote_cell), ",", "")
    records = feed.select(
        unix_micros("run_at").alias("run_at"), "sheet", "row_no", record.alias("value")
    )
    window = (
        Window.partitionBy(*_FILE_KEY, "range")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    byte_offset = coalesce(F.sum(octet_length("value")).over(window), lit(0))
    with_range = records.withColumn("range", shiftright("row_no", _RANGE_BITS))
    per_part = with_range.withColumn("part", floor(byte_offset / _PART_BYTES)).groupBy(
        *_FILE_KEY, "range", "part"
    )
    values = expr("sort_array(collect_list(struct(row_no, value))).value")
    parts = per_part.agg(array_join(values, "\r\n", "").alias("value"))
    sorted_parts = (
        parts.repartition(*_FILE_KEY)
        .sortWithinPartitions(*_FILE_KEY, "range", "part")
        .drop("range", "part")
    )
    sorted_parts.write.partitionBy(*_FILE_KEY).option("maxRecordsPerFile", 0).text(
        folder, lineSep="\r\n"
    )


def _add_quote_parity(lines: DataFrame) -> DataFrame:
    """Add the ``parity`` of the quotes preceding each line in its split, and running line counts for each parity."""
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    with_split = lines.withColumns(
        {"piece": shiftright("place", _PIECE_BITS), "unpaired": quote_count % 2}
    )
    window = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_parity = with_split.withColumn(
        "parity", (F.sum("unpaired").over(window) - col("unpaired")) % 2
    )
    return with_parity.withColumns(
        {
            "evens": F.sum(1 - col("parity")).over(window),
            "odds": F.sum("parity").over(window),
        }
    )


def _add_row_numbers(lines: DataFrame) -> DataFrame:
    """Derive each line's ``row_no`` from the parity counts, and flag single-line records with ``is_record``."""
    key = struct(*_SPLIT_KEY).alias("key")
    record_starts = "if(opening = 0, evens, odds)"
    window = (
        Window.partitionBy(*_FILE_KEY)
        .orderBy("block", "piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = (
        "sum(unpaired) AS unpaired",
        "max(evens) AS evens",
        "max(odds) AS odds",
    )
    splits = lines.groupBy(*_SPLIT_KEY).agg(*map(expr, agg_exprs))
    splits = splits.withColumn(
        "opening", coalesce(F.sum("unpaired").over(window) % 2, lit(0))
    )
    rows_before = coalesce(F.sum(expr(record_starts)).over(window), lit(0))
    splits = materialize(
        splits.select(key, "opening", rows_before.alias("rows_before"))
    )
    return (
        lines.select("*", key)
        .join(broadcast(splits), "key")
        .selectExpr(
            "*",
            f"rows_before + {record_starts} AS row_no",
            "parity = opening AND unpaired = 0 AS is_record",
        )
    )


def _parse_cells(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into ``cells``, dropping trailing empty cells. Unquoted records are split on commas."""
    has_quotes = col("record").contains('"')
    raw_cells = regexp_extract_all(concat("record", lit(",")), lit(_CELL_PATTERN))
    df = records.withColumn("raw", when(has_quotes, raw_cells)).withColumn(
        "cells", when(has_quotes, _unquote_cells())
    )
    width = "array_max(transform(cells, (cell, index) -> if(cell = '', 0, index + 1)))"
    trimmed = "trim(TRAILING ',' FROM record)"
    split_cells = expr(f"if({trimmed} = '', array(), split({trimmed}, ','))")
    return df.withColumn(
        "cells",
        when(has_quotes, expr(f"slice(cells, 1, {width})")).otherwise(split_cells),
    )


def _require_one_file_per_sheet(lines: DataFrame, sheets: Collection[str]) -> None:
    per_run = lines.select(*_FILE_KEY, "file_name").distinct().groupBy("run_at")
    run_files = per_run.agg(sort_array(collect_list("sheet")).alias("files"))
    if bad_run := run_files.filter(col("files") != lit(sorted(sheets))).first():
        raise FileNotFoundError(
            f"run {bad_run.run_at} needs one file each for {sorted(sheets)}, but has {bad_run.files}"
        )


def _require_bounded_records(lines: DataFrame) -> None:
    sizes = lines.groupBy(*ROW_KEY).agg(F.sum(octet_length("line") + 1).alias("size"))
    if oversized := sizes.filter(col("size") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"row {oversized.row_no} of the sheet {oversized.sheet} opens a quote that does not close"
        )


def _unquote_cells() -> Column:
    """Unquote the ``raw`` cells, raising an error unless they cover the entire ``record``."""
    unquoted = """replace(substring(cell, 2, length(cell) - 2), '""', '"')"""
    return expr(
        f"""if(size(raw) > 0 AND array_join(raw, ',') = record,
            transform(raw, cell -> if(startswith(cell, '"'), {unquoted}, cell)),
            raise_error(concat('row ', row_no, ' of the sheet ', sheet, ' has a misplaced quote')))"""
    )
