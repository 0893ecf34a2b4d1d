"""Read and write CSV sheet exports, partitioned as ``run_at=<epoch microseconds>/sheet=<name>``.

All cells are strings and are read by position. Cells may contain line breaks, so Spark cannot split a
file. Large sheets are written as multiple files instead, and each record includes its row number.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import count, islice, product
from string import ascii_lowercase

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

# The sync reads only columns A to L.
SHEET_WIDTH = 12
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # If unset, this defaults to NUL, which is then dropped from any cell that also contains a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "multiLine": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


def cells_to_columns(feed: DataFrame, width: int = SHEET_WIDTH) -> DataFrame:
    """Expand the first ``width`` cells into columns ``a``, ``b``, ..., using empty strings for missing cells."""
    cell_exprs = (
        f"coalesce(get(cells, {index}), '') AS {letter}"
        for index, letter in enumerate(_get_column_letters(width))
    )
    return feed.selectExpr("run_at", "sheet", "row_no", *cell_exprs)


def write_sheets(feed: DataFrame, folder: str) -> None:
    """Write all cells of a feed to a new directory, as one or more CSV files per run and sheet."""
    width = feed.selectExpr(f"greatest(max(size(cells)), {SHEET_WIDTH})").first()[0]
    options = _CSV_OPTIONS | {"quoteAll": "true", "maxRecordsPerFile": ROWS_PER_FILE}
    _create_partitioned_writer(cells_to_columns(feed, width)).options(**options).csv(
        folder
    )


def archive_sheets(feed: DataFrame, folder: str) -> DataFrame:
    """Write a feed to a new Parquet directory and read it back. Unlike CSV, this preserves nulls and ragged rows."""
    _create_partitioned_writer(feed).parquet(folder)
    schema = "row_no bigint, cells array<string>, run_at bigint, sheet string"
    archived = feed.sparkSession.read.schema(schema).parquet(folder)
    return archived.selectExpr(
        "timestamp_micros(run_at) AS run_at", "sheet", "row_no", "cells"
    )


def get_max_sheet_width(spark: SparkSession, folder: str) -> int:
    """Return the cell count of the widest header in a ``write_sheets`` directory, and at least ``SHEET_WIDTH``."""
    headers = spark.read.text(folder).filter(col("value").rlike('^"?row_no"?,'))
    return headers.selectExpr(
        f"greatest(max(regexp_count(value, ',')), {SHEET_WIDTH})"
    ).first()[0]


def read_sheets(
    spark: SparkSession, folder: str, width: int = SHEET_WIDTH
) -> DataFrame:
    """Read a feed in the ``write_sheets`` format. Fails on a missing file or a record without a valid row number."""
    schema = ", ".join(
        f"{name} string"
        for name in ("row_no", *_get_column_letters(width), "run_at", "sheet")
    )
    records = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_READ_OPTIONS, lineSep="\n")
        .csv(folder)
    )
    error_expr = (
        "raise_error(concat('a line has no row number in ', _metadata.file_path))"
    )
    return records.selectExpr(
        "timestamp_micros(bigint(run_at)) AS run_at",
        "sheet",
        f"coalesce(try_cast(row_no AS bigint), {error_expr}) AS row_no",
        _build_cells_expr(width),
    )


def within_range(feed: DataFrame, cell_range: str) -> DataFrame:
    """Restrict a feed to an A1-notation range such as ``A2:L1000`` or ``A2:L``, which must start in column A."""
    bounds = re.fullmatch(r"A([0-9]+):([A-Z]+)([0-9]*)", cell_range)
    if not bounds:
        raise ValueError(f"not a range that starts in column A: {cell_range!r}")
    first_row, last_column, last_row = bounds.groups()
    width = reduce(
        lambda acc, letter: 26 * acc + ord(letter) - ord("A") + 1, last_column, 0
    )
    filtered = feed.filter(
        f"row_no BETWEEN {first_row} AND {last_row}"
        if last_row
        else f"row_no >= {first_row}"
    )
    return filtered.withColumn("cells", F.slice("cells", 1, width))


def _create_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    return df.withColumn("run_at", unix_micros("run_at")).write.partitionBy(
        "run_at", "sheet"
    )


def _get_column_letters(width: int) -> list[str]:
    """Return the first ``width`` sheet column names (a to z, aa, ab, ...), quoted with backticks."""
    names = (
        "".join(letters)
        for length in count(1)
        for letters in product(ascii_lowercase, repeat=length)
    )
    return [f"`{name}`" for name in islice(names, width)]


def _build_cells_expr(width: int) -> str:
    cell_exprs = ", ".join(
        f"coalesce({letter}, '')" for letter in _get_column_letters(width)
    )
    return f"array({cell_exprs}) AS cells"
