"""Corpus-wide deduplication of repeated line sequences, such as menus, footers and licence blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    count,
    flatten,
    greatest,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stockloom.llm.frames import (
    select_keyed_texts,
    merge_spans,
    unique_column_name,
    join_spans,
)
from stockloom.operators.joins import lookup_join
from stockloom.runtime import materialize, self_cleaning

# ASCII whitespace characters that can occur within a line.
_TRIM_CHARS = " \t\r\x0b\x0c"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line covered by a window of lines that also occurs earlier in the corpus.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace. A window consists of
    ``window_lines`` consecutive non-blank lines and also covers any blank lines between them. Occurrences are
    ordered by ``doc_id``, then line number. Windows are computed on the input, before any lines are removed.

    Returns every row with the deduplicated ``text``, ``n_lines`` (the original line count) and ``removed_lines``
    (merged half-open ``start, end`` spans of zero-based line numbers).

    Null text stays null and has zero lines; empty text has one blank line. Texts shorter than one window are
    unchanged, and long texts are processed in full. Rows with a null id are unchanged and do not affect other rows.
    Rows with the same id tie in the ordering, so duplicate rows get identical results. Empty input produces empty
    output. Output columns overwrite input columns of the same name; other columns are preserved.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    lines_col = unique_column_name(docs, "lines")
    docs_with_spans = join_spans(
        docs,
        _find_repeated_spans(select_keyed_texts(docs), window_lines),
        "removed_lines",
    )
    n_lines = coalesce(array_size(lines_col), lit(0))
    retained_slices = zip_with(
        array_prepend("removed_lines.end", 0),
        array_append("removed_lines.start", n_lines),
        lambda start, end: F.slice(lines_col, start + 1, end - start),
    )
    deduped_text = when(size("removed_lines") == 0, col("text")).otherwise(
        array_join(flatten(retained_slices), "\n")
    )
    docs_with_lines = docs_with_spans.withColumn(lines_col, split("text", "\n"))
    return docs_with_lines.withColumns(
        {"text": deduped_text, "n_lines": n_lines.cast("long")}
    ).drop(lines_col)


@self_cleaning
def _find_repeated_spans(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return the merged line spans of windows that also occur earlier in the corpus.

    Hashes are shuffled instead of text, and partial aggregation reduces even a hot key to one row per task.
    """
    windows = materialize(_hash_line_windows(texts, window_lines))
    position = struct("doc_id", "start")
    window_stats = windows.groupBy("key", "check").agg(
        F.min(position).alias("earliest"), count("*").alias("uses")
    )
    duplicates = lookup_join(
        windows, window_stats.filter("uses > 1"), ["key", "check"], "inner"
    ).filter(position > col("earliest"))
    return merge_spans(duplicates, "removed_lines")


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's line span and a 96-bit hash split across ``key`` and ``check``."""
    hashed_lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            index.alias("number"), xxhash64(btrim(line, lit(_TRIM_CHARS))).alias("hash")
        ),
    )
    non_blank = texts.withColumn(
        "lines", F.filter(hashed_lines, lambda line: line["hash"] != xxhash64(lit("")))
    )
    num_windows = greatest(size("lines") - window_lines + 1, lit(0))
    line_cols = [f"line{offset}" for offset in range(window_lines)]
    shifted_lines = [
        F.slice("lines", offset + 1, num_windows) for offset in range(window_lines)
    ]
    hash_cols = [f"{name}.hash" for name in line_cols]
    return non_blank.select(
        "doc_id", "digest", inline(arrays_zip(*shifted_lines)).alias(*line_cols)
    ).select(
        xxhash64(*hash_cols).alias("key"),
        F.hash(*hash_cols).alias("check"),
        "doc_id",
        "digest",
        col(f"{line_cols[0]}.number").alias("start"),
        (col(f"{line_cols[-1]}.number") + 1).alias("end"),
    )
