"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    xxhash64,
)

from stockloom.llm.arrays import (
    CHUNK_BYTES,
    chunk_slices,
    release_memory,
    with_memory_release,
)
from stockloom.runtime import ship_package


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    return nested_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, digest, text`` from rows with a non-null id. The digest distinguishes texts sharing an id."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS digest", "text"
    )


def join_doc_annotation(
    docs: DataFrame, annotations_df: DataFrame, annotation_col: str
) -> DataFrame:
    """Left join ``annotation_col`` from a table with one row per ``doc_id, digest``. Unmatched rows get null.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    id_col = unique_column_name(docs, "id")
    digest_col = unique_column_name(docs, "digest")
    keyed_df = (
        annotations_df.select("doc_id", "digest", annotation_col)
        .toDF(id_col, digest_col, annotation_col)
        .hint("shuffle_hash")
    )
    join_condition = (col("doc_id") == col(id_col)) & (
        xxhash64("text") == col(digest_col)
    )
    return (
        docs.drop(annotation_col)
        .join(keyed_df, join_condition, "left")
        .drop(id_col, digest_col)
    )


def merge_spans(spans_df: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent half-open ``doc_id, digest, start, end`` spans into one sorted array per text.

    Starts and ends are sorted independently, and a merged span ends wherever the next start exceeds the current end.
    Spans are deduplicated during aggregation, so the array size is bounded by the text regardless of duplicate rows.
    """
    # Pack start and length: the JVM hashes a long by XORing its halves, so start and end would nearly always collide.
    distinct_spans = "collect_set(shiftleft(bigint(start), 32) + (end - start))"
    start_expr = "int(shiftright(span, 32))"
    bounds_df = spans_df.groupBy("doc_id", "digest").agg(
        expr(
            f"sort_array(transform({distinct_spans}, span -> {start_expr})) AS starts"
        ),
        expr(
            f"sort_array(transform({distinct_spans}, span -> {start_expr} + int(span & {2**32 - 1}))) AS ends"
        ),
    )
    merged_starts = (
        "filter(starts, (bound, i) -> coalesce(bound > get(ends, i - 1), true))"
    )
    merged_ends = (
        "filter(ends, (bound, i) -> coalesce(get(starts, i + 1) > bound, true))"
    )
    merged_spans = f"zip_with({merged_starts}, {merged_ends}, (a, b) -> named_struct('start', a, 'end', b))"
    return bounds_df.select("doc_id", "digest", expr(merged_spans).alias(output_col))


def join_spans(docs: DataFrame, spans_df: DataFrame, spans_col: str) -> DataFrame:
    """Left join the span arrays from ``merge_spans``. Unmatched rows get an empty array."""
    return join_doc_annotation(docs, spans_df, spans_col).withColumn(
        spans_col, coalesce(spans_col, F.array())
    )


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def array_literal(values: Sequence, element_type: str = "bigint") -> Column:
    """Encode a bounded list as a single literal, which keeps query planning cheap with thousands of elements."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def apply_vectorized(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: str,
    portion: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function as an Arrow UDF, in chunks sized by ``portion`` bytes of the first column."""
    ship_package(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[chunk] for array in arrays))
            for chunk in chunk_slices(arrays[0], portion)
        ]
        release_memory()
        return pa.concat_arrays(results)

    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str, by: str = "text"
) -> DataFrame:
    """Map chunks of ``df``, bounded by the size of column ``by``, to the output columns that ``func`` returns."""
    ship_package(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch[by]):
                yield pa.record_batch(func(batch[chunk]))

    return df.mapInArrow(with_memory_release(apply), schema)
