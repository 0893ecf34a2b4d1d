"""Partition documents into shards of roughly equal byte size using sampled splitters.

Documents are ordered by text hash, then by id, which mixes sources evenly and keeps duplicate texts
adjacent. Sampled splitters divide this order into key ranges small enough for one task to sort. A range
in which a shard reaches its target size is subdivided at that exact document.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lag,
    row_number,
    struct,
    when,
    xxhash64,
)

from stockloom.llm.arrays import lengths_to_offsets
from stockloom.llm.frames import array_literal, unique_column_name
from stockloom.llm.splitters import (
    SortKey,
    KeyRanges,
    compute_balanced_ranges,
    record_size,
    sort_key,
    aggregate_key_sizes,
)
from stockloom.runtime import scratch_scope

_RANGES_PER_SHARD = 2


def assign_shards(
    docs: DataFrame, shards: int, slack: float = 0.01, range_bytes: int = 128 * 2**20
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and contiguous zero-based ``slot`` within that shard.

    A row's size is the UTF-8 byte length of its text plus 8. Each shard boundary is placed at the document
    nearest its target offset, but may move by up to ``slack`` (a fraction of the shard size) to keep duplicate
    texts together. Larger duplicate groups are split by id. No task sorts much more than ``range_bytes``.

    Null and empty texts have size 8, and a null id sorts first among equal texts. Duplicate rows get
    adjacent slots in the same shard. Documents are never split, so some shards may be empty when documents
    are very long or very few. Empty input produces empty output.
    Result columns overwrite input columns of the same name; other columns are preserved.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = sort_key(xxhash64("text"), col("doc_id"))
    with scratch_scope(docs.sparkSession):
        key_sizes = aggregate_key_sizes(docs, key, record_size())
        ranges, range_sizes = compute_balanced_ranges(
            key_sizes, range_bytes, at_least=shards * _RANGES_PER_SHARD
        )
        boundaries = _find_shard_boundaries(
            key_sizes, ranges, range_sizes, shards, slack
        )
        ranges = ranges.subdivided(boundaries)
        _, row_counts = ranges.loads(key_sizes)

    shard_by_range = [
        0,
        *(bisect_right(boundaries, splitter) for splitter in ranges.splitters),
    ]
    row_offsets = lengths_to_offsets(row_counts)[:-1]
    slot_offsets = (
        row_offsets - row_offsets[np.searchsorted(shard_by_range, shard_by_range)]
    )

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    keyed_docs = docs.withColumns({key_col: key, "size": record_size()}).withColumn(
        range_col, ranges.index(col(key_col))
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    result_columns = {
        "shard": get(array_literal(shard_by_range, "int"), range_col),
        "slot": get(array_literal(slot_offsets.tolist()), range_col) + index_in_range,
    }
    return (
        keyed_docs.repartitionById(len(ranges), range_col)
        .withColumns(result_columns)
        .drop(key_col, range_col)
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, under ``shard=<n>`` and sorted by slot."""
    assign_shards(docs, shards).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _find_shard_boundaries(
    key_sizes: DataFrame,
    ranges: KeyRanges,
    range_sizes: np.ndarray,
    shards: int,
    slack: float,
) -> list[SortKey]:
    """Find the start key of every shard but the first, sorting only the ranges around each target offset."""
    range_offsets = lengths_to_offsets(range_sizes)
    target_size = range_sizes.sum() / shards
    target_offsets = target_size * np.arange(1, shards)
    first_ranges = np.maximum(
        np.searchsorted(range_offsets, target_offsets, "right") - 2, 0
    )
    targets = key_sizes.sparkSession.createDataFrame(
        pa.table(
            {
                "goal": target_offsets,
                "first": first_ranges,
                "start": range_offsets[first_ranges],
            }
        )
    )
    candidate_ranges = broadcast(
        targets.selectExpr(
            "goal", "start", "explode(sequence(first, first + 2)) AS range"
        )
    )
    candidate_keys = key_sizes.withColumn("range", ranges.index(col("key"))).join(
        candidate_ranges, "range"
    )

    window = Window.partitionBy("goal").orderBy("key")
    byte_offset = col("start") + F.sum("size").over(window) - col("size")
    is_group_start = lag("key.major").over(window) != col("key.major")
    cost = F.abs(byte_offset - col("goal")) + when(is_group_start, 0).otherwise(
        float(slack * target_size)
    )
    best_keys = (
        candidate_keys.withColumn("cost", cost)
        .groupBy("goal")
        .agg(F.min(struct("cost", "key")).alias("best"))
    )
    return sorted(tuple(row) for row in best_keys.select("best.key.*").collect())
