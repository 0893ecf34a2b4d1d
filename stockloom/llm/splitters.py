"""Split a key space into ranges of roughly equal size using size-weighted sampling.

A key is a pair of integers, ``major`` and ``minor``, so a skewed major key can also be split. Sampling is
hash-based, so the ranges depend only on the data, not on its partitioning or on task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from stockloom.llm.arrays import iter_sorted_groups
from stockloom.llm.frames import array_literal
from stockloom.runtime import materialize, scratch_scope

# Approximate cap on ranges per sampling pass, which bounds the sample size. Further passes add more ranges.
RANGES_PER_SAMPLE = 2**15

# Tasks that stream their documents only need enough ranges to saturate a large cluster.
MAX_STREAMED_RANGES = 2**15

_SAMPLES_PER_RANGE = 64
_MAX_SKEW_FACTOR = 1.5

SortKey = tuple[int, int]


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges. Each of the sorted ``splitters`` is the inclusive lower bound of a range."""

    splitters: tuple[SortKey, ...] = ()

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def subdivided(self, splitters: Iterable[SortKey]) -> KeyRanges:
        """Return these ranges further split at the given keys."""
        return KeyRanges(tuple(sorted({*self.splitters, *splitters})))

    def index(self, key: Column) -> Column:
        """Return the index of the range containing a ``sort_key``, using binary search."""
        splitter_records = [
            {"major": major, "minor": minor} for major, minor in self.splitters
        ]
        splitters = array_literal(
            splitter_records, "struct<major: bigint, minor: bigint>"
        )
        steps = array_literal(
            [2**bit for bit in reversed(range(len(self).bit_length()))], "int"
        )

        def binary_search(value: Column) -> Column:
            def advance(acc: Column, step: Column) -> Column:
                return when(
                    get(splitters, acc + step - 1) <= value, acc + step
                ).otherwise(acc)

            return aggregate(steps, lit(0), advance)

        # Bind the key as a lambda argument so it is evaluated once rather than at every step.
        return transform(array(key), binary_search)[0]

    def loads(self, key_sizes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact size and row count of each range, given the output of ``aggregate_key_sizes``."""
        totals = np.zeros((2, len(self)), np.int64)
        for index, *sums in (
            key_sizes.groupBy(self.index(col("key")).alias("range"))
            .sum("size", "rows")
            .collect()
        ):
            totals[:, index] = sums
        return totals[0], totals[1]


def sort_key(major: Column, minor: Column) -> Column:
    """Build a composite sort key from two integer columns, with nulls first."""
    major, minor = (
        coalesce(part.cast("long"), lit(-(2**63))) for part in (major, minor)
    )
    return struct(major.alias("major"), minor.alias("minor"))


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text, if any, plus its id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 8


def aggregate_key_sizes(rows: DataFrame, key: Column, size: Column) -> DataFrame:
    """Materialize the total ``size`` and number of ``rows`` for each distinct ``key``."""
    projected = rows.select(key.alias("key"), size.alias("size"))
    return materialize(
        projected.groupBy("key").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
    )


def compute_balanced_ranges(
    key_sizes: DataFrame, range_size: int, at_least: int = 1, at_most: float = math.inf
) -> tuple[KeyRanges, np.ndarray]:
    """Return ranges of roughly ``range_size`` and their exact sizes, given the output of ``aggregate_key_sizes``.

    Oversized ranges are resampled and subdivided until none remain or they cannot be split further.
    """
    ranges = KeyRanges()
    sizes, _ = ranges.loads(key_sizes)
    num_ranges = min(max(math.ceil(sizes[0] / range_size), at_least), at_most)
    target_size = float(sizes[0] / num_ranges)
    while (is_oversized := sizes > _MAX_SKEW_FACTOR * target_size).any():
        part_sizes = np.maximum(target_size, sizes / RANGES_PER_SAMPLE)
        parts = np.where(is_oversized, np.rint(sizes / part_sizes), 0)
        pass_ids = np.cumsum(parts) // RANGES_PER_SAMPLE
        parts_by_pass = (
            np.where(pass_ids == pass_id, parts, 0)
            for pass_id in np.unique(pass_ids[is_oversized])
        )
        refined = ranges.subdivided(
            key
            for pass_parts in parts_by_pass
            for key in _sample_quantile_keys(key_sizes, ranges, pass_parts, part_sizes)
        )
        if refined == ranges:
            break
        ranges, (sizes, _) = refined, refined.loads(key_sizes)
    return ranges, sizes


def compute_document_ranges(
    docs: DataFrame, key: Column, range_bytes: int
) -> KeyRanges:
    """Compute ``sort_key`` ranges that each contain roughly ``range_bytes`` of documents.

    Beyond ``MAX_STREAMED_RANGES``, ranges grow in size rather than number, so a task must not hold its range in memory.
    """
    with scratch_scope(docs.sparkSession):
        return compute_balanced_ranges(
            aggregate_key_sizes(docs, key, record_size()),
            range_bytes,
            at_most=MAX_STREAMED_RANGES,
        )[0]


def _sample_quantile_keys(
    key_sizes: DataFrame, ranges: KeyRanges, parts: np.ndarray, part_sizes: np.ndarray
) -> Iterator[SortKey]:
    """Yield sampled keys that split range ``i`` into ``parts[i]`` subranges of roughly ``part_sizes[i]``.

    Keys are sampled with probability proportional to size, so each sample represents the same weight.
    """
    sampling_rates = np.where(parts > 1, _SAMPLES_PER_RANGE / part_sizes, 0)
    uniform_hash = shiftrightunsigned(xxhash64("key", lit(len(ranges))), 11) / 2**53
    candidates = key_sizes.filter(
        uniform_hash < col("size") * float(sampling_rates.max())
    ).withColumn("range", ranges.index(col("key")))
    sample = candidates.filter(
        uniform_hash
        < col("size") * get(array_literal(sampling_rates.tolist(), "double"), "range")
    )
    sorted_sample = (
        sample.select("range", "key.*", "size")
        .toArrow()
        .sort_by("minor")
        .sort_by("major")
    )
    for rows in iter_sorted_groups(sorted_sample.to_batches(), "range"):
        index = rows["range"][0].as_py()
        weights = np.maximum(rows["size"].to_numpy(), 1 / sampling_rates[index])
        midpoints = (np.cumsum(weights) - weights / 2) / weights.sum()
        boundaries = rows.take(
            np.flatnonzero(np.diff(np.floor(midpoints * parts[index]))) + 1
        )
        yield from zip(
            boundaries["major"].to_pylist(),
            boundaries["minor"].to_pylist(),
            strict=True,
        )
