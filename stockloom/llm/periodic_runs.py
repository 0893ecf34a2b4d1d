"""Detect and collapse periodic runs (tandem repeats) in text, such as the output of a looping language model.

A *square* is a word sequence immediately followed by itself. It is *branching* if the next word breaks the period.
The suffixes starting at its two halves then share a prefix of exactly one period, so they lie in different children
of the LCP interval of that depth (Stoye and Gusfield, 2002; for suffix arrays, Abouelhoda, Kurtz and Ohlebusch,
2004). Only the suffixes of the smaller child need to be tested, giving O(n log n) tests in total. Every run ends in
a branching square, and left-rotating that square finds the start of the run.

Each task concatenates the texts of a chunk, so every step is a single vectorized operation over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockloom.llm import arrays
from stockloom.llm.frames import apply_vectorized, expand_struct
from stockloom.llm.words import find_word_boundaries

_RESULT_SCHEMA = "text string, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>"

# Small enough for a chunk's suffix array to fit in the CPU cache.
_CHUNK_BYTES = 2**19
_TESTS_PER_STEP = 2**20


class PeriodicRuns(NamedTuple):
    """Parallel arrays holding the start, length and smallest period of each run, in words."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def collapse_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Collapse every periodic run to its first period. Each ``text`` is processed whole, without a shuffle.

    A run is a maximal periodic span of at least ``min_words`` words that contains its smallest period at least
    twice. Words are split on ASCII whitespace and compared exactly. A word is removed, along with the preceding
    whitespace, if it lies in any run past that run's first period.

    Returns every row with the collapsed ``text``, the original word count ``n_words``, and ``runs``: a list of
    ``start, length, period`` in words, zero-based and sorted by start, then period. These overwrite input columns
    of the same name; other columns are preserved.

    Null text stays null and, like empty text, has no words or runs. A text of n words takes O(n log^2 n) time and
    O(n) memory, however repetitive it is. Ids are not used, so duplicate rows get identical results and no
    tie-breaking is needed. Empty input produces empty output.
    """
    return expand_struct(
        docs,
        apply_vectorized(
            partial(_collapse_batch, min_words),
            _RESULT_SCHEMA,
            "text",
            portion=_CHUNK_BYTES,
        ),
    )


def _collapse_batch(min_words: int, texts: pa.Array) -> pa.StructArray:
    data, offsets = arrays.from_binary(texts)
    starts, ends = find_word_boundaries(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    words_and_gaps = arrays.to_binary(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    word_ids = (
        words_and_gaps.take(2 * np.arange(len(starts)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    runs = find_runs(word_ids, word_offsets, min_words)

    # Sorting cut starts and ends independently retains exactly the same bytes, even when cuts overlap.
    cut_starts, cut_ends = (
        np.sort(ends[runs.start + count - 1]) for count in (runs.period, runs.length)
    )
    cut_starts[1:] = np.maximum(cut_starts[1:], cut_ends[:-1])
    span_lengths = np.diff(
        np.column_stack([cut_starts, cut_ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    ]
    removed_before = arrays.lengths_to_offsets(cut_ends - cut_starts)[
        np.searchsorted(cut_ends, offsets, "right")
    ]
    collapsed_texts = arrays.to_binary(retained_bytes, offsets - removed_before).view(
        pa.string()
    )

    run_offsets = np.searchsorted(runs.start, word_offsets)
    relative_runs = runs._replace(
        start=runs.start - word_offsets[arrays.offsets_to_row_indices(run_offsets)]
    )
    run_lists = arrays.to_lists(
        pa.StructArray.from_arrays(relative_runs, relative_runs._fields), run_offsets
    )
    columns = [
        pc.if_else(texts.is_valid(), collapsed_texts, None),
        np.diff(word_offsets),
        run_lists,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "runs"])


def find_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int
) -> PeriodicRuns:
    """Find the runs in each row of a ragged array of word ids, sorted by start in the flat array, then period."""
    # Each text gets a disjoint alphabet and is enclosed by unique sentinels, so no match crosses a text boundary.
    row_indices = arrays.offsets_to_row_indices(offsets)
    alphabet_size = int(word_ids.max(initial=0)) + 2
    symbols = np.insert(
        row_indices * alphabet_size + word_ids + 1,
        offsets,
        np.arange(len(offsets)) * alphabet_size,
    )
    suffixes, ranks = suffix_array(symbols)
    squares = _find_branching_squares(
        suffixes, ranks, lcp_array(symbols, suffixes, ranks)
    )
    start, length, period = _extend_squares_to_runs(
        symbols, *np.concatenate([np.empty((2, 0), np.int64), *squares], axis=1)
    )
    selected = np.flatnonzero(length >= min_words)
    selected = selected[np.lexsort((period[selected], start[selected]))]
    sentinels_before = np.searchsorted(
        offsets + np.arange(len(offsets)), start[selected]
    )
    return PeriodicRuns(
        start[selected] - sentinels_before, length[selected], period[selected]
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its rank array by prefix doubling, re-sorting only suffixes that are still tied.

    The last symbol must be unique.
    """
    suffixes = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys, prefix_length = symbols, 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied[order]]
        group_offsets = arrays.run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[sorted_suffixes] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = (
            ranks[suffixes[tied]] * len(symbols) + ranks[suffixes[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffixes, ranks


def lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix and its predecessor in the suffix array.

    If both are preceded by the same symbol, their LCP is one less than that of the two longer suffixes. Only the
    remaining (irreducible) pairs are compared, O(n log n) symbols in total (Karkkainen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessors = suffixes[ranks - 1]
    irreducible = np.flatnonzero(
        (symbols == symbols[predecessors])
        & (np.roll(symbols, 1) != symbols[predecessors - 1])
    )
    match_ends = positions.copy()
    match_ends[irreducible] += _longest_common_extension(
        symbols, irreducible, predecessors[irreducible], step=1
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffixes]


def _find_branching_squares(
    suffixes: np.ndarray, ranks: np.ndarray, lcp: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the end positions and periods of all branching squares.

    Each LCP interval is split at every child boundary into the child after the boundary and the children before it.
    For each suffix on the smaller side, test whether the suffix ``depth`` positions away lies on the larger side.
    """
    boundaries = np.flatnonzero(lcp)
    depths, last = lcp[boundaries], len(lcp) - 1
    lows = last - _find_first_below(lcp[::-1], last - boundaries + 1, depths)
    highs = _find_first_below(lcp, boundaries + 1, depths + 1)
    left = np.stack([lows, boundaries])
    right = np.stack([boundaries, highs])
    left_is_smaller = boundaries - lows <= highs - boundaries
    smaller = np.where(left_is_smaller, left, right)
    larger = np.where(left_is_smaller, right, left)

    counts = smaller[1] - smaller[0]
    for start, stop in pairwise(
        arrays.run_offsets(np.cumsum(counts) // _TESTS_PER_STEP).tolist()
    ):
        boundary_indices = np.repeat(np.arange(start, stop), counts[start:stop])
        candidates = suffixes[
            arrays.concat_ranges(smaller[0, start:stop], counts[start:stop])
        ]
        depth = depths[boundary_indices]
        low = larger[0][boundary_indices]
        high = larger[1][boundary_indices]
        for shifted in (candidates + depth, candidates - depth):
            # Negative positions are clipped to the leading sentinel, which is not in any interval.
            rank = ranks.take(shifted, mode="clip")
            matches = np.flatnonzero((low <= rank) & (rank < high))
            yield np.stack(
                [
                    np.maximum(candidates[matches], shifted[matches]) + depth[matches],
                    depth[matches],
                ]
            )


def _extend_squares_to_runs(
    symbols: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs that end in the given squares.

    Among squares with the same end, the shortest is rotated first. Squares that fit inside its run have a multiple
    of its period and are merged into it. The next run's period is at least 1.5 times as long, so few passes are needed.
    """
    order = np.lexsort((periods, ends))
    ends = ends[order]
    periods = periods[order]
    runs = [np.empty((3, 0), np.int64)]
    while len(ends):
        group_offsets = arrays.run_offsets(ends)
        end = ends[group_offsets[:-1]]
        period = periods[group_offsets[:-1]]
        length = 2 * period + _longest_common_extension(
            symbols, end - 2 * period - 1, end - period - 1, step=-1
        )
        runs.append(np.stack([end - length, length, period]))
        exceeds_run = 2 * periods > np.repeat(length, np.diff(group_offsets))
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    return np.concatenate(runs, axis=1)


def _longest_common_extension(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length from each pair of positions in direction ``step``, comparing blocks of doubling size."""
    lengths, active, block_size = np.zeros(len(a), np.int64), np.arange(len(a)), 1
    while len(active):
        offsets = step * (lengths[active, None] + np.arange(block_size))
        left, right = (
            symbols.take(positions[active, None] + offsets, mode="clip")
            for positions in (a, b)
        )
        equal = left == right
        all_equal = equal.all(axis=1)
        lengths[active] += np.where(all_equal, block_size, equal.argmin(axis=1))
        active = active[all_equal]
        block_size = min(2 * block_size, 1 + _TESTS_PER_STEP // (len(active) + 1))
    return lengths


def _find_first_below(
    values: np.ndarray, starts: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is below its bound, or ``len(values)`` if none is.

    Uses a range-minimum segment tree: skip aligned blocks of doubling size, then descend into the first block whose
    minimum is below the bound.
    """
    size = 2 ** len(values).bit_length()
    min_tree = np.zeros(2 * size, values.dtype)
    min_tree[size : size + len(values)] = values
    for count in (size >> level for level in range(1, size.bit_length())):
        children = min_tree[2 * count : 4 * count]
        min_tree[count : 2 * count] = np.minimum(children[::2], children[1::2])

    nodes = starts + size
    active = np.arange(len(starts))
    while len(active := active[min_tree[nodes[active]] >= bounds[active]]):
        next_nodes = nodes[active] + 1
        nodes[active] = next_nodes >> (~next_nodes & 1)
    active = np.arange(len(starts))
    while len(active := active[nodes[active] < size]):
        left_children = 2 * nodes[active]
        nodes[active] = left_children + (min_tree[left_children] >= bounds[active])
    return nodes - size
