"""Running folds (prefix scans) over ordered groups, for state that window functions cannot express.

Spark partitions and sorts the rows, then streams them through each task in Arrow batches. A task
holds only one integer of state and one batch, regardless of group size.

For a skewed group, all slices are first summarized in parallel. A summary maps any initial state of a slice to
its final state. Chaining the summaries gives each slice its actual initial state, so the number of Spark jobs
does not depend on the number of slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lead, lit, row_number, when
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from stockloom.operators.ordering import SLICE_COLUMN, OrderedGroups
from stockloom.runtime import materialize, ship_package

StepFunction = Callable[[int, Any], int]


def with_running_state(
    groups: OrderedGroups,
    input_col: str,
    step: StepFunction,
    initial_state: Column,
    output_col: str,
    num_states: int,
) -> OrderedGroups:
    """Add the group's state before each row, folding ``step(state, value)`` from ``initial_state``.

    The state must stay below ``num_states``. Each value is converted to a transition table, and the tables are
    composed with NumPy to avoid iterating row by row.
    """
    return _apply_fold(
        groups,
        input_col,
        _TransitionTableFold(step, num_states),
        initial_state,
        output_col,
    )


def with_running_admitted_count(
    groups: OrderedGroups, limit_col: str, output_col: str
) -> OrderedGroups:
    """Add the count of earlier admitted rows in the group. A row is admitted if that count is below its ``limit_col``."""
    return _apply_fold(
        groups,
        limit_col,
        _AdmissionFold(lambda count, limit: count + (count < limit)),
        lit(0),
        output_col,
    )


def _apply_fold(
    groups: OrderedGroups,
    input_col: str,
    fold: _SliceFold,
    initial_state: Column,
    output_col: str,
) -> OrderedGroups:
    ship_package(groups.rows.sparkSession)
    groups = groups.transform(
        lambda df: df.withColumn("_start", initial_state.cast("bigint"))
    )
    if not groups.slices:
        return replace(groups, rows=_scan_slices(groups, input_col, fold, output_col))
    skewed_groups = groups.transform(
        lambda df: df.filter(col(SLICE_COLUMN).isNotNull())
    )
    summaries = OrderedGroups(
        _summarize_slices(skewed_groups, input_col, fold),
        skewed_groups.keys,
        (SLICE_COLUMN,),
        slices=0,
    )
    slice_initial_states = _scan_slices(
        summaries, "_summary", _RowFold(fold.leap), "_entry"
    ).drop("_summary")
    initialized_df = groups.attach(groups.rows, slice_initial_states).withColumn(
        "_start", coalesce("_entry", "_start")
    )
    scanned_df = _scan_slices(
        replace(groups, rows=initialized_df.drop("_entry")), input_col, fold, output_col
    )
    return replace(groups, rows=materialize(scanned_df))


@dataclass(frozen=True)
class _RowFold:
    """A fold that applies the step function to each value sequentially."""

    step: StepFunction

    def states_before(
        self, values: pa.Array, resets: pa.Array, state: int
    ) -> Sequence[int]:
        """Return the state before each value. A non-null reset replaces the state first."""
        states = []
        for reset, value in zip(resets.to_pylist(), values.to_pylist()):
            states.append(state if reset is None else reset)
            state = self.step(states[-1], value)
        return states


class _SliceFold(_RowFold, ABC):
    """A fold that can summarize a segment of values as a mapping from initial state to final state."""

    @abstractmethod
    def summary(self, values: pa.Array) -> np.ndarray:
        """Summarize the state transition for a non-empty segment of values."""

    @abstractmethod
    def composed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compose the summaries of two consecutive segments."""

    @abstractmethod
    def leap(self, state: int, summary: Sequence[int]) -> int:
        """Return the state after applying a segment's summary."""


@dataclass(frozen=True)
class _TransitionTableFold(_SliceFold):
    """A fold that builds transition tables, calling the step function once per distinct value and state."""

    states: int

    def states_before(
        self, values: pa.Array, resets: pa.Array, state: int
    ) -> np.ndarray:
        transitions = self._moves(values)
        reset_indices = np.flatnonzero(resets.is_valid())
        reset_states = resets.drop_null().to_numpy()
        transitions[reset_indices] = transitions[reset_indices, reset_states][:, None]
        states = _scan(transitions, state)
        states[reset_indices] = reset_states
        return states

    def summary(self, values: pa.Array) -> np.ndarray:
        transitions = self._moves(values)
        while len(transitions) > 1:
            transitions = _compose_adjacent_transitions(transitions)
        return transitions[0].astype(np.int64)

    def composed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return second[first]

    def leap(self, state: int, summary: Sequence[int]) -> int:
        return summary[state]

    def _moves(self, values: pa.Array) -> np.ndarray:
        encoded = values.dictionary_encode(null_encoding="encode")
        transitions = [
            [self.step(state, value) for state in range(self.states)]
            for value in encoded.dictionary.to_pylist()
        ]
        return np.array(transitions, np.min_scalar_type(self.states))[
            encoded.indices.to_numpy()
        ]


class _AdmissionFold(_SliceFold):
    """A fold that counts admitted rows.

    Raising the initial count by one reduces a segment's admissions by at most one. A segment can therefore be
    represented as a set of distinct thresholds: it admits one row per threshold above the initial count.
    A summary stores the boundaries of each run of consecutive thresholds.
    """

    def summary(self, values: pa.Array) -> np.ndarray:
        def compute_thresholds(limits: np.ndarray) -> np.ndarray:
            mid = len(limits) // 2
            return (
                _compose_thresholds(
                    compute_thresholds(limits[:mid]), compute_thresholds(limits[mid:])
                )
                if mid
                else limits[limits > 0]
            )

        return _encode_runs(compute_thresholds(values.to_numpy().astype(np.int64)))

    def composed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return _encode_runs(
            _compose_thresholds(_decode_runs(first), _decode_runs(second))
        )

    def leap(self, state: int, summary: Sequence[int]) -> int:
        clipped_bounds = np.maximum(np.array(summary, np.int64), state + 1)
        return state + int((clipped_bounds[1::2] - clipped_bounds[::2]).sum())


def _compose_thresholds(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge thresholds, mapping each in ``second`` to the lowest initial count from which ``first`` reaches it."""
    shifted = second - len(first)
    remapped = shifted + np.searchsorted(
        first - np.arange(len(first)), shifted, "right"
    )
    return np.sort(np.concatenate([first, remapped[remapped > 0]]))


def _encode_runs(thresholds: np.ndarray) -> np.ndarray:
    return np.setxor1d(thresholds, thresholds + 1, assume_unique=True)


def _decode_runs(bounds: np.ndarray) -> np.ndarray:
    lengths = bounds[1::2] - bounds[::2]
    return np.repeat(bounds[1::2] - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _compose_adjacent_transitions(transitions: np.ndarray) -> np.ndarray:
    """Compose adjacent pairs of transition tables. An unpaired last table is left unchanged."""
    num_pairs = len(transitions) // 2
    num_states = transitions.shape[1]
    second_offsets = np.arange(num_states, 2 * num_pairs * num_states, 2 * num_states)[
        :, None
    ]
    return np.concatenate(
        [
            transitions.take(second_offsets + transitions[: 2 * num_pairs : 2]),
            transitions[2 * num_pairs :],
        ]
    )


def _scan(transitions: np.ndarray, initial_state: int) -> np.ndarray:
    """Return the state before each transition (an exclusive prefix scan).

    States at even indices are computed recursively from composed pairs, then used to derive those at odd indices.
    """
    states = np.full(len(transitions), initial_state)
    if len(transitions) > 1:
        states[::2] = _scan(_compose_adjacent_transitions(transitions), initial_state)
        states[1::2] = transitions[np.arange(0, len(transitions) - 1, 2), states[:-1:2]]
    return states


def _scan_slices(
    groups: OrderedGroups, input_col: str, fold: _RowFold, output_col: str
) -> DataFrame:
    """Fold each slice from its ``_start``, replacing that column with the state before each row in ``output_col``."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = 0
        for batch in batches:
            states = fold.states_before(batch[input_col], batch["_reset"], state)
            state = fold.step(int(states[-1]), batch[input_col][-1].as_py())
            yield batch.select(passthrough_cols).append_column(
                output_col, pa.array(states, pa.int64())
            )

    passthrough_cols = [column for column in groups.rows.columns if column != "_start"]
    sorted_df = _sort_within_tasks(
        groups, {"_reset": _on_first_row(groups, col("_start"))}
    )
    return sorted_df.mapInArrow(
        scan_batches,
        _build_output_schema(sorted_df, passthrough_cols, output_col, LongType()),
    )


def _summarize_slices(
    groups: OrderedGroups, input_col: str, fold: _SliceFold
) -> DataFrame:
    """Return one row per slice with its ``_summary``."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            slice_summaries = []
            bounds = sorted(
                {0, *(np.flatnonzero(batch["_last"]) + 1).tolist(), len(batch)}
            )
            for start, end in pairwise(bounds):
                summary = fold.summary(batch[input_col][start:end])
                acc = summary if acc is None else fold.composed(acc, summary)
                if batch["_last"][end - 1].as_py():
                    slice_summaries.append(acc)
                    acc = None
            last_rows = batch.filter(batch["_last"]).select(passthrough_cols)
            yield last_rows.append_column(
                "_summary", pa.array(slice_summaries, pa.list_(pa.int64()))
            )

    passthrough_cols = [*groups.task_keys, "_start"]
    sorted_df = _sort_within_tasks(
        groups, {"_last": lead(SLICE_COLUMN).over(groups.window).isNull()}
    ).select(*passthrough_cols, input_col, "_last")
    return sorted_df.mapInArrow(
        summarize_batches,
        _build_output_schema(
            sorted_df, passthrough_cols, "_summary", ArrayType(LongType())
        ),
    )


def _on_first_row(groups: OrderedGroups, value: Column) -> Column:
    return when(row_number().over(groups.window) == 1, value)


def _sort_within_tasks(
    groups: OrderedGroups, marker_cols: dict[str, Column]
) -> DataFrame:
    # The window already partitions and sorts the rows this way, so Spark plans no extra shuffle or sort.
    partitioned_df = groups.rows.withColumns(marker_cols).repartition(*groups.task_keys)
    return partitioned_df.sortWithinPartitions(*groups.task_keys, *groups.order)


def _build_output_schema(
    df: DataFrame, passthrough_cols: list[str], output_col: str, data_type: DataType
) -> StructType:
    return StructType(
        [
            *(df.schema[column] for column in passthrough_cols),
            StructField(output_col, data_type),
        ]
    )
