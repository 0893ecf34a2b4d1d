"""Resolve long chains of conflicting requests in parallel using tree contraction (Miller and Reif, 1985).

A request is granted if neither of its keys is already taken. Afterwards a key is taken if it was before, or if
the other key was not. Each request thus has two boolean inputs, from the previous requests for its keys, and two
outputs. A task evaluates one slice of the queue with these values as *symbols*: false, true, or a possibly negated
reference to an earlier request's output. Each pass looks up the current values of a slice's symbols and substitutes
them. The distance a symbol spans doubles each time, so a chain needs a number of passes logarithmic in its slices.

Each pass resolves the earliest unresolved slice, so even a graph with many cycles needs no more passes than slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from stockloom.operators.joins import union_all
from stockloom.operators.ordering import number_rows, build_ordered_groups
from stockloom.runtime import get_group_limit, materialize, ship_package

# Other symbols are encoded as 4 * turn, plus 2 for the request's second key. The lowest bit marks negation.
_FALSE, _TRUE = 0, 1

_INPUT_COLUMNS = ("slice", "turn", "first_taken", "second_taken")
_OUTPUT_COLUMNS = (*_INPUT_COLUMNS, "first_after", "second_after")
_IS_RESOLVED = f"greatest(first_taken, second_taken) <= {_TRUE}"


def grant_requests_in_slices(requests: DataFrame) -> DataFrame:
    """Return the granted ``first, second, request`` rows, evaluated in ``request`` order. A null key is never taken."""
    ship_package(requests.sparkSession)
    queue = number_rows(requests, ["request"], "turn")
    symbols = (
        _get_predecessor_symbols(queue, "first", 0)
        .join(_get_predecessor_symbols(queue, "second", 2), "turn", "left")
        .fillna(_FALSE)
    )
    evaluated = _followed(
        symbols.selectExpr(
            "*",
            f"turn DIV {get_group_limit(requests.sparkSession)} AS slice",
            "0L AS symbol",
            "0L AS meaning",
        )
    )
    resolved_dfs = [evaluated.filter(_IS_RESOLVED)]
    while not (unresolved := evaluated.filter(f"NOT {_IS_RESOLVED}")).isEmpty():
        required_symbols = unresolved.selectExpr(
            "slice", "explode(array(first_taken & ~1, second_taken & ~1)) AS symbol"
        ).distinct()
        symbol_values = union_all([*resolved_dfs, unresolved]).selectExpr(
            "stack(2, 4 * turn, first_after, 4 * turn + 2, second_after) AS (symbol, meaning)"
        )
        evaluated = _followed(
            unresolved.select(*_INPUT_COLUMNS).unionByName(
                required_symbols.join(symbol_values, "symbol"), allowMissingColumns=True
            )
        )
        resolved_dfs.append(evaluated.filter(_IS_RESOLVED))
    granted = union_all(resolved_dfs).filter(
        f"first_taken = {_FALSE} AND second_taken = {_FALSE}"
    )
    return queue.join(granted, "turn", "left_semi").drop("turn")


def _get_predecessor_symbols(queue: DataFrame, key: str, offset: int) -> DataFrame:
    """For each ``turn``, return the output symbol for ``key`` of the previous request with the same key."""
    by_key = build_ordered_groups(
        queue.select(key, "turn").dropna(), [key], ["turn"]
    ).previous("turn", "earlier")
    return by_key.result().selectExpr("turn", f"4 * earlier + {offset} AS {key}_taken")


def _followed(rows: DataFrame) -> DataFrame:
    """Evaluate each slice in order. Rows with a null ``turn`` sort first and map a ``symbol`` to its ``meaning``."""

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        steps = (
            step
            for batch in batches
            for step in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            result
            for _, slice_steps in groupby(steps, itemgetter(0))
            for result in _simplify_steps(slice_steps)
        )
        for chunk in batched(results, 10_000):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*chunk)],
                names=_OUTPUT_COLUMNS,
            )

    sorted_rows = (
        rows.select(*_INPUT_COLUMNS, "symbol", "meaning")
        .repartition("slice")
        .sortWithinPartitions("slice", "turn")
    )
    return materialize(
        sorted_rows.mapInArrow(
            evaluate_partition, ", ".join(f"{name} bigint" for name in _OUTPUT_COLUMNS)
        )
    )


def _simplify_steps(steps: Iterator[tuple]) -> Iterator[tuple]:
    symbol_values = {}
    for slice_id, turn, first, second, symbol, value in steps:
        if turn is None:
            symbol_values[symbol] = value
            continue
        first = symbol_values.get(first & ~1, first & ~1) ^ first & 1
        second = symbol_values.get(second & ~1, second & ~1) ^ second & 1
        symbol_values[4 * turn] = first_after = _symbolic_or(
            first, second ^ 1, unknown=4 * turn
        )
        symbol_values[4 * turn + 2] = second_after = _symbolic_or(
            second, first ^ 1, unknown=4 * turn + 2
        )
        yield slice_id, turn, first, second, first_after, second_after


def _symbolic_or(a: int, b: int, unknown: int) -> int:
    """Return the symbol for ``a OR b``, or ``unknown`` if the result depends on two different requests."""
    if _TRUE in (a, b) or a == b ^ 1:
        return _TRUE
    return max(a, b) if _FALSE in (a, b) or a == b else unknown
