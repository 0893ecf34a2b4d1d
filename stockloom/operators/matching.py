"""Greedy bipartite matching: grant requests in order under two unique key constraints.

A request is granted unless an earlier *granted* request has the same value in either key. Rejected
requests reserve neither key, so one decision can depend on a long chain of others and no window
function can express the rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from stockloom.operators.chains import grant_requests_in_slices
from stockloom.operators.joins import union_all, anti_join
from stockloom.runtime import get_group_limit, materialize


def grant_requests(
    requests: DataFrame, keys: tuple[str, str], order: Sequence[str]
) -> DataFrame:
    """Return the requests that are granted when processed by ``order``, which must uniquely identify them.

    The first key is never null. A null second key never conflicts. Requests that are earliest on both keys
    are granted by aggregation, which resolves hot keys, for as long as that converges. Only dependency chains
    remain. A single task processes them in order if they fit, and otherwise they are contracted in slices.
    """
    payload_columns = [
        *order,
        *(column for column in requests.columns if column not in (*keys, *order)),
    ]
    earliest = requests.groupBy(*keys).agg(F.min(struct(*payload_columns)))
    pending = materialize(earliest.toDF("first", "second", "request"))
    granted = []
    pending_counts = []
    limit = get_group_limit(requests.sparkSession)
    while not pending_counts or (
        pending_counts[-1] > limit and _is_converging(pending_counts)
    ):
        granted.append(newly_granted := materialize(_find_earliest_requests(pending)))
        pending = materialize(
            anti_join(
                anti_join(pending, newly_granted.select("first")),
                newly_granted.select("second"),
            )
        )
        pending_counts.append(pending.count())
    if pending_counts[-1] > limit:
        granted.append(materialize(grant_requests_in_slices(pending)))
    elif pending_counts[-1]:
        granted.append(materialize(_grant_sequentially(pending)))
    result = union_all(granted).selectExpr(
        f"first AS {keys[0]}", f"second AS {keys[1]}", "request.*"
    )
    return result.select(*requests.columns)


def _find_earliest_requests(pending: DataFrame) -> DataFrame:
    """Return the pending requests that are the earliest for both of their keys."""
    by_first, by_second = (
        pending.groupBy(key)
        .agg(expr("min(struct(request, first, second)) AS leader"))
        .select("leader")
        for key in ("first", "second")
    )
    joined = by_first.join(
        by_second.withColumn("leads_both", lit(True)), "leader", "left"
    )
    return joined.filter("leads_both OR leader.second IS NULL").select("leader.*")


def _is_converging(pending_counts: list[int]) -> bool:
    """Return whether the last two passes resolved at least 25% of pending requests, or fewer than three have run."""
    return len(pending_counts) < 3 or 4 * pending_counts[-1] <= 3 * pending_counts[-3]


def _grant_sequentially(pending: DataFrame) -> DataFrame:
    """Process requests in order in a single task and return those granted. The caller must check that they fit."""

    def filter_granted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used_first_keys, used_second_keys = set(), set()
        for batch in batches:
            granted_mask = []
            for first, second in zip(
                batch["first"].to_pylist(), batch["second"].to_pylist()
            ):
                granted_mask.append(
                    first not in used_first_keys
                    and (second is None or second not in used_second_keys)
                )
                if granted_mask[-1]:
                    used_first_keys.add(first)
                    used_second_keys.add(second)
            yield batch.filter(pa.array(granted_mask, pa.bool_()))

    return (
        pending.coalesce(1)
        .sortWithinPartitions("request")
        .mapInArrow(filter_granted, pending.schema)
    )
