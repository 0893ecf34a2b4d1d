"""Order-dependent calculations that avoid moving a whole table or a skewed group into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stockloom.runtime import get_group_limit, materialize, get_shuffle_partitions

SortOrder = Sequence[Column | str]

SLICE_COLUMN = "_slice"

# A group smaller than the average rows per task divided by this factor is not worth splitting.
_SLICES_PER_TASK = 4

# ``monotonically_increasing_id`` stores the row index in this many low bits, with the partition id above them.
_ROW_BITS = 33

# Up to this rank, Spark pushes the window group limit down to each map task before the shuffle.
_MAX_PUSHDOWN_RANK = 1000


def number_rows(df: DataFrame, order_by: SortOrder, output_column: str) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Each partition is then offset
    by the row count of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id_expr = f"int(shiftright({output_column}, {_ROW_BITS}))"
    sizes = dict(indexed.groupBy(expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return indexed.withColumn(
        output_column, expr(f"{offset_expr} + ({output_column} & {2**_ROW_BITS - 1})")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    top_n: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the first ``top_n`` rows of each group with their 1-based rank."""
    if top_n <= _MAX_PUSHDOWN_RANK:
        ranked = df.withColumn(
            output_column,
            row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = (
            build_ordered_groups(df, keys, order_by).numbered(output_column).result()
        )
    return ranked.filter(col(output_column) <= top_n)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping of key hash to row count for groups too large for one task.

    A hot group exceeds both the group limit and a quarter of the average rows per task, so the
    result size is bounded by the number of tasks rather than the data volume.
    """
    max_groups = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    group_sizes = (
        df.groupBy(xxhash64(*keys))
        .count()
        .filter(f"count > {get_group_limit(df.sparkSession)}")
    )
    largest_groups = group_sizes.orderBy(desc("count")).limit(max_groups).collect()
    total_rows = df.count() if largest_groups else 0
    return {
        key_hash: size
        for key_hash, size in largest_groups
        if size * max_groups > total_rows
    }


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    hot_groups: dict[int, int] | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for cumulative window calculations per group. ``order_by`` must have no ties.

    ``hot_groups`` is the result of ``find_hot_groups``. Pass it when a cheaper table has the same
    hot keys; it only affects partitioning and never changes the result.
    """
    spark = df.sparkSession
    hot_groups = find_hot_groups(df, keys) if hot_groups is None else hot_groups
    if not hot_groups:
        return OrderedGroups(df, tuple(keys), tuple(order_by), slices=0)
    target_slices = 2 * sum(hot_groups.values()) // get_group_limit(spark)
    num_slices = min(target_slices, _SLICES_PER_TASK * get_shuffle_partitions(spark))
    is_hot = expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_groups)})"
    )
    # Without this, upstream joins would run once per branch, and the hot-key branch might get no skew handling.
    df = materialize(df)
    # Range boundaries are nondeterministic, so materialize the slice assignment.
    repartitioned = df.filter(is_hot).repartitionByRange(num_slices, *keys, *order_by)
    sliced = materialize(repartitioned.withColumn(SLICE_COLUMN, spark_partition_id()))
    unsliced = df.filter(~is_hot).withColumn(SLICE_COLUMN, lit(None).cast("int"))
    return OrderedGroups(
        unsliced.unionByName(sliced), tuple(keys), tuple(order_by), num_slices
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window calculations over groups of any size.

    Hot groups are split into consecutive slices processed by different tasks. Each calculation runs
    per slice and is then merged with an aggregate of the preceding slices. There is about one aggregate
    row per slice, so they are safe to broadcast. Without hot groups this is a plain window.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    slices: int

    @property
    def task_keys(self) -> tuple[str, ...]:
        """The window partition columns."""
        return (*self.keys, SLICE_COLUMN) if self.slices else self.keys

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.task_keys).orderBy(*self.order)

    def result(self) -> DataFrame:
        """Return the rows with their computed columns, dropping the internal slice column."""
        return self.rows.drop(SLICE_COLUMN) if self.slices else self.rows

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply ``func`` to filter rows or add columns between calculations."""
        return replace(self, rows=func(self.rows))

    def numbered(self, output_column: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.running_sums(**{output_column: lit(1)})

    def running_sums(self, **values: Column) -> OrderedGroups:
        """Add cumulative sums per group, including the current row. Values must not be null."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {name: F.sum(value) for name, value in values.items()}
        df = self.rows.withColumns(
            {name: total.over(running_window) for name, total in sums.items()}
        )
        return self._with_carry(df, sums, F.sum, merge="{own} + coalesce({carried}, 0)")

    def previous(self, column: str, output_column: str) -> OrderedGroups:
        """Add the last non-null value from the group's preceding rows. The sort order must be ascending."""
        preceding_window = self.window.rowsBetween(Window.unboundedPreceding, -1)
        df = self.rows.withColumn(
            output_column, _last_non_null(column).over(preceding_window)
        )
        sort_key = when(col(column).isNotNull(), struct(*self.order))
        return self._with_carry(
            df,
            {output_column: max_by(column, sort_key)},
            _last_non_null,
            merge="coalesce({own}, {carried})",
        )

    def attach(self, df: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Broadcast ``per_slice``, which has one row per slice of a hot group, and left join it to ``df``."""
        join_key = struct(*self.task_keys)
        summaries = per_slice.withColumn("_piece", join_key).drop(*self.task_keys)
        return (
            df.withColumn("_piece", join_key)
            .join(broadcast(summaries), "_piece", "left")
            .drop("_piece")
        )

    def _with_carry(
        self,
        df: DataFrame,
        aggregates: dict[str, Column],
        combine: Callable[[str], Column],
        merge: str,
    ) -> OrderedGroups:
        """Aggregate each slice, ``combine`` the preceding slices' aggregates and ``merge`` them into ``df``."""
        if not self.slices:
            return replace(self, rows=df)
        hot_rows = self.rows.filter(col(SLICE_COLUMN).isNotNull())
        per_slice = hot_rows.groupBy(*self.task_keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = struct(
            *(combine(name).over(preceding_window).alias(name) for name in aggregates)
        )
        joined = self.attach(
            df, per_slice.select(*self.task_keys, carry.alias("_carry"))
        )
        merged_columns = {
            name: expr(merge.format(own=name, carried=f"_carry.{name}"))
            for name in aggregates
        }
        return replace(self, rows=joined.withColumns(merged_columns).drop("_carry"))


def _last_non_null(column: str) -> Column:
    return last(column, ignorenulls=True)
