"""Skew-tolerant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

_MAX_FILTER_RANGES = 64


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come straight from a shuffle
    and no later step relies on the join's partitioning. Aggregating on the join key, either in the
    lookup table or after the join, silently prevents that. Joining on the key's hash as well gives the
    join its own partitioning, so it can always be split. No hint is applied: the lookup table is
    broadcast only when Spark estimates it to be small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # A hash depends on the value's type, so both sides hash the key as the same type.
    key_hash = expr(
        f"hash(try_cast({keys[0]} AS {rows.schema[keys[0]].dataType.simpleString()}))"
    )
    hashed_rows, hashed_lookup = (
        side.withColumn("_route", key_hash) for side in (rows, lookup)
    )
    return hashed_rows.join(hashed_lookup, [*keys, "_route"], how).drop("_route")


def force_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join with ``table``, so that neither side is broadcast via the driver.

    Spark estimates a Parquet table's size from its compressed size and the fraction of columns read. A few columns
    of a million rows can therefore look small enough to broadcast, and are then collected again for every join.
    """
    return table.hint("merge")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns. Nulls never match.

    Only ``rows`` can be split for skew, so deduplicate ``keys`` first if it may have a hot key.
    """
    return lookup_join(rows, keys, keys.columns, "left_semi").selectExpr(*rows.columns)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``semi_join``."""
    return lookup_join(rows, keys, keys.columns, "left_anti").selectExpr(*rows.columns)


def not_yet_in(rows: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Anti join new rows against the keys of a stored table that may be far larger.

    A plain ``anti_join`` would shuffle the whole stored table. Semi joining it to the new keys first lets Spark
    just scan it whenever there are few of them, as in most streaming micro-batches.
    """
    existing_keys = semi_join(
        stored_keys, rows.selectExpr(*stored_keys.columns).distinct()
    )
    return anti_join(rows, existing_keys.distinct())


def build_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate of a few dozen ranges that tightly cover all values of an integer ``key`` in ``rows``.

    Unlike a join, it is pushed down to Parquet statistics, so a table sorted by the key is read only near those values.
    """
    low, high = rows.select(F.min(key), F.max(key)).first()
    if low is None:
        return lit(False)
    ranges = rows.groupBy(
        expr(f"{key} DIV {(high - low) // _MAX_FILTER_RANGES + 1}")
    ).agg(F.min(key), F.max(key))
    return expr(
        " OR ".join(
            f"{key} BETWEEN {start}L AND {end}L"
            for _, start, end in ranges.dropna().collect()
        )
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, parts)
