"""Hash bucketing with one directory per bucket, so that small updates rewrite only the affected buckets."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from stockloom.runtime import resolve_hadoop_path, get_shuffle_partitions

_BUCKET_COLUMN = "part"
_MIN_BUCKET_SIZE = 1024


@dataclass(frozen=True)
class BucketSpec:
    """Layout of a table hashed by ``key`` into ``count`` buckets, optionally restricted to the ``chosen`` ones.

    ``key`` is a column, or a SQL expression whose value is shared by rows that tend to change together.
    ``clustered`` indicates that the input is already partitioned by bucket, so writes can skip the shuffle.
    """

    key: str
    count: int
    chosen: frozenset[int] | None = None
    clustered: bool = field(default=False, compare=False)

    @classmethod
    def fitting(cls, key: str, row_count: int) -> BucketSpec:
        """Create a spec sized for a table with ``row_count`` rows.

        Updating a row rewrites one bucket, while a scan opens one file per bucket. The bucket count makes both costs
        grow with the square root of the table size: 256 buckets for a million rows, and 8,192 for a billion.
        """
        target_count = max(
            min(row_count // _MIN_BUCKET_SIZE, math.isqrt(row_count) // 2), 1
        )
        return cls(key, 2 ** (target_count.bit_length() - 1))

    def number(self) -> Column:
        """Return an expression for each row's bucket number."""
        return pmod(xxhash64(expr(self.key)), lit(self.count)).cast("int")

    def only(self, bucket_numbers: Iterable[int]) -> BucketSpec:
        """Return a copy that selects only the given buckets."""
        return replace(self, chosen=frozenset(bucket_numbers))

    def holding(self, keys: DataFrame) -> BucketSpec:
        """Select the buckets that ``keys`` hash to. Collects at most one number per bucket to the driver."""
        return self.only(
            bucket_number
            for (bucket_number,) in keys.select(self.number()).distinct().collect()
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows in the selected buckets."""
        if self.chosen is None or len(self.chosen) == self.count:
            return df
        bucket_list = ", ".join(map(str, sorted(self.chosen))) or "NULL"
        return (
            df.withColumn(_BUCKET_COLUMN, self.number())
            .filter(f"{_BUCKET_COLUMN} IN ({bucket_list})")
            .drop(_BUCKET_COLUMN)
        )

    def covers(self, folder: str) -> bool:
        """Return whether a directory returned by ``write`` belongs to a selected bucket."""
        return self.chosen is None or _parse_bucket_number(folder) in self.chosen

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add the bucket column ``part`` and repartition so that each bucket is in a single partition."""
        num_partitions = min(self.count, get_shuffle_partitions(df.sparkSession))
        return df.withColumn(_BUCKET_COLUMN, self.number()).repartitionById(
            num_partitions, _BUCKET_COLUMN
        )

    def write(self, df: DataFrame, target: str) -> list[str]:
        """Write the selected buckets, each sorted by key, to the new directory ``target`` and return their paths."""
        df = self.rows_of(df)
        bucketed = (
            df.withColumn(_BUCKET_COLUMN, self.number())
            if self.clustered
            else self.dealt(df)
        )
        bucketed.sortWithinPartitions(_BUCKET_COLUMN, expr(self.key)).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(target)
        file_system, path = resolve_hadoop_path(df.sparkSession, target)
        entry_names = (
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )
        return [
            f"{target}/{name}"
            for name in entry_names
            if name.startswith(f"{_BUCKET_COLUMN}=")
        ]


def _parse_bucket_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
