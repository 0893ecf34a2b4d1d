"""A directory of Parquet tables with atomic multi-table commits.

Parquet has no transactions, so a job writes its output to new directories and then commits one small
manifest that lists the directories of every table. Readers see only the latest manifest. A job that fails
before committing has no visible effect, and files are never overwritten or deleted. Only one job may write at a time.

A table bucketed by a ``BucketSpec`` has one directory per bucket, so a job can replace a subset of its buckets.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any, NotRequired, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.runtime import (
    run_concurrently,
    resolve_hadoop_path,
    materialize,
    new_scratch_path,
)
from stockloom.schema import STORED_TABLES
from stockloom.sources.parts import BucketSpec
from stockloom.sources.tables import read_table, require_schema, table_path

Tables = Mapping[str, DataFrame]

# Fan-in for tiered compaction: this many appended directories in one tier are merged into one in the next tier.
FOLDERS_PER_MERGE = 32

# Rebucket a table once its target bucket count reaches this multiple of its current count.
_MAX_GROWTH_FACTOR = 4


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed since this job read the warehouse."""


class _TableFiles(TypedDict):
    format: str
    layout: str
    folders: list[str]
    appends: int
    parts: NotRequired[tuple[str, int]]


@dataclass(frozen=True)
class _Manifest:
    seed_dir: str | None
    tables: dict[str, _TableFiles] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """Versioned tables stored under ``root``. Tables not yet written are read directly from ``seed_dir``.

    The seed directory is recorded in the first commit and must not change afterwards.
    """

    def __init__(
        self, spark: SparkSession, root: str, seed_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.root = self._qualified(root)
        self.version = 0
        self._manifest = _Manifest(self._qualified(seed_dir) if seed_dir else None)
        self.refresh()

    @classmethod
    def trial(cls, spark: SparkSession, seed_dir: str | None = None) -> Warehouse:
        """Create a warehouse in the shared scratch directory, to run a job without modifying its input."""
        return cls(spark, new_scratch_path(spark, "warehouse"), seed_dir)

    def refresh(self) -> None:
        """Load the latest version, which another job may have committed."""
        # Versions are contiguous, so an exponential search finds the latest without listing every manifest.
        latest_version, step = self.version, 1
        while step:
            found = self._exists(self._manifest_path(latest_version + step))
            latest_version, step = (
                (latest_version + step, 2 * step)
                if found
                else (latest_version, step // 2)
            )
        if latest_version > self.version:
            self.version, self._manifest = latest_version, self._read_manifest(
                latest_version
            )
        if self._manifest.seed_dir and not self._exists(self._manifest.seed_dir):
            raise FileNotFoundError(self._manifest.seed_dir)

    def as_of_version(self, version: int) -> Warehouse:
        """Return a snapshot of the warehouse after ``version`` commits, for time travel reads."""
        snapshot = copy.copy(self)
        snapshot.version, snapshot._manifest = version, self._read_manifest(version)
        return snapshot

    def has(self, name: str) -> bool:
        """Return whether the table exists in the manifest or the seed directory."""
        return name in self._manifest.tables or self._is_seeded(name)

    def folders(self, name: str) -> list[str]:
        """Return the table's current data directories, for tools that read the files directly."""
        if name in self._manifest.tables:
            return self._manifest.tables[name]["folders"]
        return (
            [table_path(self._manifest.seed_dir, name)] if self._is_seeded(name) else []
        )

    def parts(self, name: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        bucketing = self._manifest.tables.get(name, {}).get("parts")
        return BucketSpec(*bucketing) if bucketing else None

    def parts_to_change(
        self, name: str, key: str, keys_df: DataFrame | None
    ) -> BucketSpec:
        """Return the buckets a job must read and replace to update the rows whose ``key`` is in ``keys_df``.

        All buckets are selected if ``keys_df`` is None, or if the table needs to be bucketed or rebucketed.
        """
        current_spec = self.parts(name)
        target_spec = BucketSpec.fitting(
            key, self.table(name).count() if self.has(name) else 0
        )
        if (
            not current_spec
            or current_spec.key != key
            or target_spec.count >= _MAX_GROWTH_FACTOR * current_spec.count
        ):
            return target_spec
        return current_spec if keys_df is None else current_spec.holding(keys_df)

    def has_outgrown(self, name: str) -> bool:
        """Return whether a bucketed table has grown enough to need rebucketing."""
        if not (buckets := self.parts(name)):
            return False
        return (
            BucketSpec.fitting(buckets.key, self.table(name).count()).count
            >= _MAX_GROWTH_FACTOR * buckets.count
        )

    def parts_holding(self, changes: Tables) -> dict[str, BucketSpec]:
        """Return the buckets containing each bucketed table's changed rows, so ``publish`` replaces only those."""
        return {
            name: buckets.holding(df)
            for name, df in changes.items()
            if (buckets := self.parts(name))
        }

    def table(self, name: str, layout: str | None = None) -> DataFrame:
        """Read the table as last committed. A missing table is empty, with ``layout`` or its declared schema."""
        if name in self._manifest.tables:
            return self._scan(name, self.folders(name))
        if self._is_seeded(name):
            return read_table(self.spark, self._manifest.seed_dir, name)
        return self._no_rows(layout or STORED_TABLES[name].ddl)

    def rows_in(
        self, name: str, parts: BucketSpec, layout: str | None = None
    ) -> DataFrame:
        """Read the rows in the selected buckets, pruning all other files if the table's bucketing matches."""
        if self._is_dealt(name, parts):
            return self._scan(name, list(filter(parts.covers, self.folders(name))))
        return parts.rows_of(self.table(name, layout))

    def rewritten_since(
        self, name: str, snapshot: Warehouse
    ) -> tuple[DataFrame, DataFrame]:
        """Return the table at an earlier ``snapshot`` and at this version, excluding shared committed directories."""
        if name not in snapshot._manifest.tables:
            before_df = snapshot.table(name)
            after_df = self.table(name)
            return (
                (before_df, after_df)
                if name in self._manifest.tables
                else (before_df.limit(0), after_df.limit(0))
            )
        old_dirs = set(snapshot.folders(name))
        new_dirs = set(self.folders(name))
        return snapshot._scan(name, sorted(old_dirs - new_dirs)), self._scan(
            name, sorted(new_dirs - old_dirs)
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables from the same version."""
        return [self.table(name) for name in names]

    def require(self, *names: str) -> list[DataFrame]:
        """Like ``tables``, but raise ``FileNotFoundError`` if a seeded warehouse is missing any of them."""
        if self._manifest.seed_dir and (
            missing := [name for name in names if not self.has(name)]
        ):
            raise FileNotFoundError(
                f"{self._manifest.seed_dir} lacks the tables {missing}"
            )
        return self.tables(*names)

    def progress(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that a job committed with its tables so that it can resume later."""
        return self._manifest.progress.get(name, default)

    def publish(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        progress: Mapping[str, Any] | None = None,
        file_format: str = "parquet",
        parts: Mapping[str, BucketSpec] | None = None,
        sort_by: Mapping[str, str] | None = None,
        derive: Callable[[Warehouse], Tables] | None = None,
    ) -> None:
        """Apply table replacements and then appends in one atomic commit.

        A table listed in ``parts`` uses that bucket spec from now on, and only the selected buckets are replaced.
        Appending to a bucketed table rewrites the buckets that receive rows.

        Other appends rewrite no existing rows, apart from periodic compaction of the most recent directories. A log
        table's directory count and write amplification therefore grow logarithmically with the number of appends.
        The files of a log table in ``sort_by`` are sorted by that column, so filters on it can skip most of them.

        ``derive`` reads the staged tables and returns additional rows to append in the same commit.
        """
        replace, append, parts, sort_by = (
            arg or {} for arg in (replace, append, parts, sort_by)
        )
        attempt_id = f"{self.version + 1:010d}-{uuid.uuid4().hex}"
        writes = {}
        for name, df in replace.items():
            buckets = parts.get(name, self.parts(name))
            if name in append:
                df, buckets = self._extended(name, df, buckets, append[name])
            writes[name] = partial(
                self._replaced, name, df, attempt_id, file_format, buckets
            )
        for name in append.keys() - replace.keys():
            writes[name] = partial(
                self._appended,
                name,
                append[name],
                attempt_id,
                file_format,
                sort_by.get(name),
            )
        staged = self._after(writes)
        if derive:
            derived_tables = derive(staged).items()
            staged = staged._after(
                {
                    name: partial(staged._appended, name, df, attempt_id)
                    for name, df in derived_tables
                }
            )
        base_manifest = self._manifest
        self._commit(
            _Manifest(
                base_manifest.seed_dir,
                staged._manifest.tables,
                base_manifest.progress | dict(progress or {}),
            )
        )

    def compact(self, *names: str) -> None:
        """Rewrite tables to compact the small files left by repeated appends."""
        self.publish(
            replace={name: self.table(name).hint("rebalance") for name in names}
        )

    def _after(self, writes: Mapping[str, Callable[[], _TableFiles]]) -> Warehouse:
        """Run the writes concurrently and return an uncommitted snapshot that includes them."""
        # Validate seed schemas: a missing column reads as nulls, which must not be committed to the warehouse.
        seeded_tables = filter(self._is_seeded, writes)
        schema_checks = [
            partial(read_table, self.spark, self._manifest.seed_dir, name, strict=True)
            for name in seeded_tables
        ]
        written_tables = dict(
            zip(writes, run_concurrently(self.spark, *writes.values(), *schema_checks))
        )
        staged = copy.copy(self)
        base_manifest = self._manifest
        staged._manifest = _Manifest(
            base_manifest.seed_dir,
            base_manifest.tables | written_tables,
            base_manifest.progress,
        )
        return staged

    def _extended(
        self, name: str, df: DataFrame, parts: BucketSpec | None, append_df: DataFrame
    ) -> tuple[DataFrame, BucketSpec | None]:
        """Extend a replacement's rows and bucket spec to cover ``append_df`` and any extra buckets it affects."""
        if not parts or parts.chosen is None:
            return df.unionByName(append_df), parts
        extra_buckets = parts.only(
            parts.holding(append_df := materialize(append_df)).chosen - parts.chosen
        )
        base_df = parts.rows_of(df).unionByName(self.rows_in(name, extra_buckets))
        return base_df.unionByName(append_df), parts.only(
            parts.chosen | extra_buckets.chosen
        )

    def _replaced(
        self,
        name: str,
        df: DataFrame,
        attempt_id: str,
        file_format: str,
        parts: BucketSpec | None,
    ) -> _TableFiles:
        output_path = f"{self.root}/{name}/{attempt_id}"
        schema_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        if not parts:
            df.write.save(output_path, file_format)
            return _TableFiles(
                format=file_format, layout=schema_ddl, folders=[output_path], appends=0
            )
        if parts.chosen is not None:
            if not self._is_dealt(name, parts):
                raise ValueError(
                    f"{name} is not dealt into {parts.count} parts by {parts.key}"
                )
            df = self._like_stored(name, df)
        paths = [
            path for path in self.folders(name) if not parts.covers(path)
        ] + parts.write(df, output_path)
        return _TableFiles(
            format="parquet",
            layout=schema_ddl,
            folders=paths,
            appends=0,
            parts=(parts.key, parts.count),
        )

    def _appended(
        self,
        name: str,
        df: DataFrame,
        attempt_id: str,
        file_format: str = "parquet",
        sort_column: str | None = None,
    ) -> _TableFiles:
        df = self._like_stored(name, df)
        if buckets := self.parts(name):
            affected_buckets = buckets.holding(df := materialize(df))
            return self._replaced(
                name,
                self.rows_in(name, affected_buckets).unionByName(df),
                attempt_id,
                file_format,
                affected_buckets,
            )
        paths = self.folders(name)
        append_count = self._manifest.tables.get(name, {}).get("appends", 0) + 1
        retained_count = len(paths)
        tier_appends = append_count
        while tier_appends % FOLDERS_PER_MERGE == 0:
            retained_count = retained_count - (FOLDERS_PER_MERGE - 1)
            tier_appends = tier_appends // FOLDERS_PER_MERGE
        if retained_count < len(paths):
            df = self._scan(name, paths[retained_count:]).unionByName(df)
            df = (
                df.repartitionByRange(sort_column)
                if sort_column
                else df.hint("rebalance")
            )
        files = self._replaced(
            name,
            df.sortWithinPartitions(sort_column) if sort_column else df,
            attempt_id,
            file_format,
            None,
        )
        return files | {
            "folders": paths[:retained_count] + files["folders"],
            "appends": append_count,
        }

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        files = self._manifest.tables[name]
        if not paths:
            return self._no_rows(files["layout"])
        return self.spark.read.load(
            paths, format=files["format"], schema=files["layout"]
        )

    def _no_rows(self, layout: str) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return self.spark.createDataFrame([], layout).limit(0)

    def _is_dealt(self, name: str, parts: BucketSpec) -> bool:
        return self.parts(name) == BucketSpec(parts.key, parts.count)

    def _is_seeded(self, name: str) -> bool:
        seed_dir = self._manifest.seed_dir
        is_unwritten = name not in self._manifest.tables
        return (
            bool(seed_dir)
            and is_unwritten
            and name in STORED_TABLES
            and self._exists(table_path(seed_dir, name))
        )

    def _like_stored(self, name: str, df: DataFrame) -> DataFrame:
        files = self._manifest.tables.get(name)
        if not files and name not in STORED_TABLES:
            return df
        schema = StructType.fromDDL(
            files["layout"] if files else STORED_TABLES[name].ddl
        )
        require_schema(name, found=df.schema, declared=schema)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _qualified(self, location: str) -> str:
        file_system, path = resolve_hadoop_path(self.spark, str(location))
        return file_system.makeQualified(path).toString()

    def _exists(self, location: str) -> bool:
        file_system, path = resolve_hadoop_path(self.spark, location)
        return file_system.exists(path)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _read_manifest(self, version: int) -> _Manifest:
        if not version:
            return _Manifest(self._manifest.seed_dir)
        file_system, path = resolve_hadoop_path(
            self.spark, self._manifest_path(version)
        )
        with closing(file_system.open(path)) as stream:
            return _Manifest(**json.loads(stream.readAllBytes()))

    def _commit(self, manifest: _Manifest) -> None:
        file_system, temp_path = resolve_hadoop_path(
            self.spark, f"{self.root}/manifests/{uuid.uuid4().hex}.draft"
        )
        _, final_path = resolve_hadoop_path(
            self.spark, self._manifest_path(self.version + 1)
        )
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(json.dumps(asdict(manifest)).encode())
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise ConcurrentWriteError(
                f"version {self.version + 1} of {self.root} exists already"
            )
        self.version, self._manifest = self.version + 1, manifest
