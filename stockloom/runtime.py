"""Spark session configuration and the shared scratch directory that jobs use to truncate lineage."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
GROUP_LIMIT_SETTING = "spark.stockloom.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Applied unless overridden by the cluster configuration or spark-submit.
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state off-heap and checkpoint only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings that cannot change after the session is created.
STARTUP_SETTINGS = {
    # Recording Python call sites costs about ten Py4J calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One sync generates more classes than the default cache size of 100, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
}

_PROCESS_ID = uuid.uuid4().hex

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    app_name: str = "stockloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    for key, value in RUNTIME_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task can safely process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running locally."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(_get_local_scratch_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local sessions. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="stockloom-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/stockloom/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and return a DataFrame that reads it back.

    The written table survives executor loss. Unlike an RDD checkpoint, it also supports downstream
    column pruning and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = session or rows.sparkSession
    return _write_and_read_back(spark, rows, new_intermediate_path(spark))


def self_cleaning(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and delete its intermediate files.

    Each step's shuffle files are deleted as soon as that step is written, and intermediate tables are
    deleted once the final result is written. The operator's first argument must be a DataFrame.

    Spark only supports shuffle cleanup as a session-wide setting. A query started concurrently by another thread
    therefore also loses its shuffle files on completion and must recompute them if it runs again.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = rows.sparkSession
        result_path = new_intermediate_path(spark)
        with scratch_scope(spark), session_settings(
            spark, {SHUFFLE_CLEANUP_SETTING: "true"}
        ):
            return _write_and_read_back(
                spark, operator(rows, *args, **kwargs), result_path
            )

    return wrapper


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique intermediate table path, deleted when the enclosing ``scratch_scope`` or application exits."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{uuid.uuid4().hex}"


def _get_application_dir(spark: SparkSession) -> str:
    """Return the per-process directory for writes outside a ``scratch_scope``. It is deleted on JVM exit."""
    app_dir = f"{shared_folder(spark)}/stockloom/application-{_PROCESS_ID}"
    file_system, hadoop_path = resolve_hadoop_path(spark, app_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return app_dir


def _write_and_read_back(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it even if it is not installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    file_system, path = resolve_hadoop_path(
        spark, f"{_get_application_dir(spark)}/package-{uuid.uuid4().hex}.zip"
    )
    with closing(file_system.create(path)) as stream:
        stream.write(zip_buffer.getvalue())
    sc.addPyFile(file_system.makeQualified(path).toString())
    _contexts_with_package.add(sc)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for the enclosed ``materialize`` calls and delete it on exit.

    Jobs wrap each step that publishes output in a scope, so long-running streams do not accumulate scratch files.
    """
    scratch_dir = new_scratch_path(spark, "scope")
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def in_background(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run ``action`` in a background thread and yield its future. Exiting the block waits for it to finish."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ExitStack() as stack:
        futures = [
            stack.enter_context(in_background(spark, action)) for action in actions
        ]
        return [future.result() for future in futures]
