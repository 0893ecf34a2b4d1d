"""List and read a directory tree of media files on the executors.

Spark's ``binaryFile`` source skips names that start with ``_`` or ``.``, which cameras and photo
tools do produce, and it holds the entire listing in one process. This module lists each directory
level in parallel and returns the listing as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from stockloom.operators.joins import union_all
from stockloom.runtime import materialize, ship_package, get_shuffle_partitions
from stockloom.sources.files import to_arrow_uri
from stockloom.sources.listings import ListingEntry, FileSystemListing, Listing

_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes bigint, modified_ns bigint"
_FOLDER_NAME_PATTERN = r"\A[^/\x00]*\z"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 * 2**20


def list_files(
    spark: SparkSession, root: str | Listing, subfolders: DataFrame | None = None
) -> DataFrame:
    """Return ``path, size_bytes, modified_at`` for every file under ``root``, with paths relative to it.

    ``root`` is a path, or a paginated ``Listing`` for remote storage with large directories. ``subfolders`` is a
    single-column DataFrame of top-level directory names that restricts the listing; names that do not exist are
    ignored. Fails if the root is missing or a directory cannot be listed.
    """
    listing = (
        FileSystemListing(to_arrow_uri(spark, root)) if isinstance(root, str) else root
    )
    if not listing.exists():
        raise NotADirectoryError(root)
    ship_package(spark)

    def list_level(folders: DataFrame, ignore_missing: bool) -> DataFrame:
        def iter_entries(folder: str) -> Iterator[ListingEntry]:
            try:
                yield from listing.entries(folder)
            except (FileNotFoundError, NotADirectoryError):
                if not ignore_missing:
                    raise

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            paths = (path for batch in batches for path in batch["path"].to_pylist())
            for entries in batched(
                (entry for folder in paths for entry in iter_entries(folder)),
                _ENTRIES_PER_BATCH,
            ):
                yield pa.record_batch(
                    list(map(list, zip(*entries))), names=ListingEntry._fields
                )

        return materialize(folders.mapInArrow(list_folders, _ENTRY_SCHEMA))

    num_partitions = get_shuffle_partitions(spark)
    if subfolders is None:
        levels = [
            list_level(
                spark.range(1, numPartitions=1).selectExpr("'' AS path"),
                ignore_missing=False,
            )
        ]
    else:
        names = (
            subfolders.toDF("name")
            .filter(
                f"name NOT IN ('', '.', '..') AND name RLIKE r'{_FOLDER_NAME_PATTERN}'"
            )
            .distinct()
        )
        levels = [
            list_level(
                names.selectExpr("concat(name, '/') AS path").repartition(
                    num_partitions, "path"
                ),
                ignore_missing=True,
            )
        ]
    while not (folders := levels[-1].filter("is_folder").select("path")).isEmpty():
        levels.append(
            list_level(
                folders.repartition(num_partitions, "path"), ignore_missing=False
            )
        )
    files = union_all(levels).filter("NOT is_folder")
    return files.selectExpr(
        "path", "size_bytes", "timestamp_micros(modified_ns DIV 1000) AS modified_at"
    )


def read_files(files: DataFrame, root: str, tolerant: bool = False) -> DataFrame:
    """Read each ``path`` into a ``content`` column. If ``tolerant``, unreadable files yield null instead of failing.

    Repartitions by path first, so that reads from one large directory are distributed across all tasks.
    """
    uri = to_arrow_uri(files.sparkSession, root)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = fs.FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes | None:
            try:
                with file_system.open_input_file(f"{base}/{path}") as stream:
                    return stream.read()
            except OSError:
                if tolerant:
                    return None
                raise

        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(read_file(path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    return repartitioned.mapInArrow(
        read_batches, StructType([*files.schema, StructField("content", BinaryType())])
    )
