"""Helpers for direct file I/O on executors using Arrow file systems."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from stockloom.runtime import resolve_hadoop_path


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a Spark path to a fully qualified URI that Arrow file systems accept."""
    file_system, path = resolve_hadoop_path(spark, location)
    return re.sub(
        r"^s3[an]:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def write_atomically(
    file_system: fs.FileSystem, target: str, content: bytes | pa.Buffer
) -> None:
    """Write a file atomically so that readers never see partial content.

    Object store writes are already atomic. Local and HDFS writes use a temporary file and a rename;
    otherwise a killed speculative task could truncate a file that another attempt has completed.
    """
    in_place = file_system.type_name not in ("local", "hdfs")
    write_path = target if in_place else f"{target}.{uuid.uuid4().hex}.part"
    if not in_place:
        file_system.create_dir(target.rpartition("/")[0])
    with file_system.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if not in_place:
        file_system.move(write_path, target)
