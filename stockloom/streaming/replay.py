"""Backfill a streaming job by replaying a stored log in its original arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from stockloom.runtime import resolve_hadoop_path, new_scratch_path

StreamJob = Callable[[DataFrame], StreamingQuery]


def replay(
    log_df: DataFrame, arrival_expr: str, job: StreamJob, num_batches: int = 2
) -> None:
    """Replay ``log_df`` through a job in batches that cover equal ranges of the integer ``arrival_expr``.

    The file source does not guarantee an order for files with the same modification time. Each batch is therefore
    written in parallel and then fully processed by the job before the next batch is written.
    """
    spark = log_df.sparkSession
    input_dir = new_scratch_path(log_df.sparkSession, "replay")
    file_system, path = resolve_hadoop_path(spark, input_dir)
    file_system.mkdirs(path)
    min_arrival, max_arrival = log_df.selectExpr(
        f"coalesce(min({arrival_expr}), 0)", f"coalesce(max({arrival_expr}), 0)"
    ).first()
    stride = (max_arrival - min_arrival) // num_batches + 1
    stream_df = (
        spark.readStream.schema(log_df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(input_dir)
    )
    for batch_index, start in enumerate(range(min_arrival, max_arrival + 1, stride)):
        log_df.filter(
            expr(arrival_expr).between(start, min(start + stride - 1, max_arrival))
        ).write.parquet(f"{input_dir}/{batch_index}")
        job(stream_df).awaitTermination()
