"""Store token ids on disk as one compressed wavelet matrix per shard.

The same files support both training, which reads whole documents, and analysis, which counts tokens, finds
their occurrences and looks up individual positions without decoding a shard.

A shard file is an Arrow IPC file with Zstandard-compressed buffers and a single row: the ``alphabet``, the
bit ``planes``, and the documents' ``doc_ids`` and ``lengths``. The Parquet table ``manifest`` lists the shards
in order. It is written last, so a directory without a manifest is incomplete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockloom.llm import arrays
from stockloom.llm.token_stream import (
    BLOCK_TOKENS,
    TokenBlock,
    Encoder,
    map_blocks,
    with_block_offsets,
)
from stockloom.llm.wavelet import BitPlane, WaveletMatrix
from stockloom.operators.joins import lookup_join
from stockloom.runtime import (
    resolve_hadoop_path,
    materialize,
    scratch_scope,
    ship_package,
    get_shuffle_partitions,
)
from stockloom.sources.files import to_arrow_uri, write_atomically

_MANIFEST_SCHEMA = (
    "block long, file string, n_documents long, n_tokens long, n_bytes long"
)
_TOKEN_SCHEMA = "token_id long, position long, doc_id long, offset long"

# Positions are binned into segments of 2^20 tokens, which serve as the join key for finding their shard.
_SEGMENT_BITS = 20


class Shard(NamedTuple):
    """In-memory representation of a shard file."""

    tokens: WaveletMatrix
    doc_ids: pa.Array
    offsets: np.ndarray

    def to_bytes(self) -> pa.Buffer:
        """Serialize the shard as a compressed Arrow IPC file."""
        row = {
            "alphabet": pa.array(self.tokens.alphabet),
            "planes": arrays.matrix_to_lists(
                np.stack([plane.words for plane in self.tokens.planes])
            ),
            "doc_ids": self.doc_ids,
            "lengths": pa.array(np.diff(self.offsets)),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in row.items()
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_file(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes | pa.Buffer) -> Shard:
        """Deserialize a shard produced by ``to_bytes``."""
        row = pa.ipc.open_file(
            content, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).get_batch(0)
        offsets = arrays.lengths_to_offsets(row["lengths"].values.to_numpy())
        planes = tuple(
            BitPlane(words.values.to_numpy(), int(offsets[-1]))
            for words in row["planes"].values
        )
        return cls(
            WaveletMatrix(row["alphabet"].values.to_numpy(), planes),
            row["doc_ids"].values,
            offsets,
        )

    def locate(self, positions: np.ndarray) -> dict:
        """Map each position to its ``doc_id`` and its ``offset`` within that document."""
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "doc_id": self.doc_ids.take(rows),
            "offset": positions - self.offsets[rows],
        }


def write_token_shards(
    docs: DataFrame, output_dir: str, encoder: Encoder, shard_tokens: int = BLOCK_TOKENS
) -> TokenShards:
    """Tokenize all documents and write the token ids in ascending ``doc_id`` order. ``output_dir`` must not exist.

    A null or empty text produces only the end-of-document token. Documents are never split, so a very long
    one enlarges its shard. Rows with a null id come first, and rows that share an id are all written,
    ordered by text hash. Other columns are ignored. Empty input produces an empty manifest. Task retries
    are idempotent: they write the same bytes to the same file names.
    """
    spark = docs.sparkSession
    hadoop_fs, path = resolve_hadoop_path(spark, output_dir)
    if hadoop_fs.exists(path):
        raise FileExistsError(output_dir)
    uri = to_arrow_uri(spark, output_dir)

    def write_shard(block: TokenBlock, _: Encoder) -> dict:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        file_name = f"shard-{block.number:012x}.wavelet"
        content = Shard(
            WaveletMatrix.of(block.ids), block.doc_ids, block.offsets
        ).to_bytes()
        write_atomically(arrow_fs, f"{base_path}/{file_name}", content)
        sizes = {
            "n_documents": [len(block.doc_ids)],
            "n_tokens": [len(block.ids)],
            "n_bytes": [len(content)],
        }
        return {"block": [block.number], "file": [file_name], **sizes}

    with scratch_scope(spark):
        manifest = materialize(
            map_blocks(docs, encoder, write_shard, _MANIFEST_SCHEMA, shard_tokens)
        )
        with_block_offsets(manifest, "n_tokens", "start").drop("block").write.parquet(
            f"{output_dir}/manifest"
        )
    return TokenShards(spark, output_dir)


@dataclass(frozen=True)
class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are zero-based token offsets into the corpus."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return ``file, n_documents, n_tokens, n_bytes, start`` for every shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for every document, with ``ids`` packed as little-endian uint32."""

        def read_documents(shard: Shard, shard_start: int, _: pa.RecordBatch) -> dict:
            ids = arrays.to_binary(shard.tokens.decode(), shard.offsets)
            starts = shard_start + shard.offsets[:-1]
            lengths = np.diff(shard.offsets)
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": ids,
            }

        return self._ask(
            self._spread(),
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(
        self, token_ids: Sequence[int], start: int = 0, end: int = 2**63 - 1
    ) -> DataFrame:
        """Return ``token_id, count`` for the given ids in positions ``[start, end)``, using only rank queries."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, shard_start: int, _: pa.RecordBatch) -> dict:
            span = max(start - shard_start, 0), min(
                end - shard_start, len(shard.tokens)
            )
            return {
                "token_id": unique_ids,
                "count": shard.tokens.count(unique_ids, *span),
            }

        overlapping_shards = self._spread().filter(
            f"greatest(start, {start}) < least(start + n_tokens, {end})"
        )
        shard_counts = self._ask(
            overlapping_shards, count_tokens, "token_id long, count long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id, position, doc_id, offset`` for every occurrence of the given ids, using wavelet select."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def find_occurrences(shard: Shard, shard_start: int, _: pa.RecordBatch) -> dict:
            local_positions, offsets = shard.tokens.occurrences(unique_ids)
            return {
                "token_id": unique_ids[arrays.offsets_to_row_indices(offsets)],
                "position": shard_start + local_positions,
                **shard.locate(local_positions),
            }

        return self._ask(self._spread(), find_occurrences, _TOKEN_SCHEMA)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``token_id, position, doc_id, offset`` for each ``position``, dropping null and out-of-range ones."""

        def lookup_tokens(
            shard: Shard, shard_start: int, batch: pa.RecordBatch
        ) -> dict:
            local_positions = batch["position"].to_numpy() - shard_start
            ids = shard.tokens.access(local_positions).astype(np.int64)
            return {
                "token_id": ids,
                "position": batch["position"],
                **shard.locate(local_positions),
            }

        segments_expr = f"explode(sequence(start >> {_SEGMENT_BITS}, (start + n_tokens - 1) >> {_SEGMENT_BITS}))"
        binned_positions = positions.selectExpr(
            "bigint(position) AS position",
            f"bigint(position) >> {_SEGMENT_BITS} AS stretch",
        )
        candidates = lookup_join(
            binned_positions,
            self.manifest().withColumn("stretch", expr(segments_expr)),
            "stretch",
            "inner",
        )
        requests = candidates.filter(
            "position >= start AND position < start + n_tokens"
        ).hint("rebalance", "start")
        return self._ask(
            requests.sortWithinPartitions("start"), lookup_tokens, _TOKEN_SCHEMA
        )

    def _spread(self) -> DataFrame:
        return self.manifest().repartition(get_shuffle_partitions(self.spark))

    def _ask(
        self,
        requests: DataFrame,
        query_fn: Callable[[Shard, int, pa.RecordBatch], dict],
        schema: str,
    ) -> DataFrame:
        """Group consecutive ``requests`` by shard (same ``file`` and ``start``), load it, and apply ``query_fn``."""
        ship_package(self.spark)
        uri = to_arrow_uri(self.spark, self.folder)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_fs, base_path = fs.FileSystem.from_uri(uri)
            for rows in (
                group
                for batch in batches
                for group in arrays.iter_sorted_groups([batch], "start")
            ):
                with arrow_fs.open_input_file(
                    f"{base_path}/{rows['file'][0].as_py()}"
                ) as file:
                    shard = Shard.from_bytes(file.read_buffer())
                yield pa.record_batch(query_fn(shard, rows["start"][0].as_py(), rows))

        return requests.mapInArrow(process_partition, schema)
