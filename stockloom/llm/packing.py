"""Order-preserving packing of documents into fixed-length training sequences.

Dynamic programming chooses the split points that minimize total padding plus the penalties for splitting
documents. The token stream is processed in parallel, in blocks of millions of tokens; each block can add
one partially filled sequence.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
)

from stockloom.llm import arrays
from stockloom.llm.token_stream import (
    BLOCK_TOKENS,
    TokenBlock,
    Encoder,
    map_blocks,
    with_block_offsets,
)
from stockloom.operators.joins import lookup_join
from stockloom.runtime import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, block long, sequence long, offset long, ids binary"


@dataclass(frozen=True)
class SplitPenalties:
    """Split costs, measured in padding tokens. Splitting at a document boundary has no penalty.

    Mid-sentence splits are allowed only in sentences longer than ``long_sentence`` tokens, at intervals of a
    quarter of ``long_sentence``.
    """

    between_sentences: int = 32
    inside_sentence: int = 256
    long_sentence: int = 256


def pack_sequences(
    docs: DataFrame, encoder: Encoder, sequence_length: int = 4096, **options
) -> DataFrame:
    """Split the documents' token ids into pieces and pack them into sequences of at most ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``, ``offset``
    (within the sequence), ``ids`` (little-endian uint32) and ``sequence_id`` (consecutive from 0). Reading the
    sequences in order yields the documents by ascending ``doc_id``. ``options`` are passed to ``split_into_pieces``.

    Null or empty text yields a piece containing only the end token, and long texts span as many sequences as needed.
    Cost ties are broken in favour of the later split. Rows with a null id come first, and rows with duplicate ids
    are all packed. Other columns are ignored, and empty input produces empty output.
    """
    return assign_sequence_ids(
        split_into_pieces(docs, encoder, sequence_length, **options)
    )


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = 4096,
    penalties: SplitPenalties = SplitPenalties(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Split documents into pieces, identifying each sequence by its ``block`` and block-local ``sequence`` number.

    This is the first stage of ``pack_sequences``.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")

    def split_block(block: TokenBlock, encoder: Encoder) -> dict:
        sentence_ends = np.flatnonzero(encoder.ends_sentence[block.ids]) + 1
        splits = find_optimal_splits(
            *find_split_candidates(
                block.offsets, sentence_ends, sequence_length, penalties
            ),
            sequence_length,
        )
        piece_bounds = np.union1d(splits, block.offsets)
        starts = piece_bounds[:-1]
        doc_indices, sequence_indices = (
            np.searchsorted(bounds, starts, "right") - 1
            for bounds in (block.offsets, splits)
        )
        return {
            "doc_id": block.doc_ids.take(doc_indices),
            "start": starts - block.offsets[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(block.offsets)[doc_indices],
            "block": np.full(len(starts), block.number),
            "sequence": sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": arrays.to_binary(block.ids.astype("<u4"), piece_bounds),
        }

    return map_blocks(docs, encoder, split_block, _PIECE_SCHEMA, block_tokens)


def assign_sequence_ids(pieces: DataFrame) -> DataFrame:
    """Replace block-local sequence numbers with a global ``sequence_id``.

    This is the second stage of ``pack_sequences``. It materializes ``pieces``, so drop unneeded columns first.
    """
    materialized = materialize(pieces)
    sequence_counts = materialized.groupBy("block").agg(
        (F.max("sequence") + 1).alias("sequences")
    )
    block_offsets = materialize(
        with_block_offsets(sequence_counts, "sequences", "first_sequence").drop(
            "sequences"
        )
    )
    pieces_with_ids = lookup_join(materialized, block_offsets, "block").withColumn(
        "sequence_id", expr("first_sequence + sequence")
    )
    return pieces_with_ids.drop("block", "sequence", "first_sequence")


def build_padded_sequences(
    pieces: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``sequence_id``, ``n_tokens``, padded ``ids`` and piece ``offsets`` for attention masks."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = call_function(
        "rpad",
        concatenated_ids,
        lit(4 * sequence_length),
        lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def find_split_candidates(
    document_bounds: np.ndarray,
    sentence_ends: np.ndarray,
    sequence_length: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed split positions, at most ``sequence_length`` tokens apart, and their penalties."""
    costs = np.full(document_bounds[-1] + 1, -1, np.int32)
    costs[sentence_ends] = penalties.between_sentences
    costs[document_bounds] = 0
    bounds = np.flatnonzero(costs >= 0)
    max_unsplit_length = min(penalties.long_sentence, sequence_length)
    lengths = np.diff(bounds)
    step = max(1, max_unsplit_length // 4)
    inner_split_counts = np.where(
        lengths > max_unsplit_length, (lengths - 1) // step, 0
    )
    costs[arrays.concat_ranges(bounds[:-1] + step, inner_split_counts, step)] = (
        penalties.inside_sentence
    )
    positions = np.flatnonzero(costs >= 0)
    return positions, costs[positions]


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, sequence_length: int
) -> np.ndarray:
    """Find the splits, from the first position to the last, that minimize padding plus penalties in linear time.

    Every sequence is padded to full length, so a split costs ``sequence_length`` plus its penalty plus the minimum
    cost of a split in the preceding ``sequence_length`` tokens. A monotonic queue tracks this sliding window minimum.
    """
    position_list = positions.tolist()
    predecessors = [0] * len(position_list)
    queue = deque([(0, 0)])
    for index, penalty in enumerate(penalties[1:].tolist(), start=1):
        while position_list[index] - position_list[queue[0][1]] > sequence_length:
            queue.popleft()
        min_cost, predecessors[index] = queue[0]
        cost = min_cost + sequence_length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, index))

    split_indices = [len(position_list) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return positions[split_indices[::-1]]
