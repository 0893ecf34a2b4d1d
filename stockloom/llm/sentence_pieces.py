"""SentencePiece encoding and decoding, using a streaming Viterbi search to encode.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities and are not
additive. However, a sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
the BPE encoding of that pair's text, so the same search works when restricted to such transitions. The
``sentencepiece`` library loads the model and normalizes the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stockloom.llm import arrays
from stockloom.llm.fragments import FragmentCache
from stockloom.llm.frames import apply_vectorized, expand_struct

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_PAIR_CACHE_SIZE = 2**19

# The last piece of the best path to a position, and that path's score.
ViterbiStep = tuple[str, float]


def encode(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add an ``ids`` column with the SentencePiece ids of each full ``text``, without a shuffle.

    Null text produces null and empty text an empty list. Out-of-vocabulary characters fall back to bytes, or to
    one unknown id each if the model has no byte pieces. Ties go to the path that ends with the longer piece.
    Rows are encoded independently, regardless of id, and empty input produces empty output.
    An existing ``ids`` column is overwritten; other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        "ids",
        apply_vectorized(
            lambda texts: broadcast_model.value.encode(texts), "array<int>", "text"
        ),
    )


def decode(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, which holds the text as normalized by the model.

    Null input produces null. Control ids are dropped, null and unknown ids decode to the model's unknown-token
    text, and invalid UTF-8 decodes to U+FFFD. As always with SentencePiece, U+2581 decodes to a space.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return df.withColumn(
        "decoded",
        apply_vectorized(
            lambda ids: broadcast_model.value.decode(ids), "string", "ids"
        ),
    )


def encode_with_round_trip_check(
    docs: DataFrame, model: SentencePieceModel
) -> DataFrame:
    """Like ``encode``, but also add ``round_trips``: whether the ids decode to the original text (null for null text).

    Both steps run in one Python worker, whereas ``encode`` followed by ``decode`` needs two per task.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_model.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(broadcast_model.value.decode(ids), texts)],
            ["ids", "round_trips"],
        )

    return expand_struct(
        docs,
        apply_vectorized(
            encode_and_verify, "ids array<int>, round_trips boolean", "text"
        ),
    )


class StreamingViterbi:
    """Segments a character stream into pieces, buffering only the part whose segmentation is not yet final."""

    def __init__(self, scores: dict[str, float], is_bpe: bool) -> None:
        self._scores = scores
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._best_step = self._merged_step if is_bpe else self._likeliest_step
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merges_into)
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        # Map each piece prefix to the multi-character pieces that are suffixes of it, longest first.
        self._endings = {
            text: tuple(
                text[start:] for start in range(len(text) - 1) if text[start:] in scores
            )
            for text in prefixes
        }

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece once later input can no longer change it. Each unknown character is a separate piece."""
        suffix_pieces = self._endings
        best_step = self._best_step
        # The window is the longest suffix of the input that is a prefix of some piece.
        window = ""
        trellis = [("", 0.0)]
        next_check = self._longest
        for character in characters:
            window += character
            while window not in suffix_pieces:
                window = window[1:]
            trellis.append(best_step(trellis, suffix_pieces[window], character))
            if len(trellis) > next_check:
                convergence_point = _find_convergence_point(trellis, len(window))
                yield from _backtrack(trellis, convergence_point)
                del trellis[:convergence_point]
                next_check = max(self._longest, 2 * len(trellis))
        yield from _backtrack(trellis, len(trellis) - 1)

    def _likeliest_step(
        self, trellis: list[ViterbiStep], candidates: tuple[str, ...], character: str
    ) -> ViterbiStep:
        best = ("", -math.inf)
        for piece in (*candidates, character):
            score = trellis[-len(piece)][1] + self._scores.get(
                piece, self._unknown_score
            )
            if score > best[1]:
                best = (piece, score)
        return best

    def _merged_step(
        self, trellis: list[ViterbiStep], candidates: tuple[str, ...], character: str
    ) -> ViterbiStep:
        for piece in candidates:
            if self._stay_apart(trellis[-len(piece)][0], piece):
                return piece, 0.0
        return character, 0.0

    def _merges_into(self, first: str, second: str) -> bool:
        """Check whether BPE encodes ``first + second`` as exactly those two pieces. ``first`` may be empty."""
        symbols = list(first + second)
        get_score = self._scores.get
        while len(symbols) > 1:
            scores = [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([first, second] if first else [second])


def _find_convergence_point(trellis: list[ViterbiStep], window_length: int) -> int:
    """Return the latest position shared by the best paths to all positions where a piece could still start."""
    heads = set(range(len(trellis) - 1 - window_length, len(trellis)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(trellis[latest][0]))
    return heads.pop()


def _backtrack(trellis: list[ViterbiStep], position: int) -> list[str]:
    pieces = []
    while position:
        pieces.append(piece := trellis[position][0])
        position -= len(piece)
    return pieces[::-1]


@dataclass(frozen=True)
class SentencePieceModel:
    """A serialized unigram or BPE model. User-defined symbols are treated as regular pieces."""

    content: bytes

    @classmethod
    def from_file(cls, path: str) -> SentencePieceModel:
        """Load a ``.model`` file. The file does not need to exist on the executors."""
        return cls(Path(path).read_bytes())

    def __reduce__(self) -> tuple:
        return SentencePieceModel, (self.content,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        space_marker = _SPACE_MARK.encode()
        raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
        normalized = [
            self._processor.normalize(text).replace(space_marker, b" ") if text else b""
            for text in raw_texts
        ]
        ids, offsets = self._memo.encode(pa.array(normalized, pa.binary()))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._processor.unk_id(),
        )
        data, piece_offsets = arrays.from_binary(self._surfaces.take(valid_ids))
        raw_texts = arrays.to_binary(
            data, piece_offsets[arrays.lengths_to_offsets(arrays.row_sizes(ids))]
        )
        dummy_prefix = (
            " " if self._processor.normalize("a").startswith(_SPACE_MARK) else ""
        )
        texts = [
            raw.decode(errors="replace").removeprefix(dummy_prefix)
            for raw in raw_texts.to_pylist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    @cached_property
    def search(self) -> StreamingViterbi:
        """The Viterbi search over this model's vocabulary, with whitespace markers replaced by plain spaces."""
        try:
            # Only unigram models support n-best encoding.
            is_bpe = not self._processor.nbest_encode_as_ids("a", 1)
        except RuntimeError:
            is_bpe = True
        return StreamingViterbi(
            {piece: self._processor.get_score(id_) for piece, id_ in self._ids.items()},
            is_bpe,
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _ids(self) -> dict[str, int]:
        processor = self._processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        )
        return {
            processor.id_to_piece(id_).replace(_SPACE_MARK, " "): id_
            for id_ in regular_ids
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = (self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        return [id_ for id_ in ids if self._processor.is_byte(id_)]

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        unk_id = self._processor.unk_id()
        surfaces = {id_: piece.encode() for piece, id_ in self._ids.items()}
        surfaces |= {id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids)}
        surfaces[unk_id] = self._processor.decode([unk_id]).encode()
        return pa.array(
            [surfaces.get(id_, b"") for id_ in range(len(self._processor))], pa.binary()
        )

    @cached_property
    def _memo(self) -> FragmentCache:
        """The cache of encoded fragments.

        All paths converge between two characters that are never adjacent in a piece, so the search can restart there.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            can_split[byte_pair] = False
        return FragmentCache(
            can_split, lambda fragments: map(self._encode_fragment, fragments)
        )

    def _encode_fragment(self, fragment: str) -> list[int]:
        ids, vocab = [], self._ids
        for piece in self.search.pieces(fragment):
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._processor.unk_id())
        return ids
