"""Tokenize a corpus into one stream in ascending ``doc_id`` order, split into blocks that fit in task memory.

Texts are range-partitioned once and tokenized after the shuffle. A block contains whole documents. Block
numbers increase monotonically but are not consecutive: the upper 32 bits store the range index.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, shiftright, xxhash64
from tokenizers import Tokenizer

from stockloom.llm import arrays
from stockloom.llm.fragments import FragmentCache
from stockloom.llm.frames import array_literal
from stockloom.llm.splitters import compute_document_ranges, sort_key
from stockloom.runtime import ship_package

BLOCK_TOKENS = 2**22

# Bytes of text per token assumed when sizing ranges, chosen so that most ranges fit in a single block.
_BYTES_PER_TOKEN = 2
_RANGE_SHIFT = 32
_FRAGMENTS_PER_CALL = 1024
_PROBE_WORDS = ("It's", string.ascii_letters, "Größe", "ΟΔΟΣ", "Да", "12", "", " ")

# Peak memory during encoding is about 20x the text size, so encode in small chunks.
_CHUNK_BYTES = 2 * 2**20

# Latin, Greek and Cyrillic letters fall below this code point. Normalization never combines two of them.
_ALPHABETIC_CODE_POINT_LIMIT = 0x530

# Sentence-ending punctuation in various scripts.
_SENTENCE_TERMINATORS = (".", "!", "?", "…", "。", "！", "？", "।", "؟")


@dataclass(frozen=True)
class Encoder:
    """A tokenizer from the ``tokenizers`` library, together with the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Encoder:
        """Load a tokenizer from a JSON file. The file does not need to exist on executors."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def __reduce__(self) -> tuple:
        return Encoder, (self.definition, self.end_id)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without adding special tokens, then append ``end_id``. Null texts are treated as empty."""
        ids, offsets = self._memo.encode(texts)
        return arrays.to_lists(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )

    @cached_property
    def ends_sentence(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of tokens that end with a sentence terminator."""
        vocab_size = max(self._tokenizer.get_vocab_size(), self.end_id + 1)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        texts = (
            self._tokenizer.decode([token_id]).removesuffix(suffix).rstrip()
            for token_id in range(vocab_size)
        )
        is_terminator = np.array(
            [text.endswith(_SENTENCE_TERMINATORS) for text in texts]
        )
        is_terminator[
            [
                ids[0]
                for ids in self._encode_each(list(_SENTENCE_TERMINATORS))
                if len(ids) == 1
            ]
        ] = True
        return is_terminator

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> FragmentCache:
        """The fastest word-level cache that matches the tokenizer on probe texts, falling back to whole texts."""
        split_mask = np.zeros((256, 256), bool)
        split_mask[:, list(string.whitespace.encode())] = True
        split_mask[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        for byte_pair in (
            pair for token in added_tokens for pair in pairwise(token.encode())
        ):
            split_mask[byte_pair] = False

        probes = added_tokens + [
            separator.join(_PROBE_WORDS)
            for separator in string.whitespace + string.punctuation
        ]
        drops_whitespace = not any(self._encode_each(list(string.whitespace)))
        for cache in (
            FragmentCache(split_mask, self._encode_words, _normalize_fragments),
            FragmentCache(split_mask, self._encode_each),
        ):
            actual_ids = arrays.to_lists(*cache.encode(pa.array(probes))).to_pylist()
            if drops_whitespace and actual_ids == list(self._encode_each(probes)):
                return cache
        return FragmentCache(np.zeros_like(split_mask), self._encode_each)

    @cached_property
    def _spellings(self) -> dict[str, str]:
        """Mapping from each letter to its mid-word form after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        if normalizer is None or pre_tokenizer is None:
            return char_map
        for letter in filter(
            str.isalpha, map(chr, range(_ALPHABETIC_CODE_POINT_LIMIT))
        ):
            (word, _), *extra_splits = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            if not extra_splits:
                char_map[letter] = word[1:-1]
        return char_map

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Encode words, bypassing the normalizer and pre-tokenizer for those whose letters are all in ``_spellings``."""
        fast_path_mask = list(map(frozenset(self._spellings).issuperset, words))
        fallback_ids = self._encode_each(
            [
                word
                for word, use_fast_path in zip(words, fast_path_mask, strict=True)
                if not use_fast_path
            ]
        )
        tokenize = self._tokenizer.model.tokenize
        translation_table = str.maketrans(self._spellings)
        for word, use_fast_path in zip(words, fast_path_mask, strict=True):
            yield (
                [token.id for token in tokenize(word.translate(translation_table))]
                if use_fast_path
                else next(fallback_ids)
            )

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        for batch in batched(texts, _FRAGMENTS_PER_CALL):
            yield from [
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]


def _normalize_fragments(fragments: pa.StringArray) -> pa.StringArray:
    """Strip leading ASCII whitespace, and lowercase A-Z in fragments that contain only letters."""
    words = pc.ascii_ltrim_whitespace(fragments)
    return pc.if_else(pc.utf8_is_alpha(words), pc.ascii_lower(words), words)


class TokenBlock(NamedTuple):
    """Consecutive documents and their token ids, stored as a ragged array."""

    number: int
    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def map_blocks(
    docs: DataFrame,
    encoder: Encoder,
    block_fn: Callable[[TokenBlock, Encoder], dict],
    schema: str,
    block_tokens: int,
) -> DataFrame:
    """Return the columns that ``block_fn`` produces for each block of at most ``block_tokens`` plus one document.

    Rows with a null id come first, and rows that share an id are ordered by text hash.
    """
    ship_package(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in arrays.chunk_slices(batch["text"], _CHUNK_BYTES)
        ):
            ids = broadcast_encoder.value.encode(rows["text"])
            arrays.release_memory()
            starts = token_offset + arrays.lengths_to_offsets(arrays.row_sizes(ids))
            block_numbers = (rows["range"][0].as_py() << _RANGE_SHIFT) + starts[
                :-1
            ] // block_tokens
            token_offset = starts[-1]
            yield pa.record_batch(
                {"block": block_numbers, "doc_id": rows["doc_id"], "ids": ids}
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in arrays.iter_sorted_groups(encode_batches(batches), "block"):
            block = TokenBlock(
                rows["block"][0].as_py(),
                rows["doc_id"],
                *arrays.from_lists(rows["ids"]),
            )
            yield pa.record_batch(block_fn(block, broadcast_encoder.value))

    key = sort_key(col("doc_id"), xxhash64("text"))
    ranges = compute_document_ranges(docs, key, block_tokens * _BYTES_PER_TOKEN)
    keyed = docs.select(col("doc_id").cast("long"), "text", key.alias("key"))
    partitioned = keyed.withColumn("range", ranges.index(col("key"))).repartitionById(
        len(ranges), "range"
    )
    return (
        partitioned.sortWithinPartitions("key.major", "key.minor")
        .drop("key")
        .mapInArrow(arrays.with_memory_release(process_partition), schema)
    )


def with_block_offsets(blocks: DataFrame, size_col: str, output_col: str) -> DataFrame:
    """Add the exclusive prefix sum of ``size_col``, given one row per ``block``. Only per-range sums are collected."""
    range_index = shiftright("block", _RANGE_SHIFT).cast("int")
    range_totals = dict(blocks.groupBy(range_index).sum(size_col).collect())
    range_offsets = accumulate(
        (range_totals.get(index, 0) for index in range(max(range_totals, default=0))),
        initial=0,
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy(range_index).orderBy("block")
    ) - col(size_col)
    return blocks.withColumn(
        output_col, get(array_literal(list(range_offsets)), range_index) + local_offset
    )
