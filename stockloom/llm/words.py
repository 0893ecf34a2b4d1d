"""64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from stockloom.llm.arrays import from_binary, mix64

# Any odd multiplier with well-distributed bits works; this is 2^64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15

# Words up to this length use vectorised hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordHashes(NamedTuple):
    """The word hashes of a batch of texts, as a ragged array."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> WordHashes:
    """Hash every word of every text. A null text has no words."""
    data, offsets = from_binary(texts)
    starts, ends = find_word_boundaries(data, offsets)
    lengths = ends - starts
    padded = data.tobytes() + bytes(8)
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes, pending = mix64(lengths), slice(None)
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        chunks = uint64_windows[
            starts[pending] + byte_offset
        ] & _BYTE_PREFIX_MASKS.take(lengths[pending] - byte_offset, mode="clip")
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = np.flatnonzero(lengths > byte_offset + 8)
    long_words = map(slice, starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxh3_64_intdigest(padded[word]) for word in long_words), np.uint64
    )
    return WordHashes(hashes, np.searchsorted(starts, offsets))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= _MULTIPLIER
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in a ragged array of UTF-8 bytes."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = is_word_byte[:-1]
    next_in_word = is_word_byte[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )
