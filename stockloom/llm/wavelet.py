"""A fully vectorised wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Each level stores one bit of every symbol and stably sorts the symbols by that bit, so equal symbols end
up contiguous. Rank queries on the bit planes map positions down the levels, and select maps them back up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stockloom.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class BitPlane:
    """A bit vector of ``length`` bits in little-endian 64-bit words, padded with at least one trailing zero."""

    words: np.ndarray
    length: int

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack a boolean array into a bit plane."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, (len(bits) // 64 + 1) * 8 - len(packed))).view("<u8"),
            len(bits),
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """The rank directory. It is rebuilt in one popcount pass, so it does not need to be persisted."""
        return lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.min_scalar_type(self.length)
        )

    @property
    def zeros(self) -> int:
        """The number of unset bits."""
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        masks = (1 << (positions & 63).astype(np.uint64)) - 1
        rank_in_word = np.bitwise_count(self.words[positions >> 6] & masks)
        return self._ones_before[positions >> 6].astype(np.int64) + rank_in_word

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        counts_before = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        index = np.searchsorted(counts_before, ranks, "right") - 1
        words = self.words[index] if bit else ~self.words[index]
        remaining = ranks - counts_before[index]
        positions = 64 * index
        for width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(words & (2**width - 1))
            in_upper_half = remaining >= lower_count
            words = np.where(in_upper_half, words >> width, words)
            remaining = remaining - in_upper_half * lower_count
            positions += in_upper_half * width
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map the positions of symbols with the given bits to the next level."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    def ascend(self, positions: np.ndarray) -> np.ndarray:
        """Map positions on the next level back to this one (the inverse of ``descend``)."""
        is_one = positions >= self.zeros
        parent_positions = np.empty_like(positions)
        parent_positions[is_one] = self.select(True, positions[is_one] - self.zeros)
        parent_positions[~is_one] = self.select(False, positions[~is_one])
        return parent_positions


@dataclass(frozen=True)
class WaveletMatrix:
    """A non-empty sequence of ids, each encoded as its index in ``alphabet``, most significant bit first.

    The alphabet contains only the ids that occur, in descending order of frequency. This reduces the number of
    planes and keeps the upper ones sparse enough to compress well.
    """

    alphabet: np.ndarray
    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a sequence of ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for level in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = (codes & (1 << level)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype("<u4"), tuple(planes))

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last level up."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[: plane.zeros]
            parent_codes[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << level)
            codes = parent_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        codes = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.access(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def count(
        self, ids: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each id in the range ``[start, end)``."""
        run_starts, run_ends = self._runs(ids, start, len(self) if end is None else end)
        return run_ends - run_starts

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of each id in ascending order, as a ragged array."""
        run_starts, run_ends = self._runs(ids, 0, len(self))
        positions = concat_ranges(run_starts, run_ends - run_starts)
        for plane in reversed(self.planes):
            positions = plane.ascend(positions)
        return positions, lengths_to_offsets(run_ends - run_starts)

    def _runs(
        self, ids: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range that each id's occurrences in ``[start, end)`` occupy after the last level's sort."""
        order = np.argsort(self.alphabet)
        codes = order[np.searchsorted(self.alphabet, ids, sorter=order) % len(order)]
        run_starts = np.full(len(ids), start)
        run_ends = np.where(self.alphabet[codes] == ids, end, start)
        for level, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bits = codes >> level & 1
            run_starts = plane.descend(run_starts, bits)
            run_ends = plane.descend(run_ends, bits)
        return run_starts, run_ends
