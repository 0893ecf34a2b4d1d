"""Near-duplicate clustering by edit distance, using LSH banding of fingerprints and exact verification.

After k edits, two random walks take about k^2 steps to resynchronize. The edit distance that a fingerprint can
detect therefore grows with the square root of the text length, and the threshold here scales the same way. This
keeps recall constant across lengths, and keeps exact verification, which also takes k^2 steps, linear in the length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from stockloom.llm import arrays
from stockloom.llm.edit_fingerprints import (
    SAMPLES_PER_WALK,
    NUM_WALKS,
    fingerprint_band_keys,
)
from stockloom.llm.frames import map_chunks
from stockloom.llm.stars import (
    BLOCK_BYTES,
    build_star_edges,
    get_star_node_ids,
    build_verified_clusters,
)
from stockloom.llm.tiles import local_connected_components
from stockloom.operators.joins import semi_join, union_all
from stockloom.operators.ordering import top_n_per_group
from stockloom.runtime import materialize, self_cleaning

# Fetch texts in several passes so that shuffle files hold only part of the corpus at a time.
_FETCH_PASSES = 3

_QGRAM_SIZE = 3
_QGRAM_BITS = 11
_PAIRS_PER_STEP = 8192
_CELLS_PER_STEP = 2**21
_MAX_DIAGONAL_EXTENSION = 4096


@self_cleaning
def edit_classes(
    fingerprinted: DataFrame,
    docs: DataFrame,
    edit_factor: float = 0.25,
    recall: float = 0.95,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster texts by edit distance and return ``doc_id, component_id``, labelling each cluster by its minimum id.

    ``docs`` holds the ``doc_id, text`` rows from which ``doc_id, fingerprint`` were computed. Two texts are linked
    only if their Levenshtein distance is at most ``edit_factor`` times the square root of the longer text's length
    in code points: by default 5 edits in 400, 11 in 2,000 and 55 in 50,000. The band width is the largest that
    achieves ``recall`` for pairs at that threshold when every edit shifts the text, as an inserted prefix does.
    Recall is higher for substitutions and closer pairs.

    Rows with a null id or fingerprint are dropped. Null and empty texts compare equal and form one cluster.
    Duplicate ids produce one row, compared using the lexicographically smallest text. Other columns are ignored.
    Empty input returns an empty result.
    """
    width = band_width(edit_factor, recall)
    valid_df = fingerprinted.selectExpr("bigint(doc_id) AS id", "fingerprint").dropna()

    def compute_band_keys(batch: pa.RecordBatch) -> dict:
        return {
            "id": batch["id"],
            "buckets": fingerprint_band_keys(
                batch["fingerprint"], width, SAMPLES_PER_WALK // width
            ),
        }

    star_edges = build_star_edges(
        materialize(
            map_chunks(
                valid_df,
                compute_band_keys,
                "id long, buckets array<long>",
                "fingerprint",
            )
        )
    )
    # Candidates grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    candidate_ids_df = materialize(get_star_node_ids(star_edges)).hint("shuffle_hash")
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS id", "binary(coalesce(text, '')) AS payload"
    )
    shards = (
        texts_df.filter(f"pmod(xxhash64(id), {_FETCH_PASSES}) = {shard_idx}")
        for shard_idx in range(_FETCH_PASSES)
    )
    candidate_shards = (
        top_n_per_group(
            semi_join(shard_df, candidate_ids_df), ["id"], ["payload"], 1
        ).drop("position")
        for shard_df in shards
    )
    clusters_df = build_verified_clusters(
        star_edges,
        union_all(map(materialize, candidate_shards)),
        _EditVerifier(edit_factor),
        block_bytes,
    )
    assignments_df = valid_df.select("id").distinct().join(clusters_df, "id", "left")
    return assignments_df.selectExpr(
        "id AS doc_id", "coalesce(component_id, id) AS component_id"
    )


def band_width(edit_factor: float, recall: float) -> int:
    """Return the largest band width, in samples, at which at least one band matches for ``recall`` of the pairs.

    Two walks offset by k characters resynchronize within t steps with probability erfc(k / sqrt(t)), and a text of
    n characters takes 2n steps. Samples are assumed to differ until the walks resynchronize.
    """
    mismatch_rates = np.linspace(0, 1, 1001)[1:]
    probabilities = np.diff(
        [0, *(math.erfc(edit_factor / math.sqrt(2 * rate)) for rate in mismatch_rates)]
    )
    for width in range(SAMPLES_PER_WALK, 0, -1):
        recall_per_walk = probabilities @ (
            1 - (1 - (1 - mismatch_rates) ** width) ** (SAMPLES_PER_WALK // width)
        )
        if 1 - (1 - recall_per_walk) ** NUM_WALKS >= recall:
            return width
    raise ValueError(
        f"no bands reach a recall of {recall} at an edit factor of {edit_factor}"
    )


class CodePointBatch:
    """A batch of texts stored as one contiguous array of code points."""

    def __init__(self, *payloads: pa.Array) -> None:
        texts = pa.concat_arrays([array.cast(pa.large_string()) for array in payloads])
        self.lengths = pc.utf8_length(texts).to_numpy()
        self._offsets = arrays.lengths_to_offsets(self.lengths)
        concatenated = (
            arrays.from_binary(texts)[0].tobytes().decode()
            + "\0" * _MAX_DIAGONAL_EXTENSION
        )
        self._points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")

    def grams(self) -> np.ndarray:
        """Return an indicator matrix of each text's hashed trigrams. One edit removes at most three trigrams."""
        row_indices = arrays.offsets_to_row_indices(self._offsets)
        hashes = np.zeros(self._offsets[-1], np.uint32)
        for shift in range(_QGRAM_SIZE):
            hashes = (
                hashes + self._points[shift : shift + len(row_indices)]
            ) * np.uint32(0x9E3779B1)
        valid_starts = np.flatnonzero(
            row_indices[: 1 - _QGRAM_SIZE] == row_indices[_QGRAM_SIZE - 1 :]
        )
        indicators = np.zeros((len(self.lengths), 2**_QGRAM_BITS), np.float32)
        indicators[
            row_indices[valid_starts], hashes[valid_starts] >> (32 - _QGRAM_BITS)
        ] = 1
        return indicators

    def within(self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray) -> np.ndarray:
        """Return whether each pair of texts, indexed by ``a`` and ``b``, is within its edit distance threshold."""
        is_match = np.zeros(len(a), bool)
        candidates = np.flatnonzero(
            np.abs(self.lengths[a] - self.lengths[b]) <= max_edits
        )
        for start, stop in pairwise(
            arrays.run_offsets(
                np.cumsum(8 * max_edits[candidates] + 8) // _CELLS_PER_STEP
            )
        ):
            chunk = candidates[start:stop]
            is_match[chunk] = self._followed(a[chunk], b[chunk], max_edits[chunk])
        return is_match

    def _followed(
        self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Run the diagonal edit distance check (Ukkonen, 1985), vectorized over pairs, one edit per iteration."""
        is_match = np.zeros(len(a), bool)
        active_pairs = np.arange(len(a))
        furthest = np.zeros((len(a), 1), np.int64)
        edits = 0
        while len(active_pairs):
            num_rows = self.lengths[a[active_pairs], None]
            num_columns = self.lengths[b[active_pairs], None]
            diagonals = np.arange(-edits, edits + 1)
            diagonal_gap = np.abs(num_columns - num_rows - diagonals)
            furthest = np.minimum(
                furthest, np.minimum(num_rows, num_columns - diagonals)
            )
            is_feasible = (diagonal_gap <= max_edits[active_pairs, None] - edits) & (
                furthest >= np.maximum(-diagonals, 0)
            )
            furthest[~is_feasible] = -2

            pair_idx, diagonal_idx = np.nonzero(is_feasible)
            row = furthest[is_feasible]
            column = furthest[is_feasible] + diagonals[diagonal_idx]
            max_lengths = np.minimum(
                num_rows[pair_idx, 0] - row, num_columns[pair_idx, 0] - column
            )
            starts = (
                self._offsets[a[active_pairs[pair_idx]]] + row,
                self._offsets[b[active_pairs[pair_idx]]] + column,
            )
            furthest[is_feasible] += self._slide(*starts, max_lengths)

            is_match[active_pairs] = ((diagonal_gap == 0) & (furthest == num_rows)).any(
                axis=1
            )
            is_active = ~is_match[active_pairs] & (max_edits[active_pairs] > edits)
            padded = np.pad(furthest[is_active], ((0, 0), (2, 2)), constant_values=-2)
            furthest = np.maximum(
                padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
            )
            active_pairs = active_pairs[is_active]
            edits = edits + 1
        return is_match

    def _slide(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of offsets, capped at ``max_lengths``."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(self._points[left] == self._points[right])
        stride = 2
        while len(active := active[lengths[active] < max_lengths[active]]):
            stride = min(
                4 * stride, _MAX_DIAGONAL_EXTENSION, 1 + _CELLS_PER_STEP // len(active)
            )
            windows = sliding_window_view(self._points, stride)
            matched_lengths = lengths[active]
            equal = (
                windows[left[active] + matched_lengths]
                == windows[right[active] + matched_lengths]
            )
            all_equal = equal.all(axis=1)
            lengths[active] += np.where(all_equal, stride, equal.argmin(axis=1))
            active = active[all_equal]
        return np.minimum(lengths, max_lengths)


@dataclass(frozen=True)
class _EditVerifier:
    """Verifies candidate pairs by exact edit distance. Payloads are UTF-8 texts."""

    edit_factor: float

    def pairs(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        texts = CodePointBatch(left, right)
        a = np.arange(len(left))
        b = np.arange(len(left), 2 * len(left))
        return texts.within(a, b, self._bounds(texts, a, b))

    def matrix(
        self, left: pa.Array, right: pa.Array, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return enough verified edges to preserve connectivity. A q-gram filter prunes most non-matching pairs."""
        texts = CodePointBatch(left, right)
        num_left = len(left)
        qgrams = texts.grams()
        roots = np.arange(num_left + len(right))
        max_edits = self._bounds(texts, roots[:num_left, None], roots[num_left:])
        qgram_counts = qgrams.sum(axis=1)
        missing_qgrams = (
            np.maximum(qgram_counts[:num_left, None], qgram_counts[num_left:])
            - qgrams[:num_left] @ qgrams[num_left:].T
        )
        pending = np.argwhere(
            candidate_mask & (missing_qgrams <= _QGRAM_SIZE * max_edits)
        )
        pending = pending[np.argsort(missing_qgrams[*pending.T])]

        adjacency = np.zeros_like(candidate_mask)
        while len(pending):
            (a, b), pending = pending[:_PAIRS_PER_STEP].T, pending[_PAIRS_PER_STEP:]
            adjacency[a, b] = is_match = texts.within(a, num_left + b, max_edits[a, b])
            if is_match.any():
                root_map, (nodes, component_ids, _) = np.arange(
                    len(roots)
                ), local_connected_components(
                    roots[a[is_match]], roots[num_left + b[is_match]]
                )
                root_map[nodes] = component_ids
                roots = root_map[roots]
                pending = pending[
                    roots[pending[:, 0]] != roots[num_left + pending[:, 1]]
                ]
        return adjacency

    def _bounds(
        self, texts: CodePointBatch, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        max_edits = (self.edit_factor * np.sqrt(texts.lengths) + 1e-9).astype(np.int64)
        return np.maximum(max_edits[a], max_edits[b])
