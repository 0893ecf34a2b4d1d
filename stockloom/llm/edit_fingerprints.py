"""Document fingerprints that map a small edit distance to a small Hamming distance.

In the CGK embedding (Chakraborty, Goldenberg and Koucky, STOC 2016), a random walk emits its current character,
then a random bit keyed by the step and that character decides whether it advances. All documents share the
random bits, so after an insertion or deletion two walks diverge until they resynchronize: k edits change
about k^2 positions of the embedding. A fingerprint stores four bits at each of 64 sampled steps of four walks.
As in EmbedJoin (Zhang and Zhang, KDD 2017), similarity uses the best-matching walk, and LSH banding of the
samples generates candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from stockloom.llm import arrays
from stockloom.llm.frames import apply_vectorized, map_chunks
from stockloom.llm.stars import (
    BLOCK_BYTES,
    build_star_edges,
    get_star_node_ids,
    build_verified_clusters,
)
from stockloom.operators.ordering import top_n_per_group
from stockloom.runtime import materialize, self_cleaning

NUM_WALKS = 4
SAMPLES_PER_WALK = 64
FINGERPRINT_DIGITS = NUM_WALKS * SAMPLES_PER_WALK

# The random bits repeat with this period so that their lookup table fits in the CPU cache.
RANDOM_TABLE_STEPS = 1024

_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_EXPECTED_RANDOM_MATCHES = SAMPLES_PER_WALK / len(_HEX_DIGITS)
_SEGMENT_LENGTH = 256
_CHUNK_BYTES = 12 * 2**20


def fingerprint(text_col: str = "text") -> Column:
    """Compute a fingerprint of 256 hexadecimal digits over each full text in a column.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same value in every
    run. A null text is treated as empty and yields all zeros.
    """
    return apply_vectorized(fingerprints, "string", text_col, portion=_CHUNK_BYTES)


def likeness(left_col: str, right_col: str) -> Column:
    """Estimate the similarity of two fingerprint columns as the fraction of matching steps in their best walk.

    The result is 1 for identical texts and null if either fingerprint is null. Unrelated texts of the same language
    and length average just under 0.2, because letters match by chance and the best of four walks is used.
    """

    def compute_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        scores = _fingerprint_similarity(
            *(
                _unpack_fingerprints(side.fill_null("0" * FINGERPRINT_DIGITS))
                for side in (a, b)
            )
        )
        return pc.if_else(pc.and_(a.is_valid(), b.is_valid()), scores, None)

    return apply_vectorized(compute_similarity, "double", left_col, right_col)


@self_cleaning
def similar_classes(
    fingerprinted: DataFrame,
    min_likeness: float = 0.9,
    max_edits: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster similar fingerprints and return ``doc_id, component_id``, labelling each cluster by its minimum id.

    Two documents are linked if their similarity is at least ``min_likeness``. If ``max_edits`` is set, each link is
    also verified against the exact edit distance of the two ``text`` values. There is one more band than the
    maximum number of mismatching samples in such a pair, so banding produces no false negatives.

    Rows with a null id or fingerprint are dropped. Empty texts compare equal and form one cluster. Rows are
    deduplicated by id, keeping the smallest fingerprint. Other columns are ignored. Empty input returns an
    empty result.
    """
    verifier = _FingerprintVerifier(min_likeness, max_edits)
    valid_df = fingerprinted.filter("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    payloads_df = _build_payloads(valid_df, with_text=max_edits is not None)
    star_edges = build_star_edges(
        materialize(
            map_chunks(
                payloads_df, verifier.bands, "id long, buckets array<long>", "payload"
            )
        )
    )
    candidates_df = materialize(
        payloads_df.join(get_star_node_ids(star_edges).hint("shuffle_hash"), "id")
    )
    confirm = None if max_edits is None else verifier.confirm
    assignments_df = payloads_df.join(
        build_verified_clusters(
            star_edges, candidates_df, verifier, block_bytes, confirm=confirm
        ),
        "id",
        "left",
    )
    return assignments_df.selectExpr(
        "id AS doc_id", "coalesce(component_id, id) AS component_id"
    )


def _build_payloads(fingerprinted: DataFrame, with_text: bool) -> DataFrame:
    """Deduplicate by ``id``, keeping the smallest ``payload``, and materialize the result."""
    payload_expr = (
        "concat(fingerprint, coalesce(text, ''))" if with_text else "fingerprint"
    )
    payloads_df = fingerprinted.selectExpr(
        "bigint(doc_id) AS id", f"binary({payload_expr}) AS payload"
    )
    return materialize(
        top_n_per_group(payloads_df, ["id"], ["payload"], 1).select("id", "payload")
    )


def fingerprints(texts: pa.Array) -> pa.StringArray:
    """Compute the fingerprint of each text in an Arrow array."""
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    starts = arrays.lengths_to_offsets(-(-lengths // _SEGMENT_LENGTH) * _SEGMENT_LENGTH)
    characters = np.zeros(starts[-1], np.uint16)
    nonempty_rows = np.flatnonzero(lengths)
    for row in nonempty_rows:
        code_points = np.frombuffer(texts[row].as_py().encode("utf-32-le"), "<u4")
        characters[starts[row] : starts[row] + len(code_points)] = code_points ^ (
            code_points >> 16 << 11
        )

    digits = np.zeros((len(texts), NUM_WALKS, SAMPLES_PER_WALK), np.uint8)
    first_idx = starts[nonempty_rows]
    last_idx = starts[nonempty_rows] + lengths[nonempty_rows] - 1
    for walk, dwell_steps in enumerate(
        _compute_dwell_steps(
            characters.reshape(-1, _SEGMENT_LENGTH), starts // _SEGMENT_LENGTH
        )
    ):
        cumulative_steps = np.cumsum(dwell_steps, dtype=np.uint32)
        start_steps = cumulative_steps[first_idx] - dwell_steps[first_idx]
        sampled_steps = sample_walk_steps(
            walk, cumulative_steps[last_idx] - start_steps
        )
        sampled_chars = characters[
            np.searchsorted(
                cumulative_steps, start_steps[:, None] + sampled_steps, "right"
            )
        ]
        salts = arrays.random_uint64(walk, SAMPLES_PER_WALK)
        digits[nonempty_rows, walk] = (
            arrays.mix64(
                salts + (sampled_steps.astype(np.uint64) << 16) + sampled_chars
            )
            >> 60
        )
    return arrays.to_binary(
        _HEX_DIGITS[digits.ravel()], FINGERPRINT_DIGITS * np.arange(len(texts) + 1)
    ).view(pa.string())


def _fingerprint_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the chance-corrected match rate of the best walk. The inputs' last two axes are walks and samples."""
    max_matches = (a == b).sum(axis=-1, dtype=np.uint8).max(axis=-1)
    return np.maximum(
        (max_matches - _EXPECTED_RANDOM_MATCHES)
        / (SAMPLES_PER_WALK - _EXPECTED_RANDOM_MATCHES),
        0,
    )


@cache
def coins() -> np.ndarray:
    """Return the random bits that decide whether a walk advances, indexed by walk, 8-bit character hash and step."""
    return (
        arrays.random_uint64(NUM_WALKS, NUM_WALKS, 256, RANDOM_TABLE_STEPS) >> 63
    ).astype(bool)


def sample_walk_steps(walk: int, walk_lengths: np.ndarray) -> np.ndarray:
    """Sample ``SAMPLES_PER_WALK`` steps uniformly for each of the given walk lengths.

    As in reservoir sampling, a longer walk keeps a shorter walk's sampled step unless it draws one past that
    walk's end. This makes texts of any two lengths comparable.
    """
    return np.column_stack(
        [
            steps[np.searchsorted(steps, walk_lengths) - 1]
            for steps in _reservoir_steps()[walk]
        ]
    )


@cache
def _reservoir_steps() -> np.ndarray:
    """Return, per walk and sample, the ascending steps at which a size-one reservoir replaces its item."""
    draws = arrays.random_uniform(NUM_WALKS + 1, NUM_WALKS, SAMPLES_PER_WALK, 64)
    steps = np.zeros_like(draws)
    for i in range(1, draws.shape[-1]):
        steps[..., i] = np.minimum((steps[..., i - 1] + 1) // draws[..., i], 2**32 - 1)
    return steps.astype(np.uint32)


@cache
def _transition_table() -> np.ndarray:
    """Map each flat index into ``coins`` to the walk's index just after it advances, minus the character offset."""
    advance_steps = np.where(
        np.tile(coins(), 2),
        np.arange(1, 2 * RANDOM_TABLE_STEPS + 1, dtype=np.int16),
        2 * RANDOM_TABLE_STEPS,
    )
    next_steps = (
        np.minimum.accumulate(advance_steps[..., ::-1], axis=-1)[..., ::-1][
            ..., :RANDOM_TABLE_STEPS
        ]
        % RANDOM_TABLE_STEPS
    )
    return (next_steps + _walk_start_indices()[:, :, None]).ravel()


def _walk_start_indices() -> np.ndarray:
    return np.arange(NUM_WALKS)[:, None] * coins()[0].size


def _compute_dwell_steps(segments: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the steps each walk spends on each character, vectorized over texts, one position at a time."""
    segment_counts = np.diff(offsets)
    transitions = _transition_table()
    longest_first = np.argsort(-segment_counts)
    states = np.repeat(_walk_start_indices(), len(segment_counts), axis=1)
    dwell_steps = np.empty((NUM_WALKS, *segments.shape), np.uint8)
    for segment_idx in range(segment_counts.max()):
        rows = (
            offsets[longest_first[: np.count_nonzero(segment_counts > segment_idx)]]
            + segment_idx
        )
        columns = np.ascontiguousarray(segments[rows].T)
        states = states[:, : len(rows)]
        # The low byte of each state is enough to recover the dwell time.
        step_counters = np.empty((_SEGMENT_LENGTH + 1, *states.shape), np.uint8)
        step_counters[0] = states
        for position, char_offsets in enumerate(
            (columns ^ columns >> 8).astype(np.uint8) * np.intp(RANDOM_TABLE_STEPS),
            start=1,
        ):
            step_counters[position] = states = transitions.take(states + char_offsets)
        dwell_steps[:, rows] = np.diff(step_counters, axis=0).transpose(1, 2, 0)
    return dwell_steps.reshape(NUM_WALKS, segments.size)


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, using the diagonal method (Ukkonen, 1985)."""

    def extend_diagonal(row: int, diagonal: int) -> int:
        for stride in (256, 16, 1):
            while (chunk := a[row : row + stride]) and b.startswith(
                chunk, row + diagonal
            ):
                row += len(chunk)
        return row

    target_diagonal = len(b) - len(a)
    furthest = {0: extend_diagonal(0, 0)}
    for edits in range(1, max_edits + 1):
        if furthest.get(target_diagonal) == len(a):
            break
        previous = furthest
        remaining_edits = max_edits - edits
        furthest = {}
        for diagonal in range(
            max(-edits, -len(a), target_diagonal - remaining_edits),
            min(edits, len(b), target_diagonal + remaining_edits) + 1,
        ):
            row = max(
                previous.get(diagonal - 1, -1),
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
            )
            furthest[diagonal] = extend_diagonal(
                min(row, len(a), len(b) - diagonal), diagonal
            )
    return furthest.get(target_diagonal) == len(a)


@dataclass(frozen=True)
class _FingerprintVerifier:
    """Verifies candidates by similarity. A payload is a fingerprint, followed by the text if ``max_edits`` is set."""

    min_likeness: float
    max_edits: int | None

    def __post_init__(self) -> None:
        if not 0 < self.min_likeness <= 1:
            raise ValueError("min_likeness must be above 0 and at most 1")

    def bands(self, batch: pa.RecordBatch) -> dict:
        max_mismatches = math.floor(
            (1 - self.min_likeness) * (SAMPLES_PER_WALK - _EXPECTED_RANDOM_MATCHES)
            + 1e-9
        )
        buckets = fingerprint_band_keys(
            batch["payload"],
            SAMPLES_PER_WALK // (max_mismatches + 1),
            max_mismatches + 1,
        )
        return {"id": batch["id"], "buckets": buckets}

    def pairs(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return (
            _fingerprint_similarity(
                _unpack_fingerprints(left), _unpack_fingerprints(right)
            )
            >= self.min_likeness
        )

    def matrix(
        self, left: pa.Array, right: pa.Array, candidate_mask: np.ndarray
    ) -> np.ndarray:
        right_digits = _unpack_fingerprints(right)
        return candidate_mask & (
            np.stack(
                [
                    _fingerprint_similarity(left_digits, right_digits)
                    for left_digits in _unpack_fingerprints(left)
                ]
            )
            >= self.min_likeness
        )

    def confirm(self, left: pa.Scalar, right: pa.Scalar) -> bool:
        a, b = (
            payload.as_py()[FINGERPRINT_DIGITS:].decode() for payload in (left, right)
        )
        return is_within_edit_distance(a, b, self.max_edits)


def fingerprint_band_keys(
    payloads: pa.Array, width: int, num_bands: int
) -> pa.ListArray:
    """Compute each fingerprint's LSH bucket keys, using ``num_bands`` bands of ``width`` samples per walk."""
    banded = _unpack_fingerprints(payloads)[:, :, : width * num_bands].reshape(
        len(payloads), -1
    )
    return arrays.matrix_to_lists(arrays.band_keys(banded, width))


def _unpack_fingerprints(payloads: pa.Array) -> np.ndarray:
    data, offsets = arrays.from_binary(payloads)
    return np.lib.stride_tricks.sliding_window_view(data, FINGERPRINT_DIGITS)[
        offsets[:-1]
    ].reshape(-1, NUM_WALKS, SAMPLES_PER_WALK)
