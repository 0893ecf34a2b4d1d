"""Near-duplicate document detection with one-permutation MinHash.

Each shingle is hashed once into one of 256 bins, and each bin keeps its minimum hash (Li, Owen and
Zhang, NIPS 2012). Empty bins are filled by optimal densification (Shrivastava, ICML 2017). LSH banding
assigns documents to buckets, which yield star graphs of candidate pairs to verify against the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, xxhash64

from stockloom.llm import arrays
from stockloom.llm.frames import select_keyed_texts, map_chunks, unique_column_name
from stockloom.llm.stars import (
    BLOCK_BYTES,
    build_star_edges,
    get_star_node_ids,
    build_verified_clusters,
)
from stockloom.llm.tiles import intersection_sizes
from stockloom.llm.words import hash_ngrams, hash_words
from stockloom.operators.joins import lookup_join
from stockloom.operators.ordering import top_n_per_group
from stockloom.runtime import materialize, self_cleaning

_BIN_BITS = 8
NUM_BINS = 2**_BIN_BITS

# Maximum probability that a pair exactly at the threshold shares no bucket. It drops quickly above the threshold.
MISS_RATE = 1e-4

_PROBES_PER_STEP = 2**16
_SET_KEY = ["set_sum", "set_xor"]
_SKETCH_SCHEMA = "id long, digest long, n_shingles long, set_sum long, set_xor long, buckets array<long>"

Counts = np.ndarray | Column


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's shingle set holds the 64-bit
    hashes of its distinct n-grams of ``shingle_words`` words; a shorter document forms a single shingle.
    ``block_bytes`` limits how much data a task compares at once and does not affect the result.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Null or blank texts have an empty set and are never linked. Long texts are processed in full. The threshold
    is inclusive. Rows with a null id are dropped. For duplicate ids, the text with the smallest hash is used.
    Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_texts(
        select_keyed_texts(docs), MinHashSketcher(shingle_words, threshold), block_bytes
    ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unmodified row per cluster (see ``cluster_near_duplicates``). Rows with a null id are dropped."""
    clusters = _cluster_texts(
        select_keyed_texts(docs), MinHashSketcher(shingle_words, threshold), BLOCK_BYTES
    )
    digest_col = unique_column_name(docs, "digest")
    row_num_col = unique_column_name(docs, "copy")
    representatives = (
        clusters.filter("kept")
        .select("doc_id", col("digest").alias(digest_col))
        .hint("shuffle_hash")
    )
    dedup_window = Window.partitionBy("doc_id", digest_col).orderBy("doc_id")
    ranked = docs.withColumn(digest_col, xxhash64("text")).withColumn(
        row_num_col, row_number().over(dedup_window)
    )
    return (
        ranked.filter(col(row_num_col) == 1)
        .join(representatives, ["doc_id", digest_col], "left_semi")
        .drop(digest_col, row_num_col)
    )


@self_cleaning
def _cluster_texts(
    texts: DataFrame, shingling: MinHashSketcher, block_bytes: int
) -> DataFrame:
    """Cluster texts, deduplicating identical shingle sets first so that each distinct set is bucketed only once."""
    sketches = materialize(
        top_n_per_group(
            map_chunks(texts, shingling.sketch, _SKETCH_SCHEMA), ["id"], ["digest"], 1
        )
    )
    distinct_sets = materialize(
        top_n_per_group(sketches.filter("n_shingles > 0"), _SET_KEY, ["id"], 1)
    )
    star_edges = build_star_edges(distinct_sets)

    candidates = distinct_sets.join(get_star_node_ids(star_edges), "id").selectExpr(
        "id AS doc_id", "digest"
    )
    candidate_texts = texts.join(
        candidates.hint("shuffle_hash"), ["doc_id", "digest"], "left_semi"
    )
    deduped_texts = candidate_texts.dropDuplicates(["doc_id", "digest"])
    shingle_sets = materialize(
        map_chunks(deduped_texts, shingling.payloads, "id long, payload binary")
    )
    clusters = build_verified_clusters(
        star_edges, shingle_sets, shingling, block_bytes, shingling.too_original
    )

    labels = distinct_sets.join(clusters, "id", "left").selectExpr(
        *_SET_KEY, "coalesce(component_id, id) AS label"
    )
    labelled = lookup_join(sketches, labels, _SET_KEY).withColumn(
        "component_id", coalesce("label", "id")
    )
    return labelled.selectExpr(
        "id AS doc_id",
        "digest",
        "n_shingles",
        "component_id",
        "id = component_id AS kept",
    )


@dataclass(frozen=True)
class MinHashSketcher:
    """Builds shingle sets and MinHash sketches from texts, and checks pairs against the Jaccard threshold."""

    words: int
    threshold: float

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def band_width(self) -> int:
        """The largest number of bins per band that satisfies ``MISS_RATE``, which minimizes false positives."""
        miss_rates = {
            width: (1 - self.threshold**width) ** (NUM_BINS // width)
            for width in range(1, NUM_BINS + 1)
        }
        return max(
            (
                width
                for width, miss_rate in miss_rates.items()
                if miss_rate <= MISS_RATE
            ),
            default=1,
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text as a ragged array."""
        word_hashes, offsets = hash_words(pc.ascii_lower(texts))
        lengths = np.diff(offsets)
        # Pad short, non-empty texts to the length of one shingle.
        pad_lengths = np.where(lengths > 0, np.maximum(self.words - lengths, 0), 0)
        ngram_hashes = hash_ngrams(
            np.insert(word_hashes, np.repeat(offsets[1:], pad_lengths), 0), self.words
        )
        shingle_counts = np.maximum(lengths + pad_lengths - self.words + 1, 0)
        shingles = ngram_hashes[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(lengths + pad_lengths)[:-1], shingle_counts
            )
        ]

        offsets = arrays.lengths_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        return (
            shingles[is_first_occurrence[:-1]],
            arrays.lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def sketch(self, texts: pa.RecordBatch) -> dict:
        """Compute the size, 128-bit fingerprint and LSH bucket keys of each text's shingle set."""
        shingles, offsets = self.sets(texts["text"])
        padded = np.insert(shingles, 0, 0)
        prefix_sums = np.cumsum(padded)[offsets]
        prefix_xors = np.bitwise_xor.accumulate(padded)[offsets]
        return {
            "id": texts["doc_id"],
            "digest": texts["digest"],
            "n_shingles": np.diff(offsets),
            "set_sum": np.diff(prefix_sums).view(np.int64),
            "set_xor": (prefix_xors[1:] ^ prefix_xors[:-1]).view(np.int64),
            "buckets": arrays.matrix_to_lists(
                arrays.band_keys(compute_signatures(shingles, offsets), self.band_width)
            ),
        }

    def payloads(self, texts: pa.RecordBatch) -> dict:
        """Serialize each text's full shingle set for verification."""
        return {
            "id": texts["doc_id"],
            "payload": arrays.to_binary(*self.sets(texts["text"])),
        }

    def pairs(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Check element-wise whether the sets in ``left`` and ``right`` meet the Jaccard threshold."""
        sides = [
            np.split(values, offsets[1:-1])
            for values, offsets in map(_unpack_shingles, (left, right))
        ]
        overlaps = np.array(
            [
                len(np.intersect1d(a, b, assume_unique=True))
                for a, b in zip(*sides, strict=True)
            ]
        )
        return self._similar(
            overlaps,
            *(np.array([len(shingles) for shingles in side]) for side in sides),
        )

    def matrix(
        self, left: pa.Array, right: pa.Array, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of the pairs in ``pair_mask`` that meet the Jaccard threshold."""
        a = _unpack_shingles(left)
        b = _unpack_shingles(right)
        return pair_mask & self._similar(
            intersection_sizes(a, b), np.diff(a[1])[:, None], np.diff(b[1])
        )

    def too_original(self, members: DataFrame) -> DataFrame:
        """Return the ``id`` of sets that share too few shingles with other clusters (``clan``) to meet the threshold.

        Documents that share only boilerplate can create oversized buckets. This prunes them in linear time.
        """

        def explode_shingles(batch: pa.RecordBatch) -> dict:
            shingles, offsets = _unpack_shingles(batch["payload"])
            parent_rows = batch.select(["id", "clan"]).take(
                arrays.offsets_to_row_indices(offsets)
            )
            return {
                "shingle": shingles.view(np.int64),
                "id": parent_rows["id"],
                "clan": parent_rows["clan"],
            }

        exploded = materialize(
            map_chunks(
                members,
                explode_shingles,
                "shingle long, id long, clan long",
                by="payload",
            )
        )
        shared_shingles = (
            exploded.groupBy("shingle")
            .agg((F.min("clan") < F.max("clan")).alias("common"))
            .filter("common")
        )
        by_id = lookup_join(
            exploded.filter("id = clan"), shared_shingles, "shingle"
        ).groupBy("id")
        overlap_counts = by_id.agg(
            count("common").alias("shared"), count("*").alias("size")
        )
        return overlap_counts.filter(
            ~self._similar(col("shared"), col("size"), col("shared"))
        ).select("id")

    def _similar(
        self, overlap: Counts, left_size: Counts, right_size: Counts
    ) -> Counts:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * ratio.denominator
            >= (left_size + right_size - overlap) * ratio.numerator
        )


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the densified one-permutation signature of each sorted set. Empty sets get an all-zero signature."""
    num_rows = len(offsets) - 1
    bin_indices = arrays.offsets_to_row_indices(offsets) * NUM_BINS + (
        shingles >> (64 - _BIN_BITS)
    ).view(np.int64)
    min_indices = arrays.run_offsets(bin_indices)[:-1]
    signatures = np.zeros(num_rows * NUM_BINS, np.uint64)
    is_filled = np.zeros(num_rows * NUM_BINS, bool)
    signatures[bin_indices[min_indices]], is_filled[bin_indices[min_indices]] = (
        shingles[min_indices],
        True,
    )

    # Densify: each empty bin follows its own probe sequence, identical across documents, until it hits a filled bin.
    empty_bins = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, NUM_BINS))
    num_attempts = 0
    while len(empty_bins):
        # Batch more attempts as fewer bins remain, since the bins of very small sets need many probes.
        attempts = range(
            num_attempts,
            num_attempts + min(1 + _PROBES_PER_STEP // len(empty_bins), NUM_BINS),
        )
        probed_bins = empty_bins + np.stack(
            [_probe_offsets(attempt) for attempt in attempts]
        ).take(empty_bins & (NUM_BINS - 1), axis=1)
        hits = is_filled.take(probed_bins)
        has_hit = hits.any(axis=0)
        hit_indices = np.flatnonzero(has_hit)
        signatures[empty_bins[hit_indices]] = signatures[
            probed_bins[hits[:, hit_indices].argmax(axis=0), hit_indices]
        ]
        empty_bins = empty_bins[~has_hit]
        num_attempts = attempts.stop
    return signatures.reshape(num_rows, NUM_BINS)


@cache
def _probe_offsets(attempt: int) -> np.ndarray:
    """Return the offset from each bin to the bin it probes on the given attempt."""
    return (arrays.random_uint64(attempt, NUM_BINS) % NUM_BINS).astype(
        np.int16
    ) - np.arange(NUM_BINS, dtype=np.int16)


def _unpack_shingles(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.from_binary(payloads)
    return data.view(np.uint64), offsets // 8
