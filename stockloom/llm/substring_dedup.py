"""Remove passages that already appear in an earlier document, using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects each window's smallest n-gram hash as
   its *anchor*. Equal windows select equal anchors, so no repeat of the threshold length can be missed.
2. Each occurrence of an anchor shared by several documents is a *seed*. Context words are fetched only for
   seeds, and only within the windows that selected the anchor.
3. Every seed is joined to its anchor's earliest occurrence, the *leader*, and the match is extended
   word by word in both directions. An anchor shared by a million documents thus costs a million rows.
4. Two seeds may match each other where both differ from the leader. The few windows left uncovered by
   the extension are compared with each other, which makes the result exact.
5. Overlapping matches from neighbouring seeds are merged into maximal repeats.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct, when

from stockloom.llm import arrays
from stockloom.llm.frames import (
    apply_vectorized,
    select_keyed_texts,
    map_chunks,
    merge_spans,
    expand_struct,
    join_spans,
)
from stockloom.llm.words import (
    WordHashes,
    hash_ngrams,
    hash_words,
    find_word_boundaries,
)
from stockloom.operators.joins import lookup_join
from stockloom.runtime import materialize, self_cleaning

_SEED_SCHEMA = "anchor long, doc_id long, digest long, position int, leads boolean, before array<long>, after array<long>"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Repeats are
    detected on the original input. Repeats within one document and whitespace around removed spans are kept.

    Returns every row with its deduplicated ``text``, the original word count ``n_words``, and
    ``removed_words``: the maximal half-open ``start, end`` spans of zero-based word indices.

    A null text stays null and, like an empty one, has no words. Long texts are never truncated.
    Rows with a null id are unchanged and do not affect other rows. Rows that share an id are not
    deduplicated against each other, so duplicate rows get identical results. Empty input gives empty output.
    Result columns overwrite input columns of the same name; other columns are preserved.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs_with_spans = join_spans(
        docs,
        _find_repeated_spans(select_keyed_texts(docs), _Winnowing(min_words)),
        "removed_words",
    )
    return expand_struct(
        docs_with_spans,
        apply_vectorized(
            _remove_word_spans, "text string, n_words long", "text", "removed_words"
        ),
    )


class _Anchors(NamedTuple):
    """Anchors in a batch of texts. The windows that selected an anchor span the words from ``start`` to ``end``."""

    hash: np.ndarray
    row: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class _Winnowing:
    min_words: int

    @property
    def anchor_words(self) -> int:
        """Anchor length in words. Longer anchors give fewer false positives, but more of them are needed."""
        return max(1, self.min_words * 2 // 5)

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its anchor."""
        return self.min_words - self.anchor_words

    def anchors(self, words: WordHashes) -> _Anchors:
        """Select the n-gram with the smallest hash in each window, taking the leftmost on ties."""
        ngram_hashes = hash_ngrams(words.hashes, self.anchor_words)
        rolling_min = (ngram_hashes >> 32 << 32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        window_starts = arrays.concat_ranges(
            words.offsets[:-1],
            np.maximum(np.diff(words.offsets) - self.min_words + 1, 0),
        )
        min_positions = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
        run_offsets = arrays.run_offsets(min_positions)
        position = min_positions[run_offsets[:-1]]
        row = np.searchsorted(words.offsets, position, "right") - 1
        start = window_starts[run_offsets[:-1]]
        end = window_starts[run_offsets[1:] - 1] + self.min_words
        return _Anchors(
            ngram_hashes[position].view(np.int64), row, position, start, end
        )

    def postings(self, texts: pa.RecordBatch) -> dict:
        """Return an ``anchor, doc_id`` posting for each anchor occurrence."""
        anchors = self.anchors(hash_words(texts["text"]))
        return {"anchor": anchors.hash, "doc_id": texts["doc_id"].take(anchors.row)}

    def seeds(self, texts: pa.RecordBatch) -> dict:
        """Return each occurrence of a ``shared`` anchor, with left and right context ordered outwards from it."""
        words = hash_words(texts["text"])
        anchors = self.anchors(words)
        is_shared = pc.is_in(anchors.hash, texts["shared"].flatten()).to_numpy(
            zero_copy_only=False
        )
        anchor, row, position, start, end = (values[is_shared] for values in anchors)

        leader_anchors, leader_offsets = arrays.from_lists(texts["led"])
        in_earliest_document = np.flatnonzero(
            np.isin(
                anchor + row,
                leader_anchors + arrays.offsets_to_row_indices(leader_offsets),
            )
        )
        is_leader = np.zeros(len(anchor), bool)
        is_leader[
            in_earliest_document[
                np.unique(anchor[in_earliest_document], return_index=True)[1]
            ]
        ] = True

        def get_context(
            starts: np.ndarray, lengths: np.ndarray, step: int
        ) -> pa.ListArray:
            hashes = words.hashes[arrays.concat_ranges(starts, lengths, step)]
            return arrays.to_lists(
                hashes.view(np.int64), arrays.lengths_to_offsets(lengths)
            )

        return {
            "anchor": anchor,
            "doc_id": texts["doc_id"].take(row),
            "digest": texts["digest"].take(row),
            "position": (position - words.offsets[row]).astype(np.int32),
            "leads": is_leader,
            "before": get_context(position - 1, position - start, -1),
            "after": get_context(
                position + self.anchor_words, end - position - self.anchor_words, 1
            ),
        }


@self_cleaning
def _find_repeated_spans(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    extended = _extend_seeds(texts, winnowing)
    seed_spans = extended.filter("match IS NOT NULL").select(
        "doc_id", "digest", "match.*"
    )
    windows = extended.selectExpr("doc_id", "digest", "inline(uncovered)")
    doc_id_bounds = windows.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    repeated = lookup_join(
        windows, doc_id_bounds.filter("earliest < latest"), "window", "inner"
    ).filter("doc_id > earliest")
    window_spans = repeated.selectExpr(
        "doc_id", "digest", "start", f"start + {winnowing.min_words} AS end"
    )
    return merge_spans(seed_spans.unionByName(window_spans), "removed_words")


@self_cleaning
def _find_shared_anchors(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return each document's anchors ``shared`` with other documents, and those that occur in it first (``led``)."""
    postings = materialize(
        map_chunks(texts.drop("digest"), winnowing.postings, "anchor long, doc_id long")
    )
    doc_id_bounds = postings.groupBy("anchor").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_postings = lookup_join(
        postings, doc_id_bounds.filter("earliest < latest"), "anchor", "inner"
    )
    leader_anchor = when(col("doc_id") == col("earliest"), col("anchor"))
    return shared_postings.groupBy("doc_id").agg(
        collect_set("anchor").alias("shared"), collect_set(leader_anchor).alias("led")
    )


@self_cleaning
def _extend_seeds(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return each seed's ``match`` with an earlier document, if long enough, and its ``uncovered`` windows."""
    texts_with_anchors = texts.join(
        _find_shared_anchors(texts, winnowing).hint("shuffle_hash"), "doc_id"
    )
    seeds = materialize(map_chunks(texts_with_anchors, winnowing.seeds, _SEED_SCHEMA))
    leaders = seeds.filter("leads").select(
        "anchor", struct("doc_id", "before", "after").alias("leader")
    )
    extended = lookup_join(
        seeds.filter("NOT leads"), leaders, "anchor", "inner"
    ).withColumns(
        {
            "back": _common_prefix_length("before", "leader.before"),
            "ahead": _common_prefix_length("after", "leader.after"),
        }
    )
    context_words = winnowing.reach
    match_expr = f"named_struct('start', position - back, 'end', position + {winnowing.anchor_words} + ahead)"
    # Each window is identified by n, the number of its words that precede the anchor.
    uncovered_expr = f"filter(sequence({context_words} - size(after), size(before)), n -> n > back OR {context_words} - n > ahead)"
    window_hash_expr = f"xxhash64(anchor, n, slice(before, 1, n), slice(after, 1, {context_words} - n))"
    return extended.selectExpr(
        "doc_id",
        "digest",
        f"if(leader.doc_id < doc_id AND back + ahead >= {context_words}, {match_expr}, NULL) AS match",
        f"transform({uncovered_expr}, n -> named_struct('window', {window_hash_expr}, 'start', position - n)) AS uncovered",
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    return expr(
        f"int(array_position(array_append(zip_with({left_col}, {right_col}, (a, b) -> a <=> b), false), false)) - 1"
    )


def _remove_word_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Return each text with the given word spans removed, along with its original word count."""
    data, offsets = arrays.from_binary(texts)
    starts, ends = find_word_boundaries(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    span_offsets = arrays.lengths_to_offsets(arrays.row_sizes(spans))
    flat_spans = spans.flatten()
    first_word = word_offsets[arrays.offsets_to_row_indices(span_offsets)]
    span_starts = starts[first_word + flat_spans.field("start").to_numpy()]
    span_ends = ends[first_word + flat_spans.field("end").to_numpy() - 1]

    lengths = np.diff(
        np.concatenate(
            [[0], np.column_stack([span_starts, span_ends]).ravel(), [len(data)]]
        )
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    retained_bytes = arrays.to_binary(
        data[keep_mask],
        offsets - arrays.lengths_to_offsets(span_ends - span_starts)[span_offsets],
    )
    deduplicated = pc.if_else(texts.is_valid(), retained_bytes.view(pa.string()), None)
    return pa.StructArray.from_arrays(
        [deduplicated, np.diff(word_offsets)], ["text", "n_words"]
    )
