"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's training sample, using a suffix
automaton of the sample at one transition per byte. The phrase count, multiplied by the bits needed to encode
an offset into that sample, estimates the cross entropy. The language with the lowest cross entropy is predicted.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, greatest, lit, octet_length, xxhash64

from stockloom.llm.arrays import lengths_to_offsets
from stockloom.llm.frames import apply_vectorized, unique_column_name, expand_struct
from stockloom.operators.ordering import top_n_per_group
from stockloom.runtime import materialize

UNDETERMINED = "und"

# Texts are split into segments of this size for vectorized parsing. Phrases can span segment boundaries.
SEGMENT_BYTES = 512

# A worker needs about 250 bytes of memory per byte of the model.
MAX_MODEL_BYTES = 8 * 2**20
MAX_LANGUAGES = 1000

_WARMUP_BYTES = 96
_SHORT_ROW_BYTES = 2048
_OVERSAMPLING_FACTOR = 4

_UNSEEN, _PADDING = 0, 1
_LITERAL_BITS = 8
_PREDICTION_SCHEMA = "lang_pred string, score double"


def train_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 64,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train on ``sample_rows`` rows per language, from rows with a non-null ``lang`` and a letter in ``text``.

    Rows are oversampled 4x by hash, and short rows are preferred because they give the most variety per byte. Texts
    are never truncated. A row that would push its language over an equal share of ``max_model_bytes`` is skipped,
    unless it is that language's first row. If the model is still too large to broadcast, ``ValueError`` is raised
    before the sample is collected to the driver.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    language_counts = valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Downsample before the shuffle; otherwise every task would send a full sample of its own.
    rate_literals = (
        lit(item)
        for language, row_count in language_counts
        for item in (language, _OVERSAMPLING_FACTOR * sample_rows / row_count)
    )
    sample_rate = create_map(*rate_literals).cast("map<string, double>")[col("lang")]
    row_hash = xxhash64("doc_id", "text")
    downsampled_df = valid_df.filter(row_hash / 2.0**64 + 0.5 <= sample_rate).select(
        "lang", "text", row_hash.alias("draw")
    )
    text_bytes = octet_length("text")
    ranked_df = top_n_per_group(
        downsampled_df,
        ["lang"],
        [greatest(text_bytes, lit(_SHORT_ROW_BYTES)), "draw"],
        sample_rows,
    )
    within_budget = (
        F.sum(text_bytes).over(Window.partitionBy("lang").orderBy("position"))
        * len(language_counts)
        <= max_model_bytes
    )
    sample_df = materialize(
        ranked_df.withColumn("fits", within_budget).filter("fits OR position = 1")
    )
    if (
        total_bytes := sample_df.select(F.sum(text_bytes)).first()[0] or 0
    ) > max_model_bytes:
        raise ValueError(
            f"the sample has {total_bytes} bytes, but max_model_bytes is {max_model_bytes}"
        )
    samples = {
        language: b" ".join(
            dict.fromkeys(normalize_letters(row.text) for row in rows)
        ).strip()
        for language, rows in groupby(
            sorted(sample_df.select("lang", "position", "text").collect()),
            itemgetter(0),
        )
    }
    return LanguageModel(
        {language: sample for language, sample in samples.items() if sample}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from each row's full ``text`` without a shuffle.

    The score, from 0 to 1, is the fraction of bits that the predicted language saves over the runner-up, or over
    raw bytes if those are cheaper. It is near 0 for a text that matches no trained language, or two equally well.

    Null, empty and letterless texts get ``und`` with score 0, as does every text if the model is empty. Ties go
    to the first language by name. Rows are classified independently, regardless of id or label, and empty input
    returns an empty result. Output columns overwrite input columns of the same name; other columns are preserved.
    """
    return expand_struct(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.05,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, that score at least ``min_score`` for one of ``languages`` (default: all in the model)."""
    prediction_col = unique_column_name(docs, "prediction")
    is_target_language = col(prediction_col)["lang_pred"].isin(
        list(model.samples) if languages is None else languages
    )
    predictions_df = docs.withColumn(prediction_col, _predict_language(docs, model))
    return predictions_df.filter(
        is_target_language & (col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_vectorized(
        lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA, "text"
    )


@dataclass(frozen=True)
class LanguageModel:
    """Holds the training sample for each language. Each worker builds the automata from the samples once."""

    samples: dict[str, bytes]

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.samples,)

    @cached_property
    def _parsers(self) -> dict[str, CrossParser]:
        return {
            language: CrossParser(sample)
            for language, sample in sorted(self.samples.items())
        }

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        normalized_texts = [
            normalize_letters(text) for text in texts.fill_null("").to_pylist()
        ]
        lengths = np.array([len(text) for text in normalized_texts])
        padded = b"".join(
            text + bytes(-len(text) % SEGMENT_BYTES) for text in normalized_texts
        )
        byte_matrix = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T
        )
        segment_offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
        is_continuation = ~np.isin(np.arange(segment_offsets[-1]), segment_offsets)

        best_language = np.full(len(normalized_texts), UNDETERMINED, object)
        best_bits = np.full(len(normalized_texts), np.inf)
        runner_up_bits = _LITERAL_BITS * np.maximum(lengths, 1.0)
        for language, parser in self._parsers.items():
            phrase_counts = np.diff(
                lengths_to_offsets(parser.count_phrases(byte_matrix, is_continuation))[
                    segment_offsets
                ]
            )
            bits = np.where(lengths > 0, phrase_counts * parser.phrase_bits, np.inf)
            best_language[bits < best_bits] = language
            best_bits, runner_up_bits = np.minimum(best_bits, bits), np.minimum(
                runner_up_bits, np.maximum(best_bits, bits)
            )
        score = np.clip(1 - best_bits / runner_up_bits, 0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(best_language, pa.string()), score], ["lang_pred", "score"]
        )


class CrossParser:
    """A sample's suffix automaton stored as a transition table, in which a mismatch starts the next phrase.

    The first rows of the table, one per symbol, are the states of a phrase that has just started with that symbol.
    """

    def __init__(self, sample: bytes) -> None:
        # A phrase is encoded as an offset into the sample or as a literal byte.
        self.phrase_bits = math.log2(len(sample) + 2**_LITERAL_BITS)
        alphabet = sorted(set(sample))
        self._width = width = len(alphabet) + 2
        self._symbols = np.full(256, _UNSEEN)
        self._symbols[0], self._symbols[alphabet] = _PADDING, np.arange(2, width)

        automaton = build_suffix_automaton(self._symbols[list(sample)].tolist())
        edges = np.array(
            [
                (state, *edge)
                for state, transitions in enumerate(automaton)
                for edge in transitions.items()
            ]
        )
        num_states = width + len(automaton)
        table = np.tile(
            np.arange(width, dtype=np.min_scalar_type(num_states)), (num_states, 1)
        )
        table[width + edges[:, 0], edges[:, 1]] = width + edges[:, 2]
        table[2:width] = table[table[width, 2:]]
        table[:, _PADDING] = width
        self._table = table.ravel()

    def count_phrases(
        self, byte_matrix: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the phrases that start in each column of a zero-padded byte matrix.

        A column flagged in ``is_continuation`` starts in the previous column's final state. Parses from different
        offsets converge quickly, so a short warm-up nearly always predicts that state. Mispredicted columns are
        parsed again.
        """
        warmup_states, _ = self._side_by_side(
            byte_matrix[-_WARMUP_BYTES:], np.full(len(is_continuation), _UNSEEN)
        )
        start_states = np.where(is_continuation, np.roll(warmup_states, 1), _UNSEEN)
        end_states, phrase_counts = self._side_by_side(byte_matrix, start_states)
        for column in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                column < len(is_continuation)
                and is_continuation[column]
                and start_states[column] != end_states[column - 1]
            ):
                start_states[column] = end_states[column - 1]
                end_states[column], phrase_counts[column] = self._alone(
                    byte_matrix[:, column], int(start_states[column])
                )
                column += 1
        return phrase_counts

    def _side_by_side(
        self, byte_matrix: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.int32)
        for byte_row in byte_matrix:
            states = self._table.take(
                states.astype(np.intp) * self._width + self._symbols.take(byte_row)
            )
            phrase_counts += states < self._width
        return states, phrase_counts

    def _alone(self, segment: np.ndarray, state: int) -> tuple[int, int]:
        table = self._table.data
        width = self._width
        phrase_count = 0
        for symbol in self._symbols.take(segment).tolist():
            state = table[state * width + symbol]
            phrase_count += state < width
        return state, phrase_count


def build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton, whose paths from state 0 are exactly the substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol], state = clone, suffix_links[state]
    return transitions


def normalize_letters(text: str) -> bytes:
    """Return lowercased runs of letters and marks as space-separated UTF-8, or empty bytes if there are no letters."""
    code_points = np.frombuffer(
        unicodedata.normalize("NFC", text.lower()).encode("utf-32-le"), "<u4"
    )
    categories = _unicode_major_categories().take(code_points)
    is_letter = categories == ord("L")
    if not is_letter.any():
        return b""
    in_word = is_letter | (categories == ord("M"))
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    return (
        np.where(in_word, code_points, ord(" "))[keep_mask]
        .tobytes()
        .decode("utf-32-le")
        .rstrip()
        .encode()
    )


@cache
def _unicode_major_categories() -> np.ndarray:
    """Return a lookup table from each code point to the first letter of its Unicode category."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((ord(category[0]) for category in categories), np.uint8)
