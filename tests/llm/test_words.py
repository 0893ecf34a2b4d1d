import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stockloom.llm.words import hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text("aaaaabé\x00 \n", max_size=80), min_size=1))
@example(EDGE_CASE_TEXTS)
def test_hashes_match_iff_words_match(texts):
    hashes, offsets = hash_words(
        pa.array(["sliced off", *texts, *reversed(texts)], pa.string())[1:]
    )
    words_per_text = [split_words(text) for text in (*texts, *reversed(texts))]
    words = [word for text_words in words_per_text for word in text_words]
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_hash_depends_on_every_byte_and_word_length():
    words = [
        "a" * position + "b" + "a" * (length - position)
        for length in range(70)
        for position in range(length + 1)
    ]
    words += ["a" + "\x00" * length for length in range(70)]
    forward_hashes, reversed_hashes = (
        hash_words(pa.array([" ".join(ordered_words)])).hashes.tolist()
        for ordered_words in (words, words[::-1])
    )
    assert len(set(forward_hashes)) == len(words)
    assert forward_hashes == reversed_hashes[::-1]
