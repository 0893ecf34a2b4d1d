import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import queries
from stockloom.llm.language_id import (
    CrossParser,
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
    normalize_letters,
)
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_records, stored, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string"

# Synthetic test sentences.
ENGLISH = "The weather was fine, and the children walked through the garden with their mother. "
GREEK = "Ο καιρός ήταν καλός και τα παιδιά περπάτησαν στον κήπο με τη μητέρα τους. "
CHINESE = "今天天气很好，孩子们和妈妈一起在花园里散步。"


@settings(max_examples=300, deadline=None)
@given(st.text("abc ", min_size=1, max_size=60), st.text("abcd ", max_size=60))
def test_phrase_count_matches_greedy_substring_search(sample, text):
    num_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            (
                size
                for size in range(1, len(remaining) + 1)
                if remaining[:size] in sample
            ),
            default=1,
        )
        num_phrases, remaining = num_phrases + 1, remaining[match_length:]
    padded_bytes = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert CrossParser(sample.encode()).count_phrases(
        padded_bytes, np.array([False])
    ).tolist() == [num_phrases]


def brute_force_code_length(sample: bytes, text: bytes) -> float:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases * math.log2(len(sample) + 256)


def test_long_text_predictions_match_greedy_substring_search():
    samples = {
        "a": normalize_letters(generate_text(1, 1500, 300)),
        "b": normalize_letters(generate_text(2, 1200)),
        "c": b"abcabca",
    }
    texts = [
        generate_text(1, 1500, 300),
        generate_text(3, 2000, 300),
        generate_text(4, 900) + generate_text(2, 1200),
        "abc" * 3000,
        generate_text(5, 3000),
    ]
    for text, prediction in zip(
        texts, LanguageModel(samples).predict(pa.array(texts)).to_pylist(), strict=True
    ):
        (best_bits, best_lang), (second_best_bits, _), _ = sorted(
            (brute_force_code_length(samples[lang], normalize_letters(text)), lang)
            for lang in samples
        )
        assert prediction == {
            "lang_pred": best_lang,
            "score": pytest.approx(
                1 - best_bits / min(second_best_bits, 8 * len(normalize_letters(text)))
            ),
        }


def test_training_samples_whole_rows_and_enforces_size_limits(spark):
    texts = [generate_text(seed, 700) for seed in range(30)]
    train_df = create_df(
        spark, SCHEMA, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )

    def count_sampled_rows(**limits) -> int:
        sample = train_language_model(train_df, **limits).samples["en"]
        sampled_texts = [
            normalize_letters(text)
            for text in texts
            if normalize_letters(text) in sample
        ]
        assert len(b" ".join(sampled_texts)) == len(sample)
        return len(sampled_texts)

    assert [
        count_sampled_rows(sample_rows=5),
        count_sampled_rows(),
        count_sampled_rows(max_model_bytes=7000),
    ] == [5, 30, 2]
    with pytest.raises(ValueError, match="max_model_bytes"):
        train_language_model(train_df, max_model_bytes=1000)


def test_edge_case_rows(spark):
    train_rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, GREEK, "el"),
        (3, CHINESE, "zh"),
    ]
    train_rows += [(4, GREEK, None), (5, None, "xx"), (6, "123", "yy")]
    model = train_language_model(
        add_conflicting_columns(create_df(spark, SCHEMA, train_rows))
    )
    expected = {
        None: "und",
        "": "und",
        "12 ½ 😀 ́!": "und",
        "THE MOTHER WALKED": "en",
        "τα παιδιά στον κήπο": "el",
        "妈妈在花园": "zh",
        ENGLISH * 500 + GREEK * 5000: "el",
    }
    rows = [(doc_id, text) for text in expected for doc_id in (None, 1, 1)]
    result = collect_records(
        identify_languages(documents(spark, rows, clashing=True), model)
    )
    assert set(model.samples) == {"en", "el", "zh"} and len(result) == len(rows)
    for row in result:
        assert row["lang_pred"] == expected[row["text"]]
        assert (
            row["score"] == 0 if row["lang_pred"] == "und" else 0.2 < row["score"] <= 1
        )
    assert_other_columns_preserved(result, "lang_pred", "score")

    multilingual_df = documents(
        spark,
        [(1, ENGLISH), (2, GREEK), (3, "שפה אחרת לגמרי"), (4, None)],
        clashing=True,
    )
    assert collect_sorted_tuples(
        filter_by_language(multilingual_df, model), "doc_id", "score"
    ) == [(1, "mine"), (2, "mine")]
    assert collect_sorted_tuples(
        filter_by_language(multilingual_df, model, languages=["el"]), "doc_id"
    ) == [(2,)]


def test_breaks_ties_alphabetically():
    assert LanguageModel({"b": b"same", "a": b"same"}).predict(pa.array(["same"]))[
        0
    ].as_py() == {
        "lang_pred": "a",
        "score": 0,
    }


def test_empty_input(spark):
    empty_df = create_df(spark, SCHEMA, [])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, ENGLISH)]), model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = stored(sample_data, "documents")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    result = collect_sorted_tuples(queries.language_id(spark, sample_data))
    predicted_labels = {
        doc_id: language for doc_id, held_out, language, _ in result if held_out
    }
    assert predicted_labels.keys() == true_labels.keys()
    assert len(predicted_labels.items() & true_labels.items()) >= 0.98 * len(
        true_labels
    )

    masked_docs = [
        row | {"lang": "secret"} if row["doc_id"] in true_labels else row
        for row in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    assert collect_sorted_tuples(queries.language_id(spark, str(tmp_path))) == result
