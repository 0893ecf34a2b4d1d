import random

import pytest

from stockloom.llm import queries, queries_sql
from stockloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    only,
    collect_records,
    query_duckdb,
    collect_sorted_tuples,
)


def brute_force_dedup(rows, ngram_size):
    def get_ngrams(words):
        return [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)) if doc_id is not None else ():
            removed_positions.update(
                range(start, start + ngram_size)
                if min_doc_id_by_ngram[ngram] < doc_id
                else ()
            )
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "text": None if text is None else remaining_words,
        }


def test_removes_maximal_duplicate_spans_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "x\ta b c\nd e f g\ny"),
        (3, "a b c d q e f g h"),
        (4, "k l m n o k l m n o"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), 5),
        "doc_id",
        "text",
        "removed_words",
    ) == [
        (*rows[0], []),
        (2, "x\t\ny", [{"start": 1, "end": 8}]),
        (*rows[2], []),
        (*rows[3], []),
    ]


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(1, "abcdefgh"), (6, "abcde"), (13, "ab"), (50, "aaaaaaaaaaab")],
)
def test_edge_case_rows_match_brute_force(spark, size, alphabet):
    """Use a small vocabulary so anchors often match while their context differs from that of the first occurrence."""
    rng = random.Random(size)
    passage = generate_text(5, 70)
    rows = [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randrange(120))))
        for doc_id in range(150)
    ]
    rows += [
        (
            doc_id,
            generate_text(doc_id, doc_id % 7, 3)
            + passage
            + generate_text(-doc_id, 9, 2),
        )
        for doc_id in range(200, 300)
    ]
    rows += [(300, "a " * 5000), *make_edge_case_rows(20_000)]
    records = collect_records(
        remove_repeated_passages(documents(spark, rows, clashing=True), size)
    )
    tokenized_records = [
        row | {"text": None if row["text"] is None else split_words(row["text"])}
        for row in records
    ]
    assert_same_rows(
        only(tokenized_records, "doc_id", "n_words", "text"),
        list(brute_force_dedup(rows, size)),
    )
    assert_other_columns_preserved(records, "n_words", "removed_words")


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_only_null_texts(spark):
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, [(1, None)])), "text", "n_words"
    ) == [(None, 0)]


def test_query_matches_sql_despite_shuffle_output_loss(spark, sample_data, with_losses):
    expected = query_duckdb(sample_data, queries_sql.SUBSTRING_DEDUP_SQL)
    assert_same_rows(
        with_losses(lambda: queries.substring_dedup(spark, sample_data)), expected
    )
