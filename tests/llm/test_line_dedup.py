import random

import pytest

from stockloom.llm import queries, queries_sql
from stockloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    only,
    collect_records,
    query_duckdb,
    collect_sorted_tuples,
)


def brute_force_dedup(rows, window_size):
    def iter_windows(text):
        non_blank_lines = [
            (line_number, line.strip())
            for line_number, line in enumerate(text.encode().split(b"\n"))
            if line.strip()
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            line_numbers, lines = zip(*non_blank_lines[start : start + window_size])
            yield lines, line_numbers[0], line_numbers[-1]

    first_occurrence = {}
    for doc_id, text in rows:
        for lines, first, _ in iter_windows(text or "") if doc_id is not None else ():
            first_occurrence[lines] = min(
                first_occurrence.get(lines, (doc_id, first)), (doc_id, first)
            )
    for doc_id, text in rows:
        if doc_id is not None and text is not None:
            duplicate_spans = [
                (first, last)
                for lines, first, last in iter_windows(text)
                if (doc_id, first) > first_occurrence[lines]
            ]
            removed_lines = {
                line_number
                for first, last in duplicate_spans
                for line_number in range(first, last + 1)
            }
            text = "\n".join(
                line
                for line_number, line in enumerate(text.split("\n"))
                if line_number not in removed_lines
            )
        yield {"doc_id": doc_id, "text": text}


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == [
        (1, "a\nb\nc\nd", 4, []),
        (2, "x\ny", 7, [{"start": 1, "end": 6}]),
        (3, "a\nb\nz\nc\nd", 5, []),
        (4, "p\nq\nr", 6, [{"start": 3, "end": 6}]),
    ]
    assert "Python" not in get_final_plan(deduped_df)


@pytest.mark.parametrize("size", [1, 3])
def test_edge_case_rows_match_brute_force(spark, size):
    rng = random.Random(size)
    lines = ["", " ", "a", "a\r", "A", "b", "c", "é", "e"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(150)
    ]
    rows += [
        *make_edge_case_rows(),
        (200, "".join(f"{i}\na\nb\nc\n" for i in range(25_000))),
    ]
    result = collect_records(
        remove_repeated_lines(documents(spark, rows, clashing=True), size)
    )
    assert_same_rows(
        only(result, "doc_id", "text"), list(brute_force_dedup(rows, size))
    )
    assert_other_columns_preserved(result, "n_lines", "removed_lines")


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_data):
    expected = query_duckdb(sample_data, queries_sql.LINE_DEDUP_SQL)
    assert_same_rows(queries.line_dedup(spark, sample_data), expected)
