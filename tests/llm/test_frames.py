import time

from stockloom.llm.frames import merge_spans
from tests.support import get_final_plan, create_df


def test_merge_spans_deduplicates_with_partial_aggregation(spark):
    bounds = [(0, 3), (0, 2), (1, 3), (3, 5), (7, 9), (2**31 - 4, 2**31 - 1)]
    spans_df = create_df(
        spark,
        "doc_id long, digest long, start int, end int",
        [(1, 1, *span) for span in bounds],
    )
    merged_df = merge_spans(
        spans_df.selectExpr("*", "explode(sequence(1, 10000)) AS copy"), "spans"
    )
    assert [tuple(span) for span in merged_df.first().spans] == [
        (0, 5),
        (7, 9),
        bounds[-1],
    ]
    assert "partial_collect_set" in get_final_plan(merged_df)


def test_merging_200k_spans_in_one_document_finishes_within_time_limit(spark):
    spans_df = spark.range(200_000).selectExpr(
        "1 AS doc_id", "1 AS digest", "int(4 * id) AS start", "start + 3 AS end"
    )
    start_time = time.monotonic()
    assert (
        merge_spans(spans_df, "spans").selectExpr("size(spans)").first()[0] == 200_000
    )
    assert time.monotonic() - start_time < 20
