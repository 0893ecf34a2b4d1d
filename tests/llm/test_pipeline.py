import pytest

import corpus_pipeline
from stockloom.runtime import materialize
from tests.llm.corpus import (
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import create_df, collect_records, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_single_line_text(seed, n_words):
    return generate_text(seed, n_words).replace("\n", " ")


def test_pipeline_filters_and_deduplicates_while_preserving_clean_documents(
    spark, tmp_path
):
    footer = "first line\nsecond line\nthird line"
    passage = generate_single_line_text(100, 60)
    article = generate_single_line_text(101, 300)
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(20, 60)}
    clean |= {
        1: f"{generate_single_line_text(1, 30)}\n{footer}",
        2: article,
        3: generate_single_line_text(3, 100) + passage,
    }
    clean[4] = generate_single_line_text(4, 100) + " ".join(passage.split()[:40])
    dropped = {
        10: "12345 !!!",
        11: None,
        12: article,
        13: article + "and more",
        14: clean[1],
    }
    clean[5] = "\n".join(
        generate_single_line_text(200 + line, 25) for line in range(16)
    )
    dropped[17] = (
        clean[5]
        .replace(
            generate_single_line_text(204, 25),
            "new " + generate_single_line_text(204, 25),
        )
        .replace(generate_single_line_text(211, 3), "other ")
    )
    trimmed = {
        15: (generate_single_line_text(15, 30), f"\n{footer}"),
        16: (generate_single_line_text(16, 100), passage.rstrip()),
    }
    texts = (
        clean
        | dropped
        | {
            doc_id: unique_text + duplicate_text
            for doc_id, (unique_text, duplicate_text) in trimmed.items()
        }
    )
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    create_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))

    tokens_by_doc = {}
    for doc_id, _, ids in collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(unpack_token_ids(ids))
    expected = clean | {
        doc_id: unique_text for doc_id, (unique_text, _) in trimmed.items()
    }
    assert tokens_by_doc == {
        doc_id: encode_with_reference_tokenizer(text)
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, name, stage):
    rows = [
        (doc_id, text, doc_id and "en", None, text and len(text) or None)
        for doc_id, text in make_edge_case_rows(20_000)
    ]
    result_df = materialize(
        stage(spark, add_conflicting_columns(create_df(spark, SCHEMA, rows)), "")
    )
    records = collect_records(result_df)
    assert {-(2**62), 9100} <= {row["doc_id"] for row in records}
    assert (2**62 in {row["doc_id"] for row in records}) == (
        name in ("language_id", "packing")
    )
    if name != "packing":
        assert result_df.schema == create_df(spark, SCHEMA, []).schema
        assert all(row["n_chars"] == len(row["text"]) for row in records if row["text"])


def test_empty_input(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
