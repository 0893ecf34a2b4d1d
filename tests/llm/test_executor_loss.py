"""Test that token files, sequences, slots, tries and neighbours are unchanged when an executor's shuffle output is lost."""

import pytest

from stockloom.llm import queries
from tests.llm.corpus import documents, generate_text
from tests.llm.test_prefix_trie import SCHEMA, make_shared_prefix_rows
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize(
    "query",
    [queries.wavelet_token_shards, queries.sequence_packing, queries.balanced_shards],
)
def test_stage_retries_do_not_change_results(spark, tmp_path, with_losses, query):
    rows = [(doc_id, generate_text(doc_id % 40, 150)) for doc_id in range(100)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        with_losses(lambda: query(spark, str(tmp_path))), query(spark, str(tmp_path))
    )


@pytest.mark.parametrize("query", [queries.conversation_prefixes, queries.exact_top_k])
def test_stage_retries_do_not_double_count_shards_or_histograms(
    spark, tmp_path, with_losses, query
):
    create_df(spark, SCHEMA, make_shared_prefix_rows()).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    embeddings_df = spark.range(200).selectExpr(
        "id AS vec_id", "array(sin(id % 70), cos(id % 7)) AS embedding"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_rows(
        with_losses(lambda: query(spark, str(tmp_path))), query(spark, str(tmp_path))
    )
