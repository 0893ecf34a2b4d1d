"""Test that job results are unchanged when shuffle output is repeatedly lost, simulating executor loss."""

from stockloom.plans import catalog, catalog_sql, chat, media
from tests.sequential import build_draft_rows
from tests.support import assert_same_rows, query_duckdb, stored


def test_global_row_numbering_tolerates_shuffle_loss(spark, sample_data, with_losses):
    pages = with_losses(lambda: catalog.product_listing_pages(spark, sample_data))
    assert_same_rows(
        pages, query_duckdb(sample_data, catalog_sql.PRODUCT_LISTING_PAGES)
    )


def test_sliced_draft_replay_tolerates_shuffle_loss(
    spark, sample_data, small_tasks, with_losses
):
    drafts = with_losses(lambda: chat.draft_workflow(spark, sample_data))
    assert_same_rows(drafts, build_draft_rows(stored(sample_data, "chat_updates")))


def test_file_writes_tolerate_shuffle_loss(spark, sample_data, with_losses):
    assert_same_rows(
        with_losses(lambda: media.media_ingest(spark, sample_data)),
        media.media_ingest(spark, sample_data),
    )
