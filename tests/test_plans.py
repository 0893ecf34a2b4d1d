"""Test the physical plan properties that affect performance at scale."""

import re

from pyspark.sql import functions as F

from stockloom.operators import inventory
from stockloom.operators.joins import lookup_join
from stockloom.plans import catalog, chat, media, sales, signups
from stockloom.runtime import session_settings
from stockloom.schema import PRODUCTS
from stockloom.sources.parts import BucketSpec
from stockloom.sources.tables import read_table, read_tables
from tests.support import get_final_plan

EAGER_SKEW_HANDLING = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_lookup_join_splits_skewed_partitions_when_plain_join_does_not(spark):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 10 < 9, -1, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    with session_settings(spark, EAGER_SKEW_HANDLING):
        plain_join_plan, lookup_join_plan = (
            get_final_plan(joined_df.groupBy("key").agg(F.sum("id"), F.max("count")))
            for joined_df in (
                df.join(counts_df, "key", "left"),
                lookup_join(df, counts_df, "key"),
            )
        )
    assert "skew=true" in lookup_join_plan and "skew=true" not in plain_join_plan


def test_order_filters_are_pushed_down_and_top_n_is_applied_before_shuffle(
    spark, sample_data
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(sales.hot_selling_by_category(spark, sample_data))
    assert re.search(
        r"PushedFilters: \[.*In\(status.*GreaterThanOrEqual\(created_at", plan
    )
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>" in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_upload_dry_run_does_not_read_file_content(spark, sample_data):
    assert "content" not in get_final_plan(
        media.media_ingest_dry_run(spark, sample_data)
    )


def test_documents_shuffle_wide_product_rows_once(spark, sample_data):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(catalog.product_documents(spark, sample_data))
    above_product_scan = plan[: plan.index("FileScan")]
    assert "full_desc" in plan[len(above_product_scan) :].splitlines()[0]
    assert above_product_scan.count("Exchange") == 1


def test_row_history_join_uses_storage_bucketing(spark, sample_data):
    products_df = read_table(spark, sample_data, "products")
    outcome_expr = "if(id % 2 = 0, 'inserted', 'updated') AS outcome"
    changes_df = products_df.selectExpr(
        "updated_at AS run_at",
        outcome_expr,
        "sku",
        "id",
        "uuid",
        "name",
        "price",
        "stock_count",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(
            inventory.build_row_history(
                products_df, PRODUCTS, changes_df, BucketSpec("sku", 4).dealt
            )
        )
    assert plan.count("Exchange") == 2 and "hashpartitioning" not in plan


def test_ledger_does_not_shuffle_sheet_rows_by_parent(spark, sample_data):
    tables = read_tables(
        spark, sample_data, "feed_rows", "products", "product_variants"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        plan = get_final_plan(inventory.preview_sync(*tables))
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"sku"}


def test_fold_reuses_shuffle_and_sort_of_upstream_windows(spark, sample_data):
    fold_subplan = get_final_plan(chat.draft_workflow(spark, sample_data)).partition(
        "MapInArrow"
    )[2]
    assert (
        len(re.findall(r"Exchange hashpartitioning\(user_id#\d+L, 8\)", fold_subplan))
        == 1
    )
    assert fold_subplan.count(" Sort ") == 1


def test_filters_do_not_repeat_json_parsing(spark, sample_data):
    plan_nodes = get_final_plan(signups.user_event_profiles(spark, sample_data)).split(
        "+- "
    )
    assert sum("from_json" in node for node in plan_nodes) == 1


def test_documents_collect_lists_for_visible_products_only(spark, sample_data):
    plan = get_final_plan(catalog.product_documents(spark, sample_data))
    collect_list_subplans = [
        part.partition("FileScan")[0] for part in plan.split("partial_collect_list")[1:]
    ]
    assert len(collect_list_subplans) == 2 and all(
        "LeftSemi" in subplan for subplan in collect_list_subplans
    )


def test_rollup_filters_unsold_order_lines_after_first_shuffle(spark, sample_data):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(sales.category_revenue_rollup(spark, sample_data))
    assert re.findall(r"Join \[(\w+)", plan) == ["product_id", "order_id"]
    assert plan.count("Exchange") == 6
