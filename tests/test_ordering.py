"""Test that running calculations give the same result whether or not hot groups are split."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, zeroifnull

from stockloom.operators.folds import with_running_admitted_count, with_running_state
from stockloom.operators.ordering import (
    SLICE_COLUMN,
    find_hot_groups,
    number_rows,
    build_ordered_groups,
    top_n_per_group,
)
from stockloom.runtime import session_settings
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

SCHEMA = "key string, place int, value int"


def make_skewed_rows(num_rows=300):
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 3 + list("abcdefghijklmnop")
    return [
        {
            "key": rng.choice(keys),
            "place": position,
            "value": rng.choice([None] * 9 + [1, 2, 3]),
        }
        for position in range(num_rows)
    ]


def with_preceding_values(rows):
    """Yield each row with the values of the preceding rows in its group."""
    values_by_key = defaultdict(list)
    for row in rows:
        yield row, list(values_by_key[row["key"]])
        values_by_key[row["key"]].append(row["value"])


def test_row_number_running_sum_and_previous_value(spark, any_task_size):
    rows = make_skewed_rows()
    groups = build_ordered_groups(
        create_df(spark, SCHEMA, rows).repartition(5), ["key"], ["place"]
    )
    groups = (
        groups.numbered("position")
        .running_sums(total=zeroifnull("value"))
        .previous("value", "last")
    )
    expected = []
    for row, preceding_values in with_preceding_values(rows):
        non_nulls = [value for value in preceding_values if value]
        total = sum(non_nulls) + (row["value"] or 0)
        expected.append(
            row
            | {
                "position": len(preceding_values) + 1,
                "total": total,
                "last": (non_nulls or [None])[-1],
            }
        )
    assert_same_rows(groups.result(), expected)


def test_running_state(spark, any_task_size):
    def update_state(state, value):
        return (3 * state + (value or 5)) % 7

    rows = make_skewed_rows(200)
    groups = build_ordered_groups(
        create_df(spark, SCHEMA, rows).repartition(5), ["key"], ["place"]
    )
    expected = []
    for row, preceding_values in with_preceding_values(rows):
        state = 2
        for value in preceding_values:
            state = update_state(state, value)
        expected.append(row | {"state": state})
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        assert_same_rows(
            with_running_state(
                groups, "value", update_state, lit(2), "state", 7
            ).result(),
            expected,
        )


@pytest.mark.parametrize("batch_rows", [4, 10_000])
def test_running_admitted_count(spark, any_task_size, batch_rows):
    rng = random.Random(2)
    rows = [
        row | {"value": rng.randint(-3, 2 + row["place"] // 4)}
        for row in make_skewed_rows(900)
    ]
    admitted_counts, expected = defaultdict(int), []
    for row in rows:
        expected.append(row | {"before": admitted_counts[row["key"]]})
        admitted_counts[row["key"]] += admitted_counts[row["key"]] < row["value"]
    groups = build_ordered_groups(
        create_df(spark, SCHEMA, rows).repartition(5), ["key"], ["place"]
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_same_rows(
            with_running_admitted_count(groups, "value", "before").result(), expected
        )


def test_job_count_does_not_grow_with_slice_count(spark, small_tasks):
    sc, job_counts = spark.sparkContext, {}
    for num_rows in (40, 320):
        groups = build_ordered_groups(
            spark.range(num_rows).selectExpr("1 AS key", "id", "id DIV 2 AS value"),
            ["key"],
            ["id"],
        )
        sc.setLocalProperty(
            "spark.jobGroup.id", job_group := f"admissions of {num_rows}"
        )
        with_running_admitted_count(groups, "value", "before").result().collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts[groups.slices] = len(sc.statusTracker().getJobIdsForGroup(job_group))
    assert job_counts[4] == job_counts[32]


def test_hot_group_is_split_across_tasks(spark, small_tasks):
    df = spark.range(900).selectExpr("if(id % 3 = 0, -1, id) AS key", "id AS place")
    slice_counts_df = (
        build_ordered_groups(df, ["key"], ["place"])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] <= 20


def test_large_balanced_groups_are_not_split(spark, small_tasks):
    assert (
        find_hot_groups(spark.range(5000).selectExpr("id % 100 AS key"), ["key"]) == {}
    )


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(
            spark.range(1000).repartition(7), [desc("id")], "position"
        )
    assert collect_sorted_tuples(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]


def test_number_rows_handles_empty_input(spark):
    assert collect_sorted_tuples(number_rows(spark.range(0), ["id"], "position")) == []


@pytest.mark.parametrize("count", [2, 1001])
def test_top_n_per_group(spark, any_task_size, count):
    df = spark.range(2400).selectExpr("id % 2 AS key", "id")
    assert collect_sorted_tuples(top_n_per_group(df, ["key"], ["id"], count), "id") == [
        (value,) for value in range(2 * count)
    ]
