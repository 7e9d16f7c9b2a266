"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmill.operators import timeline
from clickmill.operators.skew import (
    HOT_KEY_THRESHOLD_CONF,
    HotKeys,
    equi_join,
    salted_lookup_join,
    salted_many_to_many_join,
)
from clickmill.operators.timeline import Timeline
from clickmill.operators.users import build_user_event_paths
from clickmill.plans import audience_sql, inputs
from tests.support import assert_matches_sql, assert_same_rows, make_df, collect_tuples

ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where key 0 has a third of the rows and the null key a sixth.

    AQE is disabled so that partition coalescing does not hide the load on each task.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_THRESHOLD_CONF, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 997 + 1 END AS key"
    )
    return session.range(ROWS).selectExpr(
        "id", key_expr, "CASE WHEN id % 401 < 2 THEN id END AS rare"
    )


def largest_task_share(df):
    return (
        max(count for _, count in df.groupBy(F.spark_partition_id()).count().collect())
        / ROWS
    )


def test_only_frequent_keys_are_detected_as_hot(rows):
    assert set(
        collect_tuples(rows.where(HotKeys.of(rows, ["key"]).matches()), "key")
    ) == {(0,), (None,)}
    assert not HotKeys.of(rows, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_join_matches_unsalted_join(rows, how, nulls_match):
    lookup_df = make_df(rows.sparkSession, key=[0, 0, None, 5, -1], label=list("abcde"))
    salted_df, unsalted_df = (
        join(rows, lookup_df, ["key"], how, nulls_match)
        for join in (salted_lookup_join, equi_join)
    )
    assert_same_rows(
        collect_tuples(salted_df), collect_tuples(unsalted_df, *salted_df.columns)
    )


def test_salted_many_to_many_join_matches_unsalted_join_and_handles_skew_on_either_side(
    rows,
):
    left_df, right_df = (
        rows.where(f"id < {limit}").selectExpr("key", f"id AS below_{limit}")
        for limit in (900, 700)
    )
    assert sorted(
        collect_tuples(salted_many_to_many_join(left_df, right_df, ["key"]))
    ) == sorted(collect_tuples(left_df.join(right_df, "key")))
    distinct_keys_df = rows.select("key").distinct()
    assert (
        largest_task_share(salted_many_to_many_join(distinct_keys_df, rows, ["key"]))
        < 1 / 7
    )
    assert (
        largest_task_share(salted_many_to_many_join(rows, distinct_keys_df, ["key"]))
        < 1 / 7
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_timeline_matches_native_window_functions(rows, keys):
    sparse_col = F.col("rare")
    window = Window.partitionBy(*keys).orderBy("id")
    sliced_timeline = (
        Timeline.of(rows, keys, ["id"])
        .add(
            place=timeline.row_number(),
            before=timeline.previous_value(sparse_col),
            after=timeline.next_value(sparse_col),
        )
        .add(
            known=timeline.last_non_null(sparse_col),
            total=timeline.running_sum(F.col("place")),
        )
    )
    expected_df = rows.withColumn("place", F.row_number().over(window)).select(
        "*",
        F.lag(sparse_col).over(window),
        F.lead(sparse_col).over(window),
        F.last(sparse_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.sum("place").over(window),
    )
    assert_same_rows(collect_tuples(sliced_timeline.rows), collect_tuples(expected_df))


def test_hot_keys_are_distributed_across_tasks(rows):
    lookup_df = rows.select("key").distinct().withColumn("label", F.hash("key"))
    numbered_df = (
        Timeline.of(rows, ["key"], ["id"]).add(place=timeline.row_number()).rows
    )
    assert (
        largest_task_share(
            equi_join(rows, lookup_df, ["key"], "inner", nulls_match=True)
        )
        > 1 / 3
    )
    assert (
        largest_task_share(
            salted_lookup_join(rows, lookup_df, ["key"], "inner", nulls_match=True)
        )
        < 1 / 7
    )
    assert largest_task_share(numbered_df.where("place > 0")) < 1 / 7


def test_user_event_paths_are_complete_with_small_segments(spark, odd_dir):
    paths_df = build_user_event_paths(inputs.events(spark, odd_dir), segment_events=3)
    assert_matches_sql(paths_df, odd_dir, audience_sql.USER_EVENT_PATHS)
