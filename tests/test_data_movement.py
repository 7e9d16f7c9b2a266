"""Test the jobs' shuffle volume, materialization and task partitioning. All events are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from clickmill import session
from clickmill.jobs import refresh
from clickmill.jobs.deliveries import Warehouse
from clickmill.models.recommendations import recommend_products
from clickmill.operators import cleaning, key_filter, metrics
from clickmill.plans import inputs
from clickmill.schema import FLAT_COLUMNS
from clickmill.sources import catalog
from clickmill.streaming import live_tables
from clickmill.streaming.backfill import backfill, delivery_number
from tests.support import (
    assert_same_rows,
    make_event,
    log,
    get_physical_plan,
    collect_tuples,
)

EVENTS = [
    make_event(f"e{number}", f"u{number // 4}", session=f"s{number // 4}")
    for number in range(200)
]
# Session durations are shuffled together with the events, adding one row per session.
SESSIONS = 50
DUPLICATE_EVENTS = [
    make_event("e1", "later"),
    make_event(None, "first"),
    make_event(None, "later"),
    make_event("e2", time="junk"),
]


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return the schema, row count and partition count of each shuffle."""

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield node.schema().catalogString(), records_written, node.numPartitions()
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return list(walk_plan(execution.executedPlan()))


def count_shuffled_rows(column, shuffles):
    return sum(count for schema, count, _ in shuffles if f"{column}:string" in schema)


@pytest.fixture
def shuffles(monkeypatch):
    """Record shuffle metrics for every DataFrame written as Parquet during a test."""
    shuffle_metrics = []
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer, *args, **kwargs):
        shuffle_metrics.extend(collect_shuffle_metrics(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return shuffle_metrics


@pytest.fixture
def large(spark):
    """Create an isolated session with automatic broadcast joins disabled to simulate large tables."""
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "2")
    return session.configure(isolated_spark)


@pytest.mark.parametrize("words", [1, key_filter.MAX_WORDS])
def test_materialized_events_match_valid_events_regardless_of_bitmap_saturation(
    large, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    raw_df = log(large, EVENTS + DUPLICATE_EVENTS)
    assert_same_rows(
        collect_tuples(cleaning.get_valid_events(raw_df, store=True)),
        collect_tuples(cleaning.get_valid_events(raw_df), *FLAT_COLUMNS),
    )


def test_cleaning_and_publishing_shuffle_unique_events_once(large, shuffles, tmp_path):
    refresh.publish(
        cleaning.get_valid_events(log(large, EVENTS), store=True),
        list(refresh.TABLE_BUILDERS),
        str(tmp_path),
    )
    assert count_shuffled_rows("event_id", shuffles) == len(EVENTS) + SESSIONS


def test_shuffle_partitions_scale_with_log_size(large, odd_dir, monkeypatch):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 2000)
    ((_, _, partitions),) = collect_shuffle_metrics(inputs.events(large, odd_dir))
    assert partitions > session.get_shuffle_partitions(large)


def test_refresh_deduplication_shuffles_only_duplicate_events(
    large, shuffles, tmp_path
):
    manifest = refresh.RefreshJob(str(tmp_path)).from_log(
        log(large, EVENTS + DUPLICATE_EVENTS)
    )
    assert manifest["rows_dropped_per_qc_rule"]["duplicate_event_id"] == 2
    assert (
        manifest["rows_written_per_output_table"]["cleaned_events"] == len(EVENTS) + 1
    )
    assert count_shuffled_rows("referrer", shuffles) <= len(
        EVENTS
    ) + SESSIONS + 2 * len(DUPLICATE_EVENTS)


def test_merge_shuffles_only_affected_user_days(large, shuffles, tmp_path):
    late_event = make_event("late", "u7", time="2026-03-01T09:00:00Z", session="s8")
    warehouse = Warehouse(large, str(tmp_path), [catalog.CLEANED_EVENTS])
    warehouse.load(log(large, EVENTS))
    new_events_df = warehouse.admit(log(large, [late_event]), 1)
    shuffles.clear()
    assert warehouse.merge_cleaned(new_events_df).count() == 1 + 4 + 4
    assert count_shuffled_rows("referrer", shuffles) == 1 + 4 + 4 + len(
        {("u7", "s7"), ("u7", "s8"), ("u8", "s8")}
    )
    expected_df = cleaning.enrich_events(
        cleaning.get_valid_events(log(large, [*EVENTS, late_event]))
    )
    assert_same_rows(
        collect_tuples(catalog.CLEANED_EVENTS.read(large, str(tmp_path))),
        collect_tuples(expected_df),
    )


def test_restart_reuses_cleaned_events_without_reshuffling(large, shuffles, tmp_path):
    raw_df, root = log(large, EVENTS), str(tmp_path)
    with pytest.raises(refresh.RunStoppedError):
        refresh.RefreshJob(
            root, run_id="run", should_stop=lambda name: name != "cleaned_events"
        ).from_log(raw_df)
    shuffles.clear()
    manifest = refresh.RefreshJob(root, run_id="run").from_log(raw_df)
    assert manifest["rows_written_per_output_table"]["daily_user_summary"] == 50
    assert count_shuffled_rows("event_id", shuffles) == 0


def test_log_is_shuffled_once_on_load_and_not_when_admitting_delivery(
    large, shuffles, tmp_path
):
    warehouse = Warehouse(large, str(tmp_path), [catalog.CLEANED_EVENTS])
    warehouse.load(log(large, EVENTS))
    assert count_shuffled_rows("event_id", shuffles) == len(EVENTS) + SESSIONS
    shuffles.clear()
    assert collect_tuples(
        warehouse.admit(log(large, DUPLICATE_EVENTS), 1), "event_id", "user_id"
    ) == [(None, "first")]
    assert count_shuffled_rows("event_id", shuffles) <= 5 * len(DUPLICATE_EVENTS)


def test_recommendations_do_not_broadcast_per_user_ranks(spark):
    events_df = cleaning.get_valid_events(
        log(spark, [make_event("a", kind="click", payload={"product_id": "p"})])
    )
    plan = get_physical_plan(recommend_products(events_df, date(2026, 3, 2)))
    assert not re.search(r"BroadcastExchange\nInput.*user_id.*place", plan)


def test_recommendation_tasks_scale_with_candidates_without_changing_results(
    large, monkeypatch
):
    clicks = [
        make_event(f"e{n}", f"u{n // 4}", "click", payload={"product_id": f"p{n % 31}"})
        for n in range(200)
    ]
    events_df = cleaning.get_valid_events(log(large, clicks))
    expected = collect_tuples(recommend_products(events_df, date(2026, 3, 2)))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    recommendations_df = recommend_products(events_df, date(2026, 3, 2))
    _, candidates, partitions = max(
        collect_shuffle_metrics(recommendations_df), key=lambda shuffle: shuffle[1]
    )
    assert candidates / partitions <= 200
    assert_same_rows(collect_tuples(recommendations_df), expected)


def test_cube_tasks_scale_with_subtotals_without_changing_results(large, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 40)
    cube_df = metrics.traffic_cube(cleaning.get_valid_events(log(large, EVENTS)))
    cells_per_task = [
        count / partitions
        for schema, count, partitions in collect_shuffle_metrics(cube_df)
        if "is_user" in schema
    ]
    assert 0 < max(cells_per_task) * 8 <= 40
    assert (
        collect_tuples(cube_df, "event_count", "unique_users", "unique_sessions")
        == [(200, 50, 50)] * 8
    )


def test_micro_batch_validation_shuffles_only_duplicate_events(
    large, shuffles, tmp_path
):
    backfill(
        live_tables.SESSIONS,
        log(large, EVENTS + DUPLICATE_EVENTS),
        str(tmp_path),
        min_deliveries=1,
    )
    sessions_df = live_tables.SESSION_TABLE.read(large, str(tmp_path))
    assert (
        sum(count for (count,) in collect_tuples(sessions_df, "event_rows"))
        == len(EVENTS) + 1
    )
    assert (
        0
        < sum(count for schema, count, _ in shuffles if "arrival:" in schema)
        <= 5 * len(DUPLICATE_EVENTS)
    )


def test_backfill_delivery_numbering_uses_whole_stage_codegen(large):
    raw_df = large.range(-3, 6).toDF("ingest_seq")
    numbered_df = raw_df.select(delivery_number(raw_df, 3))
    assert [number for (number,) in collect_tuples(numbered_df)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    assert "Project [codegen id" in get_physical_plan(numbered_df)
