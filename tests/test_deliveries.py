"""Test that incremental updates match a full refresh, are idempotent and preserve unaffected date partitions."""

from datetime import date

import pytest

from clickmill.jobs import recovery, refresh
from clickmill.jobs.deliveries import Warehouse
from clickmill.jobs.journal import DeliveryRejectedError
from clickmill.operators import cleaning, quality
from clickmill.sources import catalog
from clickmill.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_event,
    make_df,
    log,
    get_physical_plan,
    collect_tuples,
)

HISTORY = [
    make_event("quiet", "u0", time="2026-02-27T09:00:00Z", session="s0"),
    make_event("eve", "u1", time="2026-02-28T23:58:00Z"),
    make_event("view", "u1", time="2026-03-01T00:01:00Z"),
    make_event("bot", "u2", is_bot=True),
    make_event("mended", "u2", time="junk"),
]
DELIVERY = [
    make_event("late", "u1", "signup", "2026-03-01T00:00:00Z"),
    make_event(
        "longer", "u1", "purchase", "2026-03-01T00:20:00Z", payload={"value": 5}
    ),
    make_event("quiet", "u0", time="2026-02-27T09:30:00Z", session="s0"),
    make_event("bot", "u2"),
    make_event("mended", "u2", time="2026-03-02T10:00:00Z", session="s2"),
    make_event("broken", "u2", time=None),
]


def load_warehouse(spark, root, tables):
    warehouse = Warehouse(spark, str(root), tables)
    warehouse.load(log(spark, HISTORY))
    return warehouse


def test_delivery_is_idempotent_and_matches_full_refresh(spark, tmp_path):
    warehouse = load_warehouse(spark, tmp_path, list(refresh.TABLE_BUILDERS))
    unaffected_files = {
        name for name in list_data_files(tmp_path) if "date=2026-02-27" in name
    }
    for _ in range(2):
        warehouse.apply(log(spark, DELIVERY), 1)

    all_events_df = materialize(
        cleaning.get_valid_events(log(spark, HISTORY + DELIVERY))
    )
    for table, build in refresh.TABLE_BUILDERS.items():
        assert_same_rows(
            collect_tuples(table.read(spark, str(tmp_path))),
            collect_tuples(build(all_events_df)),
        )
    quarantine_df = catalog.get_quarantine_log(str(tmp_path)).read(spark)
    assert sorted(collect_tuples(quarantine_df, "event_id")) == [
        ("broken",),
        ("mended",),
    ]
    assert len(unaffected_files) == len(refresh.TABLE_BUILDERS)
    assert unaffected_files <= list_data_files(tmp_path)


def test_merge_updates_sessions_across_dates_and_is_idempotent(spark, tmp_path):
    warehouse = load_warehouse(spark, tmp_path, [catalog.CLEANED_EVENTS])
    new_events_df = warehouse.admit(log(spark, DELIVERY), 1)
    changes_df = warehouse.merge_cleaned(new_events_df)
    assert sorted(
        collect_tuples(
            changes_df,
            "event_id",
            "change_type",
            "session_duration_bucket",
            "event_sequence_number",
        )
    ) == [
        ("eve", "update", "medium", 1),
        ("late", "insert", "medium", 1),
        ("longer", "insert", "medium", 3),
        ("mended", "insert", "short", 1),
        ("view", "update", "medium", 2),
    ]
    files_after_merge = list_data_files(tmp_path)
    assert warehouse.merge_cleaned(new_events_df).isEmpty()
    assert list_data_files(tmp_path) == files_after_merge


def test_rejects_delivery_if_journal_was_not_initialized_for_its_tables(
    spark, tmp_path
):
    load_warehouse(spark, tmp_path / "funnel only", [catalog.FUNNEL_ANALYSIS])
    for subdir in ("funnel only", "never loaded"):
        with pytest.raises(ValueError, match="was not loaded"):
            Warehouse(spark, f"{tmp_path}/{subdir}").apply(log(spark, DELIVERY), 1)


def event_count(spark, root):
    return (
        catalog.HOURLY_EVENT_VOLUME.read(spark, str(root))
        .groupBy()
        .sum("event_count")
        .first()[0]
    )


def test_delivery_applies_on_top_of_full_refresh(spark, tmp_path):
    Warehouse(spark, str(tmp_path), [catalog.HOURLY_EVENT_VOLUME]).load(
        log(spark, [make_event("gone"), make_event("late")])
    )
    refresh.RefreshJob(str(tmp_path)).from_log(log(spark, HISTORY))
    Warehouse(spark, str(tmp_path)).apply(log(spark, DELIVERY), 1)
    all_events_df = materialize(
        cleaning.get_valid_events(log(spark, HISTORY + DELIVERY))
    )
    for table, build in refresh.TABLE_BUILDERS.items():
        assert_same_rows(
            collect_tuples(table.read(spark, str(tmp_path))),
            collect_tuples(build(all_events_df)),
        )
    assert sorted(
        collect_tuples(catalog.BAD_RECORDS.read(spark, str(tmp_path)), "event_id")
    ) == [("broken",), ("mended",)]


def test_accepts_only_latest_or_next_delivery(spark, tmp_path):
    def assert_rejected(delivery_number):
        with pytest.raises(DeliveryRejectedError, match="out of order"):
            warehouse.apply(log(spark, [make_event("shared")]), delivery_number)

    warehouse = load_warehouse(spark, tmp_path, [catalog.HOURLY_EVENT_VOLUME])
    assert_rejected(0)
    assert_rejected(2)
    warehouse.admit(log(spark, [make_event("shared")]), 1)
    assert_rejected(2)
    warehouse.apply(log(spark, [make_event("shared")]), 1)
    warehouse.apply(log(spark, [make_event("shared"), make_event("new")]), 2)
    assert_rejected(1)
    assert event_count(spark, tmp_path) == 3 + 2


def test_merge_aggregates_only_affected_sessions(spark, tmp_path):
    warehouse = load_warehouse(spark, tmp_path, [catalog.CLEANED_EVENTS])
    sessions_df = warehouse.touched_sessions(warehouse.admit(log(spark, DELIVERY), 1))
    plan_tree = get_physical_plan(sessions_df).split("\n\n")[0]
    assert "Aggregate" not in plan_tree.partition("LeftSemi")[2] != ""
    assert set(
        collect_tuples(sessions_df, "session_id", "old_minutes", "new_minutes")
    ) == {("s1", 3.0, 22.0), ("s2", None, 0.0)}


def test_quarantine_replay_recovers_each_new_event_id_once(spark, tmp_path):
    # These timestamps are synthetic.
    malformed_events = [
        make_event("a", time="1772359509", payload={"page": "/first"}),
        make_event("a", time="2026/03/02 10:05:09"),
        make_event("taken", time="1772359509000"),
        make_event("b", time="junk"),
    ]
    quarantine_df = quality.get_quarantine_records(
        quality.with_event_time(log(spark, malformed_events))
    )
    outcomes_df = recovery.replay_quarantine(
        quarantine_df, make_df(spark, event_id=["taken"]), str(tmp_path)
    )
    assert dict(collect_tuples(outcomes_df, "ingest_seq", "outcome")) == {
        1: "recovered",
        2: "duplicate_event_id",
        3: "duplicate_event_id",
        4: "malformed_timestamp",
    }
    recovered_df = recovery.RECOVERED_EVENTS.read(spark, str(tmp_path))
    assert collect_tuples(recovered_df, "event_id", "date", "page") == [
        ("a", date(2026, 3, 1), "/first")
    ]
