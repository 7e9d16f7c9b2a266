"""Query tests with hand-computed expected results, mostly covering boundary conditions."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickmill.plans import health, navigation, steps
from clickmill.sources.scratch import new_scratch_path, scratch_scope
from tests.odd_shop import LOG_SCHEMA
from tests.support import assert_same_rows, make_event, make_log_rows, collect_tuples

START = datetime(2026, 3, 1, 10)
TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
WEEK = timedelta(hours=168)


@pytest.fixture
def run(cluster_like, tmp_path):
    """Return a function that runs a query over (user_id, event_type, timestamp, payload) tuples."""

    def run_query(query, *event_specs):
        events = [
            make_event(
                f"e{index:04}",
                user_id,
                event_type,
                ts.isoformat(),
                session=f"s_{user_id}",
                payload=payload,
            )
            for index, (user_id, event_type, ts, payload) in enumerate(event_specs)
        ]
        pq.write_table(
            pa.Table.from_pylist(make_log_rows(events), LOG_SCHEMA),
            tmp_path / "raw_events.parquet",
        )
        return query(cluster_like, str(tmp_path))

    return run_query


TOUCHPOINTS = [
    ("on time", "click", START, {"referrer": "ad"}),
    ("on time", "page_view", START + SECOND, {"referrer": "direct"}),
    ("on time", "purchase", START + WEEK, {"value": 10}),
    ("on time", "click", START + WEEK, {"referrer": "email"}),
    ("too late", "click", START, {"referrer": "ad"}),
    ("too late", "purchase", START + WEEK + TICK, {"value": 4, "referrer": "social"}),
]


def test_gap_of_exactly_30_minutes_continues_session(run):
    at_timeout = START + timedelta(minutes=30)
    past_timeout = START + timedelta(minutes=60) + TICK
    sessions = run(
        navigation.inactivity_sessions,
        *(("u", "click", ts, {}) for ts in (past_timeout, START, at_timeout)),
    )
    assert sorted(collect_tuples(sessions)) == [
        ("u", 1, START, at_timeout, 2, 1),
        ("u", 2, past_timeout, past_timeout, 1, 1),
    ]


def test_burst_window_excludes_event_at_exactly_60_seconds(run):
    def make_burst(user_id, last_ts):
        return [(user_id, "click", ts, {}) for ts in [*[START] * 19, last_ts]]

    minute = 60 * SECOND
    bursts = run(
        health.unflagged_bot_bursts,
        *make_burst("fast", START + minute - TICK),
        *make_burst("slow", START + minute),
    )
    assert sorted(
        collect_tuples(bursts, "user_id", "peak_events", "peak_start", "is_suspect")
    ) == [
        ("fast", 20, START, True),
        ("slow", 19, START, False),
    ]


AMOUNTS = {
    "endless": ["Infinity"],
    "huge": [1e27, 1],
    "small": [5],
    "split": [2.495, 2.5],
    "refund": [-1e27],
}
SALES = [
    (name, "purchase", START, {"product_id": name, "value": value})
    for name, values in AMOUNTS.items()
    for value in values
]


def test_cyclic_sessions_yield_all_path_lengths_with_bounded_scratch_tables(
    run, cluster_like
):
    num_views = 600
    pages = ["/a", "/b"] * (num_views // 2)
    events = [
        (user_id, "page_view", START + i * SECOND, {"page": page})
        for user_id in "xy"
        for i, page in enumerate(pages)
    ]
    expected = [
        (tuple(pages[start:end]), end - start, 2)
        for start in (0, 1)
        for end in range(start + 2, num_views + 1)
    ]
    with scratch_scope(cluster_like):
        assert_same_rows(
            collect_tuples(run(navigation.frequent_page_paths, *events)), expected
        )
        tables = Path(
            new_scratch_path(cluster_like, "probe").removeprefix("file:")
        ).parent.iterdir()
        row_counts = [
            sum(pq.read_metadata(part).num_rows for part in table.glob("*.parquet"))
            for table in tables
        ]
    assert max(row_counts) == len(events)


def test_sorted_events_are_globally_ordered_with_nulls_last(cluster_like, odd_dir):
    rows = steps.sorted_events(cluster_like, odd_dir).collect()
    sort_keys = [
        [(row[name] is None, row[name]) for name in ("user_id", "event_ts", "event_id")]
        for row in rows
    ]
    assert len(sort_keys) > 100
    assert sort_keys == sorted(sort_keys)
