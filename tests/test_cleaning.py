"""Test the data quality rules and output tables against hand-computed results for twenty events."""

from datetime import date, datetime

import pytest

from clickmill.operators import cleaning, funnels, metrics, quality
from clickmill.plans import inputs, steps
from clickmill.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_event,
    log,
    get_physical_plan,
    collect_tuples,
)

A, B = date(2026, 3, 1), date(2026, 3, 2)
ALL_NULL = dict.fromkeys(("country_code", "event_category", "is_bot", "payload"))

EVENTS_AND_VERDICTS = [
    (make_event("e01", "u1", "signup", "bad_timestamp"), "malformed_timestamp"),
    (make_event("e01", "u1", "signup", f"{A}T10:00:00Z"), "kept"),
    (make_event("e02", "u1", "page_view", f"{A}T10:01:00Z"), "kept"),
    (
        make_event(
            "e04",
            "u1",
            "purchase",
            f"{A}T10:05:00Z",
            payload={"product_id": "sku_0001", "value": 20.5},
        ),
        "kept",
    ),
    (make_event("e03", "u1", "click", f"{A}T10:05:00Z", payload={"value": 99}), "kept"),
    (
        make_event("e02", "u1", "page_view", f"{A}T10:01:00Z", country_code="DE"),
        "duplicate_event_id",
    ),
    (
        make_event("e05", "u2", "click", f"{A}T11:00:00Z", "s2", is_bot=True),
        "bot_traffic",
    ),
    (make_event("e05", "u2", "click", f"{A}T11:00:00Z", "s2"), "duplicate_event_id"),
    (
        make_event("e06", "u2", "error", f"{A}T11:00:00Z", "s2", device_type=None),
        "invalid_event_type",
    ),
    (make_event("e07", "u2", None, f"{A}T11:00:00Z", "s2"), "invalid_event_type"),
    (
        make_event("e08", "u2", "click", f"{A}T11:00:00Z", "s2", device_type="tv"),
        "invalid_device_type",
    ),
    (
        make_event(
            "e09", "u2", "click", f"{A}T11:00:00Z", "s2", device_type=None, **ALL_NULL
        ),
        "null_device_type_dropped",
    ),
    (make_event("e10", "u2", "page_view", f"{A}T12:00:00Z", "s2", **ALL_NULL), "kept"),
    (make_event("e11", "u2", "signup", f"{A}T12:05:01Z", "s2"), "kept"),
    (make_event("e12", "u3", "signup", f"{A}T23:45:00Z", "s3"), "kept"),
    (make_event("e13", "u3", "page_view", f"{B}T00:15:00Z", "s3"), "kept"),
    (
        make_event(
            "e14", "u4", "purchase", f"{B}T09:00:00Z", "s4", payload={"value": "12.5"}
        ),
        "kept",
    ),
    (
        make_event(
            "e15", "u5", "purchase", f"{B}T09:30:01Z", "s4", payload={"value": "abc"}
        ),
        "kept",
    ),
    (make_event("e16", "u4", "click", f"{B}T10:00:00Z", None), "kept"),
    (make_event("e17", None, "click", f"{B}T10:30:00Z", "s5"), "kept"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return log(spark, [event for event, _ in EVENTS_AND_VERDICTS])


@pytest.fixture(scope="module")
def events(raw):
    return materialize(cleaning.get_valid_events(raw))


def test_verdict_is_first_failed_rule(raw):
    verdicts = sorted(
        collect_tuples(quality.with_verdicts(raw), "ingest_seq", "verdict")
    )
    assert verdicts == list(
        enumerate((verdict for _, verdict in EVENTS_AND_VERDICTS), 1)
    )


def test_quality_report(raw):
    assert quality.build_quality_report(raw).first().asDict() == {
        "input_rows": 20,
        "malformed_timestamp": 1,
        "duplicate_event_id": 2,
        "bot_traffic": 1,
        "invalid_event_type": 2,
        "invalid_device_type": 1,
        "null_device_type_dropped": 1,
        "null_country_code_flagged": 1,
        "kept_rows": 12,
    }


def test_error_lists_missing_columns(raw):
    with pytest.raises(quality.MissingFieldsError, match="event_category, payload"):
        cleaning.get_valid_events(raw.drop("payload", "event_category"))


def test_cleaned_events(events):
    columns = (
        "country_code",
        "purchase_value",
        "session_duration_minutes",
        "session_duration_bucket",
    )
    assert sorted(
        collect_tuples(
            cleaning.enrich_events(events),
            "event_id",
            *columns,
            "event_sequence_number",
        )
    ) == [
        ("e01", "US", 0.0, 5.0, "short", 1),
        ("e02", "US", 0.0, 5.0, "short", 2),
        ("e03", "US", 99.0, 5.0, "short", 3),
        ("e04", "US", 20.5, 5.0, "short", 4),
        ("e10", "UNKNOWN", 0.0, 5.02, "medium", 1),
        ("e11", "US", 0.0, 5.02, "medium", 2),
        ("e12", "US", 0.0, 30.0, "medium", 1),
        ("e13", "US", 0.0, 30.0, "medium", 1),
        ("e14", "US", 12.5, 30.02, "long", 1),
        ("e15", "US", 0.0, 30.02, "long", 1),
        ("e16", "US", 0.0, None, None, 2),
        ("e17", "US", 0.0, 0.0, "short", None),
    ]


def test_daily_user_summary(events):
    def make_row(user, day, count, total, first, last):
        return (
            user,
            day,
            count,
            1,
            total,
            *(datetime.fromisoformat(f"{day}T{time}") for time in (first, last)),
        )

    assert sorted(collect_tuples(metrics.daily_user_summary(events))) == [
        make_row("u1", A, 4, 20.5, "10:00", "10:05"),
        make_row("u2", A, 2, 0.0, "12:00", "12:05:01"),
        make_row("u3", A, 1, 0.0, "23:45", "23:45"),
        make_row("u3", B, 1, 0.0, "00:15", "00:15"),
        make_row("u4", B, 2, 12.5, "09:00", "10:00"),
        make_row("u5", B, 1, 0.0, "09:30:01", "09:30:01"),
    ]


def test_hourly_event_volume(events):
    counts = {
        row[:3]: row[3:] for row in collect_tuples(metrics.hourly_event_volume(events))
    }
    assert counts.pop(("click", B, 10)) == (2, 1, 1)
    assert counts.pop(("purchase", B, 9)) == (2, 2, 1)
    assert list(counts.values()) == [(1, 1, 1)] * 8


def test_country_device_breakdown(events):
    expected = [
        ("US", "web", A, 6, 1, 3),
        ("UNKNOWN", "web", A, 1, 0, 1),
        ("US", "web", B, 5, 2, 3),
    ]
    assert_same_rows(collect_tuples(metrics.country_device_breakdown(events)), expected)


def test_funnel_resets_at_midnight(events):
    assert sorted(collect_tuples(funnels.funnel_analysis(events))) == [
        (A, 3, 1, 1, 1, 0.333333, 1.0, 1.0, 0.333333),
        (B, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_funnel_steps_are_a_subsequence_in_event_order(spark):
    event_types = ("page_view", "signup", "click", "page_view", "purchase", "click")
    reversed_events = [
        make_event(f"e{i}", kind=event_type) for i, event_type in enumerate(event_types)
    ][::-1]
    assert collect_tuples(
        funnels.user_funnel_stages(
            cleaning.get_valid_events(log(spark, reversed_events))
        ),
        "depth",
    ) == [(3,)]


def test_deduplication_reduces_rows_before_shuffle_and_prunes_unused_payload(
    spark, shop_dir
):
    plan = get_physical_plan(
        metrics.hourly_event_volume(inputs.events(spark, shop_dir))
    )
    assert "row_number(), 1, Partial" in plan
    assert "payload" not in plan


def test_payload_is_parsed_once_for_all_fields(spark, shop_dir):
    assert (
        get_physical_plan(steps.payload_fields(spark, shop_dir)).count("from_json") == 1
    )


def test_single_rule_filter_is_pushed_down_to_scan(spark, shop_dir):
    assert "In(event_type" in get_physical_plan(
        steps.allowed_type_rows(spark, shop_dir)
    )
