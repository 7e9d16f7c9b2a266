"""Tests for timestamp, numeric and JSON column functions. Malformed values are synthetic."""

from datetime import date, datetime
from math import fsum, inf

import pytest
from pyspark.sql import functions as F

from clickmill.functions.events import session_bucket, session_minutes
from clickmill.functions.numbers import number_or_zero, safe_rate, stable_sum, to_cents
from clickmill.functions.times import (
    parse_timestamp,
    repair_timestamp,
    utc_date,
    utc_hour,
)
from clickmill.operators.cleaning import flatten_payload
from tests.support import make_df, override_spark_conf, collect_tuples

VALID_TIMESTAMPS = {
    "2026-03-01": datetime(2026, 3, 1),
    "2024-02-29T10:05:09Z": datetime(2024, 2, 29, 10, 5, 9),
    "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    "2026-03-01T10:05:09.5": datetime(2026, 3, 1, 10, 5, 9, 500000),
    "2026-03-01T10:05:09.123456999999Z": datetime(2026, 3, 1, 10, 5, 9, 123456),
    "2026-01-02T23:30:00-02:00": datetime(2026, 1, 3, 1, 30),
    "2026-01-02T00:00:00.25+05:45": datetime(2026, 1, 1, 18, 15, 0, 250000),
    "2026-01-02T00:00:00-00:30": datetime(2026, 1, 2, 0, 30),
    "2026-01-02T00:00:00+23:00": datetime(2026, 1, 1, 1),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
}
MALFORMED_TIMESTAMPS = (
    None,
    "",
    "now",
    "12:30:00",
    "2026",
    "2026-3-1",
    "2026-02-29",
    "0000-01-01",
    " 2026-03-01",
    "2026-03-01\n",
    "2026-03-01Z",
    "2026-03-01T10:05",
    "2026-03-01T24:00:00Z",
    "2026-03-01T23:60:00Z",
    "2026-03-01T23:59:60Z",
    "2026-03-01t10:05:09z",
    "2026-03-01T10:05:09.Z",
    "2026-03-01T10:05:09+0200",
    "2026-03-01T10:05:09+24:00",
    "2026-03-01T10:05:09 UTC",
    "2026-99-99T99:99:99Z",
    "２０２６-03-01",
    "1772359509",
)


def evaluate(spark, expression, values):
    """Evaluate the expression on column ``x`` and map each input value to its result."""
    return dict(
        collect_tuples(make_df(spark, x=list(values)), "x", expression.alias("result"))
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_parsing_is_strict_and_uses_utc_in_any_session_timezone(spark, zone):
    expected = {**VALID_TIMESTAMPS, **dict.fromkeys(MALFORMED_TIMESTAMPS)}
    with override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, parse_timestamp("x"), expected) == expected
        parsed_df = make_df(spark, x=list(VALID_TIMESTAMPS)).withColumn(
            "x", parse_timestamp("x")
        )
        dates_and_hours = collect_tuples(parsed_df, utc_date("x"), utc_hour("x"))
    assert dates_and_hours == [
        (timestamp.date(), timestamp.hour) for timestamp in VALID_TIMESTAMPS.values()
    ]
    assert dates_and_hours[-1] == (date(1969, 12, 31), 23)


def test_repair_timestamp_accepts_only_known_formats(spark):
    expected = {
        "1772359509": datetime(2026, 3, 1, 10, 5, 9),
        "1772359509120": datetime(2026, 3, 1, 10, 5, 9, 120000),
        "2026/03/01 10:05:09": datetime(2026, 3, 1, 10, 5, 9),
        **dict.fromkeys(
            (
                None,
                "17723595091",
                " 1772359509",
                "-772359509",
                "2026/02/30 10:05:09",
                "2026/03/01",
            )
        ),
    }
    assert evaluate(spark, repair_timestamp("x"), expected) == expected


def test_number_or_zero_parses_only_numeric_strings(spark):
    expected = {
        "12.5": 12.5,
        " -3 ": -3.0,
        "1e2": 100.0,
        ".5": 0.5,
        "Infinity": inf,
        **dict.fromkeys((None, "", "abc", "NaN", "12d", "0x1p3", "1,5", "true"), 0.0),
    }
    assert evaluate(spark, number_or_zero("x"), expected) == expected


def test_safe_rate_rounds_half_to_even_and_handles_zero_denominator(spark):
    expected = {128: 0.007812, 3: 0.333333, 0: 0.0, None: 0.0}
    assert evaluate(spark, safe_rate(F.lit(1), "x"), expected) == expected


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {0.125: 0.13, -0.125: -0.13, 2.675: 2.68, 1.004: 1.0}
    assert evaluate(spark, to_cents("x").cast("double"), expected) == expected


def test_session_bucket_uses_rounded_minutes(spark):
    minutes = session_minutes(F.timestamp_seconds(F.lit(0)), F.timestamp_seconds("x"))
    expected = {
        0.0: "short",
        300.2: "short",
        301.0: "medium",
        1800.0: "medium",
        1801.0: "long",
        None: None,
    }
    assert evaluate(spark, session_bucket(minutes), expected) == expected


def test_stable_sum_is_independent_of_partitioning(spark):
    amounts = [round(0.07 * i**2, 2) for i in range(500)]
    totals = {
        make_df(spark, x=amounts).repartition(n).agg(stable_sum("x")).first()[0]
        for n in (1, 3, 7)
    }
    assert totals == {round(fsum(amounts), 2)}
    assert make_df(spark, x=[1.5, 1e20]).agg(stable_sum("x")).first()[0] == 1e20
    assert make_df(spark, x=[1.5, inf]).agg(stable_sum("x")).first()[0] == inf


def test_flatten_payload_reads_only_top_level_fields_of_single_object(spark):
    payloads_without_page = (
        None,
        '{"Page": "/a"}',
        '{"nested": {"page": "/a"}}',
        '[{"page": "/a"}]',
        '"{\\"page\\": \\"/a\\"}"',
        "{'page': '/a'}",
        '{"page": "/a", "cut',
        '{"page": "/a"} junk',
        '{"page": "/a"}, {"page": "/b"}',
    )
    expected = {
        ' {"page" : "/caf\\u00e9"} ': "/café",
        '{"p\\u0061ge": "/a"}': "/a",
        '{"page": "/a", "page": "/b"}': "/b",
        '{"page": 404}': "404",
        f'{{"filler": "{"x" * 50_000}", "page": "/late"}}': "/late",
        **dict.fromkeys(payloads_without_page),
    }
    assert (
        dict(
            collect_tuples(
                flatten_payload(make_df(spark, payload=list(expected)), ["page"])
            )
        )
        == expected
    )
