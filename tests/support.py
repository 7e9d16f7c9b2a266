"""Test helpers for building small event logs and comparing results with DuckDB."""

import json
import math
import re
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from clickmill.schema import EVENT_FIELDS
from tests.odd_shop import LOG_SCHEMA

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


@contextmanager
def override_spark_conf(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_df(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def make_event(
    event_id,
    user="u1",
    kind="page_view",
    time="2026-03-01T10:00:00Z",
    session="s1",
    **overrides,
):
    """Build a raw event with valid defaults. Pass ``payload`` as a JSON-serializable value."""
    return {
        "event_id": event_id,
        "user_id": user,
        "event_type": kind,
        "event_category": "engagement",
        "event_timestamp": time,
        "session_id": session,
        "country_code": "US",
        "device_type": "web",
        "is_bot": False,
        "payload": {"page": "/"},
        **overrides,
    }


def make_log_rows(events, first_seq=1):
    """Convert events to log table rows, assigning ``ingest_seq`` in list order."""
    return [
        {
            "ingest_seq": ingest_seq,
            "source_date": event.get("source_date", date(2026, 3, 1)),
            **{name: event[name] for name in EVENT_FIELDS},
            "payload": (
                None if event["payload"] is None else json.dumps(event["payload"])
            ),
        }
        for ingest_seq, event in enumerate(events, first_seq)
    ]


def log(spark, events, first_seq=1):
    return spark.createDataFrame(
        pa.Table.from_pylist(make_log_rows(events, first_seq), LOG_SCHEMA)
    )


# Synthetic malformed lines that start like a single JSON object, or that a lenient parser accepts as one.
MALFORMED_LINES = [
    '{"event_id": "cut',
    '{"event_id": "a"} {"event_id": "b"}',
    '{"event_id": "a"},{"event_id": "b"}',
    '{"event_id": "a"},{"event_id": "b"}]',
    '{"event_id": "a"},{"event_id": "b"}] junk',
    '{"event_id": "a", "is_bot": NaN}',
    '{"event_id": "a", "payload": {"value": +INF}}',
]


def write_lines(root, relative_path, lines):
    """Write a JSON Lines file, serializing events and writing strings unchanged."""
    path = Path(root, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ),
        "utf-8",
    )


def list_data_files(root):
    """Return the relative paths of Parquet files under ``root``. Spark uses new file names on every write."""
    return {str(path.relative_to(root)) for path in Path(root).rglob("*.parquet")}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def collect_tuples(df, *columns):
    """Collect DataFrame rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a small tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def sql(data_dir, statement):
    """Return a DuckDB relation for a query over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection.sql(statement)


def assert_matches_sql(df, data_dir, statement):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    expected = sql(data_dir, statement)
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types), strict=True))
    assert_same_rows(
        collect_tuples(df),
        [tuple(map(_normalize_value, row)) for row in expected.fetchall()],
    )


def get_physical_plan(df):
    """Return the physical plan as text. ``explain`` only prints to stdout, which can't be captured per thread."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_plan_scales(df):
    """Assert that the plan has no Python UDFs, joins without keys or unpartitioned windows.

    Unpartitioned windows ordered by ``_slice`` are allowed because a timeline has only a few slices.
    """
    plan = get_physical_plan(df)
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|(?!_slice#)\S+ (ASC|DESC))", plan
    )
