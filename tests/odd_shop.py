"""Generate a small edge-case dataset. All data, including the malformed text, is synthetic.

Keys are skewed: one user and one session each account for a third of the rows, one event ID and one timestamp
for a tenth. IDs are null, empty or differ only in case and spelling, and timestamps fall exactly on the
boundaries that the queries use.
"""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from clickmill.schema import DROP_RULES, EVENT_FIELDS

FIRST_DAY = datetime(2024, 2, 24)
DAYS = (0, 0, 1, 2, 7, 7, 8, 15, 16)
MINUTES = (0, 1, 5, 30, 35, 60, 61, 1409, 1439)
USERS = (
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    "007",
    "7",
    "é",
    "é",
    "\U0001f600",
    "Ａ",
    *"bcdefghi",
)
SESSIONS = (None, "", *(f"s{number}" for number in range(60)))
TYPES = (
    *["page_view"] * 9,
    *["click"] * 5,
    *["purchase"] * 4,
    *["signup"] * 3,
    "Click",
    None,
)
PAGES = ("/", "/", "/a", "/a", "/a/1", "/a_1", "/café", "/pay", "", None)
REFERRERS = ("direct", "mail", "ad", "start", "bought", "", None)
PRODUCTS = ("p1", "p1", "p2", "p3", "P3", "", 17, None)
VALUES = (
    10,
    19.99,
    0.125,
    2.675,
    -5.5,
    0,
    "12.5",
    "1e2",
    "abc",
    "NaN",
    "",
    None,
    True,
    [1],
)
EDGE_CASE_PAYLOADS = (
    None,
    "",
    "null",
    "7",
    '"/a"',
    '[{"page": "/a"}]',
    '{"page": "/a"',
    '{"page": "/a"} x',
    "{}",
)
MALFORMED_TIMESTAMPS = (
    None,
    "",
    "junk",
    "10:00:00",
    "2023-02-29",
    "1708776000",
    "1708776000123",
    "2024/02/25 10:00:00",
)
TIME_FORMATS = ("%Y-%m-%dT%H:%M:%SZ",) * 6 + (
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.25-02:30",
    "%Y-%m-%d",
)
INVALID_LINES = (
    "",
    " \t",
    "junk",
    "[1]",
    '{"event_id": "cut',
    '{"event_id": "a"}{"event_id": "b"}',
    "{}",
)
FUNNELS = (
    ("order", 1, "page_view", "/a"),
    ("order", 5, "click", None),
    ("order", 7, "purchase", "/pay"),
    ("again", -1, "purchase", None),
    ("again", 0, "purchase", None),
    ("literal", 1, "page_view", "/a_"),
    ("literal", 2, "page_view", "%"),
    ("literal", 3, "click", ""),
    *(("long", step, "page_view", None) for step in range(10)),
)

LOG_SCHEMA = pa.schema(
    [
        ("ingest_seq", pa.int64()),
        ("source_date", pa.date32()),
        *(
            (name, pa.bool_() if name == "is_bot" else pa.string())
            for name in EVENT_FIELDS
        ),
    ]
)
MANIFEST_SCHEMA = pa.schema(
    {
        "manifest_path": pa.string(),
        "run_timestamp": pa.timestamp("us", "UTC"),
        "status": pa.string(),
        "rows_ingested": pa.int64(),
        "rows_dropped_per_qc_rule": pa.struct(dict.fromkeys(DROP_RULES, pa.int64())),
        "rows_written_per_output_table": pa.struct(
            dict.fromkeys(("cleaned_events", "bad_records"), pa.int64())
        ),
    }
)


def _generate_payload(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_PAYLOADS)
    choices = {
        "page": PAGES,
        "referrer": REFERRERS,
        "product_id": PRODUCTS,
        "value": VALUES,
        "Page": [{"page": "/x"}],
    }
    fields = {
        key: rng.choice(values) for key, values in choices.items() if rng.random() < 0.9
    }
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def _generate_log(rng: Random, rows: int) -> list[dict]:
    def sample_skewed(hot_value, probability, other_values):
        return hot_value if rng.random() < probability else rng.choice(other_values)

    log_rows = []
    for ingest_seq in rng.sample(range(-rows, 3 * rows), rows):
        offset = timedelta(
            rng.choice(DAYS), rng.choice((0, 0, 1, 59)), minutes=rng.choice(MINUTES)
        )
        event_time = FIRST_DAY + sample_skewed(timedelta(days=1), 0.1, [offset])
        log_rows.append(
            {
                "ingest_seq": ingest_seq,
                "source_date": max(
                    FIRST_DAY,
                    event_time + timedelta(days=sample_skewed(0, 0.8, (-1, 2, 3))),
                ).date(),
                "event_id": sample_skewed(
                    rng.choice(("resent", "resent", None, "")),
                    0.2,
                    [f"e{rng.randrange(2500)}"],
                ),
                "user_id": sample_skewed("guest", 1 / 3, USERS),
                "event_type": rng.choice(TYPES),
                "event_category": rng.choice(("engagement", "", None)),
                "event_timestamp": sample_skewed(
                    event_time.strftime(rng.choice(TIME_FORMATS)),
                    0.92,
                    (*MALFORMED_TIMESTAMPS, "1969-12-31"),
                ),
                "session_id": sample_skewed("stuck", 1 / 3, SESSIONS),
                "country_code": sample_skewed(
                    "US", 0.7, ("NA", "us", "", "UNKNOWN", None)
                ),
                "device_type": sample_skewed(
                    "web", 0.7, ("mobile", "mobile", "tablet", "tablet", "tv", None)
                ),
                "is_bot": sample_skewed(False, 0.85, (True, None)),
                "payload": _generate_payload(rng),
            }
        )
    return log_rows


def _generate_line(rng: Random, row: dict) -> str:
    record = {name: row[name] for name in rng.sample(EVENT_FIELDS, len(EVENT_FIELDS))}
    try:
        record["payload"] = json.loads(row["payload"] or "null")
    except ValueError:
        record["payload"] = row["payload"]
    if rng.random() < 0.1:
        record |= {"is_bot": rng.choice((0, 1, "", "false", "0", [])), "user_id": 7}
    if rng.random() < 0.3:
        record = {name: value for name, value in record.items() if value is not None}
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)


def _lines(rng: Random, log_rows: list[dict]) -> list[tuple[str, str]]:
    def choose_file_path(day: date) -> str:
        leftover_paths = (
            f"date={day}/events.jsonl.tmp",
            f"retry/date={day}/events.jsonl",
            "odd name+100%.txt",
        )
        hidden_paths = (
            f"date={day}/.events.jsonl.part",
            "_temporary/0/events.jsonl",
            "events.jsonl._COPYING_",
        )
        return (
            f"date={day}/events.jsonl"
            if rng.random() < 0.95
            else rng.choice((*leftover_paths, *hidden_paths))
        )

    lines = [
        (choose_file_path(row["source_date"]), _generate_line(rng, row))
        for row in log_rows
    ]
    for file_path, _ in lines[:5]:
        lines += [
            (file_path, " "),
            *(("damaged.jsonl", text) for text in INVALID_LINES),
        ]
    return rng.sample(lines, len(lines))


def _generate_manifests(rng: Random, num_runs: int) -> list[dict]:
    records = [
        {
            "manifest_path": rng.choice(("a", "a", "b", "")),
            "run_timestamp": FIRST_DAY.replace(tzinfo=UTC) + timedelta(hours=run),
            "status": rng.choice(
                ("success", "success", "success", "Success", "failed")
            ),
            "rows_ingested": rng.choice((0, 100, 100, 250, None)),
            "rows_dropped_per_qc_rule": rng.choice(
                (None, {}, *[dict.fromkeys(DROP_RULES, run % 4)] * 6)
            ),
            "rows_written_per_output_table": rng.choice(
                (None, *[{"cleaned_events": 94, "bad_records": 1}] * 4)
            ),
        }
        for run in range(num_runs)
    ]
    return records + records[::5]


def write(data_dir: Path, rows: int) -> str:
    """Write the five input tables, with ``rows`` raw events, and return the directory path."""
    rng = Random(1)
    log_rows = _generate_log(rng, rows)
    delivery = pa.Table.from_pylist(
        _generate_log(rng, rows // 6), LOG_SCHEMA
    ).drop_columns("event_category")
    lines = _lines(rng, log_rows)
    step_types = {
        "funnel_name": "string",
        "step_no": "int32",
        "event_type": "string",
        "page_prefix": "string",
    }
    tables = {
        "raw_events": pa.Table.from_pylist(log_rows, LOG_SCHEMA),
        "delta_events": delivery.select(delivery.column_names[::-1]).append_column(
            "app_version", delivery["user_id"]
        ),
        "raw_event_lines": pa.table(
            [
                list(range(len(lines))),
                [path for path, _ in lines],
                [text for _, text in lines],
            ],
            schema=pa.schema(
                {"line_id": "int64", "file_path": "string", "line_text": "string"}
            ),
        ),
        "run_manifests": pa.Table.from_pylist(
            _generate_manifests(rng, rows // 15), MANIFEST_SCHEMA
        ),
        "funnel_steps": pa.table(
            list(zip(*FUNNELS, strict=True)), schema=pa.schema(step_types)
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
