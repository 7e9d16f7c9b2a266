"""Tests for reading, writing and recovering JSON Lines files. Malformed lines are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from clickmill.jobs import recovery
from clickmill.operators import cleaning
from clickmill.plans import landing, landing_sql
from clickmill.schema import EVENT_FIELDS
from clickmill.sources import jsonl
from clickmill.sources.archive import restore_files
from tests.support import (
    MALFORMED_LINES,
    make_event,
    make_df,
    log,
    override_spark_conf,
    sql,
    collect_tuples,
    write_lines,
)

FIRST = "date=2026-03-01/events.jsonl"
SECOND = "date=2026-03-02/events.jsonl"


def read_lines_by_date(root):
    """Return the lines in each date partition, reading its files in name order."""
    return {
        folder.name: [
            line
            for path in sorted(folder.glob("[!._]*"))
            for line in path.read_text("utf-8").splitlines()
        ]
        for folder in Path(root).glob("date=*")
    }


@pytest.mark.parametrize("folder", ["shop_dir", "odd_dir"])
def test_scan_matches_reference_sql(spark, request, folder):
    def with_parsed_payload(rows):
        return {
            row[:2]: (
                *row[2:-2],
                json.loads(row[-2] or "null"),
                row[-2] is None,
                row[-1],
            )
            for row in rows
        }

    data_dir = request.getfixturevalue(folder)
    actual = collect_tuples(landing.scan_jsonl_partitions(spark, data_dir))
    expected = sql(data_dir, landing_sql.SCANNED_RECORDS).fetchall()
    assert len(actual) == len(expected)
    assert with_parsed_payload(actual) == with_parsed_payload(expected)


def test_record_order_is_preserved_across_file_splits(spark, tmp_path):
    for path in (SECOND, FIRST):
        write_lines(
            tmp_path,
            path,
            [line for i in range(1, 151) for line in (make_event(str(i)), " \t")],
        )
    with override_spark_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records = collect_tuples(
            jsonl.read_numbered_events(spark, str(tmp_path)),
            "file_path",
            "record_no",
            "event_id",
        )
    assert sorted(records) == [
        (path, i, str(i)) for path in (FIRST, SECOND) for i in range(1, 151)
    ]


def test_bot_flag_and_payload_respect_json_types(spark, tmp_path):
    values = [
        None,
        False,
        0,
        0.0,
        "",
        [],
        {},
        True,
        2,
        "false",
        "0",
        "{}",
        "null",
        '{"page": "/"}',
        [0],
        {"a": "é"},
    ]
    write_lines(
        tmp_path,
        FIRST,
        [make_event("007", 12, is_bot=value, payload=value) for value in values],
    )
    records = (
        jsonl.read_numbered_events(spark, str(tmp_path)).orderBy("record_no").collect()
    )
    assert [row.is_bot for row in records] == [None, *map(bool, values[1:])]
    assert [row.payload and json.loads(row.payload) for row in records] == values
    assert {(row.event_id, row.user_id) for row in records} == {("007", "12")}


@pytest.mark.parametrize("line", [*MALFORMED_LINES, "[{}]", "null", "{} {}", "junk"])
def test_read_fails_on_malformed_line(spark, tmp_path, line):
    write_lines(tmp_path, FIRST, [make_event("a"), line])
    with pytest.raises(PySparkException, match=f"not a JSON object in {FIRST}"):
        jsonl.read_numbered_events(spark, str(tmp_path))


def test_numbers_in_string_fields_preserve_precision(spark, tmp_path):
    expected = {"12345678.0": "12345678.0", "1.50": "1.50", "-0.0001": "-0.0001"}
    expected |= {"1e3": "1000", "-25E-9": "-0.000000025"}
    expected |= {
        "1e400": "1e400",
        '"1.0E7"': "1.0E7",
        "12345678901234567890123": "12345678901234567890123",
    }
    payloads = [
        f'{{"note": "-1 \\" 2", "page": 1.5, "page": {literal}}}'
        for literal in expected
    ]
    write_lines(
        tmp_path,
        FIRST,
        [payload.replace('"page"', '"user_id"') for payload in payloads],
    )
    records_df = jsonl.read_numbered_events(spark, str(tmp_path)).orderBy("record_no")
    assert [row.user_id for row in records_df.collect()] == list(expected.values())
    flattened_df = cleaning.flatten_payload(make_df(spark, payload=payloads))
    assert [row.page for row in flattened_df.collect()] == list(expected.values())


def test_flatten_payload_extracts_no_fields_from_multiple_objects(spark):
    payloads = [
        '{"page":"/a"},{"page":"/b"}]',
        '{"page":"/a"},{}] junk',
        '{"page":"/a", "value": NaN}',
    ]
    flattened_df = cleaning.flatten_payload(make_df(spark, payload=payloads))
    assert collect_tuples(flattened_df, "page", "purchase_value") == [
        (None, 0.0),
        (None, 0.0),
        ("/a", 0.0),
    ]


def test_read_ignores_directory_named_like_input_file(spark, tmp_path):
    for path in (f"{SECOND}/old/copy.bak", f"{SECOND}/events.jsonl"):
        write_lines(tmp_path, path, [make_event("left over")])
    with pytest.raises(FileNotFoundError):
        jsonl.read_lines(spark, str(tmp_path))
    write_lines(tmp_path, "date=[odd]/events.jsonl", [make_event("a")])
    assert collect_tuples(
        jsonl.read_numbered_events(spark, str(tmp_path)), "file_path"
    ) == [("date=[odd]/events.jsonl",)]


def test_large_archived_file_is_restored_as_single_text_file(spark):
    lines_df = spark.range(250_001).selectExpr(
        "-id AS line_id", f"'{FIRST}' AS file_path", "string(id) AS line_text"
    )
    restored_path = Path(restore_files(lines_df).removeprefix("file:"), FIRST)
    assert restored_path.read_text().split() == [str(i) for i in range(250_000, -1, -1)]


@pytest.mark.parametrize("folder", ["shop_dir", "odd_dir"])
def test_quarantine_preserves_all_extra_fields(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for path, record_no, event_id, line in sql(
        data_dir, landing_sql.MALFORMED_LINES
    ).fetchall():
        extras = {
            key: value
            for key, value in json.loads(line).items()
            if key not in EVENT_FIELDS
        }
        expected[path, record_no] = (
            event_id,
            extras.get("app_version"),
            ",".join(sorted(extras)),
            extras,
        )
    assert expected == {
        (row.file_path, row.record_no): (
            row.event_id,
            row.app_version,
            row.extra_keys,
            json.loads(row.extra_fields),
        )
        for row in landing.quarantine_extra_fields(spark, data_dir).collect()
    }


def test_extra_keys_are_unescaped_and_duplicates_keep_last_value(spark):
    line = r'{"event_id": "a", "b": 1, "b": [null, {"c": 1.5}], "B": null, "": "é", "app.version": 2.10}'
    lines_df = make_df(spark, line_text=[line])
    ((version, keys, extras),) = collect_tuples(
        jsonl.with_extra_fields(lines_df, ["app.version"])
    )
    assert (version, keys) == ("2.10", ",B,app.version,b")
    assert json.loads(extras) == {
        "b": [None, {"c": 1.5}],
        "B": None,
        "": "é",
        "app.version": 2.1,
    }
    with pytest.raises(ValueError, match="can't be columns"):
        jsonl.with_extra_fields(lines_df, ["Extra_Keys"])


def test_restore_files_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="leads out"):
        restore_files(
            make_df(spark, line_id=[1], file_path=["../events.jsonl"], line_text=["{}"])
        )


def test_written_lines_have_sorted_keys_explicit_nulls_and_nested_payload(
    spark, tmp_path
):
    events = [
        make_event("b", country_code=None, payload={"page": "/café", "value": 1.5}),
        make_event("a", payload=None),
    ]
    raw_df = log(spark, [*events, make_event("c", payload="cut")]).replace(
        '"cut"', '{"cut', "payload"
    )
    jsonl.write_events(raw_df, str(tmp_path))
    records = [
        json.loads(line) for line in read_lines_by_date(tmp_path)["date=2026-03-01"]
    ]
    assert records == [*events, make_event("c", payload='{"cut')]
    assert all(list(record) == sorted(EVENT_FIELDS) for record in records)


@pytest.mark.parametrize(
    ("in_parts", "pattern"), [(False, jsonl.INPUT_PATTERN), (True, jsonl.PARTS_PATTERN)]
)
def test_write_events_embeds_payload_without_reserializing(
    spark, tmp_path, in_parts, pattern
):
    raw_df = log(spark, [make_event("a", "{}", payload=0)]).replace(
        "0", '{"z": 10.0,\n"a": 1e400}', "payload"
    )
    jsonl.write_events(raw_df, str(tmp_path), in_parts=in_parts)
    ((line,),) = collect_tuples(
        jsonl.read_lines(spark, str(tmp_path), pattern), "line_text"
    )
    assert line.endswith(
        '"payload":{"z": 10.0, "a": 1e400},"session_id":"s1","user_id":"{}"}'
    )


def test_write_events_overwrites_only_matching_partitions_unless_clearing_other_dates(
    spark, tmp_path
):
    def write_and_read_ids(ids_by_day, **options):
        events = [
            make_event(event_id, source_date=date(2026, 3, day))
            for day, event_id in ids_by_day.items()
        ]
        jsonl.write_events(log(spark, events), str(tmp_path), **options)
        return sorted(
            json.loads(line)["event_id"]
            for lines in read_lines_by_date(tmp_path).values()
            for line in lines
        )

    assert write_and_read_ids({1: "a", 2: "b"}) == ["a", "b"]
    assert write_and_read_ids({2: "c", 3: "d"}) == ["a", "c", "d"]
    assert write_and_read_ids({3: "e"}, clear_other_dates=True) == ["e"]


def test_recovery_writes_corrupt_lines_and_unseen_records(spark, tmp_path):
    write_lines(tmp_path / "in", FIRST, [make_event("known")])
    write_lines(
        tmp_path / "in",
        f"{FIRST}.tmp",
        [make_event("known"), make_event("lost"), "", ' {"event_id": "cut'],
    )
    counts_df = recovery.recover_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(collect_tuples(counts_df)) == [
        (FIRST, True, 1, 0, 1, 0, 0),
        (f"{FIRST}.tmp", False, 4, 1, 2, 1, 1),
    ]
    corrupt_df = spark.read.parquet(f"{tmp_path}/out/{recovery.CORRUPT_LINES}")
    assert collect_tuples(corrupt_df) == [(f"{FIRST}.tmp", ' {"event_id": "cut')]
    assert collect_tuples(
        spark.read.text(f"{tmp_path}/out/{recovery.RECOVERED_RECORDS}")
    ) == [(json.dumps(make_event("lost")),)]


def test_recovery_counts_malformed_lines_with_valid_prefix_as_corrupt(spark, tmp_path):
    write_lines(tmp_path / "in", "retry/part-1-old.txt", MALFORMED_LINES)
    counts_df = recovery.recover_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_tuples(counts_df, "file_path", "corrupt_lines") == [
        ("retry/part-1-old.txt", len(MALFORMED_LINES))
    ]


def test_hidden_file_lines_are_read_once_with_source_path(spark, tmp_path):
    lines = ["ab", "", "café au lait"]
    paths = [
        ".upload",
        "_tmp/-a b-/x+1",
        "retry/.part",
        "big._COPYING_",
        "retry/visible",
    ]
    for path in paths:
        write_lines(tmp_path, path, lines)
    actual = collect_tuples(jsonl.read_all_lines(spark, str(tmp_path)))
    assert sorted(actual) == sorted((path, line) for path in paths for line in lines)
