"""Tests for the batch job's output files, failure handling and reruns."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from clickmill.jobs import manifest, refresh
from clickmill.operators.quality import MissingFieldsError
from clickmill.plans import batch, batch_sql
from clickmill.sources import catalog
from clickmill.sources.tables import Table
from tests.support import (
    MALFORMED_LINES,
    assert_matches_sql,
    list_data_files,
    make_event,
    log,
    collect_tuples,
    write_lines,
)

FIRST = "date=2026-03-01/events.jsonl"
SECOND = "date=2026-03-02/events.jsonl"


def omit_fields(record, *names):
    return {name: value for name, value in record.items() if name not in names}


def read_stored_manifest(output_dir):
    return json.loads((output_dir / manifest.MANIFEST_NAME).read_text())


def list_date_partitions(output_dir):
    return {str(path.relative_to(output_dir)) for path in output_dir.glob("*/date=*")}


def test_manifest_counts_match_reference_sql(spark, odd_dir):
    start_time = datetime.now(UTC)
    manifest_df = batch.run_manifest(spark, odd_dir)
    assert_matches_sql(
        manifest_df.drop("run_timestamp", "wall_clock_duration_seconds"),
        odd_dir,
        batch_sql.MANIFEST_COUNTS,
    )
    row = manifest_df.first()
    assert start_time <= datetime.fromisoformat(row.run_timestamp)
    assert (
        0
        < row.wall_clock_duration_seconds
        <= (datetime.now(UTC) - start_time).total_seconds()
    )


@pytest.mark.parametrize(
    ("path", "lines", "error", "message"),
    [
        (f"retry/{FIRST}", [make_event("a")], FileNotFoundError, "nothing matches"),
        *(
            (FIRST, [make_event("a"), line], PySparkException, "not a JSON object")
            for line in MALFORMED_LINES
        ),
        (
            FIRST,
            [omit_fields(make_event("a"), "is_bot", "payload")],
            MissingFieldsError,
            "is_bot, payload",
        ),
    ],
)
def test_invalid_input_fails_before_any_write(
    spark, tmp_path, path, lines, error, message
):
    write_lines(tmp_path / "in", path, lines)
    with pytest.raises(error, match=message):
        refresh.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_deduplicates_by_earliest_file_and_partitions_by_event_date(spark, tmp_path):
    original = make_event("a", "first", time="2026-01-02T23:30:00-02:00")
    write_lines(tmp_path / "in", SECOND, [make_event("a", "second", country_code=None)])
    write_lines(tmp_path / "in", FIRST, [omit_fields(original, "country_code")])
    refresh.run(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/audit.json")
    cleaned_df = catalog.CLEANED_EVENTS.read(spark, f"{tmp_path}/out")
    assert collect_tuples(cleaned_df, "user_id", "country_code") == [
        ("first", "UNKNOWN")
    ]
    assert list_date_partitions(tmp_path / "out") == {
        f"{table.name}/date=2026-01-03" for table in refresh.TABLE_BUILDERS
    }
    assert json.loads((tmp_path / "audit.json").read_text())["input_file_count"] == 2


def test_declared_extra_field_is_written_to_quarantine(spark, tmp_path):
    events = [
        make_event("a", app_version="1.9"),
        make_event("b", time="junk", app_version="2.0", date=1),
    ]
    write_lines(tmp_path / "in", FIRST, events)
    refresh.run(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", extra_fields=["app_version"]
    )
    quarantine_df = spark.read.parquet(catalog.BAD_RECORDS.path(f"{tmp_path}/out"))
    assert collect_tuples(quarantine_df, "event_id", "app_version", "extra_fields") == [
        ("b", "2.0", '{"app_version":"2.0","date":1}')
    ]


def test_run_with_all_rows_filtered_out_empties_every_table(spark, tmp_path):
    refresh.RefreshJob(str(tmp_path)).from_log(
        log(spark, [make_event("a"), make_event("b", time="junk")])
    )
    assert "bad_records/date=unknown" in list_date_partitions(tmp_path)
    run_manifest = refresh.RefreshJob(str(tmp_path)).from_log(
        log(spark, [make_event("a", is_bot=True)])
    )
    assert not list_date_partitions(tmp_path)
    assert run_manifest[manifest.ROWS_WRITTEN_KEY] == {
        table.name: 0 for table in catalog.OUTPUT_TABLES
    }


def test_stopped_run_marks_manifest_failed_and_resumes_without_rewriting(
    spark, tmp_path
):
    raw_df = log(
        spark, [make_event("a"), make_event("b", "u2"), make_event("c", time="junk")]
    )
    manifest.write(spark, manifest.default_path(str(tmp_path)), {"status": "success"})
    job = refresh.RefreshJob(str(tmp_path))
    with pytest.raises(refresh.RunStoppedError):
        replace(job, should_stop=lambda name: name == "hourly_event_volume").from_log(
            raw_df
        )
    assert read_stored_manifest(tmp_path)["status"] == "failed"
    completed_files = list_data_files(tmp_path)

    assert job.from_log(raw_df) == read_stored_manifest(tmp_path)
    assert completed_files < list_data_files(tmp_path)
    assert read_stored_manifest(tmp_path)[manifest.ROWS_WRITTEN_KEY] == {
        "cleaned_events": 2,
        "bad_records": 1,
        "daily_user_summary": 2,
        "hourly_event_volume": 1,
        "country_device_breakdown": 1,
        "funnel_analysis": 1,
    }


def test_cleaned_files_are_sorted_with_nulls_last(cluster_like, odd_dir, tmp_path):
    batch.cleaned_events(cluster_like, odd_dir, str(tmp_path))
    assert list_data_files(tmp_path)
    for file_path in list_data_files(tmp_path):
        rows = (
            pq.ParquetFile(tmp_path / file_path)
            .read(["user_id", "event_ts", "event_id"])
            .to_pylist()
        )
        sort_keys = [[(value is None, value) for value in row.values()] for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_files_use_snappy_compression_and_bounded_row_groups(spark, tmp_path):
    df = spark.range(100_000).selectExpr("id", "DATE '2026-03-01' AS date")
    Table("numbers", "id bigint, date date").replace(df, str(tmp_path))
    (file_path,) = list_data_files(tmp_path)
    row_groups = pq.read_metadata(tmp_path / file_path).to_dict()["row_groups"]
    assert [group["num_rows"] for group in row_groups] == [64_000, 36_000]
    assert {group["columns"][0]["compression"] for group in row_groups} == {"SNAPPY"}
